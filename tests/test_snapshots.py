import fnmatch
import os
import re
from collections import Counter, defaultdict

import pytest

from lotline.jobs import snapshots as jobs

from tests import oracles


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def dataset_file(path):
    b = oracles.base(path)
    return fnmatch.fnmatchcase(b, "Sold*.csv") or fnmatch.fnmatchcase(b, "Listing*.csv")


def test_csv_scan_and_nulls(spark, tables_dir):
    parsed = oracles.parsed_files(tables_dir, oracles.outside_rejects)
    want_scan, want_nulls = {}, {}
    for path, (_h, names, data) in parsed.items():
        for no, cells in data:
            want_scan[(path, no)] = {n: (cells[i] if i < len(cells) else None) for i, n in enumerate(names)}
            want_nulls[(path, no)] = [None if c in oracles.NULL_TOKENS else c for c in cells]
    got_scan = {(r.file_path, r.record_no): dict(r.cells) for r in jobs.csv_scan(spark, tables_dir).collect()}
    got_nulls = {(r.file_path, r.record_no): list(r.cells) for r in jobs.normalize_nulls(spark, tables_dir).collect()}
    assert got_scan == want_scan
    assert got_nulls == want_nulls


def test_header_dedupe(spark, tables_dir):
    want = set()
    for path, (header, names, _d) in oracles.parsed_files(tables_dir).items():
        for i, (h, n) in enumerate(zip(header, names), start=1):
            want.add((path, i, h, n))
    assert {tuple(r) for r in jobs.csv_header_dedupe(spark, tables_dir).collect()} == want


def test_manifest_and_exclude(spark, tables_dir):
    want = {}
    for path, recs in oracles.files(tables_dir).items():
        if fnmatch.fnmatchcase(oracles.base(path), "Sold*.csv"):
            size = sum(len(t.encode("utf-8")) + 2 for _no, t in recs)
            want[path] = (oracles.folder(path), path, oracles.base(path), size)
    got = {r.file_path: tuple(r) for r in jobs.file_manifest(spark, tables_dir).collect()}
    assert got == want
    kept = {r.file_path for r in jobs.file_exclude(spark, tables_dir).collect()}
    assert kept == {p for p in want if "_filled" not in p}


def test_inferred_types(spark, tables_dir):
    want = {}
    for path, (_h, names, data) in oracles.parsed_files(
            tables_dir, lambda p: oracles.outside_rejects(p) and dataset_file(p)).items():
        for n, t in oracles.inferred(names, data).items():
            want[(path, n)] = t
    got = {(r.file_path, r.column_name): r.inferred_type for r in jobs.infer_column_types(spark, tables_dir).collect()}
    assert got == want


def test_cast_failures_tokens_and_ragged(spark, tables_dir):
    lay = oracles.layouts(tables_dir)
    types = {}
    for layout in ("sold_request", "sold", "listing"):
        for f, t in lay[layout]:
            types.setdefault(f, t)
    fails, tokens, ragged = set(), Counter(), set()
    for path, (header, names, data) in oracles.parsed_files(tables_dir).items():
        for no, cells in data:
            if len(cells) != len(header):
                ragged.add((path, no, len(cells), len(header), "long" if len(cells) > len(header) else "short"))
            if not oracles.outside_rejects(path):
                continue
            for n, c in zip(names, cells):
                if c in oracles.NULL_TOKENS:
                    tokens[(path, n, c)] += 1
                    continue
                t = types.get(re.sub(r"\.[0-9]+$", "", n), "string")
                if t != "string" and oracles.parse_typed(c, t) is None:
                    fails.add((path, no, n, c))
    assert {tuple(r) for r in jobs.cast_failure_report(spark, tables_dir).collect()} == fails
    assert {(r.file_path, r.column_name, r.token): r.cells
            for r in jobs.null_token_profile(spark, tables_dir).collect()} == dict(tokens)
    assert {tuple(r) for r in jobs.ragged_row_check(spark, tables_dir).collect()} == ragged


def _sold_board_files(tables_dir):
    return oracles.parsed_files(tables_dir, lambda p: oracles.board_folder(oracles.folder(p))
                                and fnmatch.fnmatchcase(oracles.base(p), "Sold*.csv") and "_filled" not in p)


def test_source_order_and_audit(spark, tables_dir):
    by_folder = defaultdict(list)
    for path, (_h, _n, data) in sorted(_sold_board_files(tables_dir).items()):
        for no, _c in data:
            by_folder[oracles.folder(path)].append((path, no))
    want = set()
    for f, recs in by_folder.items():
        for i, (path, no) in enumerate(sorted(recs), start=1):
            want.add((f, path, no, i))
    assert {tuple(r) for r in jobs.source_order(spark, tables_dir).collect()} == want


def test_duplicates(spark, tables_dir):
    groups = defaultdict(list)
    keys = {}
    by_folder = defaultdict(list)
    for path, (_h, names, data) in sorted(_sold_board_files(tables_dir).items()):
        by_folder[oracles.folder(path)].append((path, names, data))
    for f, fl in by_folder.items():
        allnames = []
        for _p, names, _d in fl:
            for n in names:
                if n not in allnames:
                    allnames.append(n)
        for path, names, data in fl:
            for _no, cells in data:
                m = {n: (cells[i] if i < len(cells) else None) for i, n in enumerate(names)}
                row = (f,) + tuple(m.get(n) for n in allnames)
                groups[row].append(path)
                keys[row] = m.get("ListingKey")
    want = sorted((row[0], keys[row], len(p), sorted(p)) for row, p in groups.items() if len(p) > 1)
    got = sorted((r.folder, r.ListingKey, r.copies, list(r.file_paths))
                 for r in jobs.duplicate_rows_across_files(spark, tables_dir).collect())
    assert got == want
