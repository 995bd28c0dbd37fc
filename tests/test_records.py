"""Filters, windows and reports on the received records, row by row."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from lotline.jobs import records, snapshots

from tests import oracles


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def received(tables_dir):
    return oracles.rows(tables_dir, "property_records")


def window(rows, date, status=None):
    first, end = dt.date(2026, 2, 1), dt.date(2026, 3, 1)
    return [r for r in rows if r[date] and first <= r[date] < end and (status is None or r["MlsStatus"] == status)]


@pytest.mark.parametrize("job, keep", [
    (records.filter_date_window, lambda rows: window(rows, "ListingContractDate")),
    (records.filter_status_window, lambda rows: window(rows, "CloseDate", "Closed")),
    (records.filter_category, lambda rows: [r for r in rows if r["PropertyType"] == "Residential"]),
])
def test_filters_keep_whole_rows(spark, tables_dir, received, job, keep):
    got = {r.record_id: r.asDict() for r in job(spark, tables_dir).collect()}
    want = {r["record_id"]: r for r in keep(received)}
    assert want and got.keys() == want.keys()
    for key, row in want.items():
        assert {c: v for c, v in got[key].items() if c != "received_at"} == {c: v for c, v in row.items() if c != "received_at"}


def test_approximate_distinct_keys_are_close(spark, tables_dir, received):
    keys, rows = defaultdict(set), Counter()
    for r in received:
        for dataset, date in (("listing", r["ListingContractDate"]), ("sold", r["CloseDate"] if r["MlsStatus"] == "Closed" else None)):
            if date:
                rows[(dataset, date.strftime("%Y%m"))] += 1
                keys[(dataset, date.strftime("%Y%m"))] |= {r["ListingKey"]} - {None}
    got = {(r.dataset, r.period): (r["rows"], r.distinct_keys) for r in records.approx_distinct_listing_keys(spark, tables_dir).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(rows)
    assert all(abs(v[1] - len(keys[k])) <= max(1, 0.05 * len(keys[k])) for k, v in got.items())


def test_stacked_cells_and_widened_types(spark, tables_dir):
    folders = defaultdict(list)
    for path, (_h, names, data) in sorted(oracles.parsed_files(tables_dir).items()):
        if oracles.board_folder(oracles.folder(path)) and oracles.base(path).startswith("Sold") and "_filled" not in path:
            folders[oracles.folder(path)].append((path, names, data))
    cells, kinds = set(), {}
    for folder, files in folders.items():
        every = {n for _p, names, _d in files for n in names}
        found = defaultdict(set)
        for path, names, data in files:
            for name, kind in oracles.inferred(names, data).items():
                found[name].add(kind)
            cells |= {(folder, path, no, n, dict(zip(names, row)).get(n)) for no, row in data for n in every}
        for name, each in found.items():
            kinds[(folder, name)] = next(iter(each)) if len(each) == 1 else "double" if each == {"bigint", "double"} else "string"
    got = [tuple(r) for r in snapshots.union_by_name(spark, tables_dir).collect()]
    assert len(got) == len(cells) and set(got) == cells
    assert {(r.folder, r.column_name): r.widened_type for r in snapshots.union_widen_types(spark, tables_dir).collect()} == kinds


def test_headers_that_clash_or_drift(spark, tables_dir):
    layouts, clashes, drift = oracles.layouts(tables_dir), {}, {}
    for path, (header, _n, _d) in oracles.parsed_files(tables_dir).items():
        for folded in {h.lower() for h in header}:
            same = sorted({h for h in header if h.lower() == folded})
            if len(same) > 1:
                clashes[(path, folded)] = same
        for prefix, layout in (("Sold", "sold"), ("Listing", "listing")):
            if oracles.base(path).startswith(prefix) and path.endswith(".csv"):
                fixed = [f for f, _t in layouts[layout]]
                drift[path] = ({f for f in fixed if f not in header}, {h for h in header if h not in fixed}, header == fixed)
    assert {(r.file_path, r.folded): r.names for r in snapshots.header_case_clash_check(spark, tables_dir).collect()} == clashes
    assert {r.file_path: (set(r.missing), set(r.extra), r.matches) for r in snapshots.header_drift_report(spark, tables_dir).collect()} == drift
