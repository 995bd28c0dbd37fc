"""Refreshing months from landed pages and combining what has changed, against a plain version."""

import calendar
import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest

from lotline import tables
from lotline.jobs import combine as jobs
from lotline.jobs import records as record_jobs

from tests import oracles


def bags(d, pattern, layout):
    """{folder: {file: [typed cells that are filled]}} of the combined rows, folders without any included."""
    rows = defaultdict(dict)
    for folder, path, no, field, value in oracles.combine(d, pattern, layout):
        if value is not None:
            rows[(folder, path, no)][field] = value
    out = defaultdict(lambda: defaultdict(list))
    for path in oracles.files(d):
        folder, name = oracles.folder(path), oracles.base(path)
        if oracles.board_folder(folder) and re.fullmatch(pattern.replace("*", ".*").replace(".csv", r"\.csv"), name) and "_filled" not in path:
            out[folder]
    for (folder, path, _no), cells in rows.items():
        out[folder][path].append(tuple(sorted(cells.items())))
    return out


def refreshed_months(d, feed, late):
    """{(board, month): its typed rows} for the flagged months that complete slices cover."""
    chains = {k: v for k, v in oracles.chains(d).items() if k[1] == feed}
    layout, date = ("listing", "ListingContractDate") if feed == "listing" else ("sold", "CloseDate")
    header = oracles.layouts(d)[layout]
    names = oracles.dedupe([f for f, _t in header])
    out = {}
    for board in {k[0] for k in chains}:
        for month in late:
            mine = {k[2]: v for k, v in chains.items() if k[0] == board and k[2][:7].replace("-", "") == month}
            days = {dt.date.fromisoformat(s[:10]) + dt.timedelta(days=n) for s in mine
                    for n in range((dt.date.fromisoformat(s[11:]) - dt.date.fromisoformat(s[:10])).days)}
            whole = sum(day.strftime("%Y%m") == month for day in days) == calendar.monthrange(int(month[:4]), int(month[4:]))[1]
            if not whole or not all(v[3] for v in mine.values()):
                continue
            rows = out[(board, month)] = []
            for record in (r for v in mine.values() for page in v[2] for r in oracles.page_values(page)):
                day = oracles.json_text(record.get(date), "date")
                if day and day[:7].replace("-", "") == month and (feed == "listing" or record.get("MlsStatus") == "Closed"):
                    texts = {n: oracles.json_text(record.get(f), t) for n, (f, t) in zip(names, header)}
                    if texts["PropertyType"] == "Residential":
                        rows.append(tuple(sorted((n, v) for n, v in texts.items() if v not in oracles.NULL_TOKENS and v is not None)))
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd", "sf0.1"])
def test_refreshed_months_replace_their_files(spark, data_root, name, scratch):
    d, want = os.path.join(data_root, name), set()
    late = defaultdict(list)
    for r in record_jobs.late_record_refresh(spark, d, refresh=False).collect():
        if r.needs_refresh:
            late[r.dataset].append(r.period)
    for dataset, prefix in (("listing", "Listing"), ("sold", "Sold")):
        old, fresh = bags(d, f"{prefix}*.csv", dataset), refreshed_months(d, dataset, late[dataset])
        for folder in old.keys() | {board for board, _m in fresh}:
            months = sorted(m for board, m in fresh if board == folder)
            files = dict(old.get(folder, {})) | {f"{folder}/{prefix}{m}.csv": fresh[(folder, m)] for m in months}
            before = Counter(row for rows in old.get(folder, {}).values() for row in rows)
            after = Counter(row for rows in files.values() for row in rows)
            want.add((folder, dataset, tuple(months), before.total(), after.total(), before != after))
    found = jobs.combine_after_refresh(spark, d, out_dir=scratch).collect()
    assert {(r.folder, r.dataset, tuple(r.refreshed), r.rows_before, r.rows_after, r.changed) for r in found} == want
    assert len(found) == len(want)
    for dataset in ("listing", "sold"):
        changed = {r.folder for r in found if r.dataset == dataset and r.changed}
        path = f"{scratch}/{dataset}/combined/combined_{dataset}_residential"
        assert {f[7:] for f in (os.listdir(path) if os.path.isdir(path) else []) if f.startswith("folder=")} == changed
        open_months = {tuple(r) for r in spark.read.parquet(f"{scratch}/{dataset}/_not_refreshed").collect()}
        boards = {r["source"] for r in oracles.rows(d, tables.FEED_PAGES)}
        done = {(r.folder, m) for r in found if r.dataset == dataset for m in r.refreshed}
        assert open_months == {(b, m) for b in boards for m in late[dataset]} - done
