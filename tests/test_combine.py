import os
import re
import statistics
from collections import defaultdict

import pytest

from lotline import tables
from lotline.jobs import combine as jobs
from lotline.plans.combine import SOLD_FILES, combine

from tests import oracles


@pytest.mark.parametrize("tables_name", ["sf0.001", "odd"])
def test_combine_sold_matches_python(spark, data_root, tables_name):
    d = os.path.join(data_root, tables_name)
    got = sorted(tuple(r) for r in jobs.combine_sold_residential(spark, d).collect())
    want = sorted(oracles.combine(d, "Sold*.csv", "sold"))
    assert got == want


def test_combine_listings_matches_python(spark, small):
    got = sorted(tuple(r) for r in jobs.combine_listings_residential(spark, small).collect())
    want = sorted(oracles.combine(small, "Listing*.csv", "listing"))
    assert got == want
    assert any(r[3] == "PropertyType.1" for r in got)


def test_combine_writes_header_and_counts(spark, small, scratch):
    records = tables.table(spark, small, tables.SNAPSHOT_ROWS)
    run = combine(spark, records, tables.layouts(spark, small), SOLD_FILES, out_dir=scratch)
    counts = {r["folder"]: (r["rows_before"], r["rows_after"]) for r in run.counts.collect()}
    kept = run.rows.select("folder", "file_path", "record_no").distinct().groupBy("folder").count().collect()
    for r in kept:
        assert counts[r["folder"]][1] == r["count"]
        assert counts[r["folder"]][0] >= r["count"]
    written = [os.path.join(dp, f) for dp, _, fs in os.walk(run.combined_path) for f in fs if f.endswith(".csv")]
    assert written
    with open(written[0], "rb") as fh:
        first = fh.readline()
    assert first.startswith(b"BuyerAgentAOR,") and first.endswith(b"\r\n")


def test_combine_fails_without_files(spark, small):
    from pyspark.sql import functions as F

    records = tables.table(spark, small, tables.SNAPSHOT_ROWS).where(F.lit(False))
    with pytest.raises(FileNotFoundError):
        combine(spark, records, tables.layouts(spark, small), SOLD_FILES)


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
def test_profile_of_the_combined_fields(spark, data_root, tables_name):
    d = os.path.join(data_root, tables_name)
    want = set()
    for dataset, pattern in (("sold", "Sold*.csv"), ("listing", "Listing*.csv")):
        types = {}
        for field, kind in oracles.layouts(d)[dataset]:
            types.setdefault(field, kind)
        columns = defaultdict(list)
        for folder, _path, _no, field, value in oracles.combine(d, pattern, dataset):
            columns[(folder, field)].append(value)
        for (folder, field), values in columns.items():
            kind = types.get(re.sub(r"\.[0-9]+$", "", field), "string")
            typed = {v: oracles.parse_typed(v, kind) for v in values if v is not None}
            filled = [typed[v] for v in values if v is not None]
            order = sorted(typed, key=typed.get)
            median = float(statistics.median(filled)) if filled and kind in ("double", "bigint") else None
            want.add((folder, dataset, field, len(values), len(filled), len(order), *((order[0], order[-1]) if order else (None, None)), median))
    got = [tuple(r) for r in jobs.combined_field_profile(spark, d).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
def test_published_and_quarantined_sales(spark, data_root, tables_name, scratch):
    d = os.path.join(data_root, tables_name)
    rows, types = defaultdict(dict), {}
    for fields in oracles.layouts(d).values():
        for field, kind in fields:
            types.setdefault(field, kind)
    for folder, path, no, field, value in oracles.combine(d, "Sold*.csv", "sold"):
        rows[(folder, path, no)][field] = value
    parsed = oracles.parsed_files(d)
    raw = {(path, no): dict(zip(names, cells)) for path, (_h, names, data) in parsed.items() for no, cells in data}
    reasons, last = {}, {}
    for place, r in sorted(rows.items()):
        bad = any(c not in oracles.NULL_TOKENS and types.get(n, "string") != "string" and oracles.parse_typed(c, types[n]) is None
                  for n, c in raw[place[1:]].items())
        found = {"no_key": r["ListingKey"] is None, "no_close_date": r["CloseDate"] is None,
                 "no_price": r["ClosePrice"] is None or float(r["ClosePrice"]) <= 0, "bad_cell": bad}
        reasons[place] = sorted(k for k, v in found.items() if v)
        if not reasons[place]:
            last[(place[0], r["ListingKey"])] = place
    want = {(*place, tuple(why), "quarantined" if why else "published" if place in last.values() else "superseded") for place, why in reasons.items()}
    for _ in range(2):  # a second run gives the same tables
        got = [(r.folder, r.file_path, r.record_no, tuple(r.reasons), r.outcome) for r in jobs.publish_sales_table(spark, d, out_dir=scratch).collect()]
        assert len(got) == len(want) and set(got) == want
        published = spark.read.parquet(f"{scratch}/published")
        assert {(r.folder, r.ListingKey): (r.folder, r.file_path, r.record_no) for r in published.collect()} == last
        aside = {(r.folder, r.file_path, r.record_no): r.cells["City"] for r in spark.read.parquet(f"{scratch}/quarantined").collect()}
        assert aside == {p: raw[p[1:]].get("City") for p, why in reasons.items() if why}
    assert dict(published.dtypes)["CloseDate"] == "date" and dict(published.dtypes)["ClosePrice"] == "double"
