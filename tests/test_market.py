"""Histories of properties and market reports against plain Python versions."""

import datetime as dt
import math
import os
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lotline import tables
from lotline.jobs import market

from tests import oracles


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def records(tables_dir):
    return oracles.rows(tables_dir, "property_records")


def received(record):
    return record["received_at"].replace(tzinfo=None), record["record_id"]


def latest(records):
    """Each property's last record, and all records without a key."""
    last = {}
    for r in sorted(records, key=received):
        last[r["ListingKey"] if r["ListingKey"] is not None else ("no key", r["record_id"])] = r
    return list(last.values())


def sales(records):
    return latest(r for r in records if r["MlsStatus"] == "Closed" and r["PropertyType"] == "Residential" and r["CloseDate"])


def name(text):
    return None if text is None else text.strip(" ").lower()


def plain(rows):
    return sorted(map(tuple, rows), key=repr)


def close(got, want):
    """Equal but for the last digits of floating-point sums."""
    assert len(got) == len(want)
    for a, b in zip(plain(got), plain(want)):
        assert all(x == y or isinstance(x, float) and x == pytest.approx(y, rel=1e-12) for x, y in zip(a, b)), (a, b)


def test_history_matches_a_walk_through_the_records(spark, tables_dir, records):
    types = {}
    for field, kind in oracles.layouts(tables_dir)["sold_request"]:
        types.setdefault(field, kind)
    by_key = defaultdict(list)
    for r in sorted(records, key=received):
        if r["ListingKey"] is not None:
            by_key[r["ListingKey"]].append(r)
    want = set()
    for group in by_key.values():
        begun = [r for k, r in enumerate(group) if not k or any(r[f] != group[k - 1][f] for f in types)]
        for k, r in enumerate(begun):
            until = received(begun[k + 1])[0] if k + 1 < len(begun) else None
            want |= {(r["record_id"], k + 1, received(r)[0], until, f, oracles.render(r[f], t)) for f, t in types.items()}
    got = [tuple(r) for r in market.listing_history(spark, tables_dir).collect()]
    assert len(got) == len(want) and set(got) == want


def test_returning_states_and_repeats_within_and_across_days(spark):
    at = lambda day, hour: dt.datetime(2026, 1, day, hour)
    states = [(1, 1, "a"), (1, 2, "a"), (1, 3, None), (2, 1, None), (2, 2, "a"), (2, 2, "b"), (5, 1, "b"), (9, 1, "a"), (9, 1, "a")]
    rows = [(i, at(d, h), "k", s) for i, (d, h, s) in enumerate(states)] + [(50, at(1, 1), None, "a")]
    found = market.versions(spark.createDataFrame(rows, "record_id long, received_at timestamp, k string, state string"), "k", ["state"])
    assert sorted(map(tuple, found.collect())) == [
        (0, 1, at(1, 1), at(1, 3)), (2, 2, at(1, 3), at(2, 2)), (4, 3, at(2, 2), at(2, 2)), (5, 4, at(2, 2), at(9, 1)), (7, 5, at(9, 1), None)]


def test_market_report(spark, tables_dir, records):
    groups = defaultdict(list)
    for r in sales(records):
        groups[(r["CloseDate"].strftime("%Y%m"), name(r["City"]))].append(r)
    want = []
    for group, rows in groups.items():
        prices, days = ([r[c] for r in rows if r[c] is not None] for c in ("ClosePrice", "DaysOnMarket"))
        want.append((*group, len(rows), sum(prices) if prices else None, statistics.median(prices) if prices else None,
                     float(statistics.median(days)) if days else None))
    close(market.monthly_market_report(spark, tables_dir).collect(), want)


def test_office_shares(spark, tables_dir, records):
    groups = defaultdict(lambda: defaultdict(list))
    for r in sales(records):
        d = r["CloseDate"]
        for side in ("ListOfficeName", "BuyerOfficeName"):
            groups[(f"{d.year}Q{(d.month + 2) // 3}", name(r["CountyOrParish"]))][name(r[side])].append(r["ClosePrice"])
    want = []
    for group, offices in groups.items():
        named, total = {o: p for o, p in offices.items() if o}, sum(map(len, offices.values()))
        for office, prices in named.items():
            known = [p for p in prices if p is not None]
            rank = 1 + sum(len(p) > len(prices) for p in named.values())
            want.append((*group, office, len(prices), sum(known) if known else None, len(prices) / total, rank))
    close(market.office_market_share(spark, tables_dir).collect(), want)


def test_housing_supply(spark, tables_dir, records):
    homes = [r for r in latest(records) if r["PropertyType"] == "Residential" and r["ListingContractDate"]]
    months = [(2025 + m // 12, m % 12 + 1) for m in range(18)]
    counts = {(y, m, name(r["City"])): [0, 0, 0] for y, m in months for r in homes}
    for r in homes:
        listed, ends = r["ListingContractDate"], [r[c] for c in ("PurchaseContractDate", "ContractStatusChangeDate", "CloseDate") if r[c]]
        for y, m in months:
            last = dt.date(y + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1)
            row = counts[(y, m, name(r["City"]))]
            row[0] += (listed.year, listed.month) == (y, m)
            row[1] += listed <= last and (r["MlsStatus"] == "Active" or bool(ends) and last < min(ends))
            row[2] += r["MlsStatus"] == "Closed" and bool(r["CloseDate"]) and (r["CloseDate"].year, r["CloseDate"].month) == (y, m)
    want = [(f"{y}{m:02d}", city, new, open_, sold, open_ / sold if sold else None) for (y, m, city), (new, open_, sold) in counts.items()]
    close(market.monthly_housing_supply(spark, tables_dir).collect(), want)


def test_no_records(spark, small, scratch):
    tables.table(spark, small, tables.PROPERTY_RECORDS).where("false").write.parquet(f"{scratch}/property_records.parquet")
    tables.table(spark, small, tables.FIELD_LAYOUTS).write.parquet(f"{scratch}/field_layouts.parquet")
    for job in (market.listing_history, market.monthly_market_report, market.office_market_share, market.monthly_housing_supply):
        assert job(spark, scratch).collect() == []


def test_comparable_sales(spark, tables_dir, records):
    def usable(r):
        return (r["PropertyType"] == "Residential" and r["PropertySubType"] is not None and r["LivingArea"] and 0 < r["LivingArea"] < math.inf
                and r["Latitude"] and r["Longitude"] and abs(r["Latitude"]) <= 90 and abs(r["Longitude"]) <= 180)

    homes = [r for r in latest(records) if usable(r)]
    sold = [r for r in homes if r["MlsStatus"] == "Closed" and r["ClosePrice"] is not None and r["CloseDate"]
            and dt.date(2026, 1, 1) <= r["CloseDate"] < dt.date(2026, 7, 1)]
    want = []
    for h in (r for r in homes if r["MlsStatus"] == "Active"):
        near = []
        for s in sold:
            if s["PropertySubType"] == h["PropertySubType"] and 5 * abs(s["LivingArea"] - h["LivingArea"]) <= h["LivingArea"]:
                a, b, c, d = map(math.radians, (h["Latitude"], s["Latitude"], h["Longitude"], s["Longitude"]))
                angle = math.sin((a - b) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin((c - d) / 2) ** 2
                near.append((int(2 * 6_371_000 * math.asin(math.sqrt(angle)) + 0.5), -s["CloseDate"].toordinal(), s["record_id"], s["ClosePrice"]))
        want += [(h["record_id"], k, i, m, price) for k, (m, _day, i, price) in enumerate(sorted(near)[:5], 1)]
    assert want and plain(market.comparable_sales(spark, tables_dir).collect()) == plain(want)


def test_price_estimates_are_close_and_blind_to_prices(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.1")
    found = sales(r for r in oracles.rows(d, "property_records") if r["ClosePrice"] and r["ClosePrice"] > 0)
    price = {r["record_id"]: r["ClosePrice"] for r in found if dt.date(2026, 4, 1) <= r["CloseDate"] < dt.date(2026, 7, 1)}
    got = market.estimate_sale_prices(spark, d).collect()
    assert {r.record_id: r.close_price for r in got} == price and len(got) == len(price)
    error = lambda estimate: statistics.median(abs(estimate(r) - r.close_price) / r.close_price for r in got)
    middle = statistics.median(r["ClosePrice"] for r in found if r["CloseDate"] < dt.date(2026, 4, 1))
    assert error(lambda r: r.estimate) <= error(lambda r: middle) / 2

    later = F.coalesce(F.col("CloseDate") >= "2026-04-01", F.lit(False))
    changed = {c: F.when(later & (F.col(c) > 0), F.col(c) * 3 + 7).otherwise(F.col(c)) for c in market.PRICES}
    tables.table(spark, d, tables.PROPERTY_RECORDS).withColumns(changed).write.parquet(f"{scratch}/property_records.parquet")
    again = {r.record_id: r.estimate for r in market.estimate_sale_prices(spark, scratch).collect()}
    assert again == pytest.approx({r.record_id: r.estimate for r in got}, rel=1e-9)
