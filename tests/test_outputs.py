"""Output folders, reported counts, resumed runs and values of the wrong kind."""

import json
import urllib.request

import pytest
from pyspark.sql import functions as F

from lotline import tables
from lotline.jobs import records as record_jobs
from lotline.plans.combine import SOLD_FILES, combine
from lotline.sources.feed_pages import page_records
from lotline.sources.live_feed import _NoRedirect


def _csv_rows(spark, path):
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).count()


def test_second_run_replaces_first_and_counts_are_reported(spark, small, scratch):
    for _ in range(2):
        rows = record_jobs.extract_closed_sales(spark, small, out_dir=scratch).select("record_id").distinct().count()
    counts = spark.read.parquet(f"{scratch}/_counts").collect()
    assert [r["rows"] for r in counts] == [rows] == [_csv_rows(spark, scratch)]


def test_combine_replaces_a_folder_that_has_no_rows_left(spark, small, scratch):
    records = tables.table(spark, small, tables.SNAPSHOT_ROWS)
    lay = tables.layouts(spark, small)
    combine(spark, records, lay, SOLD_FILES, out_dir=scratch)
    run = combine(spark, records, lay, SOLD_FILES, out_dir=scratch, category="No such type")
    assert run.counts.agg(F.sum("rows_after")).first()[0] == 0
    assert run.counts.agg(F.sum("rows_before")).first()[0] > 0
    assert _csv_rows(spark, run.combined_path) == 0


def _snapshot(spark, *texts):
    rows = [("b1/Sold202601.csv", i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_path string, record_no long, text string")


@pytest.mark.parametrize("texts", [("City,PropertyType", "a,Residential,extra"), ("City,city,PropertyType", "a,b,Residential")])
def test_combine_fails_on_a_long_record_and_on_names_that_differ_by_case(spark, small, scratch, texts):
    with pytest.raises(Exception, match="more cells than its header|differ only by case"):
        combine(spark, _snapshot(spark, *texts), tables.layouts(spark, small), SOLD_FILES, out_dir=scratch).rows.count()


def _page(spark, values):
    # Pages made up for the test, with values of the wrong kind.
    body = json.dumps({"value": values})
    columns = "page_id long, source string, feed string, slice string, page_no int, request_url string, status int, body string"
    row = (1, "b1", "sold", "2026-02-01/2026-02-08", 1, "https://feed.example/1", 200, body)
    return spark.createDataFrame([row], columns).withColumn("fetched_at", F.current_timestamp())


def test_values_of_the_wrong_json_kind_are_null(spark, small):
    wrong = {"City": 123, "ListPrice": "NaN", "CloseDate": "2026", "ListingKey": True, "Flooring": {"a": "b"}, "MlsStatus": ["Closed"]}
    right = {"City": 'say "City": 5', "ListPrice": 12500000.0, "CloseDate": "2026-02-03", "ListingKey": "7"}
    rows = page_records(_page(spark, [wrong, right]), tables.layouts(spark, small)).orderBy("position").collect()
    assert [rows[0][f] for f in wrong] == [None] * 6
    assert [str(rows[1][f]) for f in right] == ['say "City": 5', "12500000.0", "2026-02-03", "7"]


def test_redirects_are_not_followed():
    request = urllib.request.Request("https://feed.example/1", headers={"Authorization": "Bearer made-up"})
    assert _NoRedirect().redirect_request(request, None, 302, "Found", {}, "https://other.example/1") is None
