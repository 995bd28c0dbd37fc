"""Plan checks: filters reach the parquet scan, columns are pruned, no Python runs on row data."""

import pytest
from pyspark.sql import functions as F

from lotline import tables
from lotline.jobs import combine, records, snapshots
from lotline.plans.combine import SOLD_FILES, stack_by_name
from lotline.sources.csv_records import read_csv_files


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_is_pushed_to_the_scan(spark, small):
    plan = plan_text(records.filter_date_window(spark, small))
    assert "PushedFilters" in plan and "ListingContractDate" in plan.split("PushedFilters")[1].split("]")[0]


def test_status_filter_is_pushed_to_the_scan(spark, small):
    pushed = plan_text(records.filter_status_window(spark, small)).split("PushedFilters")[1].split("]")[0]
    assert "MlsStatus" in pushed and "CloseDate" in pushed


def test_counts_read_only_the_columns_they_need(spark, small):
    plan = plan_text(records.late_report(tables.table(spark, small, tables.PROPERTY_RECORDS)))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "received_at" in schema and "LotSizeDimensions" not in schema


@pytest.mark.parametrize("job", [combine.combine_sold_residential, snapshots.csv_scan, snapshots.infer_column_types,
                                 records.extract_closed_sales])
def test_no_python_on_row_data(spark, small, job):
    plan = plan_text(job(spark, small))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert op not in plan


def test_records_are_not_shuffled_by_their_few_file_names(spark, scratch):
    for name, kind in (("Sold202601", "Residential"), ("Sold202602", "Land")):
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write("PropertyType,City\n" + "".join(f"{kind},made up {i * i}\n" for i in range(20_000)))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # less than the records, more than what tells their files apart
    try:
        stacked, _ = stack_by_name(read_csv_files(spark, scratch, "*.csv"), SOLD_FILES, F.lit(True))
        assert stacked.count() == 40_000
        assert "hashpartitioning" not in plan_text(stacked)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
