"""Reading the landed input tables from a folder of parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotline.layouts import Layouts, load_layouts

PROPERTY_RECORDS = "property_records"
FEED_PAGES = "feed_pages"
SNAPSHOT_ROWS = "snapshot_rows"
FIELD_LAYOUTS = "field_layouts"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The parquet table ``name`` in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def layouts(spark: SparkSession, tables_dir: str) -> Layouts:
    return load_layouts(spark, f"{tables_dir.rstrip('/')}/{FIELD_LAYOUTS}.parquet")
