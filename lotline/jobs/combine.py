"""Combine jobs over landed snapshot records.

Each function takes a Spark session and the folder holding the landed tables
(``snapshot_rows``, ``field_layouts``) and returns the job's result rows.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline import tables
from lotline.functions.text import base_name
from lotline.jobs.records import late_report
from lotline.layouts import type_map_column
from lotline.operators.ranks import medians
from lotline.plans.combine import (
    DATASETS,
    LISTING_FILES,
    RESIDENTIAL,
    SOLD_FILES,
    Dataset,
    aligned_pairs,
    combine,
    run_counts,
    stack_by_name,
    typed_cell,
)
from lotline.plans.feed_extract import FEEDS
from lotline.plans.publish import publish_sales
from lotline.plans.refresh import refresh_combined
from lotline.session import at_once, run_folder, stored


def _combine(spark: SparkSession, tables_dir: str, dataset: Dataset, out_dir: str | None) -> DataFrame:
    records = tables.table(spark, tables_dir, tables.SNAPSHOT_ROWS)
    run = combine(spark, records, tables.layouts(spark, tables_dir), dataset,
                  out_dir=out_dir or run_folder(spark, f"combine-{dataset.name}"))
    return run.rows


def combine_sold_residential(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per board folder: sold snapshots stacked by name, residential rows only.

    Rows: folder, file_path, record_no, field, value (typed cell text).
    Writes one combined CSV per folder below ``out_dir``, replacing earlier
    ones, and the rows before and after the filter to its ``_counts``.
    """
    return _combine(spark, tables_dir, SOLD_FILES, out_dir)


def combine_listings_residential(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per board folder: listings snapshots stacked by name, filtered on the
    first ``PropertyType`` column; the second is addressable as ``PropertyType.1``."""
    return _combine(spark, tables_dir, LISTING_FILES, out_dir)


def combine_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per board folder and dataset: files read, rows before and after the filter."""
    records = tables.table(spark, tables_dir, tables.SNAPSHOT_ROWS)
    return run_counts(records, SOLD_FILES).unionByName(run_counts(records, LISTING_FILES))


def combine_sold_legacy_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The combined residential sold file as per-file type inference renders it, per board folder.

    Rows: folder, file_path, record_no, field, value (the cell text written).
    The files lie below ``out_dir``, their rows in source order.
    """
    from lotline.plans.legacy import legacy_combine

    records = tables.table(spark, tables_dir, tables.SNAPSHOT_ROWS)
    return legacy_combine(spark, records, SOLD_FILES, out_dir or run_folder(spark, "legacy-sold"))


def combined_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder, dataset and field of the combined residential files: how often it is filled, and its values.

    Values are compared by the field's type.  They are counted once for each
    distinct text, and everything else follows from these counts, so no field
    is ever gathered.
    """
    records, layouts = tables.table(spark, tables_dir, tables.SNAPSHOT_ROWS), tables.layouts(spark, tables_dir)
    groups = ["folder", "dataset", "field"]
    counts = None
    for dataset in DATASETS.values():
        types = layouts.types(dataset.layout)
        stacked, names = stack_by_name(records, dataset)
        cells = stacked.where(F.col("category") == RESIDENTIAL).join(names, "folder").select(
            "folder", F.lit(dataset.name).alias("dataset"), F.inline(aligned_pairs(F.col("folder_names"), F.col("cells"))))
        typed = cells.withColumn("value", typed_cell(F.col("cell"), F.col("field"), types))
        kind = F.try_element_at(type_map_column(types), base_name(F.col("field")))
        found = typed.groupBy(*groups, "value").agg(F.count(F.lit(1)).alias("n")).withColumn("kind", kind)
        counts = found if counts is None else counts.unionByName(found)
    number = lambda kind: F.when(F.col("kind") == kind, F.col("value").try_cast(kind)).alias(kind)
    counts = stored(counts.select(*groups, "value", "n", number("bigint"), number("double")), "value-counts")
    order = F.when(F.col("value").isNotNull(), F.struct("bigint", "double", "value"))
    profile = counts.groupBy(*groups).agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
        F.count("value").alias("distinct_values"),
        F.min_by("value", order).alias("smallest"),
        F.max_by("value", order).alias("largest"),
    )
    middle = [medians(counts.where(F.col(kind).isNotNull()), groups, kind) for kind in ("bigint", "double")]
    return profile.join(middle[0].unionByName(middle[1]), groups, "left")


def combine_after_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Months that got late records are extracted again for every board, and the combined files follow.

    Rows: folder, dataset, refreshed (months), rows_before, rows_after (of the
    combined file) and changed.  Each dataset's files lie below ``out_dir``.
    """
    root = out_dir or run_folder(spark, "refresh")
    layouts = tables.layouts(spark, tables_dir)
    received, pages, records = (
        tables.table(spark, tables_dir, t) for t in (tables.PROPERTY_RECORDS, tables.FEED_PAGES, tables.SNAPSHOT_ROWS))
    late = late_report(received).where("needs_refresh").select("dataset", "period").collect()

    def refreshed(name: str) -> DataFrame:
        periods = sorted(r["period"] for r in late if r["dataset"] == name)
        found = refresh_combined(spark, pages, records, layouts, FEEDS[name], DATASETS[name], periods, f"{root}/{name}")
        return found.select("folder", F.lit(name).alias("dataset"), "refreshed", "rows_before", "rows_after", "changed")

    return reduce(DataFrame.unionByName, at_once([partial(refreshed, name) for name in DATASETS]))


def publish_sales_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The combined residential sales as a typed table below ``out_dir``, one row per property; each record's outcome."""
    records = tables.table(spark, tables_dir, tables.SNAPSHOT_ROWS)
    return publish_sales(spark, records, tables.layouts(spark, tables_dir), out_dir or run_folder(spark, "sales-table"))
