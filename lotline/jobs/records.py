"""Jobs over the landed feed records (``property_records``).

Each function takes a Spark session and the folder holding the landed tables
and returns the job's result rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline import tables
from lotline.functions.period import (
    next_month_instant_utc,
    period_label,
    window_end_text,
    window_start_text,
)
from lotline.functions.text import render_value
from lotline.layouts import LISTING, SOLD
from lotline.operators.filters import CLOSED, in_window, keep_category, status_in_window
from lotline.operators.layout import header_cells_long, rendered, select_fields, to_long
from lotline.plans.extract import LISTINGS, SOLD_EXTRACT, Extract, extract
from lotline.session import run_folder

DEFAULT_MONTH = "2026-02"
BACKFILL_FIRST, BACKFILL_LAST = "2025-01", "2026-06"
RESIDENTIAL = "Residential"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.table(spark, tables_dir, tables.PROPERTY_RECORDS)


def _front(df: DataFrame, first: str = "record_id") -> DataFrame:
    return df.select(first, *[F.col(f"`{c}`") for c in df.columns if c != first])


# ---------------------------------------------------------------- filters

def filter_date_window(spark: SparkSession, tables_dir: str,
                       start: str = "2026-02-01", end: str = "2026-03-01") -> DataFrame:
    """Records whose ListingContractDate lies in ``[start, end)``, any status; rows unchanged."""
    return _front(in_window(_records(spark, tables_dir), "ListingContractDate", start, end))


def filter_status_window(spark: SparkSession, tables_dir: str,
                         start: str = "2026-02-01", end: str = "2026-03-01") -> DataFrame:
    """Records with MlsStatus exactly Closed and CloseDate in ``[start, end)``; rows unchanged."""
    return _front(status_in_window(_records(spark, tables_dir), "CloseDate", start, end, CLOSED))


def filter_category(spark: SparkSession, tables_dir: str, category: str = RESIDENTIAL) -> DataFrame:
    """Records whose PropertyType equals the category exactly; rows unchanged."""
    return _front(keep_category(_records(spark, tables_dir), "PropertyType", category))


def filter_audit(spark: SparkSession, tables_dir: str, category: str = RESIDENTIAL) -> DataFrame:
    """Rows before and after the category filter, counted in one pass."""
    return _records(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(F.col("PropertyType") == F.lit(category)).alias("rows_after"),
    )


# ---------------------------------------------------------------- projections

def period_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's listing month: yyyyMM label and ISO-8601 window bounds."""
    d = F.col("ListingContractDate")
    return _records(spark, tables_dir).select(
        "record_id",
        period_label(d).alias("period"),
        window_start_text(d).alias("window_start"),
        window_end_text(d).alias("window_end"),
    )


def render_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sold-layout value as the cell text a snapshot writer emits ('' for null)."""
    lay = tables.layouts(spark, tables_dir)
    fields, types = lay.fields(SOLD), lay.types(SOLD)
    text = _records(spark, tables_dir).select(
        "record_id", *[F.coalesce(render_value(F.col(f), types[f]), F.lit("")).alias(f) for f in fields]
    )
    return to_long(text, ["record_id"], fields, "field", "text")


def select_fields_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with the listings request's fields, trimmed and each kept once."""
    lay = tables.layouts(spark, tables_dir)
    fields = select_fields(lay.header(LISTING))
    types = lay.types(LISTING)
    text = rendered(_records(spark, tables_dir), fields, types, keep=["record_id"])
    return to_long(text, ["record_id"], fields)


def export_layout_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record in the 81-cell listings header order, doubled names twice."""
    lay = tables.layouts(spark, tables_dir)
    fields, types = lay.fields(LISTING), lay.types(LISTING)
    text = rendered(_records(spark, tables_dir), fields, types, keep=["record_id"])
    return header_cells_long(text, ["record_id"], lay.header(LISTING))


# ---------------------------------------------------------------- extracts

def _extract(spark, tables_dir, spec: Extract, first: str, last: str, out_dir: str | None) -> DataFrame:
    """Write the snapshots below ``out_dir`` and the exported rows of each month to its ``_counts``."""
    out_dir = out_dir or run_folder(spark, f"extract-{spec.name}")
    run = extract(spark, _records(spark, tables_dir), tables.layouts(spark, tables_dir), spec, first, last, out_dir)
    run.counts.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/_counts")
    return run.rows


def extract_new_listings(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH,
                         out_dir: str | None = None) -> DataFrame:
    """One month's new listings (any status and type), written as its listings snapshot."""
    return _extract(spark, tables_dir, LISTINGS, month, month, out_dir)


def extract_closed_sales(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH,
                         out_dir: str | None = None) -> DataFrame:
    """One month's closed sales (any type), written as its sold snapshot."""
    return _extract(spark, tables_dir, SOLD_EXTRACT, month, month, out_dir)


def backfill_listing_months(spark: SparkSession, tables_dir: str,
                            first: str = BACKFILL_FIRST, last: str = BACKFILL_LAST,
                            out_dir: str | None = None) -> DataFrame:
    """The listings extract for every month of a range in one job, empty months included."""
    return _extract(spark, tables_dir, LISTINGS, first, last, out_dir)


def backfill_sold_months(spark: SparkSession, tables_dir: str,
                         first: str = BACKFILL_FIRST, last: str = BACKFILL_LAST,
                            out_dir: str | None = None) -> DataFrame:
    """The sold extract for every month of a range in one job, empty months included."""
    return _extract(spark, tables_dir, SOLD_EXTRACT, first, last, out_dir)


def row_cap(spark: SparkSession, tables_dir: str, n: int = 1000, month: str = DEFAULT_MONTH) -> DataFrame:
    """At most ``n`` rows of the month's sold extract: the smallest record_ids.

    ``orderBy(...).limit(n)`` plans as a per-partition top-k merged once, so
    no partition sorts more than its own rows.
    """
    from lotline.functions.period import month_window

    _, start, end = month_window(month)
    lay = tables.layouts(spark, tables_dir)
    fields, types = lay.fields(SOLD), lay.types(SOLD)
    kept = status_in_window(_records(spark, tables_dir), "CloseDate", start, end).orderBy("record_id").limit(n)
    return to_long(rendered(kept, fields, types, keep=["record_id"]), ["record_id"], fields)


# ---------------------------------------------------------------- counts and reports

def _dataset_months(records: DataFrame) -> DataFrame:
    """One row per record and extract it belongs to: dataset, period, the record."""
    listing = records.where(F.col("ListingContractDate").isNotNull()).select(
        F.lit("listing").alias("dataset"), period_label(F.col("ListingContractDate")).alias("period"),
        F.col("ListingContractDate").alias("d"), "*")
    sold = records.where((F.col("MlsStatus") == F.lit(CLOSED)) & F.col("CloseDate").isNotNull()).select(
        F.lit("sold").alias("dataset"), period_label(F.col("CloseDate")).alias("period"),
        F.col("CloseDate").alias("d"), "*")
    return listing.unionByName(sold)


def export_count(spark: SparkSession, tables_dir: str, first: str = "2025-01-01") -> DataFrame:
    """Rows per dataset and month from ``first`` to the latest month with rows, zeros included.

    The month grid is generated from the latest month in the data; no row
    passes through the driver.
    """
    per = _dataset_months(_records(spark, tables_dir).select("ListingContractDate", "CloseDate", "MlsStatus"))
    per = per.where(F.col("d") >= F.lit(dt.date.fromisoformat(first)))
    counts = per.groupBy("dataset", "period").agg(F.count(F.lit(1)).alias("rows"))
    grid = per.agg(F.max(F.trunc("d", "month")).alias("last")).select(
        F.explode(F.sequence(F.lit(dt.date.fromisoformat(first)), F.col("last"), F.expr("INTERVAL 1 MONTH")))
        .alias("m")
    ).select(F.explode(F.array(F.lit("listing"), F.lit("sold"))).alias("dataset"),
             period_label(F.col("m")).alias("period"))
    return grid.join(counts, ["dataset", "period"], "left").select(
        "dataset", "period", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def late_report(records: DataFrame) -> DataFrame:
    """Per dataset and month: rows, rows received after the month ended (UTC), and the refresh flag."""
    per = _dataset_months(records.select("ListingContractDate", "CloseDate", "MlsStatus", "received_at"))
    late = F.col("received_at") >= next_month_instant_utc(F.col("d"))
    return per.groupBy("dataset", "period").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows")
    ).withColumn("needs_refresh", F.col("late_rows") > 0)


def written_periods(spark: SparkSession, path: str) -> set[str]:
    """The months that have a snapshot below ``path``."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    return {r["p"] for r in files.select(F.regexp_extract("path", "/period=([0-9]{6})/", 1).alias("p")).distinct().collect()}


def late_record_refresh(spark: SparkSession, tables_dir: str, refresh: bool = True, out_dir: str | None = None) -> DataFrame:
    """Months that received records after they ended, re-extracted and recombined.

    Returns the report (dataset, period, rows, late_rows, needs_refresh).
    With ``refresh``, the flagged months' snapshots below ``out_dir`` are
    written again, late records included, and so are months that have none
    there yet.  The combined residential files are then rebuilt from all
    snapshots; a dataset without a flagged month is left alone.
    """
    from lotline.plans.combine import DATASETS, combine
    from lotline.plans.extract import EXTRACTS
    from lotline.plans.roundtrip import snapshot_folder

    recs = _records(spark, tables_dir)
    report = late_report(recs)
    if not refresh:
        return report
    found = report.select("dataset", "period", "needs_refresh").collect()
    lay = tables.layouts(spark, tables_dir)
    root = out_dir or run_folder(spark, "late-refresh")
    for name in sorted({r["dataset"] for r in found if r["needs_refresh"]}):
        there = written_periods(spark, f"{root}/{name}")
        periods = sorted(r["period"] for r in found if r["dataset"] == name and (r["needs_refresh"] or r["period"] not in there))
        first, last = (f"{p[:4]}-{p[4:]}" for p in (periods[0], periods[-1]))
        extract(spark, recs, lay, EXTRACTS[name], first, last, f"{root}/{name}", only=periods)
        files = snapshot_folder(spark, f"{root}/{name}", DATASETS[name], folder=name)
        combine(spark, files, lay, DATASETS[name], out_dir=f"{root}/combined-{name}", null_tokens=[""])
    return report


def approx_distinct_listing_keys(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per dataset and month: exact rows and a HyperLogLog++ estimate of distinct ListingKeys.

    With a relative standard deviation of 1%, a 5% error is five deviations
    out; the sketch is merged map-side, so no key list is ever gathered.
    """
    per = _dataset_months(_records(spark, tables_dir).select(
        "ListingContractDate", "CloseDate", "MlsStatus", "ListingKey"))
    return per.groupBy("dataset", "period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("ListingKey", rsd).cast("double").alias("distinct_keys"),
    )


def residential_variant_report(spark: SparkSession, tables_dir: str, category: str = RESIDENTIAL) -> DataFrame:
    """Property types the exact filter drops that differ from the category only by case or outer spaces."""
    v = F.col("PropertyType")
    folded = F.lower(F.regexp_replace(v, r"(?U)^\s+|\s+$", ""))
    return (
        _records(spark, tables_dir).select("PropertyType")
        .where((v != F.lit(category)) & (folded == F.lit(category.lower())))
        .groupBy(v.alias("property_type")).agg(F.count(F.lit(1)).alias("rows"))
    )


def listing_key_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose text and numeric keys disagree, or where exactly one is missing."""
    k, n = F.col("ListingKey"), F.col("ListingKeyNumeric")
    kind = (
        F.when(k.isNotNull() & n.isNull(), F.lit("numeric_missing"))
        .when(k.isNull() & n.isNotNull(), F.lit("key_missing"))
        .when(k.isNotNull() & n.isNotNull() & (k != n.cast("string")), F.lit("mismatch"))
    )
    return (
        _records(spark, tables_dir).select("record_id", "ListingKey", "ListingKeyNumeric", kind.alias("kind"))
        .where(F.col("kind").isNotNull())
    )
