"""Watching feed records as they are received for months that get late records.

Records are read as a stream in arrival order and counted per extract
month with a stateful streaming aggregation.  No watermark is set: a record
may arrive months after its dates and must still count, and the state is one
small row per (dataset, month), so it never needs expiring.  Each batch
writes the complete report and names the months that got late records in it.
These are re-extracted from the records received so far: after each batch
while the stream runs on, or once for all batches when it has caught up, so
that a month flagged in many batches is written only once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotline.functions.period import next_month_instant_utc, period_label
from lotline.operators.filters import CLOSED
from lotline.streaming.feed import StreamOutput, _batch_path, _read_batches

Refresh = Callable[[SparkSession, list[tuple[str, str]], int], None]


def dataset_months(records: DataFrame) -> DataFrame:
    """One row per record and extract it belongs to: dataset, period, its date and receipt time."""
    listing = records.where(F.col("ListingContractDate").isNotNull()).select(
        F.lit("listing").alias("dataset"), period_label(F.col("ListingContractDate")).alias("period"),
        F.col("ListingContractDate").alias("d"), "received_at")
    sold = records.where((F.col("MlsStatus") == F.lit(CLOSED)) & F.col("CloseDate").isNotNull()).select(
        F.lit("sold").alias("dataset"), period_label(F.col("CloseDate")).alias("period"),
        F.col("CloseDate").alias("d"), "received_at")
    return listing.unionByName(sold)


def _late_rows(report: DataFrame) -> dict[tuple[str, str], int]:
    """The number of late rows of each flagged month."""
    return {(r["dataset"], r["period"]): r["late_rows"] for r in report.where("needs_refresh").collect()}


def late_records_stream(records: DataFrame, out: StreamOutput, refresh: Refresh | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Count rows and late rows per dataset and month as records arrive.

    ``refresh`` is called with the (dataset, period) pairs that got late
    records in a batch, to re-extract them.  Without it they stay due for
    ``refresh_flagged``.
    """
    per = dataset_months(records)
    late = F.col("received_at") >= next_month_instant_utc(F.col("d"))
    counts = per.groupBy("dataset", "period").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        report = batch.withColumn("needs_refresh", F.col("late_rows") > 0)
        report.write.mode("overwrite").parquet(_batch_path(out, "report", batch_id))
        earlier = _read_batches(spark, out, "report")
        before = _late_rows(earlier.where(F.col("batch_id") == batch_id - 1)) if earlier is not None else {}
        grown = sorted(month for month, n in _late_rows(report).items() if n > before.get(month, 0))
        spark.createDataFrame(grown, "dataset string, period string").write.mode("overwrite") \
            .parquet(_batch_path(out, "refreshed", batch_id))
        if refresh is not None and grown:
            refresh(spark, grown, batch_id)

    w = counts.writeStream.outputMode("complete").foreachBatch(handle) \
        .option("checkpointLocation", out.checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def refresh_flagged(spark: SparkSession, out: StreamOutput, refresh: Refresh) -> None:
    """Re-extract the months flagged since the last call, each once, now that the stream has caught up.

    What was re-extracted is noted afterwards: if a call fails, its months are still due in the next one.
    """
    flagged = _read_batches(spark, out, "refreshed")
    if flagged is None:
        return
    done = _read_batches(spark, out, "caught_up")
    last = -1 if done is None else done.agg(F.max("batch_id")).first()[0]
    due = flagged.where(F.col("batch_id") > last).groupBy("dataset", "period").agg(F.max("batch_id").alias("batch")).collect()
    if due:
        batch_id = max(r["batch"] for r in due)
        months = sorted((r["dataset"], r["period"]) for r in due)
        refresh(spark, months, batch_id)
        spark.createDataFrame(months, "dataset string, period string").coalesce(1).write.mode("overwrite") \
            .parquet(_batch_path(out, "caught_up", batch_id))


def reextract_from(records_path: str, layouts, snapshots_dir: str) -> Refresh:
    """A refresh that re-extracts flagged months from the records received so far."""
    from lotline.plans.extract import EXTRACTS, extract

    def refresh(spark: SparkSession, pairs: list[tuple[str, str]], batch_id: int) -> None:
        recs = spark.read.parquet(records_path)
        for dataset in sorted({d for d, _ in pairs}):
            periods = sorted(p for d, p in pairs if d == dataset)
            first, last = (f"{p[:4]}-{p[4:]}" for p in (periods[0], periods[-1]))
            extract(spark, recs, layouts, EXTRACTS[dataset], first, last, f"{snapshots_dir}/{dataset}",
                    only=periods)

    return refresh


def late_records_result(spark: SparkSession, out: StreamOutput) -> DataFrame:
    """The report of the latest batch (complete output mode writes every month each batch)."""
    report = spark.read.parquet(out.table("report"))
    last = report.agg(F.max("batch_id")).first()[0]
    return report.where(F.col("batch_id") == last).select(
        "dataset", "period", F.col("rows").cast("bigint"), F.col("late_rows").cast("bigint"), "needs_refresh")
