"""Combining sold snapshot files as they appear.

Snapshot files arrive whole (a file's records land together) as records
``(file_path, record_no, text)``.  Each micro-batch stacks its own files by
header name, keeps the residential records and adds to running counts; the
kept records and the file headers are stored per batch.  The other records are
stored without their cells, so the counts come from what was written and no
batch has to be held in memory.  The combined rows are assembled at read time
against every header seen so far, because a record's row set covers every name
of its folder's files, including files that arrive later.  A replayed batch
overwrites its own tables, so a restart from the checkpoint neither loses nor
repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotline.layouts import Layouts
from lotline.plans.combine import RESIDENTIAL, Dataset, cells_by_names, stack_by_name, typed_cell
from lotline.sources.csv_records import file_headers, folder_names, is_board_folder, select_files
from lotline.streaming.feed import StreamOutput, _batch_path


def combine_stream(records: DataFrame, dataset: Dataset, out: StreamOutput,
                   category: str = RESIDENTIAL, available_now: bool = True) -> StreamingQuery:
    """Stack arriving files by name, keep category rows, keep running counts."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        stacked, _ = stack_by_name(batch, dataset, aligned=False)
        cells = F.when(F.col("category") == F.lit(category), F.col("cells"))
        rows = stacked.select("folder", "file_path", "record_no", cells.alias("cells"))
        path = _batch_path(out, "kept", batch_id)
        rows.write.mode("overwrite").parquet(path)
        written = batch.sparkSession.read.schema(rows.schema).parquet(path)
        written.groupBy("folder").agg(
            F.count(F.lit(1)).alias("rows_before"), F.count("cells").alias("rows_after")
        ).write.mode("overwrite").parquet(_batch_path(out, "counts", batch_id))
        headers = select_files(file_headers(batch), dataset.pattern, "_filled",
                               is_board_folder(F.col("folder")))
        headers.select("file_path", "folder", "names").write.mode("overwrite") \
            .parquet(_batch_path(out, "headers", batch_id))

    w = records.writeStream.foreachBatch(handle).option("checkpointLocation", out.checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def combine_stream_counts(spark: SparkSession, out: StreamOutput) -> DataFrame:
    """Running counts per folder: rows before and after the filter so far."""
    return spark.read.parquet(out.table("counts")).groupBy("folder").agg(
        F.sum("rows_before").cast("bigint").alias("rows_before"),
        F.sum("rows_after").cast("bigint").alias("rows_after"))


def combine_stream_result(spark: SparkSession, out: StreamOutput, layouts: Layouts, dataset: Dataset) -> DataFrame:
    """The combined rows so far: folder, file_path, record_no, field, value."""
    headers = spark.read.parquet(out.table("headers")).drop("batch_id")
    names = folder_names(headers)
    kept = spark.read.parquet(out.table("kept")).drop("batch_id").where(F.col("cells").isNotNull())
    types = layouts.types(dataset.layout)
    return (
        kept.join(names, "folder")
        .select("folder", "file_path", "record_no", F.inline(cells_by_names(F.col("cells"), F.col("folder_names"))))
        .select("folder", "file_path", "record_no", "field",
                typed_cell(F.col("cell"), F.col("field"), types).alias("value"))
    )
