"""Exact duplicates by a tree merge of sorted digest runs.

Each input partition yields a run: one entry per distinct text digest, in
digest order, holding the identifier that stays and the number of rows.  Runs
are then merged in rounds.  In each round ``fan_in`` neighbouring runs become
one, so their number falls by that factor until a single run is left.  An
entry carries one row per digest and run, so a text that fills a third of the
corpus costs no more to merge than any other.

Entries are verified by the text's byte length beside its SHA-256 digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.tables import saved

RUNS = 64
FAN_IN = 8


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", runs: int = RUNS, fan_in: int = FAN_IN
) -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    Returns ``id_column``, ``keep_id`` (the largest identifier of the group),
    ``group_size``, ``kept`` and ``text_sha256`` (lower-case hex).

    A null text counts as empty.  A null identifier sorts below every other.
    Of rows that share both text and identifier exactly one is kept.  An
    empty table gives an empty result; further columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = saved(
        docs.select(
            F.col(id_column).alias("id"),
            F.monotonically_increasing_id().alias("row_no"),
            F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
            F.octet_length(text).alias("n_bytes"),
            (F.spark_partition_id() % runs).alias("run"),
        ),
        "text-digests",
    )
    # The largest (identifier, row) is a struct, for which Spark merges sorted rows instead of hashing them.
    merged = rows.groupBy("run", "digest", "n_bytes").agg(
        F.max(F.struct("id", "row_no")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )
    left = runs
    while left > 1:
        left = -(-left // fan_in)
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
            .groupBy("run", "digest", "n_bytes")
            .agg(F.max("keep").alias("keep"), F.sum("group_size").alias("group_size"))
        )
    return rows.drop("run").join(merged.drop("run"), ["digest", "n_bytes"]).select(
        F.col("id").alias(id_column),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("row_no") == F.col("keep.row_no")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
