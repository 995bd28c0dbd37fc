"""Stable shards by jump consistent hashing.

A key starts in bucket 0 and jumps to ever higher buckets; where it would jump
next depends on the key and its present bucket alone.  Its shard is the last
bucket below the number of shards.  No table of shards is kept, and when one
is appended, the only keys that move are those whose next jump lands in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotline.llm.tables import saved

ROWS_PER_BLOCK = 100_000
ROW_OVERHEAD = 16


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of a key; null is a key like any other."""

    def jump(bucket: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, bucket), 33) + 1  # 1 to 2^31
        further = F.floor((bucket + 1) * F.lit(float(1 << 31)) / draw)
        return F.when(further < shards, further).otherwise(bucket)

    # Every jump that stays below the number of shards rises by one at least. Once a jump leaves the range, the bucket
    # stays as it is, and so does its next draw.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), F.lit(0).cast("long"), jump).cast("int")


def shard_documents(
    docs: DataFrame,
    shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Deal rows to shards by identifier, with a gapless slot within each shard.

    Returns ``id_column``, ``size`` (UTF-8 bytes of the text plus 16),
    ``text_crc32``, ``law`` (``key``), ``shard``, ``slot`` and ``grown_shard``
    (the shard if there were one more).

    Slots are numbered block by block, so that no task holds a whole shard.
    A null text has no bytes.  Rows with the same identifier share a shard; a
    null identifier has a shard as well.  An empty table gives an empty
    result; further columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_shard(F.col(id_column), shards).alias("shard"),
        jump_shard(F.col(id_column), shards + 1).alias("grown_shard"),
    )
    blocks = max(1, docs.count() // (shards * rows_per_block))
    dealt = saved(rows.withColumn("block", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(blocks))), "dealt-rows")
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("shard", "block")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("shard", "block", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("shard", "block").orderBy("id", "text_crc32", "size")
    return (
        dealt.withColumn("place", F.row_number().over(within) - 1)
        .join(offsets, ["shard", "block"])
        .select(
            F.col("id").alias(id_column),
            "size",
            "text_crc32",
            F.lit("key").alias("law"),
            "shard",
            (F.col("offset") + F.col("place")).cast("long").alias("slot"),
            "grown_shard",
        )
    )
