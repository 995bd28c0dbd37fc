"""Writing and reading back CSV snapshots with Spark's CSV data source.

The options keep cell text exact in both directions: quotes are doubled
rather than backslash-escaped, outer spaces are kept, null and empty values
are written as empty cells, records end in CR LF, and the reader accepts
quoted line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline.functions.text import dedupe_names, parse_csv_record

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\r\n",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_header_only(spark: SparkSession, header: list[str], path: str) -> None:
    """Replace what lies at ``path`` by a CSV with a header and no rows."""
    schema = T.StructType([T.StructField(str(i), T.StringType()) for i in range(len(header))])
    empty = spark.createDataFrame([], schema).toDF(*header)
    empty.coalesce(1).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def write_periods(
    df: DataFrame,
    path: str,
    header: list[str],
    periods: list[str],
    counts: dict[str, int],
) -> None:
    """Write one CSV snapshot per period below ``path/period=<yyyyMM>``.

    ``df`` holds text columns named by ``header`` (repeats allowed) plus
    ``period``.  Only the periods written are replaced; a requested period
    without rows is rewritten as a header-only file, so no earlier rows stay.
    """
    cols = [F.col(f"`{i}`") for i in range(len(header))]
    indexed = df.toDF(*[str(i) for i in range(len(header))], "period")
    out = indexed.select(*[c.alias(h) for c, h in zip(cols, header)], "period")
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**WRITE_OPTIONS)
        .partitionBy("period")
        .csv(path)
    )
    for p in periods:
        if counts.get(p, 0) == 0:
            write_header_only(df.sparkSession, header, f"{path}/period={p}")


def read_header(spark: SparkSession, path: str) -> list[str]:
    """The addressable header names of written snapshots (``<name>.1`` for repeats).

    Reads the first line of a file below ``path``: the first row of a split
    that starts at offset 0 is that file's header.
    """
    first = (
        spark.read.text(path)
        .where(F.col("_metadata.file_block_start") == 0)
        .limit(1)
        .select(dedupe_names(parse_csv_record(F.regexp_replace("value", "\r$", ""))).alias("names"))
        .collect()
    )
    if not first:
        raise FileNotFoundError(f"no snapshot file below {path}")
    return list(first[0]["names"])


def read_snapshots(spark: SparkSession, path: str, names: list[str] | None = None) -> DataFrame:
    """Read CSV snapshots below ``path`` as text columns named by their header.

    Every file below ``path`` must share the header; names default to the
    first file's header, repeats addressable as ``<name>.1``.  Partition
    folders such as ``period=202602`` become a ``period`` text column.
    """
    names = names or read_header(spark, path)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return (
        spark.read.options(**READ_OPTIONS)
        .option("enforceSchema", "true")
        .option("recursiveFileLookup", "false")
        .schema(schema)
        .csv(path)
    )
