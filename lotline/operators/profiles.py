"""Per-cell profiles of CSV snapshot records: inferred types, tokens, cast failures.

Records are exploded to one row per (file, column, cell) and aggregated per
(file, column).  The aggregation is partial on the map side, so the shuffle
carries one small row per file, column and task, never the cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.text import NULL_TOKENS, null_token

_INT = r"^[+-]?[0-9]+$"
_NUM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def fits_int64(cell: Column) -> Column:
    """Integer text (sign and digits) whose value fits a signed 64-bit integer."""
    return cell.rlike(_INT) & cell.try_cast("bigint").isNotNull()


def cells_long(data: DataFrame) -> DataFrame:
    """One row per record cell: file_path, record_no, column_name, cell, padded.

    ``data`` carries ``names`` and ``cells``; a short record's missing
    trailing cells appear as null cells flagged ``padded``.
    """
    n = F.greatest(F.size("names"), F.size("cells"))
    return data.where(n > 0).select(
        "file_path", "record_no",
        F.inline(F.transform(F.sequence(F.lit(1), n), lambda i: F.struct(
            F.try_element_at(F.col("names"), i).alias("column_name"),
            F.try_element_at(F.col("cells"), i).alias("cell"),
            (i > F.size("cells")).alias("padded"),
        ))),
    )


def inferred_types(headers: DataFrame, data: DataFrame) -> DataFrame:
    """Per file and column, the type a whole-file reader infers from all its cells.

    bigint: every cell present and an integer fitting 64 bits.  double: every
    present cell a number, and a null, a point or an exponent among them, or
    every cell null in a file with data.  boolean: every cell present and
    ``True``/``False``.  string otherwise, and for files without data.
    """
    cells = cells_long(data).select("file_path", "column_name", null_token(F.col("cell")).alias("v"))
    v = F.col("v")
    prof = cells.groupBy("file_path", "column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("v").alias("present"),
        F.count_if(fits_int64(v)).alias("ints"),
        F.count_if(v.rlike(_NUM)).alias("nums"),
        F.count_if(v.rlike(r"[.eE]")).alias("pointed"),
        F.count_if(v.isin("True", "False")).alias("bools"),
    )
    t = (
        F.when(F.col("n").isNull() | (F.col("n") == 0), F.lit("string"))
        .when((F.col("present") == F.col("n")) & (F.col("ints") == F.col("n")), F.lit("bigint"))
        .when(F.col("present") == 0, F.lit("double"))
        .when((F.col("nums") == F.col("present"))
              & ((F.col("present") < F.col("n")) | (F.col("pointed") > 0)), F.lit("double"))
        .when((F.col("present") == F.col("n")) & (F.col("bools") == F.col("n")), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    columns = headers.select("file_path", F.explode("names").alias("column_name"))
    return columns.join(prof, ["file_path", "column_name"], "left").select(
        "file_path", "column_name", t.alias("inferred_type"),
        F.coalesce("n", F.lit(0)).alias("cells"), F.coalesce("present", F.lit(0)).alias("present"))


def widen(types: Column) -> Column:
    """The common type of a set of inferred types: bigint with double is double, other mixes string."""
    d = F.array_distinct(types)
    return (
        F.when(F.size(d) == 1, F.element_at(d, 1))
        .when((F.size(d) == 2) & F.array_contains(d, "bigint") & F.array_contains(d, "double"), F.lit("double"))
        .otherwise(F.lit("string"))
    )


def token_counts(data: DataFrame) -> DataFrame:
    """Per file, column and missing-value token: how many real (not padded) cells hold it."""
    cells = cells_long(data).where(~F.col("padded") & F.col("cell").isin(NULL_TOKENS))
    return cells.groupBy("file_path", "column_name", F.col("cell").alias("token")).agg(
        F.count(F.lit(1)).alias("cells"))
