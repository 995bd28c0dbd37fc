"""The combined residential file as per-file type inference renders it.

Older combined outputs were produced by reading each monthly file with
whole-file type inference, stacking the frames and writing them back.  That
changes cell text: a column whose cells are all integers in one file but has
a gap or a fraction in another becomes a float column, so ``3`` is written as
``3.0``; leading zeros of all-digit columns are lost; large integers are
rounded to the nearest double.  This job reproduces that text so the new
pipeline's output can be compared byte for byte with legacy files.

Per folder and column the stacked type is decided by the files that hold a
value in the column (header-only files and all-missing columns do not take
part): integer if they all infer integer and no file with rows leaves the
column missing; float if they infer only integer or float (a missing column
adds gaps, which also makes integers float); boolean if they all infer
boolean and nothing is missing; otherwise text, where each cell keeps its
own file's rendering.
Floats are written as Python's ``repr`` writes them: shortest digits, with an
exponent below 1e-4 and from 1e16.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.text import null_token, parse_double, render_double
from lotline.operators.profiles import inferred_types
from lotline.plans.combine import RESIDENTIAL, Dataset, aligned_pairs, stack_by_name
from lotline.session import stored
from lotline.sinks.csv_snapshots import WRITE_OPTIONS
from lotline.sources.csv_records import (
    data_records,
    file_headers,
    is_board_folder,
    select_files,
    with_header,
)


def python_float_text(d: Column) -> Column:
    """A double as Python's ``repr`` writes it (``3.0``, ``1e-05``, ``1.2e+16``)."""
    a = F.abs(d)
    plain = render_double(d)
    s = d.cast("string")
    mant = F.regexp_replace(F.substring_index(s, "E", 1), r"\.0$", "")
    exp = F.substring_index(s, "E", -1).cast("int")
    sci_exp = F.concat(F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")), F.lpad(F.abs(exp).cast("string"), 2, "0"))
    # Java writes 1.0E-4..1.0E7 partly in E form; rebuild the mantissa and exponent from its digits.
    sci = F.concat(mant, F.lit("e"), sci_exp)
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(d), F.lit("nan"))
        .when(d == float("inf"), F.lit("inf")).when(d == float("-inf"), F.lit("-inf"))
        .when((a == 0) | ((a >= 1e-4) & (a < 1e16)), plain)
        .when(s.contains("E"), sci)
        .otherwise(plain)
    )


def legacy_cell(cell: Column, file_type: Column, folder_type: Column) -> Column:
    """A raw cell as stacking per-file inferred frames and writing them back renders it."""
    v = null_token(cell)
    as_int = v.try_cast("bigint").cast("string")
    as_float = python_float_text(parse_double(v))
    own = (
        F.when(file_type == "bigint", as_int)
        .when(file_type == "double", as_float)
        .otherwise(v)
    )
    out = (
        F.when(folder_type == "bigint", as_int)
        .when(folder_type == "double", as_float)
        .when(folder_type == "boolean", v)
        .otherwise(own)
    )
    return F.coalesce(out, F.lit(""))


def stacked_types(records: DataFrame, dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    """Per file a map column -> inferred type, and per folder a map column -> stacked type."""
    headers = select_files(file_headers(records), dataset.pattern, "_filled", is_board_folder(F.col("folder")))
    headers = stored(headers.select("file_path", "folder", "names"), "headers")
    data = with_header(data_records(records), headers.select("file_path", "names"))
    types = inferred_types(headers, data).join(headers.select("file_path", "folder"), "file_path")
    per_file = types.groupBy("file_path").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "inferred_type"))).alias("file_types"))
    rows = data.groupBy("file_path").agg(F.count(F.lit(1)).alias("n"))
    files = headers.join(rows, "file_path").groupBy("folder").agg(F.count(F.lit(1)).alias("files"))
    valued = F.col("present") > 0
    per_col = types.groupBy("folder", "column_name").agg(
        F.collect_set(F.when(valued, F.col("inferred_type"))).alias("ts"),
        F.count_if(valued & (F.col("present") == F.col("cells"))).alias("full"),
    )
    t = F.col("ts")
    complete = F.col("full") == F.coalesce(F.col("files"), F.lit(0))
    stacked = (
        F.when(F.size(t) == 0, F.lit("double"))
        .when((F.size(t) == 1) & F.array_contains(t, "bigint") & complete, F.lit("bigint"))
        .when(F.forall(t, lambda x: x.isin("bigint", "double")), F.lit("double"))
        .when((F.size(t) == 1) & F.array_contains(t, "boolean") & complete, F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    per_folder = per_col.join(files, "folder", "left").groupBy("folder").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", stacked))).alias("folder_types"))
    return per_file, per_folder


def legacy_combine(spark: SparkSession, records: DataFrame, dataset: Dataset, out_dir: str,
                   category: str = RESIDENTIAL) -> DataFrame:
    """Write the legacy-rendered combined file per folder; return its cells in long form.

    Rows: folder, file_path, record_no, field, value (the text written; empty for missing).
    Each kept record's texts are computed once, as an array aligned with
    its folder's names, and stored; the CSV and the rows are read from there.
    """
    stacked, names = stack_by_name(records, dataset)
    per_file, per_folder = stacked_types(records, dataset)
    kept = stacked.where(F.col("category") == F.lit(category)).drop("category")
    typed = kept.join(per_file, "file_path").join(per_folder, "folder").join(names, "folder")
    texts = F.transform(
        aligned_pairs(F.col("folder_names"), F.col("cells")),
        lambda p: legacy_cell(p["cell"], F.try_element_at(F.col("file_types"), p["field"]),
                              F.try_element_at(F.col("folder_types"), p["field"])),
    )
    staged = f"{out_dir}/_texts"
    typed.select("folder", "file_path", "record_no", texts.alias("texts")).write.mode("overwrite").parquet(staged)
    done = spark.read.parquet(staged)
    name_rows = names.collect()
    groups: dict[tuple[str, ...], list[str]] = {}
    for r in name_rows:
        groups.setdefault(tuple(r["folder_names"]), []).append(r["folder"])
    for cols, folders in groups.items():
        # Each range of rows is one task's, so the parts of a file follow each other in source order.
        wide = done.where(F.col("folder").isin(folders)).orderBy("folder", "file_path", "record_no").select(
            "folder", *[F.element_at("texts", i + 1).alias(c) for i, c in enumerate(cols)])
        (
            wide.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .options(**{**WRITE_OPTIONS, "lineSep": "\n"}).partitionBy("folder")
            .csv(f"{out_dir}/combined_{dataset.name}_residential")
        )
    return done.join(names, "folder").select(
        "folder", "file_path", "record_no",
        F.inline(F.arrays_zip(F.col("folder_names").alias("field"), F.col("texts").alias("value"))),
    )
