"""Combine monthly snapshots per board folder and keep residential rows.

For every board folder the job stacks the dataset's monthly files by column
name (each file under its own header), counts the rows, keeps the rows whose
``PropertyType`` cell is exactly ``Residential`` and writes one combined CSV
per folder.  Checks that would otherwise corrupt data silently fail the job:
no matching file, a record longer than its header, or a header holding two
names that differ only by case.

The parse runs once: kept rows are written to a run table (parquet, below
the checkpoint folder) and both the combined CSV and the returned rows are
read from it.  Nothing is shuffled except the small header side of the
record/header join, which adaptive execution broadcasts when it is small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.text import base_name, null_token, render_cell, render_cell_by_type
from lotline.layouts import LISTING, SOLD, Layouts, type_map_column
from lotline.session import run_folder
from lotline.sinks.csv_snapshots import WRITE_OPTIONS, write_header_only
from lotline.sources.csv_records import (
    cell_map,
    data_records,
    fail_on_long_records,
    FILLED_MARKER,
    file_headers,
    file_name_of,
    folder_names,
    folder_of,
    glob_regex,
    is_board_folder,
    is_data,
    select_files,
    with_header,
)

CATEGORY_COLUMN = "PropertyType"
RESIDENTIAL = "Residential"


@dataclass(frozen=True)
class Dataset:
    """A snapshot dataset: its file-name pattern and fixed layout."""

    name: str
    pattern: str
    layout: str


SOLD_FILES = Dataset("sold", "Sold*.csv", SOLD)
LISTING_FILES = Dataset("listing", "Listing*.csv", LISTING)
DATASETS = {d.name: d for d in (SOLD_FILES, LISTING_FILES)}


def header_case_clash(header: Column) -> Column:
    """True when two distinct names of a header are equal after case folding."""
    distinct = F.array_distinct(header)
    return F.size(F.array_distinct(F.transform(distinct, lambda x: F.lower(F.upper(x))))) < F.size(distinct)


def stack_by_name(
    records: DataFrame,
    dataset: Dataset,
    folder_filter: Column | None = None,
    exclude_marker: str | None = "_filled",
    check_case: bool = True,
    category_column: str = CATEGORY_COLUMN,
    aligned: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Stack a dataset's files by header name.

    Returns ``(stacked, names)``.  ``names`` has one row per folder with
    ``folder_names``, every name of its files in first-seen order.
    ``stacked`` has one row per data record: ``folder``, ``file_path``,
    ``record_no``, ``category`` (the raw text of its first
    ``category_column`` cell) and ``cells``.  With ``aligned`` the cells are
    an array aligned with the folder's names (null where the record's file
    lacks a name): each file's name positions are computed once per file, so
    a record is re-ordered by array index, never by searching names.
    Otherwise ``cells`` maps the file's own header names to cells.
    """
    folder_filter = is_board_folder(F.col("folder")) if folder_filter is None else folder_filter
    selected = F.col("file_name").rlike(glob_regex(dataset.pattern)) & folder_filter
    if exclude_marker:
        selected = selected & ~F.col("file_path").contains(exclude_marker)
    headers = file_headers(records)
    if check_case:
        # The check names the selection itself, so it holds however the
        # optimizer orders it against the filter below.
        headers = headers.withColumn(
            "names",
            F.when(
                selected & header_case_clash(F.col("header")),
                F.raise_error(F.concat(F.lit("header names differ only by case in "), F.col("file_path"))),
            ).otherwise(F.col("names")),
        )
    # One row per file and per folder, kept as tables: Spark then knows how small they are and picks the joins itself.
    spark = records.sparkSession
    metadata = run_folder(spark, "stack-headers")
    headers = _stored(headers.where(selected).select("file_path", "folder", "names"), f"{metadata}/files")
    names = _stored(folder_names(headers), f"{metadata}/folders")
    cat = F.array_position(F.col("names"), F.lit(category_column))
    if aligned:
        files = headers.join(names, "folder").select(
            "file_path", "folder", "names", cat.alias("cat"),
            F.transform("folder_names", lambda n: F.array_position(F.col("names"), n)).alias("idx"))
    else:
        files = headers.select("file_path", "folder", "names", cat.alias("cat"))
    files = _stored(files, f"{metadata}/places")
    joined = fail_on_long_records(with_header(data_records(records), files))
    category = F.when(F.col("cat") > 0, F.try_element_at(F.col("cells"), F.col("cat").cast("int")))
    if aligned:
        cells = F.transform("idx", lambda i: F.when(i > 0, F.try_element_at(F.col("cells"), i.cast("int"))))
    else:
        cells = cell_map(F.col("names"), F.col("cells"))
    stacked = joined.select("folder", "file_path", "record_no", category.alias("category"), cells.alias("cells"))
    return stacked, names


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def aligned_pairs(names: Column, cells: Column) -> Column:
    """``(field, cell)`` pairs of an aligned record, ready to ``inline``."""
    return F.arrays_zip(names.alias("field"), cells.alias("cell"))


def typed_cell(cell: Column, field: Column, types: dict[str, str], tokens: list[str] | None = None) -> Column:
    """A cell as its layout type's text: missing-value tokens and absent names are null.

    A repeated name (``City.1``) takes the type of its base name; names
    outside the layout keep their exact text.  ``tokens`` defaults to the 19
    missing-value tokens.
    """
    raw = null_token(cell, tokens)
    return render_cell_by_type(raw, F.try_element_at(type_map_column(types), base_name(field)))


def cells_by_names(cells: Column, names: Column) -> Column:
    """``(field, cell)`` pairs of a record for a list of names, ready to ``inline``.

    The lookups happen before the rows are multiplied, so each output row
    carries one cell, not the record's whole map.
    """
    return F.arrays_zip(names.alias("field"),
                        F.transform(names, lambda n: F.try_element_at(cells, n)).alias("cell"))


def column_text(cell: Column, name: str, types: dict[str, str], tokens: list[str] | None = None) -> Column:
    """``typed_cell`` for a name known when the plan is built (no per-row type lookup)."""
    raw = null_token(cell, tokens)
    base = name.rsplit(".", 1)[0] if name.rsplit(".", 1)[-1].isdigit() and "." in name else name
    return render_cell(raw, types.get(base, "string"))


@dataclass
class CombineRun:
    """Outputs of one combine: the kept rows (long form) and per-folder counts."""

    rows: DataFrame
    counts: DataFrame
    combined_path: str


def combine(
    spark: SparkSession,
    records: DataFrame,
    layouts: Layouts,
    dataset: Dataset,
    out_dir: str | None = None,
    category: str = RESIDENTIAL,
    folder_filter: Column | None = None,
    null_tokens: list[str] | None = None,
) -> CombineRun:
    """Stack, count, filter and write one dataset per board folder.

    ``rows`` has one row per kept record and name of its folder's files:
    folder, file_path, record_no, field, value (typed text).  ``counts`` has
    folder, rows_before, rows_after, and is also written to ``<out_dir>/_counts``.  The combined CSV of folder F is
    written to ``<out_dir>/folder=F`` with a header, replacing earlier output.
    ``null_tokens`` are the cell texts read as missing (default: the 19
    tokens); files this library wrote itself only need the empty cell.
    """
    out_dir = out_dir or run_folder(spark, f"combine-{dataset.name}")
    stacked, names = stack_by_name(records, dataset, folder_filter)
    name_rows = names.collect()
    if not name_rows:
        raise FileNotFoundError(f"no file matches {dataset.pattern!r}")
    keep = F.col("category") == F.lit(category)
    kept_path = f"{out_dir}/_kept"
    # A folder's rows lie apart, so that writing its file reads no other's.
    kept = stacked.where(keep).drop("category")
    kept.write.mode("overwrite").partitionBy("folder").parquet(kept_path)
    kept = spark.read.schema(kept.schema).parquet(kept_path)
    counts = _stored_over(_row_counts(records, names, dataset, kept), f"{out_dir}/_counts")
    types = layouts.types(dataset.layout)
    long = (
        kept.join(names, "folder")
        .select("folder", "file_path", "record_no", F.inline(aligned_pairs(F.col("folder_names"), F.col("cells"))))
        .select("folder", "file_path", "record_no", "field",
                typed_cell(F.col("cell"), F.col("field"), types, null_tokens).alias("value"))
    )
    filled = {r["folder"] for r in counts.where("rows_after > 0").collect()}
    write_combined(kept, name_rows, types, f"{out_dir}/combined_{dataset.name}_residential", null_tokens, filled)
    return CombineRun(rows=long, counts=counts, combined_path=f"{out_dir}/combined_{dataset.name}_residential")


def _stored_over(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _row_counts(records: DataFrame, names: DataFrame, dataset: Dataset, kept: DataFrame) -> DataFrame:
    """Per folder of ``names``: data rows of the dataset's files, counted without parsing them, and kept rows."""
    path = F.col("file_path")
    rows = records.where(is_data(records)).where(
        file_name_of(path).rlike(glob_regex(dataset.pattern)) & ~path.contains(FILLED_MARKER)
    )
    before = rows.groupBy("file_path").agg(F.count(F.lit(1)).alias("n"))
    before = before.groupBy(folder_of(path).alias("folder")).agg(F.sum("n").alias("rows_before"))
    after = kept.groupBy("folder").agg(F.count(F.lit(1)).alias("rows_after"))
    return names.select("folder").join(before, "folder", "left").join(after, "folder", "left").na.fill(0)


def write_combined(kept: DataFrame, name_rows: list, types: dict[str, str], path: str,
                   null_tokens: list[str] | None = None, filled: set[str] | None = None) -> None:
    """Write each folder's kept rows as one CSV with its own header, no index column.

    The CSV of folder F lands in ``<path>/folder=F``; only the folders written
    are replaced.  Folders sharing a name list are written in one job.  The
    name lists are plan metadata (a few hundred names per folder).  A folder
    outside ``filled`` has no rows and gets a header-only file, so that no
    earlier output stays.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for r in name_rows:
        groups.setdefault(tuple(r["folder_names"]), []).append(r["folder"])
    for cols, folders in groups.items():
        wide = kept.where(F.col("folder").isin(folders)).select(
            "folder", *[column_text(F.element_at(F.col("cells"), i + 1), c, types, null_tokens).alias(c)
                        for i, c in enumerate(cols)]
        )
        (
            wide.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**WRITE_OPTIONS)
            .partitionBy("folder")
            .csv(path)
        )
        for folder in folders:
            if filled is not None and folder not in filled:
                write_header_only(kept.sparkSession, list(cols), f"{path}/folder={folder}")


def run_counts(records: DataFrame, dataset: Dataset, category: str = RESIDENTIAL,
               folder_filter: Column | None = None) -> DataFrame:
    """Per folder: files read, data rows, and rows whose category cell matches exactly.

    Header-only files count as files with no rows.
    """
    folder_filter = is_board_folder(F.col("folder")) if folder_filter is None else folder_filter
    headers = select_files(file_headers(records), dataset.pattern, "_filled", folder_filter)
    files = headers.groupBy("folder").agg(F.count(F.lit(1)).alias("files"))
    cat = F.array_position(F.col("names"), F.lit(CATEGORY_COLUMN))
    data = with_header(data_records(records), headers.select("file_path", "folder", cat.alias("cat"))).select(
        "folder",
        (F.when(F.col("cat") > 0, F.try_element_at(F.col("cells"), F.col("cat").cast("int"))) == F.lit(category))
        .alias("keep"),
    )
    rows = data.groupBy("folder").agg(
        F.count(F.lit(1)).alias("rows_before"), F.count_if("keep").alias("rows_after")
    )
    return (
        files.join(rows, "folder", "left")
        .select(
            "folder",
            F.lit(dataset.name).alias("dataset"),
            F.col("files").cast("bigint"),
            F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
            F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"),
        )
    )
