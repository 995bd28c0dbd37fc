"""Jobs over landed snapshot records (``snapshot_rows``): reading, profiling, checking.

Each function takes a Spark session and the folder holding the landed tables
and returns the job's result rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from lotline import tables
from lotline.functions.text import base_name, null_token, parses_as
from lotline.layouts import LISTING, SOLD, type_map_column
from lotline.operators.profiles import cells_long, inferred_types, token_counts, widen
from lotline.plans.combine import CATEGORY_COLUMN, LISTING_FILES, RESIDENTIAL, SOLD_FILES, aligned_pairs, stack_by_name
from lotline.session import stored
from lotline.sources.csv_records import (
    cell_map,
    data_records,
    fail_on_long_records,
    file_headers,
    glob_regex,
    is_board_folder,
    manifest,
    outside_rejects,
    require_files,
    select_files,
    with_header,
)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.table(spark, tables_dir, tables.SNAPSHOT_ROWS)


def _parsed(spark, tables_dir, file_filter: Column | None = None, fail_long: bool = True):
    """(headers, data) for the files passing ``file_filter``; data carries names and cells."""
    recs = _records(spark, tables_dir)
    headers = file_headers(recs)
    if file_filter is not None:
        headers = headers.where(file_filter)
    data = with_header(data_records(recs), headers.select("file_path", "folder", "names", "header_cells"))
    return headers, (fail_on_long_records(data) if fail_long else data)


def _dataset_files() -> Column:
    name = F.col("file_name")
    return name.rlike(glob_regex(SOLD_FILES.pattern)) | name.rlike(glob_regex(LISTING_FILES.pattern))


def _header_table(headers: DataFrame) -> DataFrame:
    """The parsed headers, stored: each is parsed once, not again for every name that a plan takes from it."""
    return stored(headers.select("file_path", "folder", "names"), "headers")


# ---------------------------------------------------------------- reading

def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data record outside quarantine folders, its raw cells keyed by header name."""
    _, data = _parsed(spark, tables_dir, outside_rejects(F.col("file_path")))
    return data.select("file_path", "record_no", cell_map(F.col("names"), F.col("cells")).alias("cells"))


def csv_header_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header cell with its addressable name: a repeat of ``a`` becomes ``a.1``, ``a.2``."""
    h = file_headers(_records(spark, tables_dir))
    return h.select(
        "file_path",
        F.inline(F.arrays_zip(F.sequence(F.lit(1), F.size("header")).alias("position"),
                              F.col("header").alias("header"), F.col("names").alias("column_name"))),
    ).select("file_path", F.col("position").cast("int"), "header", "column_name")


def normalize_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data record's cells in order, the missing-value tokens turned into null."""
    recs = _records(spark, tables_dir).where(outside_rejects(F.col("file_path")))
    return data_records(recs).select(
        "file_path", "record_no", F.transform("cells", lambda c: null_token(c)).alias("cells"))


def file_manifest(spark: SparkSession, tables_dir: str, pattern: str = "Sold*.csv") -> DataFrame:
    """Per folder, the files directly in it matching the pattern, with base names and sizes."""
    return manifest(_records(spark, tables_dir), pattern).select(
        "folder", "file_path", "file_name", "size_bytes")


def file_exclude(spark: SparkSession, tables_dir: str, marker: str = "_filled") -> DataFrame:
    """The sold manifest without files whose path contains the marker (case-sensitive)."""
    files = manifest(_records(spark, tables_dir), SOLD_FILES.pattern)
    return files.where(~F.col("file_path").contains(marker)).select("folder", "file_path", "file_name")


def union_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per board folder, every sold record under every name of the folder's files, raw text."""
    stacked, names = stack_by_name(tables.table(spark, tables_dir, tables.SNAPSHOT_ROWS), SOLD_FILES)
    require_files(names, "no sold snapshot file to stack")
    return stacked.join(names, "folder").select(
        "folder", "file_path", "record_no", F.inline(aligned_pairs(F.col("folder_names"), F.col("cells"))))


def source_order(spark: SparkSession, tables_dir: str, bucket_records: int = 1 << 20) -> DataFrame:
    """Per board folder, each sold record's 1-based place by file path, then record number.

    Ranks are computed without a window over a whole folder: records are
    counted per (file, record-number bucket), prefix sums over those small
    counts give each bucket's offset, and only a bucket (at most
    ``bucket_records`` records) is sorted together.
    """
    recs = _records(spark, tables_dir)
    headers = select_files(file_headers(recs), SOLD_FILES.pattern, "_filled", is_board_folder(F.col("folder")))
    data = data_records(recs).join(headers.select("file_path", "folder"), "file_path").select(
        "folder", "file_path", "record_no", (F.col("record_no") / bucket_records).cast("bigint").alias("b"))
    per_bucket = data.groupBy("folder", "file_path", "b").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("folder").orderBy("file_path", "b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("folder", "file_path", "b",
                                F.coalesce(F.sum("n").over(w), F.lit(0)).alias("offset"))
    inner = Window.partitionBy("folder", "file_path", "b").orderBy("record_no")
    return data.join(offsets, ["folder", "file_path", "b"]).select(
        "folder", "file_path", "record_no",
        (F.col("offset") + F.row_number().over(inner)).cast("bigint").alias("row_index"))


# ---------------------------------------------------------------- profiles

def infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and column, the type a whole-file reader would infer from all its cells."""
    recs = _records(spark, tables_dir)
    headers = _header_table(file_headers(recs).where(outside_rejects(F.col("file_path")) & _dataset_files()))
    data = fail_on_long_records(with_header(data_records(recs), headers.select("file_path", "names")))
    return inferred_types(headers, data).select("file_path", "column_name", "inferred_type")


def union_widen_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per board folder and column, the common inferred type over the folder's sold files."""
    recs = _records(spark, tables_dir)
    headers = _header_table(select_files(file_headers(recs), SOLD_FILES.pattern, "_filled", is_board_folder(F.col("folder"))))
    data = fail_on_long_records(with_header(data_records(recs), headers.select("file_path", "names")))
    types = inferred_types(headers, data).join(headers.select("file_path", "folder"), "file_path")
    return types.groupBy("folder", "column_name").agg(
        widen(F.collect_set("inferred_type")).alias("widened_type"))


def null_token_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, column and missing-value token, how many cells hold it."""
    _, data = _parsed(spark, tables_dir, outside_rejects(F.col("file_path")))
    return token_counts(data)


def cast_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells that are not missing-value tokens yet do not parse as their field's declared type."""
    types = tables.layouts(spark, tables_dir).all_types()
    _, data = _parsed(spark, tables_dir, outside_rejects(F.col("file_path")))
    cells = cells_long(data).where(~F.col("padded") & F.col("column_name").isNotNull())
    cell = null_token(F.col("cell"))
    t = F.try_element_at(type_map_column(types), base_name(F.col("column_name")))
    fails = F.lit(False)
    for name in ("double", "bigint", "boolean", "date"):
        fails = F.when(t == name, ~parses_as(cell, name)).otherwise(fails)
    return cells.where(cell.isNotNull() & fails).select("file_path", "record_no", "column_name", "cell")


# ---------------------------------------------------------------- checks

def ragged_row_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose cell count differs from their header's: long rows fail a combine, short ones pad."""
    _, data = _parsed(spark, tables_dir, None, fail_long=False)
    n = F.size("cells")
    return data.where(n != F.col("header_cells")).select(
        "file_path", "record_no", n.cast("int").alias("cells"), F.col("header_cells").cast("int"),
        F.when(n > F.col("header_cells"), F.lit("long")).otherwise(F.lit("short")).alias("kind"))


def header_case_clash_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headers holding names that differ as text but are equal after case folding."""
    h = file_headers(_records(spark, tables_dir))
    names = h.select("file_path", F.explode(F.array_distinct("header")).alias("name"))
    folded = F.lower(F.upper(F.col("name")))
    return (
        names.groupBy("file_path", folded.alias("folded"))
        .agg(F.array_sort(F.collect_set("name")).alias("names"))
        .where(F.size("names") > 1)
    )


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file, how its header differs from its dataset's fixed layout."""
    lay = tables.layouts(spark, tables_dir)
    h = file_headers(_records(spark, tables_dir))
    out = None
    for pattern, layout in ((SOLD_FILES.pattern, SOLD), (LISTING_FILES.pattern, LISTING)):
        expected = F.array(*[F.lit(n) for n in lay.header(layout)])
        hdr = F.col("header")
        common_h = F.array_distinct(F.filter(hdr, lambda x: F.array_contains(expected, x)))
        common_l = F.array_distinct(F.filter(expected, lambda x: F.array_contains(hdr, x)))
        part = h.where(F.col("file_name").rlike(glob_regex(pattern))).select(
            "file_path",
            F.lit(layout).alias("layout"),
            F.array_distinct(F.filter(expected, lambda x: ~F.array_contains(hdr, x))).alias("missing"),
            F.filter(hdr, lambda x: ~F.array_contains(expected, x)).alias("extra"),
            (common_h != common_l).alias("reordered"),
            (hdr == expected).alias("matches"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_rows_across_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the sold combine keeps more than once: equal in every aligned cell, nulls equal.

    Records are grouped by a SHA-256 digest of their aligned cells.  Copies
    are first counted per file, so a group gathers one entry per distinct
    file however many copies it holds.
    """
    stacked, names = stack_by_name(tables.table(spark, tables_dir, tables.SNAPSHOT_ROWS), SOLD_FILES)
    key_at = F.array_position(F.col("folder_names"), F.lit("ListingKey")).cast("int")
    aligned = stacked.join(names, "folder").select(
        "folder", "file_path", F.col("cells").alias("row"),
        F.when(key_at > 0, F.try_element_at(F.col("cells"), key_at)).alias("ListingKey"),
    )
    keyed = aligned.select("folder", "file_path", "ListingKey",
                           F.sha2(F.to_json(F.col("row")), 256).alias("digest"))
    per_file = keyed.groupBy("folder", "digest", "file_path").agg(
        F.count(F.lit(1)).alias("n"), F.any_value("ListingKey", True).alias("ListingKey"))
    groups = per_file.groupBy("folder", "digest").agg(
        F.sum("n").alias("copies"),
        F.any_value("ListingKey", True).alias("ListingKey"),
        F.array_sort(F.collect_list(F.struct("file_path", "n"))).alias("files"),
    ).where(F.col("copies") > 1)
    return groups.select(
        "folder", "ListingKey", F.col("copies").cast("bigint"),
        F.flatten(F.transform("files", lambda s: F.array_repeat(s["file_path"], s["n"].cast("int"))))
        .alias("file_paths"),
    )


def filter_audit_by_file(spark: SparkSession, tables_dir: str, category: str = RESIDENTIAL) -> DataFrame:
    """Per monthly file of a board folder: rows before and after the exact category filter."""
    recs = _records(spark, tables_dir)
    headers = file_headers(recs).where(
        is_board_folder(F.col("folder")) & _dataset_files() & ~F.col("file_path").contains("_filled"))
    data = with_header(data_records(recs), headers.select("file_path", "names"))
    cat = F.array_position(F.col("names"), F.lit(CATEGORY_COLUMN)).cast("int")
    keep = F.when(cat > 0, F.try_element_at(F.col("cells"), cat)) == F.lit(category)
    counts = data.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows_before"),
                                           F.count_if(keep).alias("rows_after"))
    return headers.select("file_path").join(counts, "file_path", "left").select(
        "file_path",
        F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"))
