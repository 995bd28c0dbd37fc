"""Monthly CSV snapshots as a table of records.

A snapshot folder is handled as a DataFrame of CSV records: ``record_no`` 0 is
a file's header, the data records follow in file order.  Landed copies of
files hold ``(file_path, record_no, text)``, where ``text`` is one record
without its line end (quoted cells may hold line breaks).  ``read_csv_files``
reads real files as ``(file_path, record_no, cells)``.  All jobs take either.

Working on records is what lets every file keep its own header: Spark's CSV
reader applies one positional schema to all files of a scan, so a reordered
header would silently put values in the wrong columns.  Here each record is
joined to its own file's header by name.
"""

from __future__ import annotations

import csv
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline.functions.text import dedupe_names, parse_csv_record
from lotline.session import stored

FILLED_MARKER = "_filled"
REJECTS_SUFFIX = "_rejects"

#: Cells as they stand in the file: outer spaces stay, quotes are doubled inside quotes.
CELL_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "columnPruning": "false",
    "encoding": "UTF-8",
}
WITH_BREAKS = {"multiLine": "true", "lineSep": "\n"}


def glob_regex(pattern: str) -> str:
    """A Java regex for a file-name glob: ``*`` is any run without ``/``, ``?`` one char."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def folder_of(path: Column) -> Column:
    """The path up to its last ``/`` (empty for a bare name)."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def file_name_of(path: Column) -> Column:
    """The base name of a path."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def cells_of(records: DataFrame) -> Column:
    """A record's cells: as the CSV reader gave them, or parsed from its landed text."""
    return F.col("cells") if "cells" in records.columns else parse_csv_record(F.col("text"))


def is_data(records: DataFrame) -> Column:
    """Data records that are not blank, told without parsing them."""
    filled = F.lit(True) if "cells" in records.columns else F.col("text") != ""
    return (F.col("record_no") > 0) & filled


def file_headers(records: DataFrame) -> DataFrame:
    """One row per file: folder, file_name, raw header cells and addressable names.

    ``names`` gives a header cell's k-th repeat the name ``<name>.k``, so a
    listings header's 81 cells become 81 distinct names.
    """
    return (
        records.where(F.col("record_no") == 0)
        .select(
            "file_path",
            folder_of(F.col("file_path")).alias("folder"),
            file_name_of(F.col("file_path")).alias("file_name"),
            cells_of(records).alias("header"),
        )
        .withColumn("names", dedupe_names(F.col("header")))
        .withColumn("header_cells", F.size("header"))
    )


def data_records(records: DataFrame) -> DataFrame:
    """Data records (record_no > 0) that are not empty, with their parsed cells."""
    return records.where(is_data(records)).select("file_path", "record_no", cells_of(records).alias("cells"))


def is_board_folder(folder: Column) -> Column:
    """Top-level snapshot folders, leaving out ``*_rejects`` quarantine folders."""
    return (~folder.contains("/")) & (folder != "") & (~folder.endswith(REJECTS_SUFFIX))


def outside_rejects(path: Column) -> Column:
    """Files whose folder is not a ``*_rejects`` folder."""
    return ~folder_of(path).rlike(r"(^|/)[^/]*" + re.escape(REJECTS_SUFFIX) + "$")


def select_files(
    headers: DataFrame,
    pattern: str,
    exclude_marker: str | None = FILLED_MARKER,
    folder_filter: Column | None = None,
) -> DataFrame:
    """Files directly in a folder whose base name matches ``pattern``.

    ``exclude_marker`` drops files whose path contains it (case-sensitive).
    ``folder_filter`` is a predicate on the ``folder`` column.
    """
    out = headers.where(F.col("file_name").rlike(glob_regex(pattern)))
    if exclude_marker:
        out = out.where(~F.col("file_path").contains(exclude_marker))
    if folder_filter is not None:
        out = out.where(folder_filter)
    return out


def manifest(records: DataFrame, pattern: str, folder: str | None = None) -> DataFrame:
    """Files directly in a folder whose base name matches ``pattern``, with sizes.

    ``size_bytes`` is the file's UTF-8 length: every record plus its CR LF.
    With ``folder`` given, only that folder is listed and an empty listing fails.
    """
    files = (
        records.select(
            "file_path",
            folder_of(F.col("file_path")).alias("folder"),
            file_name_of(F.col("file_path")).alias("file_name"),
            (F.octet_length("text") + 2).alias("bytes"),
        )
        .where(F.col("file_name").rlike(glob_regex(pattern)))
    )
    if folder is not None:
        files = files.where(F.col("folder") == folder)
    out = files.groupBy("folder", "file_path", "file_name").agg(
        F.sum("bytes").cast("bigint").alias("size_bytes")
    )
    if folder is not None:
        require_files(out, f"no file matches {pattern!r} in folder {folder!r}")
    return out


def require_files(files: DataFrame, message: str) -> None:
    """Fail when a file listing is empty (one tiny job reading at most one row)."""
    if files.isEmpty():
        raise FileNotFoundError(message)


def with_header(data: DataFrame, headers: DataFrame) -> DataFrame:
    """Attach each data record to its own file's header names.

    Headers are one small row per file; Spark's adaptive execution turns the
    join into a broadcast at run time when the header side measures small,
    and keeps a shuffle join (with skew splitting) when it does not.
    """
    return data.join(headers, "file_path")


def fail_on_long_records(df: DataFrame, message: str = "CSV record has more cells than its header") -> DataFrame:
    """Raise at run time on a record with more cells than its header."""
    return df.withColumn(
        "cells",
        F.when(
            F.size("cells") > F.size("names"),
            F.raise_error(F.concat(F.lit(message + ": "), F.col("file_path"), F.lit(" record "),
                                   F.col("record_no").cast("string"))),
        ).otherwise(F.col("cells")),
    )


def cell_map(names: Column, cells: Column) -> Column:
    """A map from header name to the record's cell; short records map to null."""
    pad = F.array_repeat(F.lit(None).cast("string"), F.greatest(F.size(names) - F.size(cells), F.lit(0)))
    return F.map_from_arrays(names, F.slice(F.concat(cells, pad), 1, F.size(names)))


def folder_names(headers: DataFrame) -> DataFrame:
    """Per folder, every header name of its files in first-seen order.

    First seen means by file path, then by position in the header.
    """
    cells = headers.select("folder", "file_path", F.posexplode("names").alias("pos", "name"))
    first = cells.groupBy("folder", "name").agg(F.min(F.struct("file_path", "pos")).alias("at"))
    return first.groupBy("folder").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("at", "name"))), lambda s: s["name"]
        ).alias("folder_names")
    )


_BAD = "_malformed"


def _survey(spark: SparkSession, root: str, options: dict) -> list:
    """Per file: its path, first line, and whether quoted cells hold line breaks, there and anywhere.

    A quoted line break leaves an odd number of quotes on the lines around it.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    order = F.struct(F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("id"))
    lines = spark.read.options(**options).text(root).select(
        F.col("_metadata.file_path").alias("path"), order.alias("order"), "value", (quotes % 2 == 1).alias("open"))
    first = F.min_by(F.struct("value", "open"), "order")
    return lines.groupBy("path").agg(first.alias("first"), F.bool_or("open").alias("breaks")).collect()


def decoded_path(path: Column) -> Column:
    """A file's path as the file system shows it; a plus sign stands for itself."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_csv_files(spark: SparkSession, root: str, glob: str = "**/*.csv") -> DataFrame:
    """Read real CSV files below ``root`` as records (file_path, record_no, cells).

    ``record_no`` 0 is a file's header; the others follow in file order, blank
    lines left out.  ``file_path`` is relative to ``root``, e.g.
    ``b007/Sold202602.csv``.  A glob without ``**/`` stays directly in ``root``.

    Spark's CSV reader does the reading.  It needs the number of columns, so
    files with headers of the same width are one scan.  Large files are split
    between tasks, except where quoted cells hold line breaks; such a file is
    read by one task, record by record.  The records are stored once, as
    every use of them needs each file's header as well.
    """
    options = {"pathGlobFilter": glob.split("/")[-1], "recursiveFileLookup": str(glob.startswith("**")).lower()}
    scans: dict[tuple[int, bool], list[str]] = {}
    for r in _survey(spark, root, options):
        path = re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(r["path"]))
        if r["first"]["open"]:  # the header itself holds a line break
            width = len(spark.read.options(**CELL_OPTIONS, **WITH_BREAKS).csv(path).columns)
        else:
            width = len(next(csv.reader([r["first"]["value"]]), [])) or 1
        scans.setdefault((width, r["breaks"]), []).append(path)
    found = spark.createDataFrame([], "path string, start long, id long, cells array<string>")
    for (width, breaks), paths in sorted(scans.items()):
        names = [f"c{i}" for i in range(width)]
        schema = T.StructType([T.StructField(n, T.StringType()) for n in [*names, _BAD]])
        rows = (
            spark.read.options(**CELL_OPTIONS, **(WITH_BREAKS if breaks else {}), columnNameOfCorruptRecord=_BAD)
            .schema(schema).csv(paths)
        )
        if breaks:
            # Lines end at their LF, which keeps each CR within quotes; the one before the LF is left at the last cell.
            rows = rows.withColumns({c: F.regexp_replace(c, r"\r?\n?$", "") for c in (names[-1], _BAD)})
        # Records with more or fewer cells than the header come with their text.
        cells = F.when(F.col(_BAD).isNull(), F.array(*[F.coalesce(F.col(n), F.lit("")) for n in names])) \
            .otherwise(parse_csv_record(F.col(_BAD)))
        rows = rows.where(~F.col(_BAD).eqNullSafe(""))  # blank lines
        found = found.union(rows.select("_metadata.file_path", "_metadata.file_block_start", F.lit(0), cells))
    found = stored(found.withColumn("id", F.monotonically_increasing_id()), "csv-records")
    splits = found.groupBy("path", "start").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    base = root.rstrip("/").split(":", 1)[-1].lstrip("/")
    relative = F.regexp_replace(decoded_path(F.col("path")), "^.*?" + re.escape(base) + "/", "")
    shift = F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")
    # Kept as a table: Spark then knows how small it is, and the records, which have few paths, aren't shuffled by them.
    splits = stored(splits.select("path", "start", relative.alias("file_path"), shift.alias("shift")), "csv-splits")
    return found.join(splits, ["path", "start"]).select("file_path", (F.col("id") + F.col("shift")).alias("record_no"), "cells")
