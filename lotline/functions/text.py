"""Cell text expressions: rendering typed values, parsing CSV records and cells.

Everything here returns a ``Column`` built from Spark's built-in functions, so
the work runs inside whole-stage code generation (or as JVM higher-order
functions) and never in a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The missing-value tokens that a pandas ``read_csv`` with default options
# turns into NaN; matched exactly, so " NA" or "na" stay text.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# One CSV cell after a leading comma: a quoted cell with doubled quotes, or an
# unquoted run without commas.  Possessive quantifiers keep the Java regex
# linear and free of deep backtracking on long cells.
_CELL_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

_INTEGER = r"^[+-]?[0-9]+(\.0+)?$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# --------------------------------------------------------------------------
# CSV records
# --------------------------------------------------------------------------

def split_csv_record(text: Column | str) -> Column:
    """Split one CSV record (no line end) into its raw cells, quotes kept.

    An empty record gives an empty array; ``a,,b`` gives three cells.
    """
    t = _c(text)
    return F.when(t == "", F.array().cast("array<string>")).otherwise(
        F.regexp_extract_all(F.concat(F.lit(","), t), F.lit(_CELL_PATTERN), 1)
    )


def unquote_cell(cell: Column) -> Column:
    """Remove a cell's outer quotes and undo doubled quotes inside them."""
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = F.replace(F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(cell)


def parse_csv_record(text: Column | str) -> Column:
    """Cells of one CSV record as parsed text: unquoted, line breaks kept."""
    return F.transform(split_csv_record(text), unquote_cell)


def dedupe_names(names: Column) -> Column:
    """Make repeated header names addressable: the k-th repeat of ``a`` is ``a.k``."""
    def one(x, i):
        earlier = F.size(F.filter(F.slice(names, 1, i), lambda y: y == x))
        return F.when(earlier == 0, x).otherwise(F.concat(x, F.lit("."), earlier.cast("string")))
    return F.transform(names, one)


def base_name(name: Column) -> Column:
    """The name a deduplicated header name came from (``City.1`` -> ``City``)."""
    return F.regexp_replace(name, r"\.[0-9]+$", "")


def null_token(cell: Column, tokens: list[str] | None = None) -> Column:
    """Null when the cell is one of the missing-value tokens (default: all 19), else the cell."""
    return F.when(cell.isin(NULL_TOKENS if tokens is None else tokens), F.lit(None).cast("string")) \
        .otherwise(cell)


# --------------------------------------------------------------------------
# Parsing cell text as a declared type
# --------------------------------------------------------------------------

def parse_bigint(cell: Column) -> Column:
    """Integer text, where ``3.0`` counts as 3; anything else (or overflow) is null."""
    digits = F.regexp_extract(cell, r"^([+-]?[0-9]+)(\.0+)?$", 1)
    return F.when(cell.rlike(_INTEGER), _try_cast(digits, "bigint"))


def parse_double(cell: Column) -> Column:
    """Decimal or exponent number text as a double; anything else is null."""
    return F.when(cell.rlike(_NUMBER), _try_cast(cell, "double"))


def parse_boolean(cell: Column) -> Column:
    """``True`` or ``False`` exactly; anything else is null."""
    return F.when(cell == "True", F.lit(True)).when(cell == "False", F.lit(False))


def parse_date(cell: Column) -> Column:
    """A valid ``yyyy-mm-dd`` date; anything else is null."""
    return F.when(cell.rlike(_DATE), F.try_to_date(cell, "yyyy-MM-dd"))


def parses_as(cell: Column, spark_type: str) -> Column:
    """True when the cell text parses as the type (strings always do)."""
    if spark_type == "string":
        return F.lit(True)
    return parse_cell(cell, spark_type).isNotNull()


def parse_cell(cell: Column, spark_type: str) -> Column:
    """Parse CSV cell text as ``spark_type``; unparseable text is null."""
    if spark_type == "bigint":
        return parse_bigint(cell)
    if spark_type == "double":
        return parse_double(cell)
    if spark_type == "boolean":
        return parse_boolean(cell)
    if spark_type == "date":
        return parse_date(cell)
    return cell


def _try_cast(col: Column, spark_type: str) -> Column:
    return col.try_cast(spark_type)


# --------------------------------------------------------------------------
# Rendering typed values as cell text
# --------------------------------------------------------------------------

# A DecimalFormat pattern: at least one fraction digit, up to the 340 a double
# can need, no grouping.  DecimalFormat uses the JDK's shortest-digit double
# conversion, so the text reads back as the same double.
_DOUBLE_PATTERN = "0.0" + "#" * 340


def render_double(d: Column) -> Column:
    """The shortest decimal text that reads back as ``d``, with a point, no exponent.

    ``12500000.0`` stays ``12500000.0`` where a cast to string gives ``1.25E7``.
    NaN and infinities keep Spark's text.
    """
    finite = ~(F.isnan(d) | d.isin(float("inf"), float("-inf")))
    return F.when(finite, F.call_function("format_number", d, F.lit(_DOUBLE_PATTERN))).otherwise(
        d.cast("string")
    )


def render_boolean(b: Column) -> Column:
    return F.when(b, F.lit("True")).when(~b, F.lit("False"))


def render_date(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def render_value(col: Column, spark_type: str) -> Column:
    """Render a typed value as the text a snapshot cell holds (null stays null)."""
    if spark_type == "double":
        return render_double(col)
    if spark_type == "boolean":
        return render_boolean(col)
    if spark_type == "date":
        return render_date(col)
    if spark_type == "bigint":
        return col.cast("string")
    return col.cast("string")


def render_cell(cell: Column, spark_type: str) -> Column:
    """Cast CSV cell text to its declared type and render it back as text."""
    if spark_type == "string":
        return cell
    return render_value(parse_cell(cell, spark_type), spark_type)


def render_cell_by_type(cell: Column, type_col: Column) -> Column:
    """``render_cell`` where the type is a per-row column (string when null)."""
    out = cell
    for t in ("double", "bigint", "boolean", "date"):
        out = F.when(type_col == t, render_cell(cell, t)).otherwise(out)
    return out
