"""Landed responses of the paged OData feed, one row per page fetch.

A landed page is ``(page_id, source, feed, slice, page_no, request_url,
status, fetched_at, body)``.  A status-200 body is JSON with a ``value``
array of records and, unless it is the last page, an ``@odata.nextLink``.

Bodies are parsed with ``from_json`` against the declared record schema, so
numbers keep their exact value (a key above 2^53 stays exact) and a value of
the wrong JSON kind becomes null instead of failing the page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline.layouts import SOLD_REQUEST, Layouts

NEXT_LINK = "@odata.nextLink"
PAGE_COLUMNS = ["page_id", "source", "feed", "slice", "page_no", "request_url", "status", "fetched_at"]

_SPARK = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
}


def page_schema(records: T.StructType) -> T.StructType:
    return T.StructType([
        T.StructField("value", T.ArrayType(records)),
        T.StructField(NEXT_LINK, T.StringType()),
    ])


_META_SCHEMA = T.StructType([
    T.StructField("value", T.ArrayType(T.StructType([T.StructField("ListingKey", T.StringType())]))),
    T.StructField(NEXT_LINK, T.StringType()),
])


def ok(status: Column | str = "status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s == 200, F.lit(False))


def page_meta(pages: DataFrame) -> DataFrame:
    """Per fetch: whether it succeeded, whether its body names a next link, the link, and its record count.

    Only successful bodies are parsed; the records themselves are not
    materialised here (a one-field schema is enough to count them).
    """
    parsed = F.when(ok(), F.from_json("body", _META_SCHEMA))
    keys = F.when(ok(), F.json_object_keys("body"))
    return pages.select(
        *PAGE_COLUMNS,
        ok().alias("ok"),
        F.coalesce(F.array_contains(keys, NEXT_LINK), F.lit(False)).alias("has_link"),
        parsed[NEXT_LINK].alias("next_link"),
        F.coalesce(F.size(parsed["value"]), F.lit(0)).cast("bigint").alias("n_records"),
    ).withColumn("n_records", F.greatest(F.col("n_records"), F.lit(0)))


def page_records(pages: DataFrame, layouts: Layouts, layout: str = SOLD_REQUEST,
                 keep: list[str] | None = None) -> DataFrame:
    """Unnest every successful page's ``value`` array into typed records.

    One row per record: the ``keep`` page columns (default: all page
    columns), ``position`` (1-based place in the array) and one column per
    layout field.  A missing or empty array gives no rows; links are not
    followed.
    """
    keep = PAGE_COLUMNS if keep is None else keep
    types = layouts.types(layout)
    fields = layouts.fields(layout)
    # The parser would turn any value into text, so text fields are read with the kind of their value.
    kinds = [T.StructField(f, T.VariantType() if types[f] == "string" else _SPARK[types[f]]) for f in fields]
    read = {"string": _text, "double": _number}
    return (
        pages.where(ok())
        .select(*keep, F.from_json("body", page_schema(T.StructType(kinds)), {"dateFormat": "yyyy-MM-dd"})["value"].alias("value"))
        .select(*keep, F.posexplode("value").alias("pos", "r"))
        .select(*keep, (F.col("pos") + 1).cast("int").alias("position"),
                *[read.get(types[f], lambda value: value)(F.col("r")[f]).alias(f) for f in fields])
    )


def _text(value: Column) -> Column:
    """The text of a JSON value that is one; numbers, flags, objects and arrays in its place are null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _number(value: Column) -> Column:
    """JSON has no number that is not finite; the parser makes one of texts such as "NaN"."""
    return F.when(F.abs(value) < float("inf"), value)


def slice_start(slice_col: Column | str = "slice") -> Column:
    """The first date of a ``yyyy-mm-dd/yyyy-mm-dd`` slice."""
    s = F.col(slice_col) if isinstance(slice_col, str) else slice_col
    return F.to_date(F.substring_index(s, "/", 1), "yyyy-MM-dd")


def slice_end(slice_col: Column | str = "slice") -> Column:
    """The second date of a ``yyyy-mm-dd/yyyy-mm-dd`` slice, the first one after it."""
    s = F.col(slice_col) if isinstance(slice_col, str) else slice_col
    return F.to_date(F.substring_index(s, "/", -1), "yyyy-MM-dd")
