"""Fitting records to the fixed snapshot layouts.

``conform`` gives a frame exactly the layout's fields and types (absent
fields become typed nulls, extra fields drop); ``rendered`` turns every field
into its cell text; ``export_layout`` orders the cells as the header does,
repeating a doubled name; ``to_long`` unpivots to one row per field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.text import render_value


def select_fields(names: list[str]) -> list[str]:
    """Trim a requested field list and keep each name once, in first-seen order."""
    out: dict[str, None] = {}
    for n in names:
        n = n.strip()
        if n:
            out.setdefault(n, None)
    return list(out)


def conform(df: DataFrame, fields: list[str], types: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Project ``df`` onto ``fields`` with their declared types.

    A field the frame lacks becomes a typed null; fields outside the layout
    are dropped; nothing is renamed or recomputed.  ``keep`` columns (keys,
    provenance) are carried in front.
    """
    have = set(df.columns)
    cols = [F.col(k) for k in (keep or [])]
    for f in fields:
        t = types[f]
        c = F.col(f"`{f}`") if f in have else F.lit(None)
        cols.append(c.cast(t).alias(f) if f not in have or dict(df.dtypes).get(f) != t else c.alias(f))
    return df.select(*cols)


def rendered(df: DataFrame, fields: list[str], types: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Every field as its cell text (null stays null), keys in front."""
    return df.select(*[F.col(k) for k in (keep or [])],
                     *[render_value(F.col(f"`{f}`"), types[f]).alias(f) for f in fields])


def export_layout(df: DataFrame, header: list[str], keep: list[str] | None = None) -> DataFrame:
    """Columns in header order; a name listed twice is emitted twice with the same value."""
    return df.select(*[F.col(k) for k in (keep or [])], *[F.col(f"`{h}`").alias(h) for h in header])


def to_long(df: DataFrame, ids: list[str], fields: list[str], name: str = "field", value: str = "value") -> DataFrame:
    """One row per input row and field: ``ids..., field, value`` (text)."""
    return df.unpivot(ids, [F.col(f"`{f}`").alias(f) for f in fields], name, value)


def header_cells_long(df: DataFrame, ids: list[str], header: list[str]) -> DataFrame:
    """One row per input row and header cell: ``ids..., cell (1-based), field, value``.

    The second occurrence of a doubled name is called ``<name>.1``.
    """
    seen: dict[str, int] = {}
    entries = []
    for i, h in enumerate(header, start=1):
        k = seen.get(h, 0)
        seen[h] = k + 1
        entries.append(F.struct(F.lit(i).alias("cell"), F.lit(h if k == 0 else f"{h}.{k}").alias("field"),
                                F.col(f"`{h}`").alias("value")))
    return df.select(*ids, F.inline(F.array(*entries)))
