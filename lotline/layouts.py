"""Fixed field layouts of the property snapshots.

A layout is an ordered list of ``(field, spark_type)`` cells.  Three layouts
exist: ``sold`` (79 header cells), ``listing`` (81 header cells, 11 names
written twice) and ``sold_request`` (the 80 fields the sold extract asks the
feed for).  They are read from a small ``field_layouts`` table
(layout, position, field, spark_type) because every projection in the jobs
is built from them; the table holds a few hundred rows, so it is collected
once to the driver as plan metadata, never as data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SOLD = "sold"
LISTING = "listing"
SOLD_REQUEST = "sold_request"

SPARK_TYPES = ("string", "double", "bigint", "boolean", "date")


@dataclass(frozen=True)
class Layouts:
    """Ordered cells per layout: ``{layout: [(field, spark_type), ...]}``."""

    cells: dict[str, list[tuple[str, str]]]

    def header(self, layout: str) -> list[str]:
        """The header cells of a layout, repeats included, in order."""
        return [f for f, _ in self.cells[layout]]

    def fields(self, layout: str) -> list[str]:
        """Distinct trimmed field names of a layout in first-seen order."""
        seen: dict[str, None] = {}
        for f, _ in self.cells[layout]:
            seen.setdefault(f.strip(), None)
        return list(seen)

    def types(self, layout: str) -> dict[str, str]:
        """Field name -> spark type for a layout (first occurrence wins)."""
        out: dict[str, str] = {}
        for f, t in self.cells[layout]:
            out.setdefault(f.strip(), t)
        return out

    def all_types(self) -> dict[str, str]:
        """Field name -> spark type over every layout."""
        out: dict[str, str] = {}
        for layout in (SOLD_REQUEST, SOLD, LISTING):
            for f, t in self.types(layout).items():
                out.setdefault(f, t)
        for layout in self.cells:
            for f, t in self.types(layout).items():
                out.setdefault(f, t)
        return out

    def ddl(self, layout: str) -> str:
        """A Spark DDL struct string of the layout's distinct fields."""
        types = self.types(layout)
        return ", ".join(f"`{f}` {types[f]}" for f in self.fields(layout))


def layouts_from_frame(df: DataFrame) -> Layouts:
    """Collect a ``field_layouts`` frame; copies of a (layout, position) count once."""
    rows = (
        df.select("layout", "position", "field", "spark_type")
        .dropDuplicates(["layout", "position"])
        .orderBy("layout", "position")
        .collect()
    )
    cells: dict[str, list[tuple[str, str]]] = {}
    for r in rows:
        t = r["spark_type"].strip().lower()
        if t not in SPARK_TYPES:
            raise ValueError(f"unknown spark type {t!r} for field {r['field']!r}")
        cells.setdefault(r["layout"], []).append((r["field"], t))
    return Layouts(cells)


def load_layouts(spark: SparkSession, path: str) -> Layouts:
    """Read the ``field_layouts`` parquet table at ``path``."""
    return layouts_from_frame(spark.read.parquet(path))


def type_map_column(types: dict[str, str]):
    """A literal map column field -> spark type, for per-cell lookups."""
    kv = []
    for k, v in types.items():
        kv += [F.lit(k), F.lit(v)]
    return F.create_map(*kv) if kv else F.create_map().cast("map<string,string>")
