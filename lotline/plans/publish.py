"""Publishing combined sales as a typed table with one row per property sold.

Records that can't be used are set aside with the reasons and their original
text.  Of a folder's usable records of the same property, the last in source
order is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.text import base_name, null_token, parse_cell, parses_as
from lotline.layouts import Layouts, type_map_column
from lotline.plans.combine import RESIDENTIAL, SOLD_FILES, aligned_pairs, stack_by_name
from lotline.session import stored

PLACE = ["folder", "file_path", "record_no"]


def publish_sales(spark: SparkSession, records: DataFrame, layouts: Layouts, out_dir: str,
                  category: str = RESIDENTIAL) -> DataFrame:
    """Write ``<out_dir>/published`` and ``<out_dir>/quarantined``, each whole; return each record's outcome.

    Reasons to set a record aside: no_key, no_close_date, no_price (none above
    0) and bad_cell (a cell that does not parse as its field's type).
    """
    stacked, names = stack_by_name(records, SOLD_FILES)
    every, types = type_map_column(layouts.all_types()), layouts.types(SOLD_FILES.layout)
    rows = stacked.where(F.col("category") == category).join(names, "folder")

    def bad(pair):
        kind, cell = F.try_element_at(every, base_name(pair["field"])), null_token(pair["cell"])
        fails = [(kind == k) & ~parses_as(cell, k) for k in ("double", "bigint", "boolean", "date")]
        return cell.isNotNull() & (fails[0] | fails[1] | fails[2] | fails[3])

    value = lambda field: parse_cell(null_token(F.try_element_at("by_name", F.lit(field))), types[field])
    price = value("ClosePrice")
    rows = rows.select(*PLACE, F.map_from_arrays("folder_names", "cells").alias("by_name"),
                       F.exists(aligned_pairs(F.col("folder_names"), F.col("cells")), bad).alias("bad"))
    reasons = F.array_compact(F.array(
        F.when(F.col("bad"), "bad_cell"), F.when(value("CloseDate").isNull(), "no_close_date"),
        F.when(value("ListingKey").isNull(), "no_key"), F.when(price.isNull() | (price <= 0), "no_price")))
    judged = stored(rows.select(*PLACE, "by_name", value("ListingKey").alias("key"), reasons.alias("reasons")), "judged-sales")
    usable = judged.where(F.size("reasons") == 0)
    last = usable.groupBy("folder", "key").agg(F.max(F.struct("file_path", "record_no")).alias("last"))
    last = last.select("last.*", F.lit("published").alias("outcome"))
    outcome = F.when(F.size("reasons") > 0, "quarantined").otherwise(F.coalesce("outcome", F.lit("superseded"))).alias("outcome")
    placed = judged.join(last, ["file_path", "record_no"], "left")
    placed = stored(placed.select(*PLACE, "by_name", "reasons", outcome), "placed-sales")
    fields = [value(f).alias(f) for f in layouts.fields(SOLD_FILES.layout)]
    published = placed.where("outcome = 'published'").select(*PLACE, *fields)
    published.write.mode("overwrite").parquet(f"{out_dir}/published")
    aside = placed.where("outcome = 'quarantined'").select(*PLACE, "reasons", F.col("by_name").alias("cells"))
    aside.write.mode("overwrite").parquet(f"{out_dir}/quarantined")
    return placed.select(*PLACE, "reasons", "outcome")
