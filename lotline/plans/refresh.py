"""Bringing boards' snapshots up to date, and the combined files with them.

For months whose records changed after the snapshot was taken, the landed
feed pages give new snapshots.  They take the place of the old files; the
combined file of a folder is written again if its rows are different then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.period import period_label
from lotline.functions.text import parse_csv_record
from lotline.layouts import Layouts
from lotline.operators.chains import Chains, resolve
from lotline.plans.combine import RESIDENTIAL, Dataset, aligned_pairs, combine, stack_by_name, typed_cell
from lotline.plans.feed_extract import Feed, feed_extract, scoped_pages
from lotline.plans.roundtrip import read_written
from lotline.session import stored
from lotline.sources.csv_records import decoded_path, file_name_of, folder_of, glob_regex, is_board_folder
from lotline.sources.feed_pages import page_meta, slice_end, slice_start


def covered_months(chains: Chains) -> DataFrame:
    """The (source, period) pairs whose slices starting in the month are all complete and cover each of its days."""
    slices = chains.slices.withColumn("start", slice_start())
    month = ["source", F.trunc("start", "month").alias("month")]
    whole = slices.groupBy(*month).agg(F.bool_and("complete").alias("complete")).where("complete")
    day = F.explode(F.sequence("start", F.greatest("start", F.date_sub(slice_end(), 1)))).alias("day")
    days = slices.select(*month, day).where(F.trunc("day", "month") == F.col("month")).distinct()
    days = days.groupBy("source", "month").agg(F.count(F.lit(1)).alias("days")).where("days = dayofmonth(last_day(month))")
    return whole.join(days, ["source", "month"]).select("source", period_label(F.col("month")).alias("period"))


def parsed(records: DataFrame) -> DataFrame:
    """Landed snapshot records with their cells in place of the text, blank ones left out."""
    rows = records.where((F.col("text") != "") | (F.col("record_no") == 0))
    return rows.select("file_path", "record_no", parse_csv_record("text").alias("cells"))


def combined_digests(records: DataFrame, dataset: Dataset, layouts: Layouts, category: str) -> DataFrame:
    """Per folder a digest of each distinct combined row, with its number ``n``.

    Rows with the same typed values have the same digest, whatever the order of
    their columns and whether a column is empty or absent.  Folders without rows
    have a null digest with ``n`` 0.
    """
    stacked, names = stack_by_name(records, dataset)
    types = layouts.types(dataset.layout)
    typed = F.transform(aligned_pairs(F.col("folder_names"), F.col("cells")), lambda p: F.struct(
        p["field"].alias("field"), typed_cell(p["cell"], p["field"], types).alias("value")))
    filled = F.array_sort(F.filter(typed, lambda p: p["value"].isNotNull()))
    kept = stacked.where(F.col("category") == category).join(names, "folder")
    rows = kept.select("folder", F.sha2(F.to_json(filled), 256).alias("digest"))
    counts = rows.groupBy("folder", "digest").agg(F.count(F.lit(1)).alias("n"))
    return counts.union(names.select("folder", F.lit(None).cast("string"), F.lit(0).cast("long")))


def refresh_combined(
    spark: SparkSession,
    pages: DataFrame,
    records: DataFrame,
    layouts: Layouts,
    feed: Feed,
    dataset: Dataset,
    periods: list[str],
    out_dir: str,
    category: str = RESIDENTIAL,
) -> DataFrame:
    """Refresh the months ``periods`` of one dataset for every board, and combine again what has changed.

    Writes below ``out_dir``: the new snapshots
    (``snapshots/source=<board>/period=<yyyyMM>``), the combined file of each
    changed folder (``combined/...``), and ``_not_refreshed`` with the boards'
    months whose pages don't cover them.  Returns a row for each folder that
    has files: folder, refreshed months, rows_before, rows_after and whether
    the combined rows differ.
    """
    chains = resolve(page_meta(scoped_pages(pages, feed.name, periods)))
    ready = stored(covered_months(chains), "covered-months")
    flagged = F.array(*map(F.lit, periods)).cast("array<string>")
    boards = pages.select("source").distinct().withColumn("period", F.explode(flagged))
    boards.join(ready, ["source", "period"], "left_anti").write.mode("overwrite").parquet(f"{out_dir}/_not_refreshed")
    snapshots = f"{out_dir}/snapshots"
    feed_extract(spark, pages, layouts, feed, periods, snapshots, resolved=chains, only=ready)

    # The new snapshots take the names of the files that they replace, each with the name of its part.
    named = F.concat("source", F.lit("/" + dataset.pattern.split("*")[0]), "period")
    path = F.col("file_path")
    own = is_board_folder(folder_of(path)) & file_name_of(path).rlike(glob_regex(dataset.pattern))
    old = stored(parsed(records.where(own)), "old-records")
    new = old.join(ready.select(F.concat(named, F.lit(".csv")).alias("file_path")), "file_path", "left_anti")
    if not ready.isEmpty():
        written = read_written(spark, snapshots).withColumns({
            "source": decoded_path(F.regexp_extract(path, "source=([^/]*)/", 1)),
            "period": F.regexp_extract(path, "period=([0-9]{6})", 1),
        })
        # Months of an earlier run may lie there as well.
        written = written.join(ready, ["source", "period"], "left_semi")
        part = F.concat(named, F.lit("-"), F.regexp_extract(path, "[^/]*$", 0))
        new = new.unionByName(written.select(part.alias("file_path"), "record_no", "cells"))
    new = stored(new, "new-records")

    digests = [combined_digests(r, dataset, layouts, category).select("folder", "digest", *[
        F.when(F.lit(side == k), F.col("n")).otherwise(0).alias(c) for k, c in enumerate(("rows_before", "rows_after"))
    ]) for side, r in enumerate((old, new))]
    sums = [F.sum(c).alias(c) for c in ("rows_before", "rows_after")]
    per_row = digests[0].union(digests[1]).groupBy("folder", "digest").agg(*sums)
    changed = F.bool_or(F.col("rows_before") != F.col("rows_after")).alias("changed")
    folders = stored(per_row.groupBy("folder").agg(*sums, changed), "folder-changes")
    changed = [r["folder"] for r in folders.where("changed").collect()]
    if changed:
        combine(spark, new, layouts, dataset, f"{out_dir}/combined", category, folder_filter=F.col("folder").isin(changed))
    months = ready.groupBy(F.col("source").alias("folder")).agg(F.sort_array(F.collect_set("period")).alias("refreshed"))
    refreshed = F.coalesce("refreshed", F.array().cast("array<string>")).alias("refreshed")
    return folders.join(months, "folder", "left").select("folder", refreshed, "rows_before", "rows_after", "changed")
