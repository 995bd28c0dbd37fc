"""Hard negatives: rows of another label that score nearly as high as a positive.

For each anchor and positive the wanted negatives lie in a window of scores
whose upper limit follows from the positive's score.  The upper limits of an
anchor's positives split the scores into disjoint slots.  Tasks keep the best
rows of each slot; joining slots from a limit downwards then answers every
window, however much the windows overlap.

Anchors are compared with all rows in blocks: a task holds one group of
anchors and lets a stripe of the rows pass by, so it needs the same memory at
any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.llm.tables import saved
from lotline.llm.vectors import longest, matrix
from lotline.session import ship_package

ANCHORS_PER_GROUP = 4096
ROWS_PER_STRIPE = 1 << 20
_ROWS_PER_BLOCK = 512
_BLOCK = "id long, labels binary, ids binary, vectors binary"
_FOUND = pa.schema([("anchor_id", pa.int64()), ("slot", pa.int32()), ("score", pa.int64()), ("id", pa.int64())])


def _packed(rows: DataFrame, size: int, most: int) -> DataFrame:
    """Blocks of ``most`` rows (id, label, vector), each named by its first identifier."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for k in range(0, batch.num_rows, most):
                ids, labels, vectors = batch.slice(k, most).columns
                values = matrix(vectors, size)
                # A signed type that holds x also holds -x - 1, but not always -x.
                kind = np.result_type(np.min_scalar_type(values.min(initial=-1)), np.min_scalar_type(-values.max(initial=0) - 1))
                out.append((ids[0].as_py(), labels.to_numpy().tobytes(), ids.to_numpy().tobytes(), values.astype(kind).tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["id", "labels", "ids", "vectors"])

    return rows.select("id", "label", "vector").mapInArrow(run, _BLOCK)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; doubles are faster and exact below 2 ** 53."""
    largest = lambda x: max(-float(x.min(initial=0)), float(x.max(initial=0)))
    most = largest(a) * largest(b) * a.shape[1]
    kind = np.float64 if most < 2**53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


class _Group:
    """A group of anchors with the best rows that they have met, by slot."""

    def __init__(self, anchors: list[dict], size: int, same_label: bool, keep: int) -> None:
        self.ids, self.labels, self.vectors = _unpacked(anchors, size)
        self.same_label, self.keep = same_label, keep
        slots = max(len(a["limits"]) for a in anchors)
        least = np.iinfo(np.int64).min
        self.limits = np.array([a["limits"] + [least] * (slots - len(a["limits"])) for a in anchors])
        self.worst = np.full(self.limits.shape, least)  # the lowest score that may still enter a slot
        self.cells = self.scores = self.found = np.zeros(0, np.int64)

    def meet(self, block: dict, size: int) -> None:
        ids, labels, vectors = _unpacked([block], size)
        scores = _product(self.vectors, vectors)
        slot = np.full(scores.shape, -1)
        for limits in self.limits.T:
            slot += scores <= limits[:, None]
        fits = (slot >= 0) & ((labels == self.labels[:, None]) == self.same_label) & (ids != self.ids[:, None])
        fits &= scores >= np.take_along_axis(self.worst, np.maximum(slot, 0), 1)
        anchor, row = np.nonzero(fits)
        cells = np.append(self.cells, anchor * self.limits.shape[1] + slot[anchor, row])
        scores = np.append(self.scores, scores[anchor, row])
        found = np.append(self.found, ids[row])
        order = np.lexsort((found, -scores, cells))
        cells, scores, found = cells[order], scores[order], found[order]
        rank = np.arange(len(cells)) - np.searchsorted(cells, cells)
        self.worst.reshape(-1)[cells[rank == self.keep - 1]] = scores[rank == self.keep - 1]
        self.cells, self.scores, self.found = (x[rank < self.keep] for x in (cells, scores, found))

    def result(self) -> pa.RecordBatch:
        anchor, slot = np.divmod(self.cells, self.limits.shape[1])
        columns = (self.ids[anchor], slot.astype(np.int32), self.scores, self.found)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=_FOUND)


def _unpacked(blocks: list[dict], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Identifiers, labels and vectors of all rows of the blocks."""
    ids, labels = (np.concatenate([np.frombuffer(b[c], np.int64) for b in blocks]) for c in ("ids", "labels"))
    vectors = []
    for b in blocks:
        rows = len(b["ids"]) // 8
        width = len(b["vectors"]) // max(1, rows * size)
        vectors.append(np.frombuffer(b["vectors"], f"i{width or 1}").reshape(rows, size))
    return ids, labels, np.concatenate(vectors)


def _best(rows: DataFrame, anchors: DataFrame, size: int, stripes: int, groups: int, same_label: bool, keep: int) -> DataFrame:
    """For each anchor and slot, the ``keep`` best rows (anchor_id, slot, score, id).

    ``anchors`` have their upper limits, falling; slot k holds scores of at
    most limit k that are above the next one.
    """
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    name = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    sides = (
        anchors.withColumn("stripe", every(stripes)).withColumn("groups", name(groups)),
        rows.withColumn("limits", F.lit(None).cast("array<long>")).withColumn("stripe", name(stripes)).withColumn("groups", every(groups)),
    )
    both = sides[0].unionByName(sides[1]).withColumn("is_row", F.col("limits").isNull())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, group = None, [], None
        for batch in batches:
            for r in batch.to_pylist():
                if (r["groups"], r["stripe"]) != now:
                    if group:
                        yield group.result()
                    now, held, group = (r["groups"], r["stripe"]), [], None
                if not r["is_row"]:
                    held.append(r)
                elif held:
                    group = group or _Group(held, size, same_label, keep)
                    group.meet(r, size)
        if group:
            yield group.result()

    keys = ("groups", "stripe")
    found = both.repartition(*keys).sortWithinPartitions(*keys, "is_row").mapInArrow(run, "anchor_id long, slot int, score long, id long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_column: str,
    label_column: str,
    vector_column: str,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
) -> DataFrame:
    """For each anchor and positive, the best rows of another label within a window of scores.

    A score is the inner product of two vectors of whole numbers (array<bigint>)
    and must fit into 64 bits.  An anchor's positives are the ``positives``
    other rows of its label that score highest.  A positive's negatives are the
    ``negatives`` highest of the rows of other labels whose score lies between
    ``low_percent`` and ``high_percent`` of the positive's.  Equal scores go by
    the smaller identifier.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  Anchors without positives, and positives without
    negatives, have no rows.  Rows without identifier, label or vector take no
    part; of rows with the same identifier one does.  A shorter vector is
    filled up with zeros.  Further columns are ignored.
    """
    spark = rows.sparkSession
    ship_package(spark, "lotline")
    own = {"id": F.col(id_column).cast("long"), "label": F.col(label_column).cast("long"), "vector": F.col(vector_column)}
    whole = rows.select(*[c.alias(n) for n, c in own.items()], F.coalesce(is_anchor, F.lit(False)).alias("anchor")).dropna()
    whole = saved(whole.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("r")).select("id", "r.*"), "vectors")
    size = longest(whole, "vector")
    count, chosen = whole.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    groups = max(1, -(-chosen // ANCHORS_PER_GROUP))
    stripes = max(1, -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // groups), -(-count // ROWS_PER_STRIPE))
    blocks, anchors = _packed(whole, size, _ROWS_PER_BLOCK), _packed(whole.where("anchor"), size, 1)

    top = anchors.withColumn("limits", F.array(F.lit((1 << 63) - 1)))
    percent = lambda p, rounded: rounded(F.col("positive_score").cast("decimal(20,0)") * p / 100).cast("long")
    wanted = saved(
        _best(blocks, top, size, stripes, groups, True, positives)
        .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        .withColumns({"low": percent(low_percent, F.ceil), "high": percent(high_percent, F.floor)}),
        "positives",
    )
    limits = wanted.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_set("high"), False).alias("limits"))
    best = _best(blocks, anchors.join(limits, "id"), size, stripes, groups, False, negatives)
    falling = F.sort_array(F.collect_list(F.struct("slot", (-F.col("score")).alias("minus"), "id", "score")))
    slots = best.groupBy("anchor_id").agg(falling.alias("slots")).join(limits.withColumnRenamed("id", "anchor_id"), "anchor_id")
    below = F.filter("slots", lambda r: r["slot"] >= F.array_position("limits", F.col("high")) - 1)
    within = F.filter(F.slice(below, 1, negatives), lambda r: r["score"] >= F.col("low"))
    return (
        wanted.join(slots, "anchor_id")
        .select("anchor_id", "positive_id", "positive_score", F.posexplode(within).alias("place", "r"))
        .select(
            "anchor_id", "positive_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("r.id").alias("negative_id"),
            "positive_score", F.col("r.score").alias("negative_score"),
        )
    )
