"""Removing passages that an earlier document has already.

Every string of ``length`` bytes is a window.  A window is dealt to a task by
its minimizer, the smallest hash among the short strings in it: equal windows
have the same one, and so have most neighbouring windows, which travel
together as one stretch of text.  Each task sorts the windows it gets and
marks those that a document with a smaller identifier has as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructField, StructType

from lotline.llm.tables import saved
from lotline.llm.words import _BYTE_VALUES, _POWERS, chunks, mixed, text_bytes
from lotline.session import ship_package

LENGTH = 50
_SEED = 8  # bytes of the strings that minimizers are picked from
#: Bytes of text whose windows lie in one part.
BYTES_PER_PART = 1 << 22
_BLOCK = 1 << 14
_STRETCHES = pa.schema([("part", pa.int32()), ("numbers", pa.binary()), ("text", pa.binary())])
_ZSTD = pa.Codec("zstd", compression_level=6)
_SPANS = pa.schema([("id", pa.int64()), ("key", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def _in_blocks(of: Callable, data: np.ndarray, length: int) -> np.ndarray:
    """``of`` every window, for so many at a time that the processor's cache holds them."""
    out = np.empty(max(len(data) - length + 1, 0), np.uint64)
    for k in range(0, len(out), _BLOCK):
        out[k : k + _BLOCK] = of(data[k : k + _BLOCK + length - 1], length)
    return out


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """The hash of each string of ``length`` bytes."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    up, down = _POWERS.upto(len(data))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUES[data] * up[: len(data)])])
    return mixed((sums[length:] - sums[:-length]) * down[: len(data) - length + 1])


def _minimizers(data: np.ndarray, length: int) -> np.ndarray:
    """The smallest hash of a short string within each window."""
    least, width, span = _hashes(data, _SEED), 1, length - _SEED + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    return np.minimum(least[: len(least) - (span - width)], least[span - width :])


def _packed(values: np.ndarray) -> bytes:
    """Zstandard halves what the shuffle's own codec would leave; the length goes first."""
    return values.nbytes.to_bytes(8, "little") + _ZSTD.compress(values.tobytes(), asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(_ZSTD.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True), np.uint8)


def _packed_numbers(*columns: np.ndarray) -> bytes:
    """Equal-sized columns of integers, all first bytes before all second ones, which compresses well."""
    return _packed(np.ascontiguousarray(np.concatenate(columns).astype(np.int64).view(np.uint8).reshape(-1, 8).T))


def _unpacked_numbers(data: bytes) -> np.ndarray:
    """Identifiers, keys, starts and sizes, a row of the array each."""
    return np.ascontiguousarray(_unpacked(data).reshape(8, -1).T).view(np.int64).reshape(4, -1)


class _Met:
    """Stretches that a task has met more than once, with the smallest identifier that had each."""

    def __init__(self) -> None:
        self.hashes, self.least = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def later(self, hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Which stretches a smaller identifier had as well, here or before."""
        found, group, held = np.unique(hashes, return_inverse=True, return_counts=True)
        least = np.full(len(found), np.iinfo(np.int64).max)
        np.minimum.at(least, group, ids)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
            before = self.hashes[at] == found
            least[before] = np.minimum(least[before], self.least[at[before]])
            held[before] += 1
        again = held > 1
        self.hashes, at = np.unique(np.concatenate([found[again], self.hashes]), return_index=True)
        self.least = np.concatenate([least[again], self.least])[at]
        return ids > least[group]


def _stretches(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Stretches by part, and without text the spans that are known to be repeated already.

    Of equal stretches in a task, only those of the smallest identifier travel,
    so a passage that most documents have costs no part more than a few rows a task.
    """
    met = _Met()
    for batch in batches:
        for a, b in chunks(batch.column(2), 1 << 21):
            data, begins = text_bytes(batch.column(2).slice(a, b - a))
            if len(data) < length:
                continue
            least = _in_blocks(_minimizers, data, length)
            owners = np.repeat(np.arange(b - a, dtype=np.int32), np.diff(begins))
            inside = owners[: len(least)] == owners[length - 1 :]
            new = np.ones(len(least), bool)
            new[1:] = (least[1:] != least[:-1]) | ~inside[:-1]
            firsts = np.flatnonzero(new & inside)
            # A stretch ends before the next one or before the first window that leaves its text.
            stops = np.flatnonzero(np.append(new | ~inside, True))
            sizes = stops[np.searchsorted(stops, firsts, "right")] - firsts + length - 1
            who = owners[firsts]
            ids, keys = batch.column(0).to_numpy()[a:b], batch.column(1).to_numpy()[a:b]
            places = (firsts - begins[who]).astype(np.int64)
            numbers = lambda at, n: _packed_numbers(ids[who[at]], keys[who[at]], places[at], n)

            rows = []
            # Stretches with the same sum have the same windows.
            hashes = np.where(inside, _in_blocks(_hashes, data, length), np.uint64(0))
            sums = np.add.reduceat(hashes, firsts) if len(firsts) else hashes[:0]
            later = met.later(sums, ids[who])
            if later.any():
                # A text's stretches follow each other without a gap, so runs of them are single spans.
                at = np.flatnonzero(later)
                begin = np.append(True, (np.diff(at) > 1) | (np.diff(who[at]) > 0))
                last = at[np.append(begin[1:], True)]
                at = at[begin]
                rows.append((int(ids[0] % parts), numbers(at, places[last] + sizes[last] - places[at]), None))
            left = np.flatnonzero(~later)
            part = (mixed(least[firsts[left]]) % np.uint64(parts)).astype(np.int64)
            order = left[np.argsort(part, kind="stable")]
            edges = np.searchsorted(np.sort(part), np.arange(parts + 1))
            for k in np.flatnonzero(np.diff(edges)).tolist():
                at = order[edges[k] : edges[k + 1]]
                n = sizes[at]
                text = data[np.repeat(firsts[at] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
                rows.append((k, numbers(at, n), _packed(text)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), _STRETCHES)], schema=_STRETCHES
                )


def _spans(rows: list[dict], length: int) -> Iterator[pa.RecordBatch]:
    """All repeated spans among the rows of one part."""
    for r in rows:
        if r["text"] is None:
            ids, keys, starts, sizes = _unpacked_numbers(r["numbers"])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, keys, starts, starts + sizes)], schema=_SPANS)
    if rows := [r for r in rows if r["text"] is not None]:
        yield _repeated(rows, length)


def _repeated(rows: list[dict], length: int) -> pa.RecordBatch:
    """Spans of one part's windows that a smaller identifier has as well."""
    ids, keys, starts, sizes = np.concatenate([_unpacked_numbers(r["numbers"]) for r in rows], axis=1)
    data = np.concatenate([_unpacked(r["text"]) for r in rows])
    windows = sizes - length + 1
    begins = np.cumsum(sizes) - sizes
    owners = np.repeat(np.arange(len(ids)), windows)
    within = np.arange(len(owners)) - np.repeat(np.cumsum(windows) - windows, windows)
    hashes = _in_blocks(_hashes, data, length)[begins[owners] + within]
    order = np.argsort(hashes)
    first = np.flatnonzero(np.append(True, hashes[order[1:]] != hashes[order[:-1]]))
    least = np.repeat(np.minimum.reduceat(ids[owners[order]], first), np.diff(np.append(first, len(order))))
    marked = np.sort(order[ids[owners[order]] > least])
    owner, place = owners[marked], starts[owners[marked]] + within[marked]
    begin = np.ones(len(marked), bool)
    begin[1:] = (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)
    at = np.flatnonzero(begin)
    ends = np.append(at[1:], len(marked)) - 1 if len(at) else at
    columns = (ids[owner[at]], keys[owner[at]], place[at], place[ends] + length)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=_SPANS)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """What is left of each text without the passages of documents with smaller identifiers.

    Texts are UTF-8 bytes; every window of ``length`` bytes that also starts
    in a document with a smaller identifier is removed, judged on the input.
    Returns ``id_column``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept_sha256`` (of the remaining bytes, joined).

    Identifiers are integers; null counts as the largest.  A null text is
    empty.  Rows with the same identifier do not remove each other's text.
    Further columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark, "lotline")
    identifier = F.coalesce(F.col(id_column).cast("long"), F.lit((1 << 63) - 1))
    rows = docs.select(F.col(id_column).alias("own"), identifier.alias("id"), F.col(text_column).alias("text"))
    # Where an identifier repeats, the text's hash tells its rows apart.
    shared = saved(rows.groupBy("id").count().where("count > 1").select("id", F.lit(True).alias("shared")), "shared-identifiers")
    rows = rows.join(shared, "id", "left").withColumn("key", F.when(F.col("shared"), F.xxhash64("text")).otherwise(0))
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text_column)), F.lit(0))).first()[0]
    parts = max(8 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // BYTES_PER_PART)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if held and row["part"] != part:
                    yield from _spans(held, length)
                    held = []
                part = row["part"]
                held.append(row)
        if held:
            yield from _spans(held, length)

    deal = lambda batches: _stretches(batches, length, parts)
    dealt = rows.select("id", "key", "text").mapInArrow(deal, from_arrow_schema(_STRETCHES))
    spans = dealt.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(mark, from_arrow_schema(_SPANS))
    cuts = spans.groupBy("id", "key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    result = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    schema = StructType([StructField("id", docs.schema[id_column].dataType), *StructType.fromDDL(result)])
    arrow = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data, runs = (text.as_py() or "").encode(), []
                for span in sorted((s["start"], s["end"]) for s in spans.as_py() or []):
                    if runs and span[0] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], span[1])
                    else:
                        runs.append(list(span))
                digest, done = hashlib.sha256(), 0
                for start, end in [*runs, (len(data), len(data))]:
                    digest.update(data[done:start])
                    done = end
                found.append((len(data), sum(e - s for s, e in runs), len(runs), digest.hexdigest()))
            if found:
                columns = [pa.array(c, f.type) for c, f in zip(zip(*found), list(arrow)[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).cast(arrow.field(0).type), *columns], schema=arrow)

    return rows.join(cuts, ["id", "key"], "left").select("own", "text", "spans").mapInArrow(cut, schema).withColumnRenamed("id", id_column)
