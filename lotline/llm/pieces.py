"""SentencePiece encoding and decoding over a relational lattice of pieces.

Texts are cut into units between characters that stand side by side in no
piece, so no piece can cross a cut and the best paths of a text's units make up
its own.  A task segments each distinct unit of its texts once.  The unit's
substrings, up to the longest piece, are joined with the table of pieces; the
matches are the edges of a lattice, grouped by unit and end; and Spark's
``aggregate`` folds them, keeping the best path to each character (Viterbi).
In the task's stream of rows the units go before the texts that have them, so
that the paths are there when a text is put together.  Nothing is shuffled or
sent to the driver.  Long units seldom repeat and are segmented where they stand.

The model file gives the pieces.  A file of merges holds no probabilities, only
an order; there a piece counts as likely as its place says by Zipf's law.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from lotline.llm.words import _BYTE_VALUES, _POWERS, chunks, mixed, text_bytes
from lotline.session import ship_package

#: Longer units are segmented in place, so that a lattice and the dictionary stay small whatever the text.
UNIT_BYTES = 64
#: A task forgets the paths of units when it has met so many of them (some 50 bytes each), and begins anew.
UNITS_KEPT = 1_000_000
#: Bytes of units whose lattices are made at a time.
LATTICE_BYTES = 1 << 16
UNKNOWN_SCORE = -30.0
#: Scores are multiples of this, so their sums are exact and ties fall alike wherever a text is cut.
SCORE_STEP = 2.0**-24
_PAIR_BITS = 22


def _pairs(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of the characters before and after each place, from up to two bytes of each."""
    before, after = data[at - 1].astype(np.uint32), data[at].astype(np.uint32)
    pairs = before << np.uint32(16) | after << np.uint32(8)
    pairs |= np.where(before > 127, data[at - 2], 0).astype(np.uint32) << np.uint32(24)
    pairs |= np.where(after > 127, data[np.minimum(at + 1, len(data) - 1)], 0).astype(np.uint32)
    return (pairs * np.uint32(0x9E3779B1)) >> np.uint32(32 - _PAIR_BITS)


class Pairs:
    """Which two characters stand side by side in a piece.

    Two sets that agree on all the pairs of the pieces: by the bytes that
    meet, which settles ASCII, and by a hash.  Neither ever lacks a pair.
    """

    def __init__(self, texts: list[str]) -> None:
        data, begins = text_bytes(pa.array(texts, pa.string()))
        at = np.setdiff1d(np.flatnonzero(data & 0xC0 != 0x80), begins)
        self.bytes = np.zeros((256, 256), bool)
        self.bytes[data[at - 1], data[at]] = True
        self.bytes[:, 0x80:0xC0] = True  # within a character
        self.bytes = self.bytes.reshape(-1)
        self.hashed = np.zeros(1 << _PAIR_BITS, bool)
        self.hashed[_pairs(data, at)] = True

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """For each byte, whether no piece can reach over its start."""
        cuts = np.ones(len(data), bool)
        cuts[1:] = ~self.bytes[data[:-1].astype(np.uint16) << np.uint16(8) | data[1:]]
        beyond = data > 127
        beyond[1:] |= beyond[:-1].copy()
        at = np.flatnonzero(beyond & ~cuts & (data & 0xC0 != 0x80))
        cuts[at] = ~self.hashed[_pairs(data, at)]
        return cuts


@dataclass
class Pieces:
    """Pieces by id as bytes, with scores; the ids of single bytes; the longest piece in characters; and their pairs."""

    texts: list[str]
    scores: list[float]
    raw: list[bytes]
    byte_ids: np.ndarray
    longest: int
    pairs: Pairs

    @cached_property
    def by_text(self) -> dict[str, tuple[float, int]]:
        return {text: (self.scores[i], i) for i, text in enumerate(self.texts) if text}

    def segment(self, text: str) -> list[int]:
        """The ids along the best path through a text of any length; of equally good pieces, the shortest wins."""
        scores, sizes, known = array("d", [0.0]), array("i", [0]), self.by_text
        for end in range(1, len(text) + 1):
            best, size = scores[-1] + known.get(text[end - 1], (UNKNOWN_SCORE,))[0], 1
            for k in range(2, min(self.longest, end) + 1):
                if (piece := known.get(text[end - k : end])) and scores[end - k] + piece[0] > best:
                    best, size = scores[end - k] + piece[0], k
            scores.append(best)
            sizes.append(size)
        path, end = [], len(text)
        while end:
            piece = text[end - sizes[end] : end]
            path += [known[piece][1]] if piece in known else self.byte_ids[list(piece.encode())[::-1]].tolist()
            end -= sizes[end]
        return path[::-1]


def load_pieces(model_file: str) -> Pieces:
    """The pieces of a SentencePiece model file with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.vocab_size())
    texts, scores, raw, byte_ids = [], [], [], np.zeros(256, np.int64)
    ordered = all(float(model.get_score(i)).is_integer() for i in ids)
    for i in ids:
        piece = model.id_to_piece(i)
        usable = not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))
        if model.is_byte(i):
            byte_ids[int(piece[3:-1], 16)] = i
        texts.append(piece.replace("▁", " ") if usable else "")
        raw.append(bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else texts[-1].encode())
        scores.append(-math.log(2 - model.get_score(i)) - 2 if ordered else model.get_score(i))
    scores = (np.round(np.array(scores) / SCORE_STEP) * SCORE_STEP).tolist()
    return Pieces(texts, scores, raw, byte_ids, max(map(len, texts)), Pairs(texts))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each of the given stretches of ``data``."""
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def _units(column: pa.Array, pairs: Pairs) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of the texts, where each text begins, where each unit begins, its length and its hash."""
    data, begins = text_bytes(column)
    if not len(data):
        return data, begins, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = pairs.cuts(data)
    starts[begins[:-1][begins[:-1] < len(data)]] = True
    at = np.flatnonzero(starts)
    ends = np.append(at[1:], len(data))
    return data, begins, at, ends - at, _hashes(data, at, ends)


def _slices(values: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The given slices of ``values``, one after the other."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.repeat(begins - (ends - lengths), lengths) + np.arange(ends[-1])]


_ENDS = pa.list_(pa.list_(pa.struct([("start", pa.int32()), ("score", pa.float64()), ("id", pa.int32())])))


class PieceTable:
    """The usable pieces by hash."""

    def __init__(self, pieces: Pieces) -> None:
        usable = np.array([i for i, text in enumerate(pieces.texts) if text], np.int32)
        data, begins = text_bytes(pa.array([pieces.texts[i] for i in usable]))
        hashes = _hashes(data, begins[:-1], begins[1:])
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], usable[order]
        self.scores = np.array(pieces.scores)[self.ids]
        self.longest = pieces.longest

    def edges(self, units: pa.Array) -> pa.ListArray:
        """For each unit, and each of its characters, the pieces that end there: where they start, score and id.

        A character that is no piece has an edge with its code point's complement as id.
        """
        data, begins = text_bytes(units)
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.int32)
        chars = np.flatnonzero(data & 0xC0 != 0x80)
        firsts = np.searchsorted(chars, begins)
        own_first = np.repeat(firsts[:-1], np.diff(firsts))
        stops = np.append(chars[1:], len(data))
        # All substrings up to the longest piece, by their last character.
        last, back = np.nonzero(np.arange(len(chars))[:, None] - np.arange(self.longest) >= own_first[:, None])
        start = last - back
        hashes = _hashes(data, chars[start], stops[last])
        # Their join with the pieces.
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[place] == hashes
        found = known | (back == 0)
        last, start, place, known = last[found], start[found], place[found], known[found]
        scores, ids = np.where(known, self.scores[place], UNKNOWN_SCORE), np.where(known, self.ids[place], ~codes[last])
        edges = pa.StructArray.from_arrays(
            [pa.array((start - own_first[last]).astype(np.int32)), pa.array(scores), pa.array(ids)],
            fields=list(_ENDS.value_type.value_type),
        )
        by_end = pa.ListArray.from_arrays(pa.array(np.searchsorted(last, np.arange(len(chars) + 1)).astype(np.int32)), edges)
        return pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), by_end)


def _best_path(ends: Column) -> Column:
    """The ids along the best path through a unit's edges; of equally good edges, the shortest wins."""
    start = F.array(F.struct(F.lit(0.0).alias("score"), F.array().cast("array<int>").alias("ids")))

    def step(reached: Column, edges: Column) -> Column:
        scores = F.transform(edges, lambda e: F.get(reached, e["start"])["score"] + e["score"])
        best = F.transform(F.array(scores), lambda s: F.get(edges, F.array_position(s, F.array_max(s)).cast("int") - 1))
        further = F.transform(
            best,
            lambda e: F.struct(
                (F.get(reached, e["start"])["score"] + e["score"]).alias("score"),
                F.array_append(F.get(reached, e["start"])["ids"], e["id"]).alias("ids"),
            ),
        )
        return F.array_append(reached, F.get(further, 0))

    return F.aggregate(ends, start, step, lambda reached: F.element_at(reached, -1)["ids"])


class Dictionary:
    """Piece ids by unit hash."""

    def __init__(self, byte_ids: np.ndarray) -> None:
        self.byte_ids = byte_ids
        self.hashes, self.begins, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def add(self, hashes: np.ndarray, paths: pa.ListArray) -> None:
        """Take in units with their paths; characters that have no piece are spelled as bytes."""
        lengths, ids = paths.value_lengths().to_numpy().astype(np.int64), paths.flatten().to_numpy()
        unknown = np.flatnonzero(ids < 0)
        if len(unknown):
            spelled = [self.byte_ids[list(chr(~i).encode())] for i in ids[unknown].tolist()]
            sizes = np.ones(len(ids), np.int64)
            sizes[unknown] = [len(s) for s in spelled]
            lengths = np.add.reduceat(sizes, np.cumsum(lengths) - lengths)
            ids, unknown = np.repeat(ids, sizes), np.repeat(ids < 0, sizes)
            ids[unknown] = np.concatenate(spelled)
        begins = np.cumsum(lengths) - lengths + len(self.ids)
        self.ids = np.concatenate([self.ids, ids])
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.begins, self.lengths = np.concatenate([self.begins, begins])[order], np.concatenate([self.lengths, lengths])[order]


class Decoder:
    """Turns piece ids back into text."""

    def __init__(self, pieces: Pieces) -> None:
        self.lengths = np.array([len(r) for r in pieces.raw], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(pieces.raw), np.uint8)

    def bytes_of(self, ids: np.ndarray) -> np.ndarray:
        return _slices(self.data, self.begins[ids], self.lengths[ids])


def _lattices(docs: DataFrame, pieces: Pieces, units_kept: int) -> DataFrame:
    """Rows (unit, ends) for the units that a task has not met, each before the rows (id, text) that need it.

    ``anew`` marks the first row after a task has forgotten its units.
    """
    own = docs.schema["id"].dataType
    ends = "array<array<struct<start: int, score: double, id: int>>>"
    schema = StructType([*StructType.fromDDL(f"anew boolean, unit long, ends {ends}"), StructField("id", own), StructField("text", StringType())])
    arrow = to_arrow_schema(schema)
    # As large as the model's vocabulary, whatever the corpus.
    shared = docs.sparkSession.sparkContext.broadcast((PieceTable(pieces), pieces.pairs))

    def rows(n: int, **columns: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)).cast(f.type) for f in arrow], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, pairs = shared.value
        met = np.zeros(0, np.uint64)
        for batch in batches:
            for start, stop in chunks(batch.column(1)):
                part = batch.slice(start, stop - start)
                data, _, at, lengths, hashes = _units(part.column(1), pairs)
                short = lengths <= UNIT_BYTES
                at, lengths, hashes = at[short], lengths[short], hashes[short]
                anew = len(met) > units_kept
                if anew:
                    met = met[:0]
                found, first = np.unique(hashes, return_index=True)
                new = met[np.minimum(np.searchsorted(met, found), len(met) - 1)] != found if len(met) else np.ones(len(found), bool)
                found, first = found[new], first[new]
                met = np.sort(np.concatenate([met, found]))
                offsets = pa.array(np.concatenate([[0], np.cumsum(lengths[first])]).astype(np.int32))
                text = pa.py_buffer(_slices(data, at[first], lengths[first]).tobytes())
                units = pa.StringArray.from_buffers(len(first), offsets.buffers()[1], text)
                yield rows(1, anew=pa.array([anew]))
                for a, b in chunks(units, LATTICE_BYTES):
                    yield rows(b - a, unit=pa.array(found[a:b].view(np.int64)), ends=table.edges(units.slice(a, b - a)))
                yield rows(len(part), anew=pa.array([False] * len(part)), id=part.column(0), text=part.column(1).fill_null(""))

    return docs.select("id", "text").mapInArrow(run, schema)


def encode_texts(
    docs: DataFrame,
    model_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    units_kept: int = UNITS_KEPT,
) -> DataFrame:
    """The pieces of each whole text: ``id_column``, ``n_pieces``, ``piece_ids`` and ``round_trip``.

    ``round_trip`` tells whether the pieces read back as the text, byte for
    byte; every text without U+2581, the model's own sign for a space, does.
    No space is put before a text.  A null or empty text has no pieces.
    Characters that no piece has are spelled as bytes.  Rows are encoded one
    by one; further columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    ship_package(spark, "lotline")
    pieces = load_pieces(model_file)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    lattices = _lattices(docs, pieces, units_kept)
    paths = lattices.select("anew", "unit", F.when(F.col("unit").isNotNull(), _best_path(F.col("ends"))).alias("path"), "id", "text")
    decoder = spark.sparkContext.broadcast((pieces, Decoder(pieces)))
    result = "n_pieces long, piece_ids array<int>, round_trip boolean"
    schema = StructType([StructField("id", docs.schema["id"].dataType), *StructType.fromDDL(result)])
    arrow = to_arrow_schema(schema)

    def encode(column: pa.Array, table: Dictionary) -> tuple[np.ndarray, np.ndarray, list[bool]]:
        """All ids, their number for each text, and which texts they give back."""
        own, read = decoder.value
        data, begins, at, sizes, hashes = _units(column, own.pairs)
        if not len(at):
            return np.zeros(0, np.int32), np.zeros(len(column), np.int64), [True] * len(column)
        long = np.flatnonzero(sizes > UNIT_BYTES)
        ids, lengths, firsts = table.ids, np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        short = np.flatnonzero(sizes <= UNIT_BYTES)
        place = np.searchsorted(table.hashes, hashes[short])
        lengths[short], firsts[short] = table.lengths[place], table.begins[place]
        if len(long):
            _, first, same_unit = np.unique(hashes[long], return_index=True, return_inverse=True)
            texts = [data[a : a + n].tobytes().decode() for a, n in zip(at[long][first], sizes[long][first])]
            paths = [np.array(own.segment(text), np.int32) for text in texts]
            counts = np.array([len(path) for path in paths])
            lengths[long], firsts[long] = counts[same_unit], (np.cumsum(counts) - counts)[same_unit] + len(ids)
            ids = np.concatenate([ids, *paths])
        encoded = _slices(ids, firsts, lengths)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(at, begins)]
        again = read.bytes_of(encoded)
        same = [True] * len(column)
        if len(again) != len(data) or not np.array_equal(again, data):
            same = [
                np.array_equal(read.bytes_of(encoded[ends[k] : ends[k + 1]]), data[begins[k] : begins[k + 1]])
                for k in range(len(column))
            ]
        return encoded, np.diff(ends), same

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for batch in batches:
            # Runs of units, of texts, and the row between them.
            kinds = np.where(batch.column(1).is_valid(), 0, np.where(batch.column(4).is_valid(), 1, 2))
            edges = np.flatnonzero(np.diff(kinds, prepend=-1, append=-1)).tolist()
            for a, b in zip(edges, edges[1:]):
                part = batch.slice(a, b - a)
                if kinds[a] == 2:
                    if table is None or any(part.column(0).to_pylist()):
                        table = Dictionary(decoder.value[0].byte_ids)
                elif kinds[a] == 0:
                    table.add(part.column(1).to_numpy().view(np.uint64), part.column(2))
                else:
                    for start, stop in chunks(part.column(4)):
                        texts = part.slice(start, stop - start)
                        ids, counts, same = encode(texts.column(4), table)
                        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                        lists = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())).cast(arrow.field(2).type)
                        first = texts.column(3).cast(arrow.field(0).type)
                        yield pa.RecordBatch.from_arrays([first, pa.array(counts), lists, pa.array(same)], schema=arrow)

    return paths.mapInArrow(run, schema).withColumnRenamed("id", id_column)
