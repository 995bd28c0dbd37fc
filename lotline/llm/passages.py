"""Removing long passages of words that an earlier document has already, by anchors at fixed places.

Anchors are blocks of words that follow each other from a text's first word
on, about half as long as a passage, so that every passage holds a whole one.

1. Every run of words as long as an anchor is looked up among the anchors of
   all documents, wherever it stands in its text.
2. A run that other documents have as well is a hit.  Hits are extended: the
   passages around them are compared whole, by the smallest identifier that
   has each.  Passages that follow each other join to maximal repeats.

Texts travel in packs of about a megabyte.  A pack asks about each run once,
and is answered with one bit for each question.  So a passage that most
documents have costs no task more than any other, and no pairs are formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from lotline.llm.tables import saved
from lotline.llm.words import SPACED_CASED, chunks, words
from lotline.session import ship_package

LENGTH = 50
#: Bytes of text whose questions one task answers together.
BYTES_PER_PART = 1 << 25
_QUESTIONS = pa.schema([("part", pa.int32()), ("pack", pa.int64()), ("hashes", pa.binary()), ("notes", pa.binary())])
_ANSWERS = pa.schema([("part", pa.int32()), ("pack", pa.int64()), ("bits", pa.binary())])
_ANCHOR, _SEVERAL = np.uint8(1), np.uint8(2)


def packed(docs: DataFrame) -> DataFrame:
    """Packs (pack, bytes, texts) of documents (own, id, text), each in the order of its identifiers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            for start, stop in chunks(batch.column(2)):
                part = batch.slice(start, stop - start)
                part = part.take(pa.array(np.argsort(part.column(1).to_numpy(), kind="stable")))
                out = pa.BufferOutputStream()
                with pa.ipc.new_stream(out, part.schema, options=options) as writer:
                    writer.write_batch(part)
                yield pa.RecordBatch.from_arrays([pa.array([part.nbytes]), pa.array([out.getvalue().to_pybytes()])], ["bytes", "texts"])

    return docs.mapInArrow(run, "bytes long, texts binary").withColumn("pack", F.monotonically_increasing_id())


def unpacked(texts: bytes) -> pa.RecordBatch:
    """The documents of a pack."""
    return pa.ipc.open_stream(texts).read_next_batch()


class _Pack:
    """A pack's texts and its questions about them."""

    def __init__(self, texts: bytes, length: int, parts: int) -> None:
        self.rows = unpacked(texts)
        self.ids = self.rows.column(1).to_numpy()
        self.words = words(self.rows.column(2), SPACED_CASED)
        self.length, self.anchor = length, (length + 1) // 2
        self.bounds = np.array([(k << 64) // parts for k in range(parts)], np.uint64)

    def edges(self, asked: np.ndarray) -> np.ndarray:
        """Where each part's questions begin, and their number. A part has a range of hashes."""
        return np.append(np.searchsorted(asked, self.bounds), len(asked))

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Each run of words as long as an anchor, and whether it is one here and several texts have it."""
        hashes, self.run_at = self.words.windows(self.anchor)
        asked, first, self.run_group = np.unique(hashes, return_index=True, return_inverse=True)
        owners = self.words.owners[self.run_at]
        notes = np.zeros(len(asked), np.uint8)
        notes[self.run_group[(self.run_at - self.words.first[owners]) % self.anchor == 0]] |= _ANCHOR
        notes[self.run_group[owners != owners[first[self.run_group]]]] |= _SEVERAL
        return asked, notes

    def passages(self, answers: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
        """Each passage around a hit, and the smallest identifier that has it here."""
        hits = np.zeros(len(self.words.hashes) + 1, np.int64)
        hits[1:][self.run_at] = self.answered(answers, self.edges(self.run_asked))[self.run_group]
        hits = np.cumsum(hits)
        hashes, at = self.words.windows(self.length)
        near = hits[at + self.length - self.anchor + 1] > hits[at]
        self.passage_at = at[near]
        asked, first, self.passage_group = np.unique(hashes[near], return_index=True, return_inverse=True)
        self.passage_ids = self.ids[self.words.owners[self.passage_at]]
        return asked, self.passage_ids[first]

    @staticmethod
    def answered(answers: list[dict] | None, edges: np.ndarray) -> np.ndarray:
        """The answer to each question."""
        out = np.zeros(edges[-1], bool)
        for a in answers or []:
            start, stop = edges[a["part"]], edges[a["part"] + 1]
            out[start:stop] = np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=stop - start)
        return out


def _elsewhere(hashes: np.ndarray, notes: np.ndarray) -> np.ndarray:
    """Which runs are an anchor somewhere and stand in two texts at least."""
    _, group = np.unique(hashes, return_inverse=True)
    held = np.bincount(group, 1 + (notes & _SEVERAL))
    return ((held > 1) & (np.bincount(group, notes & _ANCHOR) > 0))[group]


def _earlier(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which passages a smaller identifier has as well."""
    found, group = np.unique(hashes, return_inverse=True)
    least = np.full(len(found), np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    return ids > least[group]


def _asked(packs: DataFrame, questions: Callable, kinds: tuple, judge: Callable, parts: int, name: str) -> DataFrame:
    """Answers (pack, answers) to the ``questions`` that each row of ``packs`` has, judged for all packs together."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pack, (asked, notes) = questions(row)
                edges, hashes = pack.edges(asked), asked.astype(kinds[0])
                cuts = [(k, edges[k], edges[k + 1]) for k in np.flatnonzero(np.diff(edges)).tolist()]
                if cuts:
                    rows = [(k, row["pack"], hashes[a:b].tobytes(), notes[a:b].tobytes()) for k, a, b in cuts]
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _QUESTIONS)], schema=_QUESTIONS)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in groupby((r for batch in batches for r in batch.to_pylist()), lambda r: r["part"]):
            rows = list(rows)
            hashes, notes = (np.concatenate([np.frombuffer(r[c], k) for r in rows]) for c, k in zip(("hashes", "notes"), kinds))
            ends = np.cumsum([len(r["notes"]) // np.dtype(kinds[1]).itemsize for r in rows])
            bits = [np.packbits(b).tobytes() if b.any() else None for b in np.split(judge(hashes, notes), ends[:-1])]
            out = [(part, r["pack"], b) for r, b in zip(rows, bits) if b]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _ANSWERS)], schema=_ANSWERS)

    dealt = packs.mapInArrow(ask, "part int, pack long, hashes binary, notes binary")
    dealt = dealt.repartitionById(parts, F.col("part")).sortWithinPartitions("part")
    answers = saved(dealt.mapInArrow(answer, "part int, pack long, bits binary"), name)
    return answers.groupBy("pack").agg(F.collect_list(F.struct("part", "bits")).alias(name))


def remove_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """What is left of each text without the passages of documents with smaller identifiers.

    A passage is ``length`` consecutive words; words are what white space
    separates.  Each word is removed that is part of a passage which also
    stands in a document with a smaller identifier, judged on the input.
    Returns ``id_column``, ``n_words``, ``n_removed``, ``removed`` (the removed
    runs, as first word and the word after the last) and ``kept_text`` (the
    other words, joined by single spaces).  Passages are compared by 64-bit
    hashes.

    Identifiers are integers; null counts as the largest.  A null text has no
    words.  Rows with the same identifier do not remove each other's words.
    Further columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark, "lotline")
    identifier = F.coalesce(F.col(id_column).cast("long"), F.lit((1 << 63) - 1))
    rows = docs.select(F.col(id_column).alias("own"), identifier.alias("id"), F.col(text_column).alias("text"))
    packs = saved(packed(rows), "text-packs")
    size = packs.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BYTES_PER_PART)

    def runs(row: dict) -> tuple:
        pack = _Pack(row["texts"], length, parts)
        pack.run_asked, notes = pack.runs()
        return pack, (pack.run_asked, notes)

    def passages(row: dict) -> tuple:
        pack, _ = runs(row)
        return pack, pack.passages(row["hits"])

    # A hash of a run is cut to 32 bits beyond its part: a false hit only means that a passage is compared in vain.
    hits = packs.join(_asked(packs, runs, (np.uint32, np.uint8), _elsewhere, parts, "hits"), "pack", "left")
    repeats = _asked(hits, passages, (np.uint64, np.int64), _earlier, parts, "repeats")
    result = StructType.fromDDL("n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string")
    schema = StructType([StructField("own", docs.schema[id_column].dataType), *result])
    arrow = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            pack, (asked, least) = passages(row)
            gone = pack.answered(row["repeats"], pack.edges(asked)) if len(asked) else np.zeros(0, bool)
            gone = gone[pack.passage_group] | (pack.passage_ids > least[pack.passage_group])
            change = np.zeros(len(pack.words.hashes) + 1, np.int64)
            change[pack.passage_at[gone]] += 1
            change[pack.passage_at[gone] + length] -= 1
            removed = np.cumsum(change) > 0
            found = []
            for text, first, last in zip(pack.rows.column(2), pack.words.first, pack.words.first[1:]):
                all_words = (text.as_py() or "").encode().split()
                edges = np.flatnonzero(np.diff(removed[first:last], prepend=False, append=False)).reshape(-1, 2).tolist()
                for start, end in reversed(edges):
                    del all_words[start:end]
                spans = [{"start": start, "end": end} for start, end in edges]
                found.append((int(last - first), sum(e - s for s, e in edges), spans, b" ".join(all_words).decode()))
            columns = [pa.array(c, f.type) for c, f in zip(zip(*found), list(arrow)[1:])]
            yield pa.RecordBatch.from_arrays([pack.rows.column(0).cast(arrow.field(0).type), *columns], schema=arrow)

    return hits.join(repeats, "pack", "left").select("texts", "hits", "repeats").mapInArrow(cut, schema).withColumnRenamed("own", id_column)
