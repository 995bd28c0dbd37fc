"""Licences in texts: fixed phrases, and blocks similar to known texts.

A template is a set of words.  A block of as many words as it has is reported
when it holds at least the threshold's share of the set.  Such a block must
hold one of the template's rarest words (its prefix), so only texts with a
prefix word are looked at further, and in them only the words around it.
Rarity is counted over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lotline.llm.license_texts import TEMPLATES
from lotline.llm.texts import map_batches
from lotline.llm.words import ALPHANUMERIC, chunks, word_hash, words

#: Phrases that name a licence, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

THRESHOLD = 0.8


def word_counts(docs: DataFrame, text_column: str, wanted: np.ndarray) -> np.ndarray:
    """How often each of the wanted word hashes (sorted) occurs in all documents."""

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(wanted), np.int64)
        for start, stop in chunks(batch.column(0)):
            found = words(batch.column(0).slice(start, stop - start), ALPHANUMERIC).hashes
            place = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
            totals += np.bincount(place[wanted[place] == found], minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(wanted))), pa.array(totals)], ["word", "n"])

    counted = map_batches(docs, [text_column], StructType.fromDDL("word long, n long"), count)
    totals = np.zeros(len(wanted), np.int64)
    for row in counted.groupBy("word").agg(F.sum("n").alias("n")).collect():  # a row for each word of the notices
        totals[row.word] = row.n
    return totals


class Template:
    """A text's distinct words, the rarest of which every similar block needs."""

    def __init__(self, label: str, text: np.ndarray, threshold: float, rarity: dict[int, int]) -> None:
        hashes = set(text.tolist())
        ranked = sorted(hashes, key=lambda h: (rarity[h], h))
        self.label, self.size = label, len(text)
        self.needed = int(np.ceil(threshold * len(hashes) - 1e-9))
        self.words = np.array(sorted(hashes), np.uint64)
        self.prefix = np.array(ranked[: len(ranked) - self.needed + 1], np.uint64)

    def blocks(self, text: np.ndarray) -> list[tuple[int, int, float]]:
        """Where blocks of the template's length hold enough of its words: first word, end and largest share.

        Blocks that overlap are one.
        """
        near = np.zeros(len(text) + 1, np.int64)
        hits = np.flatnonzero(np.isin(text, self.prefix))
        np.add.at(near, np.maximum(hits - self.size + 1, 0), 1)
        np.add.at(near, np.minimum(hits + self.size, len(text)), -1)
        places = np.flatnonzero(np.cumsum(near[:-1]) > 0)
        places = places[np.isin(text[places], self.words)]
        held: dict[int, int] = {}
        found: list[tuple[int, int, float]] = []
        left, which, places = 0, text[places].tolist(), places.tolist()
        for right, at in enumerate(places):
            held[which[right]] = held.get(which[right], 0) + 1
            while places[left] <= at - self.size:
                held[which[left]] -= 1
                if not held[which[left]]:
                    del held[which[left]]
                left += 1
            if len(held) >= self.needed:
                start, share = places[left], len(held) / len(self.words)
                if found and start < found[-1][1]:
                    start, share = found[-1][0], max(share, found.pop()[2])
                found.append((start, at + 1, share))
        return found


def phrase_starts(hashes: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of a phrase stand consecutively."""
    at = np.flatnonzero(hashes[: len(hashes) - len(phrase) + 1] == phrase[0]) if len(hashes) >= len(phrase) else []
    at = np.asarray(at, np.int64)
    for k in range(1, len(phrase)):
        at = at[hashes[at + k] == phrase[k]]
    return at


def scan_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    phrases: dict[str, str] = PHRASES,
    templates: list[tuple[str, str]] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """The licences that each whole text names or quotes, one row per document.

    Returns ``id_column``, ``n_words``, ``n_base`` (places where a phrase
    stands), ``first_word`` and ``last_word`` (its smallest and largest start,
    null without any), ``base_labels`` and ``labels`` (sorted, comma-joined;
    the second with those of similar blocks), ``score``: 1 for a phrase, else
    the largest share of a template's words in one block, else 0; and
    ``blocks``: each block's label, first word, end and share, in text order.
    ``templates`` are labels with texts; a label may have several.

    A null or empty text has no words and no labels.  Rows are judged one by
    one; further columns are ignored.
    """
    known = [(np.array([word_hash(w, ALPHANUMERIC) for w in p.split()], np.uint64), label) for p, label in phrases.items()]
    texts = [(label, words(pa.array([text]), ALPHANUMERIC).hashes) for label, text in templates]
    texts = [(label, hashes) for label, hashes in texts if len(hashes)]
    wanted = np.unique(np.concatenate([np.zeros(0, np.uint64), *(hashes for _, hashes in texts)]))
    rarity = dict(zip(wanted.tolist(), word_counts(docs, text_column, wanted).tolist())) if texts else {}
    blocks = [Template(label, hashes, threshold, rarity) for label, hashes in texts]
    prefix = np.unique(np.concatenate([b.prefix for b in blocks])) if blocks else np.zeros(0, np.uint64)

    schema = StructType(
        [
            StructField("id", docs.schema[id_column].dataType),
            *StructType.fromDDL(
                "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
                "score double, blocks array<struct<label: string, first_word: long, end_word: long, share: double>>"
            ),
        ]
    )
    arrow = to_arrow_schema(schema)

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for start, stop in chunks(batch.column(1)):
            found = words(batch.column(1).slice(start, stop - start), ALPHANUMERIC)
            first, owners = found.first, found.owners
            base: dict[int, list[tuple[int, str]]] = {}
            for phrase, label in known:
                at = phrase_starts(found.hashes, phrase)
                at = at[owners[at] == owners[at + len(phrase) - 1]]
                for doc, place in zip(owners[at].tolist(), (at - first[owners[at]]).tolist()):
                    base.setdefault(doc, []).append((place, label))
            likely = set(np.unique(owners[np.isin(found.hashes, prefix)]).tolist())
            for doc, n in enumerate(found.counts.tolist()):
                spans = base.get(doc, [])
                text = found.hashes[first[doc] : first[doc + 1]]
                near = blocks if doc in likely else []
                like = sorted((start, end, b.label, share) for b in near for start, end, share in b.blocks(text))
                labels = {label for _, label in spans}
                places = [place for place, _ in spans]
                rows.append(
                    (n, len(spans), min(places, default=None), max(places, default=None), ",".join(sorted(labels)))
                    + (",".join(sorted(labels | {x[2] for x in like})), 1.0 if spans else max((x[3] for x in like), default=0.0))
                    + ([{"label": label, "first_word": start, "end_word": end, "share": share} for start, end, label, share in like],)
                )
        if rows:
            columns = [pa.array(values, kind.type) for values, kind in zip(zip(*rows), list(arrow)[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(arrow.field(0).type), *columns], schema=arrow)

    return map_batches(docs, [id_column, text_column], schema, scan).withColumnRenamed("id", id_column)
