"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is
bound into one vector: the letters' vectors, each permuted (rotated) by its
place, are multiplied.  A text is the bundle (sum) of the vectors of all its
runs, and a language's prototype is the bundle of its texts.  The language
whose prototype has the largest cosine with a text's vector is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.texts import judge_texts
from lotline.llm.words import mixed
from lotline.session import ship_package

DIMENSIONS = 1024
#: The vectors of letters up to this code point are kept; those of later ones are drawn again for each text.
LETTERS = 4096
UNKNOWN = "und"
_BLOCK = 4096  # runs bound at a time


@cache
def _letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters' vectors as they stand in the last, middle and first place of a run."""
    drawn = np.random.default_rng(7).integers(0, 2, (LETTERS, DIMENSIONS), dtype=np.int8) * 2 - 1
    drawn = drawn.astype(np.int8)
    return drawn, np.roll(drawn, 1, axis=1), np.roll(drawn, 2, axis=1)


def _drawn(letters: np.ndarray) -> np.ndarray:
    """The vectors of any letters: kept ones, or the bits of a hash of the code point."""
    out = _letter_vectors()[0][np.minimum(letters, LETTERS - 1)]
    later = np.flatnonzero(letters >= LETTERS)
    words = mixed(letters[later, None].astype(np.uint64) << np.uint64(32) | np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64))
    out[later] = np.unpackbits(mixed(words).view(np.uint8), axis=1).astype(np.int8) * 2 - 1
    return out


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def text_vector(text: str) -> np.ndarray | None:
    """The bundled vector of a text, of length 1; None if it has no letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    letters = _is_letter()[codes]
    if not letters.any():
        return None
    codes = np.where(letters, codes, 32).astype(np.int64)
    # One space for whatever stands between two words, and one at either end.
    kept = letters.copy()
    kept[1:] |= letters[:-1]
    codes = np.concatenate(([32], codes[kept], [32]))
    last, middle, first = _letter_vectors()
    if codes.max() >= LETTERS:
        own, codes = np.unique(codes, return_inverse=True)
        last, middle, first = (np.roll(_drawn(own), k, axis=1) for k in range(3))
    n = len(last)
    runs, counts = np.unique((codes[:-2] * n + codes[1:-1]) * n + codes[2:], return_counts=True)
    total = np.zeros(DIMENSIONS, np.float32)
    for k in range(0, len(runs), _BLOCK):
        r = runs[k : k + _BLOCK]
        bound = first[r // n**2] * middle[r // n % n] * last[r % n]
        total += counts[k : k + _BLOCK].astype(np.float32) @ bound.astype(np.float32)
    return total / max(float(np.linalg.norm(total)), 1e-9)


def train_prototypes(docs: DataFrame, text_column: str = "text", label_column: str = "lang") -> dict[str, np.ndarray]:
    """A prototype for each label, bundled from all texts that have it."""
    ship_package(docs.sparkSession, "lotline")
    labelled = docs.select(F.col(text_column).alias("text"), F.col(label_column).cast("string").alias("label"))
    labelled = labelled.where(F.col("label").isNotNull() & F.col("text").isNotNull())

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                if (vector := text_vector(text.as_py())) is not None:
                    sums[label] = sums.get(label, np.zeros(DIMENSIONS)) + vector
        for label, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([label]), pa.array([total.tolist()])], ["label", "vector"])

    parts = labelled.mapInArrow(bundle, "label string, vector array<double>")
    places = parts.select("label", F.posexplode("vector").alias("place", "value"))
    sums = places.groupBy("label", "place").agg(F.sum("value").alias("value")).groupBy("label")
    # The driver gets one vector for each label.
    rows = sums.agg(F.array_sort(F.collect_list(F.struct("place", "value")))["value"].alias("vector")).collect()
    bundled = {row.label: np.array(row.vector, np.float32) for row in rows}
    return {label: v / max(float(np.linalg.norm(v)), 1e-9) for label, v in sorted(bundled.items())}


def predict_language(
    docs: DataFrame, prototypes: dict[str, np.ndarray], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The language of each whole text: ``id_column``, ``lang_pred`` and ``score`` (its cosine, 0 to 1).

    A text that is null or has no letters is ``und`` with score 0, and so is
    every text if there are no prototypes.  Of equal cosines, the label that
    sorts first wins.  Each row is judged alone, repeated or not.
    """
    labels = list(prototypes)
    matrix = np.array([prototypes[label] for label in labels], np.float32)

    def judge(text: str) -> tuple[str, float]:
        vector = text_vector(text) if labels else None
        if vector is None:
            return UNKNOWN, 0.0
        cosines = matrix @ vector
        best = int(np.argmax(cosines))
        return labels[best], float(np.clip(cosines[best], 0, 1))

    return judge_texts(docs, id_column, text_column, "lang_pred string, score double", judge)


def held_out(id_column: Column) -> Column:
    """True for the quarter of the rows, by their identifier, that training leaves out."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 4 == 2, F.lit(False))
