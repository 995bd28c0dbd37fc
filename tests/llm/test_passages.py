"""Removal of repeated passages against a plain version, on texts made up for the test."""

import random
import re

import pytest

from lotline.llm import passages
from lotline.llm.passages import remove_passages


def _plain(rows, length):
    """(identifier, words, removed runs, text left) of each row, by a table of all passages."""
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    rank = lambda i: 1 << 62 if i is None else i
    first = {}
    for i, w in texts:
        for k in range(len(w) - length + 1):
            key = tuple(w[k : k + length])
            first[key] = min(rank(i), first.get(key, rank(i)))
    for i, w in texts:
        gone = set()
        for k in range(len(w) - length + 1):
            if first[tuple(w[k : k + length])] < rank(i):
                gone |= set(range(k, k + length))
        starts, ends = [k for k in gone if k - 1 not in gone], [k + 1 for k in gone if k + 1 not in gone]
        yield i, len(w), list(zip(sorted(starts), sorted(ends))), " ".join(x for k, x in enumerate(w) if k not in gone)


def _rows(length, count=120):
    """Texts that share pieces of a few passages, from one word short of a match to many of them."""
    dice = random.Random(length)
    word = lambda: dice.choice(["a", "A", "été", "漢字", "x-1", *map(str, range(200))])
    shared = [[word() for _ in range(3 * length)] for _ in range(4)]
    rows = [(7, None), (8, ""), (9, " \t\n"), (None, " ".join(shared[0])), (3, " ".join(shared[0][:length])), (3, " ".join(shared[0][:length]))]
    rows += [(10, "same " * 4 * length), (11, "same " * 3 * length), (12, "Same " * 3 * length)]
    for i in range(count):
        text = []
        for _ in range(dice.randrange(4)):
            passage, start = dice.choice(shared), dice.randrange(2 * length)
            text += [word() for _ in range(dice.randrange(length))] + passage[start : start + dice.choice([length - 1, length, length + 1, 2 * length])]
        rows.append((100 + i * 7 % count, dice.choice([" ", "\n", "  "]).join(text) + " \x0b" * (i % 2)))
    return rows


@pytest.mark.parametrize("length", [1, 4, 7, 50])
@pytest.mark.parametrize("pack_bytes", [500, 1 << 20])
def test_passages_match_a_table_of_all(spark, monkeypatch, length, pack_bytes):
    whole = passages.chunks
    monkeypatch.setattr(passages, "chunks", lambda column: whole(column, pack_bytes))
    rows = _rows(length)
    found = remove_passages(spark.createDataFrame(rows, "doc_id long, text string"), length=length).collect()
    got = [(r.doc_id, r.n_words, [(s.start, s.end) for s in r.removed], r.kept_text) for r in found]
    assert sorted(got, key=str) == sorted(_plain(rows, length), key=str)
    assert all(r.n_removed == sum(s.end - s.start for s in r.removed) for r in found)


def test_no_documents(spark):
    assert remove_passages(spark.createDataFrame([], "doc_id long, text string, pack string")).collect() == []
