"""Embedding operators against plain versions, on small rows made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotline.llm.eigen import largest_eigenpairs
from lotline.llm.negatives import hard_negatives
from lotline.llm.queries import embedding_negatives, whitened_embeddings
from lotline.llm.vectors import is_whole
from lotline.llm.whitening import fit_whitening, identity_error

SCHEMA = "vec_id long, embedding array<float>, label int, score string"
NAN, INF = float("nan"), float("inf")


def _rows(count, size=6, seed=1):
    random = np.random.default_rng(seed)
    vectors = random.normal(size=(count, size)).round(1) + random.integers(0, 3, (count, 1))
    return [(i, v.tolist(), int(random.integers(0, 3)), "x") for i, v in enumerate(vectors)]


ODD = [(900, None, 1, "x"), (901, [], 1, "x"), (902, [1.0, None], 1, "x"), (903, [NAN] * 6, 1, "x"), (904, [INF] * 6, 2, "x"), (905, [1.0] * 6, None, "x")]


@pytest.fixture()
def tables(spark, scratch):
    def written(rows):
        path = f"{scratch}/{len(rows)}"
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/embeddings.parquet")
        return path

    return written


def _negatives(rows, positives=5, negatives=10):
    """Every anchor's windows by a sort of all other rows."""
    rows = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    size = max(len(r[1]) for r in rows)
    x = {r[0]: np.floor(256 * np.array(r[1] + [0.0] * (size - len(r[1])), np.float32).astype(float)).astype(int) for r in rows}
    label = {r[0]: (r[2] + 1) % 10 if r[0] % 7 == 0 else r[2] for r in rows}
    for a in (i for i in x if i % 100 == 0):
        score = {i: int(x[a] @ x[i]) for i in x if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[a]][:positives]:
            found = [i for i in order if label[i] != label[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            yield from ((a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(found[:negatives]))


def test_hard_negatives_match_a_sort_of_all_rows(spark, tables):
    rows = _rows(450) + ODD + [(1000 + i, [1.0] * 6, i % 3, "x") for i in range(60)]  # many equal scores
    assert sorted(map(tuple, embedding_negatives(spark, tables(rows)).collect())) == sorted(_negatives(rows))


def test_hard_negatives_in_several_groups_and_stripes(spark, monkeypatch):
    rows = spark.createDataFrame(_rows(300), SCHEMA).withColumn("v", F.expr("transform(embedding, x -> cast(floor(x * 10) as bigint))"))
    find = lambda: sorted(map(tuple, hard_negatives(rows, F.col("vec_id") % 3 == 0, "vec_id", "label", "v").collect()))
    whole = find()
    monkeypatch.setattr("lotline.llm.negatives.ANCHORS_PER_GROUP", 30)
    monkeypatch.setattr("lotline.llm.negatives.ROWS_PER_STRIPE", 40)
    monkeypatch.setattr("lotline.llm.negatives._ROWS_PER_BLOCK", 7)
    assert whole and find() == whole


@pytest.mark.parametrize("largest", [127, 128, 32768, 2**31])
def test_largest_entries_at_the_limits_of_number_types(spark, largest):
    rows = [(0, 1, [largest, -3]), (1, 1, [largest, 5]), (2, 2, [largest // 2, 1]), (3, 2, [largest // 4, -7])]
    found = hard_negatives(spark.createDataFrame(rows, "id long, label int, v array<bigint>"), F.col("id") == 0, "id", "label", "v")
    product = lambda i: largest * rows[i][2][0] - 3 * rows[i][2][1]
    want = [(0, 1, 1, 2, product(1), product(2))]
    want += [(0, 1, 2, 3, product(1), product(3))] if 100 * product(3) >= 30 * product(1) else []
    assert sorted(map(tuple, found.collect())) == want


def test_repeated_identifiers_take_part_once(spark):
    rows = _rows(120)
    find = lambda r: sorted(map(tuple, hard_negatives(
        spark.createDataFrame(r, SCHEMA).selectExpr("vec_id", "label", "transform(embedding, x -> cast(x * 10 as bigint)) v"),
        F.col("vec_id") % 10 == 0, "vec_id", "label", "v").collect()))
    assert find(rows + rows[:50]) == find(rows)


def test_whitening_matches_a_plain_version(spark, tables):
    rows = _rows(300, 12)
    got = whitened_embeddings(spark, tables(rows + [r for r in ODD if r[0] not in (901, 905)])).collect()
    x = np.floor(1024 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ vectors[:, ::-1] / np.sqrt(values[::-1]))[:, :8]
    found = np.zeros((n, 8))
    for r in got:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == int(((n * x[r.vec_id] - x.sum(axis=0)) ** 2).sum()) and r.identity_error < 1e-9
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-9
    assert len(got) == 8 * n and np.abs(found - want * np.sign((found * want).sum(axis=0))).max() < 1e-8


def test_tables_without_vectors_have_no_results(spark, tables):
    odd = [r for r in ODD if r[0] in (900, 902, 903, 904)]
    for path in (tables(odd), tables(odd[:0])):
        assert whitened_embeddings(spark, path).collect() == embedding_negatives(spark, path).collect() == []


def test_equal_and_few_vectors_have_fewer_components(spark):
    same = spark.createDataFrame([([3, 4, 5],)] * 4, "v array<bigint>")
    assert len(fit_whitening(same, "v", 2).variances) == 0
    two = same.union(spark.createDataFrame([([4, 4, 5],), (None,), ([3, 4],)], same.schema))
    fit = fit_whitening(two, "v", 3)
    assert fit.count == 6 and fit.sums == [19, 24, 25] and len(fit.variances) == 2
    assert identity_error(two.dropna().select(fit.apply("v").alias("w")), "w", 2) < 1e-12


@pytest.mark.parametrize("values", [np.arange(40.0), np.ones(30), np.repeat([5.0, 1.0], 20), 10.0 ** -np.arange(20), np.zeros(3), [2.0], np.r_[np.ones(20) + 1e-9 * np.arange(20), 9]])
def test_eigenpairs_of_known_matrices(values):
    size = len(values)
    turned = np.linalg.qr(np.random.default_rng(2).standard_normal((size, size)))[0]
    matrix = (turned * values) @ turned.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = largest_eigenpairs(matrix, 8)
    assert np.abs(found - np.sort(values)[::-1][:8]).max() < 1e-13 * max(1, max(values))
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * max(1, max(values))
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-9


def test_whole_vectors(spark):
    rows = spark.createDataFrame(ODD, SCHEMA).where(is_whole("embedding")).collect()
    assert [r.vec_id for r in rows] == [901, 905]
