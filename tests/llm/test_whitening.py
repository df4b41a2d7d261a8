"""Whitening against a dense computation with numpy (random vectors)."""

import numpy as np
import pytest

from touchline.llm.vector_search import whole_vectors
from touchline.llm.whitening import whiten


def _rows(spark, vectors):
    frame = spark.createDataFrame([(number, vector) for number, vector in enumerate(vectors)], "vec_id long, embedding array<double>")
    return frame.selectExpr("*", "'other' AS place", "0 AS index")


@pytest.mark.parametrize("width", [5, 1030])
def test_equals_a_dense_computation(spark, width):
    numbers = np.random.default_rng(3)
    vectors = numbers.normal(size=(40, width)) * numbers.uniform(0.2, 3, width) + 2
    vectors = np.concatenate([vectors, vectors[:1].repeat(30, axis=0)]).tolist()
    vectors += [None, [None] * width, [float("nan")] * width, [float("inf")] * width, [], [1.0]]
    rows = whiten(whole_vectors(_rows(spark, vectors), 256), 4).collect()
    x = np.floor(np.array(vectors[:70]) * 256)
    distinct = np.unique(x, axis=0)
    n, mean = len(distinct), distinct.mean(0)
    variances, directions = np.linalg.eigh((distinct - mean).T @ (distinct - mean) / n)
    assert len(rows) == 70 * 4
    for row in rows:
        at = -row["component"]
        expected = (x[row["vec_id"]] - mean) @ directions[:, at] / np.sqrt(variances[at])
        assert abs(abs(row["whitened"]) - abs(expected)) < 1e-6
        assert row["explained"] == pytest.approx(variances[at] / variances.sum())
        assert row["identity_error"] < 1e-8 and row["n"] == n == 40
        assert row["deviation"] == sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[row["vec_id"]], distinct.sum(0)))


def test_flat_directions_large_numbers_and_no_vectors(spark):
    flat = whiten(whole_vectors(_rows(spark, [[1.0, 2.0], [3.0, 2.0], [3.0, 2.0]]), 256), 4).collect()
    assert sorted((row["vec_id"], row["component"], row["whitened"] is None) for row in flat) == [
        (0, 1, False), (0, 2, True), (1, 1, False), (1, 2, True), (2, 1, False), (2, 2, True)]
    same = whiten(whole_vectors(_rows(spark, [[1.0], [1.0]]), 256), 4).collect()
    assert [tuple(row)[1:] for row in same] == [(1, 1, 0, None, None, None)] * 2
    far = whiten(whole_vectors(_rows(spark, [[1e8, 0.0], [1.0, 0.0]]), 256), 1).collect()
    assert {row["deviation"] for row in far} == {None}
    assert [abs(row["whitened"]) for row in far] == pytest.approx([1, 1])
    assert not whiten(whole_vectors(_rows(spark, [None, []]), 256), 4).count()
