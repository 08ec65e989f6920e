"""Hashed vector search against all pairs, on given and made-up vectors."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import near_vectors

SCHEMA = "vec_id long, embedding array<double>, bucket string, asked int, score double"


def exact(rows, query_ids, k=5):
    ids = np.array([i for i, _ in rows])
    size = max(len(v) for _, v in rows)
    x = np.array([[*v, *[0.0] * (size - len(v))] for _, v in rows])
    x /= np.sqrt((x * x).sum(1))[:, None]
    out = {}
    for q in query_ids:
        score = x @ x[np.flatnonzero(ids == q)[0]]
        order = [i for i in np.lexsort((ids, -score.round(12))) if ids[i] != q]
        out[q] = [(int(ids[i]), round(float(score[i]), 9)) for i in order[:k]]
    return out


def result(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_recall_of_random_vectors(spark, sf001):
    """Random vectors are the hardest case: the nearest ones are hardly nearer than others."""
    given = spark.read.parquet(os.path.join(sf001, "embeddings.parquet"))
    want = exact([(r.vec_id, r.embedding) for r in given.collect()], [i for i in range(0, 500, 5)])
    got = result(near_vectors.near_vectors(given, given.where("vec_id % 5 = 0")))
    assert got.keys() == want.keys() and all(len(v) == 5 for v in got.values())
    assert sum(len(set(got[q]) & set(want[q])) for q in want) >= 0.9 * 5 * len(want)


@pytest.mark.parametrize("block", [3, near_vectors.BLOCK_VECTORS])
def test_copies_ties_and_odd_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", block)
    monkeypatch.setattr(near_vectors, "BLOCK_QUERIES", block)
    rng = np.random.default_rng(1)
    base = rng.normal(size=6)
    good = [(i, base.tolist()) for i in range(0, 30)] + [(i, (2 * base).tolist()) for i in range(30, 34)]
    good += [(i, (base + rng.normal(size=6) / 9).tolist()) for i in range(34, 50)] + [(50, [1.0, 2.0]), (51, [1.0])]
    bad = [(60, None), (70, []), (80, [0.0, 0.0]), (90, [1.0, None]), (100, [float("nan")]), (110, [float("inf"), 1.0]), (None, [1.0])]
    rows = spark.createDataFrame([(i, v, "x", 1, 0.0) for i, v in good + bad], SCHEMA).repartition(3)
    got = result(near_vectors.near_vectors(rows, rows.where("vec_id % 10 = 0 OR vec_id IS NULL")))
    assert got == exact(good, [0, 10, 20, 30, 40, 50])


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, 1.0])], "vec_id int, embedding array<float>")
    assert result(near_vectors.near_vectors(few, few.where("vec_id = 0"))) == {0: [(2, 0.0), (1, -1.0)]}
    assert near_vectors.near_vectors(few.limit(0), few.limit(0)).count() == 0
    assert near_vectors.near_vectors(few.limit(1), few.limit(1)).count() == 0


def test_rotations_keep_angles():
    x = np.random.default_rng(2).normal(size=(4, 8))
    turned = near_vectors.rotated(x, 3)
    assert np.allclose(turned @ turned.T, 8**3 * (x @ x.T))
