"""Top-k search against all products."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from stridelake.llm import nearest as module
from stridelake.llm.nearest import Best, cover_tree, nearest, search

SCHEMA = "vec_id long, embedding array<double>, score long, piece string"


def all_products(rows, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v, *_ in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in sorted(i for i in whole if i % 7 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:k]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return out


def clustered(rng, n, width):
    centres = rng.normal(size=(12, width))
    vectors = centres[rng.integers(0, 12, n)] + rng.normal(size=(n, width)) * rng.choice([0, 0.01, 1.5], n)[:, None]
    return vectors


def test_nearest_rows_are_exact(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_ROWS", 300)
    monkeypatch.setattr(module, "BLOCK_QUERIES", 40)
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist(), 0, "x") for i, v in enumerate(clustered(rng, 900, 6))]
    rows += [(1400, None, 0, ""), (1407, [1.0, None], 0, ""), (1414, [math.nan] * 6, 0, ""), (1421, [1.0, math.inf], 0, ""),
             (1428, [], 0, ""), (1435, [2.0, -1.0], 0, ""), (None, [9.0] * 6, 0, "")]
    got = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 7 == 0, k=4).orderBy("query_id", "rank").collect()
    assert list(map(tuple, got)) == all_products(rows, 4)


def test_few_rows_and_no_rows(spark):
    few = spark.createDataFrame([(0, [1.0], 0, ""), (1, [-1.0], 0, "")], SCHEMA)
    assert list(map(tuple, nearest(few, F.col("vec_id") == 0).collect())) == [(0, 1, 1, -65536)]
    assert nearest(few, F.col("vec_id") < 0).count() == 0
    assert nearest(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_tree_covers_and_search_skips(monkeypatch):
    rng = np.random.default_rng(1)
    points = np.floor(256 * clustered(rng, 6000, 8))
    todo = [cover_tree(points, 500)]
    while todo:
        node = todo.pop()
        for kind, radius in ((points[node.queries], node.query_radius), (points[500 + node.data], node.data_radius)):
            assert not len(kind) or np.linalg.norm(kind - node.centre, axis=1).max() <= radius + 1e-9
        if node.children:
            assert sorted(np.concatenate([c.data for c in node.children])) == sorted(node.data)
        todo += node.children
    best = Best(points[:500], np.arange(500), points[500:], np.arange(500, 6000), 3)
    compared, compare = [], Best.compare
    monkeypatch.setattr(Best, "compare", lambda self, a, b: (compared.append(len(a) * len(b)), compare(self, a, b)))
    search(best)
    assert (best.scores == -np.sort(-(points[:500] @ points[500:].T), axis=1)[:, :3]).all()
    assert sum(compared) < 0.8 * 500 * 5500
