"""Nearest neighbours against brute force, on small invented vectors."""

import math

import numpy as np
import pytest

from crowdsense.llm import vector_search
from crowdsense.llm.vector_search import search_nearest

SCHEMA = "vec_id long, embedding array<float>, rank int"


def nearest(rows, is_query, k=10):
    """By brute force over the rows that take part."""
    rows = [(i, np.array(v, np.float32).astype(float)) for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v) and len(v) == len(rows[0][1])]
    out = {}
    for query, point in rows:
        if is_query(query):
            found = sorted((math.sqrt(((v - point) ** 2).sum()), i) for i, v in rows if i != query)
            out[query] = [(rank, i, pytest.approx(d)) for rank, (d, i) in enumerate(found[:k], 1)]
    return out


def by_query(result):
    out = {}
    for r in sorted(result.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return out


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=6).round(1).tolist(), 1) for i in range(300)]
    rows += [(1000 + i, rows[100][1], 1) for i in range(30)]  # more copies than are asked for
    rows += [(400, None, 1), (500, [0.0] * 6, 1), (600, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (700, [math.nan] + [1.0] * 5, 1), (800, [math.inf] + [1.0] * 5, 1), (900, [1.0], 1), (None, [1.0] * 6, 1)]
    got = search_nearest(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id % 100 = 0")
    assert by_query(got) == nearest(rows, lambda i: i % 100 == 0)
    assert [f.name for f in got.schema] == ["query_id", "rank", "vec_id", "score"]


def test_few_and_no_vectors(spark):
    rows = [(0, [1.0, 2.0], 1), (1, [1.0, 3.0], 1), (2, [4.0, 2.0], 1)]
    for n in (0, 1, 2, 3):
        assert by_query(search_nearest(spark.createDataFrame(rows[:n], SCHEMA), "vec_id = 0")) == ({0: nearest(rows[:n], lambda i: i == 0)[0]} if n > 1 else {})


def test_recall_of_a_share(spark, monkeypatch):
    """Clusters in many dimensions, most vectors about equally far apart."""
    monkeypatch.setattr(vector_search, "SEGMENT", 3000)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 32))
    points = centres[rng.integers(0, 8, 6000)] + rng.normal(size=(6000, 32))
    rows = [(i, v, 1) for i, v in enumerate(points.tolist())]
    got = by_query(search_nearest(spark.createDataFrame(rows, SCHEMA).coalesce(1), "vec_id % 100 = 0", least=300))
    want = nearest(rows, lambda i: i % 100 == 0)
    hits = [len({i for _, i, _ in got[q]} & {i for _, i, _ in want[q]}) for q in want]
    assert all(len(found) == 10 for found in got.values()) and np.mean(hits) / 10 >= 0.9


def test_a_common_vector_loses_no_copy(spark):
    """The smallest ids of thousands of copies come back, whatever the share."""
    rng = np.random.default_rng(3)
    rows = [(i, [1.0] * 8 if i % 2 else rng.normal(size=8).tolist(), 1) for i in range(1, 3000)] + [(10000, [1.0] * 8, 1)]
    got = by_query(search_nearest(spark.createDataFrame(rows, SCHEMA).repartition(2), "vec_id = 10000", share=0.01, least=5))
    assert [i for _, i, _ in got[10000]] == list(range(1, 20, 2))
