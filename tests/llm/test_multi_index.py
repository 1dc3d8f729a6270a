"""Neighbours found through the index against a comparison with all vectors."""

import numpy as np
from pyspark.sql import functions as F

from quayside.llm import multi_index as mi


def table(spark, rows):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "clash") for i, v in rows]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, cell string").repartition(3)


def plain(rows, query, most=10):
    """Nearest first; the vectors as the table holds them, in single precision."""
    at = np.float32(dict(rows)[query]).astype(float)
    found = sorted((float(np.sqrt(((np.float32(v).astype(float) - at) ** 2).sum())), i) for i, v in rows if i != query)
    return [(i, d) for d, i in found[:most]]


def by_query(found):
    out = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_finds_true_neighbours(spark, monkeypatch):
    monkeypatch.setattr(mi, "BLOCK", 50)  # cells of several blocks
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 9))
    rows = [(k, centres[k % 12] + rng.normal(size=9) / 5) for k in range(3000)]
    got = by_query(mi.nearest(table(spark, rows), F.col("vec_id") % 50 == 0).collect())
    expected = {q: plain(rows, q) for q in range(0, 3000, 50)}
    share = np.mean([len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) / 10 for q in expected])
    assert got.keys() == expected.keys() and share >= 0.9
    for q, near in got.items():
        assert near == sorted(near, key=lambda n: (n[1], n[0])) and len(near) == 10
        assert all(abs(d - np.linalg.norm(np.float32(rows[i][1]).astype(float) - np.float32(rows[q][1]).astype(float))) < 1e-12 for i, d in near)


def test_copies_ties_and_unusable_vectors(spark):
    rows = [(k, [1, 2, 3]) for k in range(400)] + [(400 + k, [1, 2, 3 + k]) for k in range(1, 6)]
    odd = [(900, None), (901, [0, 0, 0]), (902, [1, None, 2]), (903, [1, float("nan"), 2]), (904, [1, float("inf"), 2]), (905, [1, 2]), (None, [1, 2, 3])]
    got = by_query(mi.nearest(table(spark, rows + odd + rows[:3]), F.col("vec_id") % 100 == 0, recall=1.0).collect())
    assert got == {q: plain(rows, q) for q in (0, 100, 200, 300)}


def test_few_and_no_vectors(spark):
    rows = [(0, [1.0]), (1, [4.0]), (2, [2.5])]
    assert by_query(mi.nearest(table(spark, rows), F.col("vec_id") == 0).collect()) == {0: [(2, 1.5), (1, 3.0)]}
    assert mi.nearest(table(spark, rows), F.col("vec_id") > 5).count() == 0
    assert mi.nearest(table(spark, rows).limit(0), F.col("vec_id") == 0).count() == 0


def test_cells_are_visited_by_distance():
    first, second, sizes = np.array([3.0, 0.0]), np.array([1.0, 0.5, 9.0]), np.array([[1, 1, 1], [2, 0, 5]])
    assert mi.visited_cells(first, second, sizes, 3) == [3, 1] and mi.visited_cells(first, second, sizes, 99) == [3, 1, 0, 5, 2]
