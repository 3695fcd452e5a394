"""Nearest neighbours against all pairs."""

import numpy as np
import pytest

from tidemart.llm import neighbours


def brute(vectors, queries, k):
    ids = np.array(list(vectors))
    x = np.array(list(vectors.values()), float)
    out = {}
    for q in queries:
        score = (x * np.array(vectors[q], float)).sum(axis=1)
        best = [j for j in np.lexsort((ids, -score)) if ids[j] != q][:k]
        out[q] = [(int(ids[j]), float(score[j])) for j in best]
    return out


def found(frame):
    got = {}
    for r in frame.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    return got


def test_most_neighbours_are_found(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    rng = np.random.default_rng(4)
    middle = rng.normal(size=(30, 16))
    rows = {k: v.tolist() for k, v in enumerate(middle[rng.integers(0, 30, 3000)] + 0.3 * rng.normal(size=(3000, 16)))}
    frame = spark.createDataFrame([(k, v, 0) for k, v in rows.items()], "vec_id long, embedding array<double>, part int")
    got = found(neighbours.search(frame, frame.where("vec_id % 10 = 0"), k=10, sample=2000))
    want = brute(rows, range(0, 3000, 10), 10)
    hits = sum(len({v for v, _ in got[q]} & {v for v, _ in want[q]}) for q in want)
    assert got.keys() == want.keys() and hits >= 0.9 * 3000
    assert all(s == pytest.approx(np.dot(rows[q], rows[v])) for q in want for v, s in got[q])


def test_ties_copies_and_odd_vectors(spark):
    rows = {k: [1.0, 0.0] for k in range(30)} | {40: [0.0, 1.0], 41: [0.5, 0.5]}
    odd = [(50, None), (51, []), (52, [0.0, 0.0]), (53, [1.0, None]), (54, [float("nan"), 1.0]), (55, [float("inf"), 1.0]),
           (None, [1.0, 1.0]), (56, [1.0, 1.0, 1.0]), (3, [1.0, 0.0])]
    frame = spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<float>")
    assert found(neighbours.search(frame, frame, k=5)) == brute(rows, rows, 5)
    few = frame.where("vec_id > 29")
    assert found(neighbours.search(few, few, k=5)) == {40: [(41, 0.5)], 41: [(40, 0.5)]}
    assert neighbours.search(frame.limit(0), frame).count() == 0 == neighbours.search(frame, frame.limit(0)).count()


def test_parts_are_balanced_and_keep_groups_together():
    rng = np.random.default_rng(1)
    group = rng.integers(0, 8, 800)
    graph = np.array([rng.choice(np.flatnonzero(group == g), 10) for g in group])
    part = neighbours.cut_graph(graph, 8)
    assert np.bincount(part, minlength=8).max() <= 105
    assert (part[graph] == part[:, None]).mean() > 0.8
