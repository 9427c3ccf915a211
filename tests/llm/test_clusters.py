from __future__ import annotations

import hashlib

import numpy as np
import pytest

from trackwise.llm import clusters


def plain_clusters(vectors: dict[int, list[int]], count: int, rounds: int):
    """k-means by comparing every vector with every centroid."""
    ids = sorted(vectors)
    x = np.array([vectors[i] for i in ids])
    first = sorted(ids, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:count]
    centres = np.array([vectors[i] for i in first])
    for number in range(rounds + 1):
        distance = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
        own = distance.argmin(axis=1)
        if number < rounds:
            for j in set(own.tolist()):
                members = x[own == j]
                centres[j] = [int(s) // len(members) for s in members.sum(axis=0)]
    return {i: (int(own[n]), int(distance[n, own[n]])) for n, i in enumerate(ids)}, centres


def test_registered_clusters_equal_comparing_everything(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
    vectors = {r.vec_id: [int(np.floor(64 * x)) for x in r.embedding] for r in rows
               if r.embedding and len(r.embedding) == 64}
    expected, centres = plain_clusters(vectors, 16, 3)
    found = clusters.document_clusters(spark, sf0001).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected
    assert len(found) == len(vectors)
    for r in found:
        digest = hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()
        assert r.centroid_sha256 == digest
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)
        assert r.inertia == sum(d for _, d in expected.values())


def test_bounds_hold_and_save_comparisons():
    rng = np.random.default_rng(3)
    centres = rng.integers(-400, 400, (8, 5))
    v = centres[rng.integers(0, 8, 2000)] + rng.integers(-150, 150, (2000, 5))
    own, distance, bound, _ = clusters.reassign(
        v, np.zeros(2000, int), np.full(2000, -np.inf), centres, np.zeros(8))
    moved = centres + rng.integers(-60, 60, centres.shape)
    radius = np.array([np.sqrt(distance[own == j].max(initial=0)) for j in range(8)])
    nearer = clusters.gains(centres, moved, radius)
    new, new_distance, new_bound, compared = clusters.reassign(v, own, bound, moved, nearer)
    every = clusters.squared(v, moved)
    assert (new == every.argmin(axis=1)).all() and (new_distance == every.min(axis=1)).all()
    every[np.arange(2000), new] = 1 << 60
    assert (new_bound <= np.sqrt(every.min(axis=1)) + 1e-9).all()
    longest = np.array([np.delete(np.linalg.norm(moved - centres, axis=1), j).max()
                        for j in range(8)])
    assert (nearer <= longest + 1e-9).all() and (nearer < longest - 1).any()
    *_, by_move = clusters.reassign(v, own, bound, moved, longest)
    assert compared < by_move


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 1.0], "x"), (1, [0.5, 1.0], None), (2, [0.5, 1.0], "x"), (None, [9.0, 9.0], "x"),
            (3, None, "x"), (4, [], "x"), (5, [1.0], "x"), (6, [nan, 1.0], "x"), (7, [inf, 1.0], "x"),
            (8, [None, 1.0], "x"), (9, [3e30, 1.0], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string")
    vectors = clusters.whole_vectors(df, components=2)
    found, centres = clusters.cluster_vectors(vectors, clusters=4, rounds=2)
    assert sorted((r.vec_id or 0, r.distance) for r in found.collect()) == [
        (0, 0), (1, 0), (1, 0), (2, 0)]
    assert len(centres) == 4
    found, centres = clusters.cluster_vectors(vectors.where("false"), clusters=4)
    assert found.count() == 0 and len(centres) == 0


@pytest.mark.parametrize("count", [1, 3])
def test_few_clusters(spark, count):
    vectors = {i: [i * i % 17, i % 5] for i in range(40)}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, v array<int>")
    found, _ = clusters.cluster_vectors(df.repartition(3), clusters=count, rounds=4)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == plain_clusters(
        vectors, count, 4)[0]
