from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackwise.llm import likelihood, nearest
from trackwise.llm.bpe import vocabulary_path

PIECES = vocabulary_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def lattice():
    return likelihood.PieceLattice(PIECES)


def test_forward_recursion_sums_all_spellings(lattice):
    number = {p: i for i, p in enumerate(lattice.pieces)}

    def total(text: bytes) -> float:
        return 1.0 if not text else sum(
            math.exp(lattice.weights[number[text[:i]]]) * total(text[i:])
            for i in range(1, len(text) + 1) if text[:i] in number)

    words = [b"the", b"other", "größe".encode(), "😀x".encode(), b"z"]
    expected = [math.log(total(b" " + w)) + lattice.weights[-1] for w in words]
    assert np.allclose(lattice.log_probabilities(words, lattice.weights), expected)


def test_base_scores_and_odd_rows(odd_docs, odd_rows, no_docs):
    training = F.coalesce(F.col("doc_id") % 2 == 1, F.lit(False))
    # Few frequent words, so that most are looked up in the written table.
    found = likelihood.score_texts(odd_docs.withColumn("training", training), training, PIECES,
                                   frequent=5).collect()
    tokens = [(r[0], [*(r[1] or "").encode().lower().split(), b""]) for r in odd_rows]
    c = Counter(t for i, words in tokens if i is not None and i % 2 for t in words)
    n = sum(c.values())
    low = n + 0.1 * (len(c) + 1)
    expected = sorted((len(w), sum(c[t] > 0 for t in w), n,
                       sum(math.log10((c[t] + 0.1) / low) for t in w)) for _, w in tokens)
    got = sorted((r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in found)
    assert all(a[:3] == b[:3] and math.isclose(a[3], b[3]) for a, b in zip(got, expected, strict=True))
    assert all(math.isfinite(r.score) and r.mixed_score < 0 for r in found)
    assert likelihood.score_texts(no_docs, training, PIECES).count() == 0


def test_document_scores_are_sums_over_spellings(spark, lattice):
    """Without training texts the vocabulary's own weights spell all words."""
    texts = ["The größe other", "z z the", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = likelihood.score_texts(docs, F.lit(False), PIECES, frequent=2).collect()
    number = {p: i for i, p in enumerate(lattice.pieces)}

    def total(text: bytes) -> float:
        return 1.0 if not text else sum(
            math.exp(lattice.weights[number[text[:i]]]) * total(text[i:])
            for i in range(1, len(text) + 1) if text[:i] in number)

    for r in found:
        words = texts[r.doc_id].encode().lower().split()
        expected = math.log10(likelihood.END_SHARE) + sum(
            math.log10((1 - likelihood.END_SHARE) * total(b" " + w)
                       * math.exp(lattice.weights[-1])) for w in words)
        assert math.isclose(r.score, expected, rel_tol=1e-9)


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CELL_VECTORS", 70)
    monkeypatch.setattr(nearest, "PART_VECTORS", 50)
    monkeypatch.setattr(nearest, "PART_QUERIES", 4)
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=6).round(1).tolist()) for i in range(300)]
    rows += [(i, rows[9][1]) for i in range(300, 420)]
    rows += [(500, None), (501, [1.0, None] * 3), (502, [math.nan] * 6),
             (503, [math.inf] * 6)]
    df = nearest.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = nearest.nearest_vectors(df, df.where("vec_id % 50 = 0"), 5)
    vectors = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)
               for i, v in rows[:420]}
    expected = set()
    for q in range(0, 420, 50):
        best = sorted((-int(v @ vectors[q]), i) for i, v in vectors.items() if i != q)[:5]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == expected
    few = df.where("vec_id < 3")
    assert nearest.nearest_vectors(few, few.where("vec_id = 0"), 5).count() == 2
    assert nearest.nearest_vectors(few.limit(0), few.limit(0), 5).count() == 0


def test_cutoffs_skip_cells_but_no_answer():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16)) * 300
    v = np.floor(centres[rng.integers(0, 30, 3000)] + rng.normal(size=(3000, 16)) * 20)
    cells = nearest.Cells(v[:60].tolist())
    own, far = cells.place(v)
    for i in range(60):
        cells.radius[i] = far[own == i].max(initial=0)
    visited = 0
    for q in v[::50]:
        products = v @ q
        [home] = cells.reachable(q, None)
        cutoff = np.sort(products[own == home])[-5:][0] if (own == home).sum() >= 5 else -np.inf
        reached = cells.reachable(q, cutoff)
        visited += len(reached)
        assert set(own[products >= cutoff]) <= set(reached)
    assert visited < 0.5 * 60 * 60


def test_registered_search_equals_brute_force(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/embeddings.parquet").where("embedding is not null").collect()
    v = {r.vec_id: np.floor(256 * np.array(r.embedding, float)).astype(int) for r in rows}
    found = {(r.query_id, r.rank): (r.vec_id, r.score)
             for r in nearest.nearest_embeddings(spark, sf0001).collect()}
    queries = [i for i in v if i % 50 == 0]
    assert len(found) == 5 * len(queries)
    for q in queries:
        best = sorted((-int(x @ v[q]), i) for i, x in v.items() if i != q)[:5]
        assert [found[q, n] for n in range(1, 6)] == [(i, -s) for s, i in best]
