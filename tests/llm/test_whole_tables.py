"""Every job of corpus preparation over a whole table, against a plain version of it."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from test_filters import measured
from trackwise.llm import (bpe, likelihood, packing, passages, quality_rules, simhash, token_files)

WORDS, BYTES = (bpe.vocabulary_path(f"{n}.json") for n in ("word_bpe_49k", "byte_bpe_50k"))


@pytest.fixture(scope="module")
def texts(spark, sf0001) -> dict[int, str]:
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in sorted(rows)}


def encoded(path: str, texts: dict[int, str]) -> dict[int, list[int]]:
    found = Tokenizer.from_file(path).encode_batch(list(texts.values()), add_special_tokens=False)
    return {key: e.ids for key, e in zip(texts, found)}


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_rules(spark, sf0001, texts):
    found = quality_rules.document_quality_rules(spark, sf0001).collect()
    assert len(found) == len(texts)
    for r in found:
        n_words, chars, symbols, lines, repeats = measured(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            n_words, chars, symbols, lines, repeats)
        assert r.base_failed == (n_words < 10 or 100 * repeats > 20 * n_words)
        assert not (r.kept and r.base_failed)


def test_round_trip_digests(spark, sf0001, texts):
    ids, library = encoded(WORDS, texts), Tokenizer.from_file(WORDS)
    found = bpe.document_token_digests(spark, sf0001).collect()
    assert len(found) == len(texts)
    for r in found:
        own = ids[r.doc_id]
        text = library.decode(own, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(own), hashlib.sha256(" ".join(map(str, own)).encode()).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest())


def test_token_files(spark, sf0001, texts):
    found = {r.doc_id: tuple(r)[1:4] for r in token_files.document_token_files(spark, sf0001).collect()}
    start = 0
    for key, ids in encoded(WORDS, texts).items():
        assert found.pop(key) == (start, len(ids) + 1, crc([*ids, 2]))
        start += len(ids) + 1
    assert not found


def test_packed_pieces(spark, sf0001, texts):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed_documents(spark, sf0001).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for key, ids in encoded(BYTES, texts).items():
        ids, at = [*ids, 0], 0
        for number, (piece, start, length, digest) in enumerate(sorted(pieces.pop(key))):
            assert (piece, start, digest) == (number, at, crc(ids[at:at + length]))
            assert length == 2048 or number == 0
            at += length
        assert at == len(ids)
    assert not pieces
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_fingerprints_and_their_groups(spark, sf0001, texts):
    prints = {}
    for key, text in texts.items():
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        bits = np.zeros(64, int)
        for s in shingles:
            bits += np.array([xxhash.xxh64_intdigest(s, seed=42) >> b & 1 for b in range(64)])
        prints[key] = sum(1 << b for b in range(64) if shingles and 2 * bits[b] > len(shingles))
    group = {key: key for key in prints}
    keys = sorted(prints)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = simhash.document_near_duplicates(spark, sf0001).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        k: (f"{prints[k]:016x}", group[k]) for k in keys}


def test_shared_passages(spark, sf0001, texts):
    holders = defaultdict(set)
    words = {key: text.encode().split() for key, text in texts.items()}
    for key, own in words.items():
        for i in range(len(own) - 49):
            holders[tuple(own[i:i + 50])].add(key)
    shared, copies = set(), set()
    for key, own in words.items():
        for i in range(len(own) - 49):
            held = holders[tuple(own[i:i + 50])]
            if len(held) > 1:
                shared |= {(key, j) for j in range(i, i + 50)}
            if min(held) < key:
                copies |= {(key, j) for j in range(i, i + 50)}
    found = passages.document_shared_passages(spark, sf0001).collect()
    assert {(r.doc_id, j) for r in found for j in range(r.start_word, r.end_word)} == shared
    assert {(r.doc_id, j) for r in found if r.is_copy
            for j in range(r.start_word, r.end_word)} == copies
    assert shared


def test_likelihood_columns(spark, sf0001, texts):
    found = likelihood.document_likelihoods(spark, sf0001).collect()
    assert len(found) == len(texts)
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 10 == 0)
        assert r.n_tokens == len(texts[r.doc_id].encode().split()) + 1 >= r.n_known
        assert r.score < 0 and r.mixed_score < 0


def test_pipeline_packs_what_its_stages_keep(spark, sf0001, texts):
    found = corpus_pipeline.run(spark, sf0001).collect()
    kept = {r.doc_id for r in found}
    assert kept < set(texts) and len(kept) > len(texts) / 3
    assert all(len(texts[k].split()) >= 10 for k in kept)
    exact = defaultdict(set)
    for k in kept:
        exact[texts[k]].add(k)
    assert all(len(same) == 1 for same in exact.values())
