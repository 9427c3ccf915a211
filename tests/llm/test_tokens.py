from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from trackwise.llm import bpe, packing, token_files

WORDS, BYTES = (bpe.vocabulary_path(f"{n}.json") for n in ("word_bpe_49k", "byte_bpe_50k"))


@pytest.fixture(scope="module")
def coder():
    return bpe.Transducer(WORDS)


def library_ids(path: str, texts: list[str]) -> list[list[int]]:
    return [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_ids_equal_the_library_on_odd_and_endless_words(coder, odd_rows):
    r = random.Random(3)
    texts = [x[1] or "" for x in odd_rows] + ["ΣΑΣ İß ǅ á\xa0x\x1cy ﬁ①", "don't'll's", "a" * 3001,
                                                # Letters of Unicode 16.
                                                "x\u1c89y \U00010d50Z"]
    texts += ["".join(r.choice(letters) for _ in range(n)) for n in (200, 600, 5000)
              for letters in ("ab", "thereinganon", "abcdefghijklmnopqrstuvwxyz")]
    assert [coder.encode(t) for t in texts] == library_ids(WORDS, texts)


def test_tokens_leave_the_window_before_the_word_ends(coder):
    seen = []

    def letters():
        for i in range(20_000):
            seen.append(i)
            yield "banana"[i % 6]

    next(coder.tokens(letters()))
    assert len(seen) <= coder.window + 1


def test_decoder_joins_split_characters(coder):
    machine = bpe.Decoder(coder.names)
    text = "".join(map(machine.feed, coder.encode("größe 😀 힣 end"))) + machine.finish()
    assert text == "größe 😀 힣 end "


def test_digests_cover_every_row(odd_docs, odd_rows, no_docs):
    found = bpe.encode_digests(odd_docs, WORDS).collect()
    expected = library_ids(WORDS, [r[1] or "" for r in odd_rows])
    assert sorted(r.n_tokens for r in found) == sorted(map(len, expected))
    assert bpe.encode_digests(no_docs, WORDS).count() == 0


def test_cache_is_bounded_and_keeps_frequent_chunks():
    computed = []
    cache = bpe.ChunkCache(lambda c: computed.append(c) or len(c), limit=10)
    for i in range(200):
        assert cache[b"often"] == 5 and cache[b"%d" % i] == len(str(i))
        assert len(cache) + len(cache.before) <= 20
    assert computed.count(b"often") == 1 and len(computed) == 201


def test_planes_round_trip():
    for n in (0, 1, 7, 5000):
        ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32).tobytes()
        assert token_files.from_planes(token_files.to_planes(ids)) == ids


def test_token_files_give_back_all_ids(spark, odd_docs, odd_rows, no_docs, tmp_path):
    token_files.write_token_files(odd_docs, str(tmp_path / "a"), WORDS)
    found = token_files.read_token_files(spark, str(tmp_path / "a")).orderBy("start").collect()
    ids = dict(zip([r[0] for r in odd_rows], library_ids(WORDS, [r[1] or "" for r in odd_rows])))
    assert [r.doc_id for r in found] == sorted((r[0] for r in odd_rows), key=lambda i: (i is not None, i))
    at = 0
    for r in found:
        own = np.array([*ids[r.doc_id], token_files.END_ID], "<u4").tobytes()
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(own) // 4, zlib.crc32(own))
        at += r.n_tokens
    token_files.write_token_files(no_docs, str(tmp_path / "b"), WORDS)
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_plans_use_every_piece_and_waste_little():
    r = random.Random(5)
    # Mostly short pieces, as in text corpora, so that full sequences are possible.
    lengths = [min(2048, 1 + int(r.expovariate(1 / 400))) for _ in range(100_000)]
    counts = {n: lengths.count(n) for n in set(lengths)}
    plan, used = packing.plan_sequences(counts), {}
    for pattern, times in plan:
        assert sum(pattern) <= 2048
        for n in pattern:
            used[n] = used.get(n, 0) + times
    assert used == counts
    least = -(-sum(n * c for n, c in counts.items()) // 2048)
    assert sum(t for _, t in plan) <= 1.01 * least + 1


def test_a_pair_replaces_the_smallest_piece():
    # Greedy filling takes 60 and 30 and wastes 10; 20 and 20 fill the gap behind 60.
    plan = packing.plan_sequences({60: 1, 30: 1, 20: 2}, size=100)
    assert sorted(plan[0][0]) == [20, 20, 60]


def test_packed_pieces_are_whole_and_gapless(odd_docs, odd_rows, no_docs):
    found = packing.pack_texts(odd_docs, BYTES).collect()
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    total = sum(len(i) + 1 for i in library_ids(BYTES, [r[1] or "" for r in odd_rows]))
    assert sum(r.length for r in found) == total
    assert all(r.length == 2048 for r in found if r.piece > 0)
    assert packing.pack_texts(no_docs, BYTES).count() == 0


def test_endless_blanks_are_encoded_like_the_library():
    text = "a" + " " * 1_200_000 + "b"
    assert packing.byte_level_encoder(BYTES)(text).tolist() == library_ids(BYTES, [text])[0]
