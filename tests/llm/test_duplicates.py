from __future__ import annotations

import random
from itertools import combinations

import pytest

from trackwise.llm import passages, simhash
from trackwise.llm.components import connected_components


def groups(prints: list[int], radius: int) -> list[int]:
    """Index of the first fingerprint that links lead to, by comparing all pairs."""
    root = list(range(len(prints)))

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= radius:
            a, b = sorted((top(i), top(j)))
            root[b] = a
    return [top(i) for i in range(len(prints))]


def test_some_mask_leaves_out_any_four_bits():
    for positions in (list(range(64)), list(range(3, 64, 2))):
        masks = simhash.covering_masks(positions)
        r = random.Random(1)
        for _ in range(3000):
            bits = sum(1 << p for p in r.sample(positions, 4))
            assert any(not m & bits for m in masks)


@pytest.mark.parametrize("small_bucket", [1000, 3])
def test_links_join_what_all_pairs_join(spark, monkeypatch, small_bucket):
    monkeypatch.setattr(simhash, "SMALL_BUCKET", small_bucket)
    r, prints = random.Random(2), []
    for _ in range(12):
        base = r.getrandbits(64)
        for _ in range(25):
            prints.append(base)
            for _ in range(r.randint(1, 4)):
                base ^= 1 << r.randrange(64)
    prints = list(dict.fromkeys([0, 1, (1 << 64) - 1, *prints]))
    signed = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    entries = spark.createDataFrame(signed, "fp long, rep long")
    found = {r.node: r.component for r in
             connected_components(simhash.fingerprint_links(entries)).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == groups(prints, 4)


def test_components_of_long_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1300)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.component) for r in found} == {
        *((i, 0) for i in range(301)), *((i, 1000) for i in range(1000, 1300))}


def test_near_copies_meet_and_one_stays(odd_docs, no_docs):
    found = {r.doc_id: r for r in simhash.near_duplicates(odd_docs).collect()}
    assert found[6].component_id == 5 and found[50].component_id == 7
    assert found[1].component_id == found[2].component_id == 0 and found[0].fp == 0
    kept = simhash.keep_one_of_each(odd_docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.schema == odd_docs.schema
    assert ids.count(5) == 3 and None in ids and not {1, 2, 6, 50} & set(ids)
    assert simhash.keep_one_of_each(no_docs).count() == 0


def test_shared_passages_are_found_with_their_bounds(odd_docs, passage, no_docs):
    found = {(r.doc_id, r.start_word, r.end_word, r.is_copy)
             for r in passages.shared_passages(odd_docs).collect() if r.doc_id in (9, 10, 11)}
    assert {r for r in found if r[3] or r[0] == 9} == {
        (9, 90, 160, False), (10, 0, 70, True), (11, 60, 130, True)}
    assert passages.shared_passages(no_docs).count() == 0


def test_passages_below_the_limit_stay(spark, passage):
    words = passage.split()
    rows = [(i, " ".join([*(f"{i}x{j}" for j in range(60)), *words[:n], *(f"{i}y{j}" for j in range(60))]))
            for i, n in enumerate((49, 49))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert passages.shared_passages(docs).count() == 0
    assert passages.shared_passages(docs, min_words=49).count() == 2


def filler(name: str, words: int) -> list[str]:
    """Made-up words that stand nowhere else."""
    return [f"{name}{i}" for i in range(words)]


def test_later_document_loses_every_repeat_of_a_passage(spark, passage):
    words = passage.split()
    whole = [*filler("a", 20), *words, *filler("b", 20)]
    # The first occurrence in the second text is too short to count.
    twice = [*filler("c", 20), *words[:45], *filler("d", 30), *words, *filler("e", 30), *words]
    docs = spark.createDataFrame([(1, " ".join(whole)), (2, " ".join(twice))],
                                 "doc_id long, text string")
    assert {(r.doc_id, r.start_word, r.end_word, r.is_copy)
            for r in passages.shared_passages(docs).collect()} == {
        (1, 20, 90, False), (2, 95, 165, True), (2, 195, 265, True)}
    left = {r.doc_id: r.text.split() for r in passages.cut_copied_passages(docs).collect()}
    assert left == {1: whole, 2: twice[:95] + twice[165:195]}


def test_pairs_are_found_among_many_that_share_fewer_words(spark, passage):
    common, rows, expected = passage.split()[:49], [], set()
    for i in range(40):
        before = filler(f"pair{i % 20}x", 5)
        rows.append((i, " ".join([*filler(f"{i}x", 30), *before, *common, *filler(f"{i}y", 30)])))
        expected.add((i, 30, 84, i >= 20, (i + 20) % 40))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.start_word, r.end_word, r.is_copy, r.other_doc_id)
            for r in passages.shared_passages(docs).collect()} == expected


def test_cut_leaves_every_passage_once(odd_docs, passage, no_docs):
    cut = passages.cut_copied_passages(odd_docs)
    assert cut.schema == odd_docs.schema and cut.count() == odd_docs.count()
    texts = {r.doc_id: r.text for r in cut.collect()}
    whole = {r.doc_id: r.text for r in odd_docs.collect()}
    assert texts[9] == whole[9] and passage in texts[9]
    assert texts[10] == whole[10].replace(passage + " ", "")
    assert texts[11] == whole[11].replace(passage, "")
    assert texts[0] is None and texts[7] == whole[7]
    assert passages.cut_copied_passages(no_docs).count() == 0
