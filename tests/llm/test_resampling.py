from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from trackwise.llm import resampling

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    both = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(x.encode()) % 10_000 for x in both]


def plain_draw(docs: list[tuple], target: list[str | None]) -> Counter:
    """The draw by sorting everything."""
    found = [(key, *plain_features(text)) for key, text in docs]
    s = Counter(b for _, _, buckets in found for b in buckets)
    t = Counter(b for text in target for b in plain_features(text)[1])
    s_all, t_all = s.total() + 10_000, t.total() + 10_000
    rows = []
    for key, words, buckets in found:
        gain = sum(math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all)))
                   for b in buckets)
        weight = gain // len(buckets) if buckets else 0
        h = int(sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append((words, [key, len(buckets), weight, weight + noise, None]))
    enough = sorted((r for words, r in rows if words >= 20),
                    key=lambda r: (-r[3], r[0] is not None, r[0]))
    for rank, r in enumerate(enough[:25 * len(enough) // 100], 1):
        r[4] = rank
    return Counter(tuple(r) for _, r in rows)


def test_registered_draw_equals_sorting(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    target = spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()
    found = resampling.document_resampling(spark, sf0001)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {t for _, t in found.dtypes} == {"bigint"}
    assert Counter(map(tuple, found.collect())) == plain_draw(
        [tuple(r) for r in docs], [r.text for r in target])


def test_odd_documents(spark, odd_docs, odd_rows, no_docs):
    target = spark.createDataFrame([("word of a target",), (None,)], "text string")
    found = resampling.resample(odd_docs, target).drop("n_words").collect()
    assert Counter(map(tuple, found)) == plain_draw(
        [r[:2] for r in odd_rows], ["word of a target", None])
    assert resampling.resample(no_docs, target).count() == 0
    assert resampling.resample(odd_docs, target.where("false")).count() == len(odd_rows)


@pytest.mark.parametrize("number", [0, 1, 2, 57, 499, 1200, 1500, 2000])
def test_last_winner_among_many_ties(spark, number):
    rows = spark.range(1500).select(F.when(F.col("id") % 400 > 0, F.col("id") % 300).alias("doc_id"),
                                    (F.col("id") % 7).alias("score")).repartition(3)
    order = sorted(((r.doc_id, r.score) for r in rows.collect()),
                   key=lambda r: (-r[1], r[0] is not None, r[0]))
    found = resampling.with_ranks(rows, number, F.lit(True)).where("rank is not null")
    assert [(r.doc_id, r.score, r.rank) for r in found.orderBy("rank").collect()] == [
        (*r, i) for i, r in enumerate(order[:number], 1)]
