"""Merged tables and streams that write only what changed."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from trackwise.sources.versions import read_current, write_next
from trackwise.streaming import enrich


def test_a_crash_leaves_the_current_version(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_current(spark, path) is None
    write_next(spark.range(3), path)
    with pytest.raises(Exception, match="(?i)divi"):
        write_next(read_current(spark, path).selectExpr("id", "cast(1 / (id - 1) as int) x"), path)
    assert read_current(spark, path).count() == 3
    # What a writer leaves behind that is stopped halfway has no mark of completion.
    half = tmp_path / "table" / "v00000009"
    spark.range(50).write.parquet(str(half))
    (half / "_SUCCESS").unlink()
    assert read_current(spark, path).count() == 3
    write_next(read_current(spark, path).union(spark.range(1)), path)
    assert read_current(spark, path).count() == 4


def test_one_reply_writes_one_article(spark, tmp_path):
    """Articles and replies are made up."""
    at = dt.datetime(2025, 1, 1, 12, 30)
    articles = spark.createDataFrame([(i, f"a long enough text {i}", at) for i in range(50)],
                                     "article_id long, content string, published_at timestamp")
    reply = ("reply_id long, article_id long, call string, attempt int, model string, "
             "reply_text string, error_message string, requested_at timestamp, replied_at timestamp")
    replies = spark.createDataFrame([(1, 7, "evaluate", 1, "m", "Relevance: N", None, at, at)], reply)
    later = spark.createDataFrame([(2, 7, "evaluate", 2, "m", None, "gone", at, at)], reply)
    a, r, out = (str(tmp_path / x) for x in "aro")
    articles.write.parquet(a)
    replies.limit(0).write.parquet(r)

    def run() -> set[Path]:
        enrich.start_triage_stream(spark, a, r, out, articles.schema, replies.schema
                                   ).awaitTermination()
        return set((tmp_path / "o" / "rows").rglob("*.parquet"))

    before = run()
    assert enrich.read_enriched(spark, out).count() == 0
    assert enrich.read_pending(spark, out).count() == 50
    stamps = {p: p.stat().st_mtime_ns for p in before}
    for arrival, relevant in ((replies, "N"), (later, "Error")):
        arrival.write.mode("append").parquet(r)
        after = run()
        fresh = spark.read.parquet(*map(str, after - before))
        assert {x.article_id for x in fresh.collect()} == {7}
        assert all(p.stat().st_mtime_ns == t for p, t in stamps.items())
        [row] = enrich.read_enriched(spark, out).collect()
        assert (row.article_id, row.published_at, row.relevant) == (7, at, relevant)
        counts = {(c.dimension, c.value): c.n for c in enrich.read_counts(spark, out).collect()}
        assert counts == {("relevant", relevant): 1}
        before = after
