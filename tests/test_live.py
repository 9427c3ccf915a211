"""Model-client map, live triage, subword encoding and external scoring."""

from __future__ import annotations

import os
import sys
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from trackwise.operators.client_map import map_prompts
from trackwise.plans import live

# Workers cannot import this test module, so its classes travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class CountingClient:
    """A made-up client: logs every call to a folder and fails on a marker word."""

    folder = ""

    def generate(self, prompt: str) -> str:
        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as fh:
            fh.write(prompt[:40])
        if "EXPLODE" in prompt:
            raise RuntimeError("made-up outage")
        if prompt.startswith("Summarise"):
            if "SUMFAIL" in prompt:
                raise RuntimeError("made-up summary outage")
            return "  A made-up summary.  "
        verdict = "Y" if "private 5G" in prompt else "N"
        return f"  Relevance: {verdict}\nTopic Category: private networks\nNews Category: Trials\nReason: made up  "


def _factory(folder):
    def make():
        c = CountingClient()
        c.folder = folder
        return c
    return make


def test_one_call_per_non_null_prompt(spark, tmp_path):
    folder = tmp_path / "calls"
    folder.mkdir()
    rows = [(i, None if i % 4 == 0 else f"prompt {i}" + (" EXPLODE" if i % 5 == 0 else ""))
            for i in range(40)]
    df = spark.createDataFrame(rows, "id int, prompt string")
    out = map_prompts(df, "prompt", _factory(str(folder)), concurrency=3).cache()
    got = out.collect()
    assert len(got) == 40
    assert len(os.listdir(folder)) == sum(1 for _, p in rows if p is not None)
    for r in got:
        if r["prompt"] is None:
            assert r["reply"] is None
        elif "EXPLODE" in r["prompt"]:
            assert r["reply"]["failed"] and r["reply"]["error_message"] == "made-up outage"
        else:
            assert not r["reply"]["failed"] and r["reply"]["reply_text"].startswith("  Relevance")


def test_live_triage_outcomes_and_calls(spark, tmp_path):
    folder = tmp_path / "calls"
    folder.mkdir()
    # Made-up articles covering the four outcomes.
    articles = spark.createDataFrame([
        (1, "tiny"),
        (2, "Acme deploys a private 5G campus network for a port."),
        (3, "A webinar about cloud gaming and nothing else at all."),
        (4, "private 5G rollout EXPLODE at the factory today."),
        (5, "private 5G pilot SUMFAIL at a mine this quarter."),
    ], "article_id long, content string")
    out = live.enrich_live(articles, _factory(str(folder)), concurrency=2).cache()
    rows = {r["article_id"]: r for r in out.collect()}
    assert rows[1]["relevant"] == "N" and rows[1]["summary"] == "Error: Content too short or empty"
    assert rows[2]["relevant"] == "Y" and rows[2]["topic_category"] == "LTE/5G private networks"
    assert rows[2]["summary"] == "  A made-up summary.  " and rows[2]["news_category"] == "Trials"
    assert rows[3]["relevant"] == "N" and rows[3]["summary"] == "Not relevant for summarization"
    assert rows[3]["reason"] == "made up"
    assert rows[4]["relevant"] == "Error" and rows[4]["reason"] == "Error: made-up outage"
    assert rows[5]["relevant"] == "Error" and rows[5]["summary"] == "Error: made-up summary outage"
    # Four evaluations (row 1 is short) and two summaries (rows 2 and 5).
    assert len(os.listdir(folder)) == 6


def test_live_job_calls_once_per_article_and_matches_operator(spark, tmp_path):
    data = tmp_path / "tables"
    # Made-up articles; article 2 is delivered twice, as copies.
    rows = [
        (1, "tiny"),
        (2, "Acme deploys a private 5G campus network for a port."),
        (2, "Acme deploys a private 5G campus network for a port."),
        (3, "A webinar about cloud gaming and nothing else at all."),
        (4, "private 5G rollout EXPLODE at the factory today."),
        (5, "private 5G pilot SUMFAIL at a mine this quarter."),
    ]
    articles = spark.createDataFrame(rows, "article_id long, content string")
    articles.write.parquet(str(data / "articles.parquet"))
    calls = tmp_path / "calls"
    calls.mkdir()
    out = live.enrich_articles_live(spark, str(data), _factory(str(calls)), str(tmp_path / "out"),
                                    concurrency=2)
    got = sorted(tuple(r) for r in out.collect())
    # Four evaluations (1 is short, 2 once) and two summaries (2 and 5).
    assert len(os.listdir(calls)) == 6
    other = tmp_path / "other"
    other.mkdir()
    expected = sorted(tuple(r) for r in live.enrich_live(articles, _factory(str(other)))
                      .collect())
    assert got == expected and len(got) == 6
