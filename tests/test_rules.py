"""Rule triage and extractive summaries against a plain-Python version of the rules."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trackwise import config as C
from trackwise.operators import triage as TR

BLANKS = r"\s"


def _pattern(keywords) -> re.Pattern:
    alternation = "|".join(re.escape(k) for k in keywords)
    return re.compile(rf"(?<![^\W])(?:{alternation})(?![^\W])", re.IGNORECASE)


def py_verdict(text: str) -> tuple[str, str, str, str]:
    best, best_n = None, 0
    for name, kws in TR.TOPIC_LEXICON.items():
        n = len(_pattern(kws).findall(text))
        if n > best_n:
            best, best_n = name, n
    news = next((name for name, kws in TR.NEWS_LEXICON.items() if _pattern(kws).search(text)),
                None)
    excluded = _pattern(TR.EXCLUSION_LEXICON).search(text) is not None
    relevant = best is not None and news is not None and not excluded
    if best is None:
        reason = "No topic keyword found."
    elif news is None:
        reason = f"About {best} but reports no recognised news type."
    elif excluded:
        reason = "Reads as opinion, research, speculation or promotion."
    else:
        reason = f"Reports {news} on {best}."
    na = C.NOT_APPLICABLE
    return ("Y" if relevant else "N", best if relevant else na, news if relevant else na, reason)


def py_summary(text: str | None, max_words: int = 100) -> str:
    focus = _pattern([k for ks in TR.TOPIC_LEXICON.values() for k in ks])
    promo = _pattern(TR.PROMOTION_LEXICON)
    pieces = re.split(rf"(?<=[.!?]){BLANKS}+|[\r\n]+", text or "")
    sentences = [s.strip() for s in pieces]
    sentences = [s for s in sentences if s != ""]
    rows = [(pos, s, len(re.split(f"{BLANKS}+", s)), len(focus.findall(s)))
            for pos, s in enumerate(sentences) if not promo.search(s)]
    ranked = sorted(rows, key=lambda r: (-r[3], r[0]))
    if not ranked:
        return ""
    taken, total = [], 0
    for pos, s, words, _ in ranked:
        if total + words > max_words:
            break
        taken.append((pos, s))
        total += words
    if not taken:
        return " ".join(re.split(f"{BLANKS}+", ranked[0][1])[:max_words])
    return " ".join(s for _, s in sorted(taken))


# Made-up article texts for the test, with the odd cases: empty, a keyword
# glued to a letter, ties between topics, promotion only, one sentence over
# the budget, exclusions, line breaks and repeated sentences.
TEXTS = [
    "",
    "Acme deploys a private 5G network at its port. The rollout covers 40 cranes.",
    "Acme deploys xprivate 5G gear. Nothing else.",
    "Operator launches CBRS and FWA services. Fixed wireless access grows. Analysts say more.",
    "Register now for our webinar! Click here to learn more.",
    " ".join(["private LTE"] * 70) + " deployed.",
    "Campus network trial in Bavaria.\nA second campus network follows.\r\nContact us today.",
    "Network slicing pilot! Network slicing pilot! Private LTE contract signed.",
    "MulteFire? It might be deployed.   Private networks are growing.",
    "\u3000".join(["private", "LTE"] * 150) + "\u3000ends.",
    "Ünïcödé private 5G launch. Émile's private 5Gs are not counted.",
]


@pytest.fixture(scope="module")
def made_up(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, content string")


def test_verdict_matches_python_rules(spark, made_up):
    got = made_up.select("id", TR.rule_verdict(F.col("content")).alias("v")).collect()
    for row in got:
        assert tuple(row["v"]) == py_verdict(TEXTS[row["id"]]), TEXTS[row["id"]]


@pytest.mark.parametrize("budget", [100, 12, 3])
def test_summary_matches_python_rules(spark, made_up, budget):
    got = made_up.select("id", TR.extractive_summary(F.col("content"), budget).alias("s")).collect()
    for row in got:
        assert row["s"] == py_summary(TEXTS[row["id"]], budget), TEXTS[row["id"]]


def test_summary_keeps_its_budget_between_any_blanks(made_up):
    rows = made_up.select(TR.extractive_summary(F.col("content"), 100).alias("s")).collect()
    assert max(len(r["s"].split()) for r in rows) == 100


def test_rules_match_python_on_articles(spark, sf001):
    articles = spark.read.parquet(f"{sf001}/articles.parquet")
    text = F.col(TR.content_column(articles))
    rows = (articles.select(text.alias("t"), TR.rule_verdict(text).alias("v"),
                            TR.extractive_summary(text).alias("s"))
            .dropDuplicates(["t"]).collect())
    assert rows
    for r in rows:
        t = r["t"] or ""
        assert tuple(r["v"]) == py_verdict(t)
        assert r["s"] == py_summary(t)


def test_bind_once_evaluates_value_once(spark):
    from trackwise.functions.text import bind_once
    row = spark.range(50).select(bind_once(F.rand(7), lambda v: F.array(v, v)).alias("a")).collect()
    assert all(r["a"][0] == r["a"][1] for r in row)


def _unguarded(keywords) -> str:
    alternation = "|".join(re.escape(k) for k in keywords)
    return rf"(?iu)(?<![\p{{L}}\p{{N}}_])(?:{alternation})(?![\p{{L}}\p{{N}}_])"


@settings(max_examples=40, deadline=None)
@given(st.lists(st.sampled_from(["private 5G", "Private", "5g", "x", "_", "é", "É", " ", "-",
                                 "CBRS", "cbrs", "campus network", "İ", "ß", "\n", "5"]),
                max_size=12))
def test_first_character_guard_changes_no_match(spark, parts):
    from trackwise.functions.text import whole_word_pattern
    keywords = ["private 5G", "CBRS", "campus network", "5G", "ss"]
    text = "".join(parts)
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(F.regexp_extract_all("t", F.lit(whole_word_pattern(keywords)), 0),
                    F.regexp_extract_all("t", F.lit(_unguarded(keywords)), 0)).first()
    assert got[0] == got[1]
