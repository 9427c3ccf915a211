"""Parse a model's four-line relevance verdict with native regex columns.

Matching is case-sensitive, unanchored and takes the first place where a
pattern matches. Whitespace after a field's colon may span lines, so an
empty field captures the next line; a field present but empty gives ''.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackwise.config import NO_REASON, NOT_APPLICABLE, TOPIC_RULES
from trackwise.functions.text import WS_CLASS, col_of, java_literal, strip_ws


def _field_pattern(field: str) -> str:
    # The field name, any whitespace (line breaks too), then the rest of the line.
    return java_literal(field + ":") + WS_CLASS + "*([^\\n]*)"


def field_capture(reply: str | Column, field: str) -> Column:
    """The stripped text after the first ``field:``, or null when absent."""
    r = col_of(reply)
    pattern = _field_pattern(field)
    return F.when(r.rlike(pattern), strip_ws(F.regexp_extract(r, pattern, 1)))


def parse_relevance(reply: str | Column) -> Column:
    """'Y' or 'N' after the first 'Relevance:' and whitespace; 'N' otherwise."""
    pattern = java_literal("Relevance:") + WS_CLASS + "*([YN])"
    got = F.regexp_extract(col_of(reply), pattern, 1)
    return F.coalesce(F.nullif(got, F.lit("")), F.lit("N"))


def parse_reason(reply: str | Column) -> Column:
    """The Reason line, for relevant and irrelevant verdicts alike."""
    return F.coalesce(field_capture(reply, "Reason"), F.lit(NO_REASON))


def parse_topic(reply: str | Column, relevant: str | Column,
                rules: Sequence[tuple[str, str]] = TOPIC_RULES) -> Column:
    """Map the Topic Category line of a relevant verdict to a known topic."""
    line = F.lower(field_capture(reply, "Topic Category"))
    topic = F.lit(NOT_APPLICABLE)
    for needle, name in reversed(list(rules)):
        topic = F.when(line.contains(needle), F.lit(name)).otherwise(topic)
    return F.when(col_of(relevant) == "Y", F.coalesce(topic, F.lit(NOT_APPLICABLE))).otherwise(
        F.lit(NOT_APPLICABLE))


def parse_news_category(reply: str | Column, relevant: str | Column) -> Column:
    """The News Category line of a relevant verdict, free text, unvalidated."""
    news = F.coalesce(field_capture(reply, "News Category"), F.lit(NOT_APPLICABLE))
    return F.when(col_of(relevant) == "Y", news).otherwise(F.lit(NOT_APPLICABLE))


def parse_verdict(reply: str | Column) -> Column:
    """All four fields of a verdict as one struct; the reply is stripped first."""
    r = strip_ws(reply)
    rel = parse_relevance(r)
    return F.struct(
        rel.alias("relevant"),
        parse_topic(r, rel).alias("topic_category"),
        parse_news_category(r, rel).alias("news_category"),
        parse_reason(r).alias("reason"),
    )
