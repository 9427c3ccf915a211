"""Recorded model replies: duplicate deliveries, effective replies, orphans.

A reply log can hold retries (attempt 2, 3, ...) and duplicate deliveries of
the same reply. The effective reply of an (article, call) is the one with
the highest attempt, then the latest reply time, then the highest reply id.
All reductions are grouped aggregates with map-side combining, so an article
or model with a very large share of the log never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackwise.functions.text import word_count

REPLY_FIELDS = ("reply_id", "attempt", "reply_text", "error_message")
CALLS = ("evaluate", "summarize")


def distinct_replies(replies: DataFrame) -> DataFrame:
    """One row per reply_id (repeated deliveries are identical copies)."""
    return replies.dropDuplicates(["reply_id"])


def reply_order() -> Column:
    """Sort key of the effective reply: attempt, then reply time, then id."""
    return F.struct(F.col("attempt"), F.col("replied_at"), F.col("reply_id"))


def reply_struct() -> Column:
    return F.struct(*[F.col(c) for c in REPLY_FIELDS],
                    F.col("error_message").isNotNull().alias("failed"))


def known_articles(articles: DataFrame, id_col: str = "article_id") -> DataFrame:
    return articles.select(F.col(id_col).alias("article_id")).distinct()


def effective_replies(replies: DataFrame) -> DataFrame:
    """One row per (article_id, call): its effective reply and attempt count."""
    return (distinct_replies(replies)
            .groupBy("article_id", "call")
            .agg(F.max_by(reply_struct(), reply_order()).alias("r"),
                 F.count(F.lit(1)).alias("attempts"))
            .select("article_id", "call", *[F.col(f"r.{c}").alias(c) for c in REPLY_FIELDS],
                    F.col("r.failed").alias("failed"), "attempts"))


def dedupe_replies(replies: DataFrame, articles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(effective replies of known articles, orphan replies once per reply_id).

    Orphans are replies whose article_id is in no articles row; they are
    returned unchanged so they can be written to a quarantine table.
    """
    unique = distinct_replies(replies)
    ids = known_articles(articles)
    orphans = unique.join(ids, "article_id", "left_anti").select(*replies.columns)
    kept = unique.join(ids, "article_id", "left_semi")
    effective = (kept.groupBy("article_id", "call")
                 .agg(F.max_by(reply_struct(), reply_order()).alias("r"),
                      F.count(F.lit(1)).alias("attempts"))
                 .select("article_id", "call", *[F.col(f"r.{c}").alias(c) for c in REPLY_FIELDS],
                         F.col("r.failed").alias("failed"), "attempts"))
    return effective, orphans


def replies_by_article(replies: DataFrame, calls: tuple[str, ...] = CALLS) -> DataFrame:
    """One row per article_id with a struct column per call (null when none).

    One grouped aggregate: ``max_by`` ignores rows whose ordering is null,
    so each call's struct only sees that call's replies. Repeated deliveries
    are equal, so they cannot change the result and need no pass of their own.
    """
    aggs = []
    for call in calls:
        is_call = F.col("call") == call
        aggs.append(F.max_by(F.when(is_call, reply_struct()), F.when(is_call, reply_order()))
                    .alias(call))
    return replies.groupBy("article_id").agg(*aggs)


def summary_lengths(replies: DataFrame, max_words: int = 100) -> DataFrame:
    """Per model: successful summary replies and how many exceed ``max_words``.

    The summary prompt asks for at most ``max_words`` words but nothing
    enforces it, so this measures how often each model overruns. Every
    recorded reply counts once (by reply_id), retries included, since each
    is a separate answer of the model. Counts are partial aggregates, so a
    model holding most of the log is combined map-side before the shuffle.
    """
    ok = (distinct_replies(replies)
          .filter((F.col("call") == "summarize") & F.col("error_message").isNull()
                  & F.col("reply_text").isNotNull())
          .select("model", word_count("reply_text").alias("words")))
    out = ok.groupBy("model").agg(
        F.count(F.lit(1)).alias("summaries"),
        F.count_if(F.col("words") > max_words).alias("over_budget"),
        F.avg("words").alias("mean_words"),
        F.max("words").cast("bigint").alias("longest"))
    return out.select("model", "summaries", "over_budget",
                      (F.col("over_budget") / F.col("summaries")).alias("over_share"),
                      "mean_words", "longest")


def call_latency(replies: DataFrame, quantiles: Sequence[float] = (0.5, 0.95),
                 accuracy: int = 10_000) -> DataFrame:
    """Per (model, call): how long recorded calls took, from request to reply.

    Every reply counts once (by reply_id), failures included, since a failed
    call also holds a slot for its duration. A reply stamped before its
    request is counted in ``out_of_order`` and left out of the timings.
    Quantiles come from a bounded-memory sketch (relative rank error
    1 / ``accuracy``) that combines map-side, so a model holding most of the
    log never needs all its durations in one task.
    """
    seconds = ((F.unix_micros("replied_at") - F.unix_micros("requested_at")) / F.lit(1e6))
    unique = distinct_replies(replies).select(
        "model", "call", F.col("error_message").isNotNull().alias("failed"),
        seconds.alias("seconds"))
    timed = F.when(F.col("seconds") >= 0, F.col("seconds"))
    out = unique.groupBy("model", "call").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if("failed").alias("failed"),
        F.count_if(F.col("seconds") < 0).alias("out_of_order"),
        F.avg(timed).alias("mean_seconds"),
        F.max(timed).alias("max_seconds"),
        F.percentile_approx(timed, list(quantiles), accuracy).alias("_q"))
    names = [f"p{int(round(q * 100)):02d}_seconds" for q in quantiles]
    return out.select("model", "call", "calls", "failed", "out_of_order", "mean_seconds",
                      *[F.col("_q")[j].alias(n) for j, n in enumerate(names)], "max_seconds")
