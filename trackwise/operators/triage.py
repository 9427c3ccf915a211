"""Article triage: the six result columns from verdicts, summaries and tags.

The outcome of every article row is decided by one projection:

=============  ========  ========  ========  ==================  ===================  ========
outcome        relevant  topic     news      reason              summary              tags
=============  ========  ========  ========  ==================  ===================  ========
short          N         N/A       N/A       too short           Error: too short     N/A
not relevant   N         N/A       N/A       verdict reason      Not relevant ...     N/A
relevant       Y         verdict   verdict   verdict reason      summary reply        keywords
failed call    Error     Error     Error     Error: <message>    Error: <message>     Error
=============  ========  ========  ========  ==================  ===================  ========

Rows still waiting for a reply are *pending* and carry no values yet. A
failed summary call replaces a successful verdict.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackwise import config as C
from trackwise.functions.replies import parse_verdict
from trackwise.functions.tags import tag_keywords
from trackwise.functions.text import col_of

RESULT_COLUMNS = ("relevant", "topic_category", "news_category", "reason", "summary",
                  "tech_mentions")
STATE_COL = "_state"
NEXT_CALL_COL = "_next_call"


def content_column(df: DataFrame, position: int = 1) -> str:
    """The name of the text column, which sits at a fixed position (the second)."""
    if len(df.columns) <= position:
        raise ValueError(f"articles need at least {position + 1} columns; got {df.columns}")
    return df.columns[position]


def check_no_clash(df: DataFrame, names: Sequence[str] = RESULT_COLUMNS) -> None:
    """Raise when an input column would be shadowed by a result column.

    Spark resolves names case-insensitively, so 'Summary' clashes too.
    """
    existing = {c.lower() for c in df.columns}
    clash = [n for n in names if n.lower() in existing]
    if clash:
        raise ValueError(f"input already has result column(s) {clash}")


def is_short(content: str | Column, min_chars: int = C.SHORT_MIN_CHARS) -> Column:
    """Null or under ``min_chars`` code points, untrimmed (ten spaces are not short)."""
    c = col_of(content)
    return c.isNull() | (F.length(c) < F.lit(min_chars))


def outcome_columns(content: Column, evaluation: Column, summary: Column,
                    taxonomy: Mapping[str, Sequence[str]] = C.TECH_TAXONOMY,
                    verdict: Column | None = None, short: Column | None = None,
                    tags: Column | None = None) -> dict[str, Column]:
    """The state and the six result columns of one article row.

    ``evaluation`` and ``summary`` are structs with ``reply_text``,
    ``error_message`` and ``failed`` (null when no reply exists yet).
    ``verdict``, ``short`` and ``tags`` may supply what is already known of
    the reply and the text.
    """
    v = verdict if verdict is not None else parse_verdict(evaluation.getField("reply_text"))
    rel = v.getField("relevant")
    state = (F.when(is_short(content) if short is None else short, F.lit("short"))
             .when(evaluation.isNull(), F.lit("pending"))
             .when(evaluation.getField("failed"), F.lit("failed_evaluate"))
             .when(rel != F.lit("Y"), F.lit("not_relevant"))
             .when(summary.isNull(), F.lit("pending"))
             .when(summary.getField("failed"), F.lit("failed_summarize"))
             .otherwise(F.lit("relevant")))
    s = F.col(STATE_COL)
    failed = s.startswith("failed")
    message = F.when(s == "failed_evaluate", evaluation.getField("error_message")).otherwise(
        summary.getField("error_message"))
    error_text = F.concat(F.lit("Error: "), message)
    na, err = F.lit(C.NOT_APPLICABLE), F.lit(C.ERROR)

    def pick(short: Column, not_rel: Column, relevant: Column, on_error: Column) -> Column:
        return (F.when(s == "short", short).when(failed, on_error)
                .when(s == "not_relevant", not_rel).when(s == "relevant", relevant))

    return {
        STATE_COL: state,
        "relevant": pick(F.lit("N"), F.lit("N"), F.lit("Y"), err),
        "topic_category": pick(na, na, v.getField("topic_category"), err),
        "news_category": pick(na, na, v.getField("news_category"), err),
        "reason": pick(F.lit(C.SHORT_REASON), v.getField("reason"), v.getField("reason"),
                       error_text),
        "summary": pick(F.lit(C.SHORT_SUMMARY), F.lit(C.NOT_RELEVANT_SUMMARY),
                        summary.getField("reply_text"), error_text),
        "tech_mentions": pick(na, na,
                              tag_keywords(content, taxonomy) if tags is None else tags, err),
        NEXT_CALL_COL: F.when(s == "pending", F.when(evaluation.isNull(), F.lit("evaluate"))
                              .otherwise(F.lit("summarize"))),
    }


def apply_outcomes(df: DataFrame, content: Column, evaluation: Column, summary: Column,
                   taxonomy: Mapping[str, Sequence[str]] = C.TECH_TAXONOMY,
                   keep: Sequence[str] | None = None, **known: Column) -> DataFrame:
    """Select ``keep`` (default: all columns) plus the state and six results.

    ``known`` goes to ``outcome_columns``.
    """
    keep = list(df.columns if keep is None else keep)
    staged = df.select(*[col_of(c) for c in keep], evaluation.alias("_ev"), summary.alias("_sm"),
                       content.alias("_content"), *[v.alias(f"_{k}") for k, v in known.items()])
    cols = outcome_columns(F.col("_content"), F.col("_ev"), F.col("_sm"), taxonomy,
                           **{k: F.col(f"_{k}") for k in known})
    with_state = staged.withColumn(STATE_COL, cols.pop(STATE_COL))
    return with_state.select(*[col_of(c) for c in keep], *[v.alias(k) for k, v in cols.items()],
                             F.col(STATE_COL))


REPLY_ID_COLUMNS = ("_evaluate_reply_id", "_summarize_reply_id")


def enrich_from_replies(articles: DataFrame, by_article: DataFrame,
                        taxonomy: Mapping[str, Sequence[str]] = C.TECH_TAXONOMY,
                        with_reply_ids: bool = False) -> DataFrame:
    """Every article row with its outcome from recorded replies.

    ``by_article`` has one row per article_id with ``evaluate`` and
    ``summarize`` reply structs (see ``replies_by_article``). Each article row
    is kept, repeated rows included; pending rows keep state 'pending'.
    ``with_reply_ids`` also keeps the ids of the effective replies used, so
    a stored table can later tell which rows a new reply changes.

    What the outcome needs of the text is worked out before the join, so a
    caller that does not ask for the text joins only a flag and short tags.
    """
    text = content_column(articles)
    check_no_clash(articles)
    short, tags = "_is_short", "_text_tags"
    read = articles.withColumns({short: is_short(text), tags: F.when(
        ~is_short(text), tag_keywords(col_of(text), taxonomy))})
    joined = read.join(by_article, "article_id", "left")
    keep = list(articles.columns)
    if with_reply_ids:
        joined = joined.withColumns({
            REPLY_ID_COLUMNS[0]: F.col("evaluate").getField("reply_id"),
            REPLY_ID_COLUMNS[1]: F.col("summarize").getField("reply_id")})
        keep += list(REPLY_ID_COLUMNS)
    return apply_outcomes(joined, col_of(text), F.col("evaluate"), F.col("summarize"), taxonomy,
                          keep=keep, short=F.col(short), tags=F.col(tags))


def finished(enriched: DataFrame) -> DataFrame:
    """Rows with a final outcome, without the state columns."""
    return enriched.filter(F.col(STATE_COL) != "pending").drop(STATE_COL, NEXT_CALL_COL)


def pending_calls(enriched: DataFrame) -> DataFrame:
    """One row per article still waiting for a model reply, with the call it needs next.

    Failed replies are final outcomes, so their articles are not pending.
    Only ids and flags are shuffled, never the article text.
    """
    return (enriched.filter(F.col(STATE_COL) == "pending")
            .select("article_id", F.col(NEXT_CALL_COL).alias("next_call")).distinct())


# ----------------------------------------------------------------------------
# Rule-based triage and extractive summaries for runs without a model client.
# These lexicons are our own approximation of the screening rubric.

TOPIC_LEXICON: dict[str, tuple[str, ...]] = {
    "LTE/5G private networks": ("private network", "private networks", "private 5G", "private LTE",
                                "campus network", "campus networks", "CBRS", "MulteFire",
                                "non-public network", "enterprise 5G", "industrial 5G"),
    "fixed wireless access": ("fixed wireless", "fixed wireless access", "FWA",
                              "wireless broadband", "5G home internet"),
    "network slicing": ("network slicing", "network slice", "network slices", "slicing"),
}

# Words that report each kind of news; the first kind with a hit is taken, so
# kinds with telling words come before those with everyday ones.
NEWS_LEXICON: dict[str, tuple[str, ...]] = {
    "Spectrum access": ("spectrum", "licence", "license", "licensed", "auction"),
    "Certification or integration": ("certified", "certification", "interoperability",
                                     "integration", "integrates"),
    "Trials": ("trial", "trials", "trialling", "trialing", "pilot", "proof of concept"),
    "Investment or merger": ("acquire", "acquires", "acquired", "acquisition", "merger", "merge",
                             "invests", "investment", "funding", "stake"),
    "Contract win": ("contract", "wins", "won", "awarded", "selected", "signs deal",
                     "signed a deal", "deal"),
    "Network rollout": ("deploys", "deployed", "deployment", "rollout", "rolls out", "roll out",
                        "goes live", "went live", "switched on"),
    "Product or service launch": ("launches", "launched", "unveils", "introduces", "debuts",
                                  "now available"),
    "Alliance or sales partnership": ("partnership", "partners with", "alliance", "reseller",
                                      "teams up", "collaboration"),
    "R&D": ("R&D", "research", "testbed", "laboratory", "prototype"),
}

EXCLUSION_LEXICON: tuple[str, ...] = (
    "webinar", "register now", "join us", "opinion", "op-ed", "analyst", "analysts say",
    "forecast", "market research", "survey finds", "report finds", "thought leadership",
    "could", "might", "predicts", "speculation", "rumour", "rumor", "sponsored",
)

PROMOTION_LEXICON: tuple[str, ...] = (
    "register", "webinar", "sign up", "subscribe", "click here", "learn more", "contact us",
    "join us", "visit our", "book a demo", "sponsored", "best-in-class", "world-leading",
    "industry-leading", "award-winning",
)


def _hits(text: Column, keywords: Sequence[str]) -> Column:
    from trackwise.functions.text import whole_word_pattern
    return F.size(F.regexp_extract_all(text, F.lit(whole_word_pattern(keywords)), 0))


def _has(text: Column, keywords: Sequence[str]) -> Column:
    from trackwise.functions.text import whole_word_pattern
    return text.rlike(whole_word_pattern(keywords))


def rule_verdict(content: str | Column,
                 topics: Mapping[str, Sequence[str]] = TOPIC_LEXICON,
                 news: Mapping[str, Sequence[str]] = NEWS_LEXICON,
                 exclusions: Sequence[str] = EXCLUSION_LEXICON) -> Column:
    """A verdict struct from keyword rules instead of a model reply.

    Relevant when some topic keyword occurs, some news-type keyword occurs and
    no exclusion keyword occurs. The topic with most hits wins (declared order
    on ties); the first matching news type wins; the reason names the step
    that decided.
    """
    from trackwise.functions.text import bind_once
    text = col_of(content)
    names, kinds = list(topics), list(news)
    # Every keyword scan runs once per row; the rest only reads its result.
    signals = F.struct(F.array(*[_hits(text, topics[n]) for n in names]).alias("hits"),
                       F.array(*[_has(text, news[n]) for n in kinds]).alias("news"),
                       _has(text, exclusions).alias("excluded"))

    def decide(s: Column) -> Column:
        best = F.lit(None).cast("string")
        best_n = F.lit(0)
        for i, name in enumerate(names):
            n = s["hits"][i]
            best = F.when(n > best_n, F.lit(name)).otherwise(best)
            best_n = F.greatest(best_n, n)
        news_type = F.lit(None).cast("string")
        for j in reversed(range(len(kinds))):
            news_type = F.when(s["news"][j], F.lit(kinds[j])).otherwise(news_type)
        return F.struct(best.alias("best"), news_type.alias("news_type"),
                        s["excluded"].alias("excluded"))

    def verdict(d: Column) -> Column:
        best, news_type, excluded = d["best"], d["news_type"], d["excluded"]
        relevant = best.isNotNull() & news_type.isNotNull() & ~excluded
        reason = (F.when(best.isNull(), F.lit("No topic keyword found."))
                  .when(news_type.isNull(), F.concat(F.lit("About "), best,
                                                     F.lit(" but reports no recognised news type.")))
                  .when(excluded, F.lit("Reads as opinion, research, speculation or promotion."))
                  .otherwise(F.concat(F.lit("Reports "), news_type, F.lit(" on "), best,
                                      F.lit("."))))
        return F.struct(
            F.when(relevant, F.lit("Y")).otherwise(F.lit("N")).alias("relevant"),
            F.when(relevant, best).otherwise(F.lit(C.NOT_APPLICABLE)).alias("topic_category"),
            F.when(relevant, news_type).otherwise(F.lit(C.NOT_APPLICABLE)).alias("news_category"),
            reason.alias("reason"),
        )

    return bind_once(bind_once(signals, decide), verdict)


def extractive_summary(content: str | Column, max_words: int = 100,
                       focus: Sequence[str] | None = None,
                       promotion: Sequence[str] = PROMOTION_LEXICON) -> Column:
    """At most ``max_words`` words of on-topic source sentences, in source order.

    Sentences are split at ., ! or ? followed by blanks and at line breaks;
    promotional ones are dropped; the rest are ranked by focus-keyword hits,
    then position, and the longest ranked prefix that fits the budget is
    kept and put back in source order. A top sentence longer than the budget
    is cut at it. No sentence left gives ''.
    """
    from trackwise.functions.text import (WS_CLASS, bind_once, strip_ws, whole_word_pattern,
                                          word_count)
    focus = list(focus) if focus is not None else [k for ks in TOPIC_LEXICON.values() for k in ks]
    focus_re = F.lit(whole_word_pattern(focus))
    promo_re = whole_word_pattern(promotion)
    text = F.coalesce(col_of(content), F.lit(""))
    pieces = F.filter(F.transform(F.split(text, rf"(?<=[.!?]){WS_CLASS}+|[\r\n]+"), strip_ws),
                      lambda s: s != "")
    sentences = F.transform(pieces, lambda s, i: F.struct(
        i.alias("pos"), s.alias("text"),
        word_count(s).alias("words"),
        F.size(F.regexp_extract_all(s, focus_re, 0)).alias("focus"),
        s.rlike(promo_re).alias("promo")))
    budget = F.lit(max_words)
    start = F.struct(F.lit(0).alias("total"), F.lit(False).alias("stop"),
                     F.array().cast("array<struct<pos:int,text:string>>")
                     .alias("taken"))

    def pick(ranked: Column) -> Column:
        picked = F.aggregate(ranked, start, lambda acc, x: F.when(
            acc["stop"] | (acc["total"] + x["words"] > budget),
            F.struct(acc["total"].alias("total"), F.lit(True).alias("stop"),
                     acc["taken"].alias("taken")))
            .otherwise(F.struct((acc["total"] + x["words"]).alias("total"),
                                F.lit(False).alias("stop"),
                                F.concat(acc["taken"], F.array(F.struct(x["pos"].alias("pos"),
                                                                        x["text"].alias("text"))))
                                .alias("taken"))))
        return F.struct(F.size(ranked).alias("n"),
                        F.get(ranked, 0)["text"].alias("top"),
                        picked["taken"].alias("taken"))

    def render(p: Column) -> Column:
        taken = p["taken"]
        cut_top = F.array_join(F.slice(F.split(p["top"], WS_CLASS + "+"), 1, max_words), " ")
        in_order = F.array_sort(taken, lambda a, b: F.when(a["pos"] < b["pos"], F.lit(-1))
                                .when(a["pos"] > b["pos"], F.lit(1)).otherwise(F.lit(0)))
        joined = F.array_join(F.transform(in_order, lambda x: x["text"]), " ")
        return (F.when(p["n"] == 0, F.lit(""))
                .when(F.size(taken) == 0, cut_top)
                .otherwise(joined))

    # The ranked sentences and the picked ones are each built once per row.
    kept = F.filter(sentences, lambda x: ~x["promo"])
    ranked = F.array_sort(kept, lambda a, b: (
        F.when(a["focus"] > b["focus"], F.lit(-1)).when(a["focus"] < b["focus"], F.lit(1))
        .when(a["pos"] < b["pos"], F.lit(-1)).when(a["pos"] > b["pos"], F.lit(1))
        .otherwise(F.lit(0))))
    return bind_once(bind_once(ranked, pick), render)


def enrich_by_rules(articles: DataFrame, max_words: int = 100,
                    taxonomy: Mapping[str, Sequence[str]] = C.TECH_TAXONOMY) -> DataFrame:
    """Every article row with its outcome from keyword rules; no model calls."""
    text = content_column(articles)
    check_no_clash(articles)
    content = col_of(text)
    verdict = rule_verdict(content)
    staged = articles.withColumn("_verdict", verdict)
    v = F.col("_verdict")
    summary = F.struct(extractive_summary(content, max_words).alias("reply_text"),
                       F.lit(None).cast("string").alias("error_message"),
                       F.lit(False).alias("failed"))
    evaluation = F.struct(F.lit(None).cast("string").alias("reply_text"),
                          F.lit(None).cast("string").alias("error_message"),
                          F.lit(False).alias("failed"))
    cols = outcome_columns(content, evaluation, summary, taxonomy, verdict=v)
    with_state = staged.withColumn(STATE_COL, cols.pop(STATE_COL))
    cols.pop(NEXT_CALL_COL)
    return with_state.select(*[col_of(c) for c in articles.columns],
                             *[c.alias(k) for k, c in cols.items()])
