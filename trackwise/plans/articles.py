"""Article jobs: recorded replies, triage, prompts, tags and triage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise import config as C
from trackwise.functions.prompts import render_prompt
from trackwise.functions.replies import parse_verdict
from trackwise.functions.tags import tag_keywords
from trackwise.functions.text import col_of, word_count
from trackwise.operators import replies as RP
from trackwise.operators import triage as TR
from trackwise.operators.reports import value_counts
from trackwise.session import new_run_dir
from trackwise.sources.tables import load_table

ARTICLES = "articles"
REPLIES = "model_replies"


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, ARTICLES)


def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, REPLIES)


# --------------------------------------------------------------------------- replies

def dedupe_model_replies(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
                         ) -> DataFrame:
    """Effective reply per (article, call); orphan replies go to a quarantine table."""
    effective, orphans = RP.dedupe_replies(_replies(spark, data_dir), _articles(spark, data_dir))
    orphans.write.parquet(quarantine_dir or new_run_dir(spark, "orphan-replies"))
    return effective.select("article_id", "call", "reply_id", "attempt", "failed", "reply_text",
                            "error_message", F.col("attempts").cast("bigint"))


def parse_evaluation_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevance, topic, news category and reason of every recorded verdict."""
    evaluations = _replies(spark, data_dir).filter(
        (F.col("call") == "evaluate") & F.col("reply_text").isNotNull())
    parsed = evaluations.select("reply_id", "article_id",
                                parse_verdict(F.col("reply_text")).alias("v"))
    return parsed.dropDuplicates(["reply_id"]).select("reply_id", "article_id", "v.*")


def reply_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call failures and retry recovery per model and call type."""
    unique = RP.distinct_replies(_replies(spark, data_dir))
    failed = F.col("error_message").isNotNull()
    per_article = unique.groupBy("model", "call", "article_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(failed).alias("failed"),
        F.bool_or((F.col("attempt") == 1) & failed).alias("first_failed"),
        F.max_by(failed, RP.reply_order()).alias("last_failed"))
    out = per_article.groupBy("model", "call").agg(
        F.sum("calls").cast("bigint").alias("calls"),
        F.sum("failed").cast("bigint").alias("failed"),
        F.count(F.lit(1)).alias("articles"),
        F.count_if(F.col("first_failed") & ~F.col("last_failed")).alias("recovered"))
    return out.select("model", "call", "calls", "failed",
                      (F.col("failed") / F.col("calls")).alias("failed_share"),
                      F.col("articles").cast("bigint"), F.col("recovered").cast("bigint"))


def summary_word_budget_report(spark: SparkSession, data_dir: str, max_words: int = 100
                               ) -> DataFrame:
    """How often each model's recorded summaries exceed the requested word budget."""
    return RP.summary_lengths(_replies(spark, data_dir), max_words)


def model_call_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and call type: calls, failures and request-to-reply times.

    Live triage waits for every call, so these times (plus the pacing
    delay) bound how many articles per second one worker can triage.
    """
    return RP.call_latency(_replies(spark, data_dir))


# --------------------------------------------------------------------------- triage

def enriched_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article row with its triage state and results from recorded replies."""
    articles = _articles(spark, data_dir)
    by_article = RP.replies_by_article(_replies(spark, data_dir))
    return TR.enrich_from_replies(articles, by_article)


def enriched_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The finished rows of the replayed triage, as a plan (nothing written)."""
    return TR.finished(enriched_with_state(spark, data_dir))


ENRICHED_BUCKETS = 64
RESULT_COLUMNS = ["article_id", "content", "headline", "outlet", "url", "lang", "published_at",
                  "fetched_at", *TR.RESULT_COLUMNS]


def write_enriched(articles: DataFrame, replies: DataFrame, base: str,
                   buckets: int = ENRICHED_BUCKETS) -> None:
    """Write ``base/enriched`` (bucketed by article id) and ``base/pending``.

    The enriched table keeps the ids of the effective replies behind each
    row, and is partitioned by a hash bucket of the article id, so a later
    incremental run can rewrite just the buckets it changes. Rows are
    gathered by bucket first, which keeps files few; a bucket with very many
    rows is split. The replies of each article are written once and serve
    both outputs, and a join of two written tables can split an article that
    has very many rows. The pending list reads the texts for their length but
    joins only ids and flags.
    """
    from trackwise.streaming.state import BUCKET, bucket_of
    spark = articles.sparkSession
    by_article = RP.replies_by_article(replies)
    path = new_run_dir(spark, "replies-by-article")
    by_article.write.parquet(path)
    staged = TR.enrich_from_replies(articles, spark.read.schema(by_article.schema).parquet(path),
                                    with_reply_ids=True)
    (TR.finished(staged).withColumn(BUCKET, bucket_of("article_id", buckets))
     .hint("rebalance", F.col(BUCKET)).write.partitionBy(BUCKET).parquet(f"{base}/enriched"))
    TR.pending_calls(staged).write.parquet(f"{base}/pending")


def read_enriched_table(spark: SparkSession, base: str) -> DataFrame:
    """The stored enriched articles with the result columns only."""
    return spark.read.parquet(f"{base}/enriched").select(*RESULT_COLUMNS)


def enrich_articles_replayed(spark: SparkSession, data_dir: str, out_dir: str | None = None
                             ) -> DataFrame:
    """Triage every article from recorded replies and write the results.

    Writes ``enriched`` (finished rows, input columns plus six) and
    ``pending`` (article ids still waiting for a reply, with the call they
    need) under ``out_dir``; returns the enriched table as written.
    """
    base = out_dir or new_run_dir(spark, "enriched-articles")
    write_enriched(_articles(spark, data_dir), _replies(spark, data_dir), base)
    return read_enriched_table(spark, base)


def pending_triage_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles that still need a model call, and which call comes next."""
    return TR.pending_calls(enriched_with_state(spark, data_dir))


def unique_long_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``article_id`` and ``content`` of every article that is long enough to judge, once."""
    articles = _articles(spark, data_dir)
    text = TR.content_column(articles)
    return (articles.select("article_id", col_of(text).alias("content"))
            .filter(~TR.is_short("content")).dropDuplicates(["article_id"]))


def render_article_prompts(spark: SparkSession, data_dir: str,
                           template: str = C.EVALUATION_TEMPLATE) -> DataFrame:
    """One relevance prompt per distinct article that is long enough to judge."""
    return unique_long_articles(spark, data_dir).select(
        "article_id", render_prompt(template, content=F.col("content")).alias("prompt"))


def render_summary_prompts(spark: SparkSession, data_dir: str,
                           template: str = C.SUMMARY_TEMPLATE) -> DataFrame:
    """One summary prompt per article whose effective verdict is a clean 'Y'."""
    effective = RP.effective_replies(_replies(spark, data_dir))
    relevant = (effective.filter((F.col("call") == "evaluate") & ~F.col("failed"))
                .filter(parse_verdict(F.col("reply_text")).getField("relevant") == "Y")
                .select("article_id"))
    return (unique_long_articles(spark, data_dir).join(relevant, "article_id", "left_semi")
            .select("article_id", render_prompt(template, content=F.col("content")).alias("prompt")))


def tag_article_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technology categories each article mentions, one row per article id.

    Tags are computed on every row and only (id, tags) is de-duplicated, so
    the shuffle carries short strings instead of article texts.
    """
    articles = _articles(spark, data_dir)
    text = TR.content_column(articles)
    return (articles.select("article_id", tag_keywords(col_of(text)).alias("tech_mentions"))
            .dropDuplicates(["article_id"]))


# --------------------------------------------------------------------------- reports

def triage_counts(enriched: DataFrame) -> DataFrame:
    """(dimension, value, n): relevance of all rows; topic, news and tags of Y rows."""
    is_y = F.col("relevant") == "Y"
    return value_counts(enriched, ["relevant", "topic_category", "news_category", "tech_mentions"],
                        where={"topic_category": is_y, "news_category": is_y,
                               "tech_mentions": is_y})


def triage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage outcome counts over the replayed triage."""
    return triage_counts(enriched_articles(spark, data_dir))


def outlet_rates(enriched: DataFrame) -> DataFrame:
    """Per outlet: distinct articles, relevant ones, errors and the relevant rate."""
    # Rows sharing an article_id are copies, so each article counts once.
    per_article = enriched.select("outlet", "article_id", "relevant").distinct()
    out = per_article.groupBy("outlet").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if(F.col("relevant") == "Y").alias("relevant"),
        F.count_if(F.col("relevant") == "Error").alias("errors"))
    return out.select("outlet", F.col("articles").cast("bigint"), F.col("relevant").cast("bigint"),
                      F.col("errors").cast("bigint"),
                      (F.col("relevant") / F.col("articles")).alias("rate"))


def outlet_relevance_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlets by how much of their output passes triage as relevant."""
    return outlet_rates(enriched_articles(spark, data_dir))


def utc_date(ts: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000))
                                 .cast("int"))


def mentions_by_month(enriched: DataFrame) -> DataFrame:
    """Distinct relevant articles per (publication month, technology category)."""
    month = F.date_format(utc_date("published_at"), "yyyy-MM")
    rel = (enriched.filter(F.col("relevant") == "Y")
           .select("article_id", month.alias("month"), "tech_mentions").distinct())
    cats = rel.select("article_id", "month",
                      F.explode(F.split(F.col("tech_mentions"), ", ")).alias("category"))
    return (cats.filter(F.col("category") != C.NO_TAGS)
            .groupBy("month", "category").agg(F.count(F.lit(1)).alias("n"))
            .select("month", "category", F.col("n").cast("bigint")))


def tech_mentions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technology mentions in relevant articles by publication month."""
    return mentions_by_month(enriched_articles(spark, data_dir))


# --------------------------------------------------------------------------- no-model triage

def enrich_articles_rules(spark: SparkSession, data_dir: str, max_words: int = 100) -> DataFrame:
    """Triage and summarise every article row with keyword rules, no model client."""
    return TR.enrich_by_rules(_articles(spark, data_dir), max_words)


def extractive_summaries(spark: SparkSession, data_dir: str, max_words: int = 100) -> DataFrame:
    """An extractive summary of at most ``max_words`` words per distinct article."""
    articles = _articles(spark, data_dir)
    text = TR.content_column(articles)
    summary = TR.extractive_summary(col_of(text), max_words)
    out = articles.select("article_id", summary.alias("summary")).dropDuplicates(["article_id"])
    return out.withColumn("words", word_count("summary"))
