"""Jobs that call user-supplied models: live triage, prompt maps, external networks.

The client factory or network builder is supplied by the caller; nothing
here talks to a particular hosted service.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise import config as C
from trackwise.functions.prompts import render_prompt
from trackwise.functions.replies import parse_verdict
from trackwise.functions.text import col_of, strip_ws
from trackwise.operators import encode as EN
from trackwise.operators import triage as TR
from trackwise.operators.client_map import ModelClient, prompt_udf, as_reply, map_prompts
from trackwise.operators.prepare import drop_blank_text
from trackwise.plans.articles import render_article_prompts
from trackwise.session import new_run_dir, ship_package
from trackwise.sources.tables import load_table


def _evaluation_prompt(content, template: str):
    news = ", ".join(C.NEWS_TYPES)
    return F.when(~TR.is_short(content), render_prompt(
        template, {"news_types": F.lit(news)}, content=content))


def _with_evaluation(staged: DataFrame, content, client_factory: Callable[[], ModelClient],
                     template: str, delay_s: float) -> DataFrame:
    """Adds ``_ev`` (the stripped verdict reply, null for short text) and ``_v``."""
    staged = staged.withColumn(
        "_r1", prompt_udf(client_factory, delay_s)(_evaluation_prompt(content, template)))
    ev = as_reply(F.col("_r1"))
    staged = staged.withColumn("_ev", F.when(ev.isNotNull(), F.struct(
        strip_ws(ev.getField("reply_text")).alias("reply_text"),
        ev.getField("error_message").alias("error_message"),
        ev.getField("failed").alias("failed")))).drop("_r1")
    return staged.withColumn("_v", parse_verdict(F.col("_ev").getField("reply_text")))


def _wants_summary() -> F.Column:
    return (F.col("_ev").isNotNull() & ~F.col("_ev").getField("failed")
            & (F.col("_v").getField("relevant") == "Y"))


def _with_summary(staged: DataFrame, content, client_factory: Callable[[], ModelClient],
                  template: str, delay_s: float) -> DataFrame:
    """Adds ``_sm``: the summary reply of rows whose verdict is a clean 'Y'."""
    prompt = F.when(_wants_summary(), render_prompt(template, content=content))
    staged = staged.withColumn("_r2", prompt_udf(client_factory, delay_s)(prompt))
    return staged.withColumn("_sm", as_reply(F.col("_r2"))).drop("_r2")


def _outcomes(staged: DataFrame, content, keep: list[str]) -> DataFrame:
    cols = TR.outcome_columns(content, F.col("_ev"), F.col("_sm"), C.TECH_TAXONOMY,
                              verdict=F.col("_v"))
    cols.pop(TR.NEXT_CALL_COL)
    with_state = staged.withColumn(TR.STATE_COL, cols.pop(TR.STATE_COL))
    return with_state.select(*[col_of(c) for c in keep], *[v.alias(k) for k, v in cols.items()])


def enrich_live(articles: DataFrame, client_factory: Callable[[], ModelClient],
                evaluation_template: str = C.EVALUATION_RUBRIC,
                summary_template: str = C.SUMMARY_RUBRIC,
                concurrency: int | None = None, delay_s: float = 0.0) -> DataFrame:
    """Triage and summarise every article row with two model calls at most.

    Short rows make no call; a verdict other than a clean 'Y' makes no
    summary call. The plan is one linear chain, so each prompt is sent once
    per evaluation of the plan; write the result once (as
    :func:`enrich_articles_live` does) before using it more than once.
    """
    ship_package(articles.sparkSession)
    text = TR.content_column(articles)
    TR.check_no_clash(articles)
    content = col_of(text)
    staged = articles.repartition(concurrency) if concurrency else articles
    staged = _with_evaluation(staged, content, client_factory, evaluation_template, delay_s)
    staged = _with_summary(staged, content, client_factory, summary_template, delay_s)
    return _outcomes(staged, content, list(articles.columns))


def enrich_articles_live(spark: SparkSession, data_dir: str,
                         client_factory: Callable[[], ModelClient], out_dir: str | None = None,
                         concurrency: int | None = None, delay_s: float = 0.0,
                         evaluation_template: str = C.EVALUATION_RUBRIC,
                         summary_template: str = C.SUMMARY_RUBRIC) -> DataFrame:
    """Triage articles with live model calls, one written stage per call type.

    Rows equal in article_id are copies, so each distinct article is sent
    once. The verdict replies are written to ``evaluations`` before any
    summary call, and the summary replies to ``summaries`` before the rows
    are assembled into ``enriched``: a task lost in a later stage repeats no
    earlier call, and a lost task repeats only its own partition's calls.
    The result is read back from the written table, so reporting on it
    never repeats a paid call.
    """
    ship_package(spark)
    base = out_dir or new_run_dir(spark, "enriched-live")
    articles = load_table(spark, data_dir, "articles")
    text = TR.content_column(articles)
    TR.check_no_clash(articles)
    content = col_of(text)
    unique = articles.select("article_id", content.alias("_content")).dropDuplicates(
        ["article_id"])
    unique = unique.repartition(concurrency) if concurrency else unique
    evaluated = _with_evaluation(unique, F.col("_content"), client_factory, evaluation_template,
                                 delay_s)
    evaluated.select("article_id", "_ev", "_v").write.parquet(f"{base}/evaluations")
    ev = spark.read.parquet(f"{base}/evaluations")
    to_summarise = unique.join(ev.filter(_wants_summary()), "article_id")
    to_summarise = to_summarise.repartition(concurrency) if concurrency else to_summarise
    summarised = _with_summary(to_summarise, F.col("_content"), client_factory, summary_template,
                               delay_s)
    summarised.select("article_id", "_sm").write.parquet(f"{base}/summaries")
    sm = spark.read.parquet(f"{base}/summaries")
    staged = articles.join(ev, "article_id", "left").join(sm, "article_id", "left")
    _outcomes(staged, content, list(articles.columns)).write.parquet(f"{base}/enriched")
    return spark.read.parquet(f"{base}/enriched")


def llm_batch_map(spark: SparkSession, data_dir: str, client_factory: Callable[[], ModelClient],
                  template: str = C.EVALUATION_TEMPLATE, concurrency: int | None = 8,
                  delay_s: float = 0.0, out_dir: str | None = None) -> DataFrame:
    """One relevance prompt per article sent to the client; replies and errors kept."""
    prompts = render_article_prompts(spark, data_dir, template)
    replies = map_prompts(prompts, "prompt", client_factory, concurrency, delay_s)
    path = out_dir or new_run_dir(spark, "prompt-replies")
    replies.select("article_id", "prompt", F.col("reply.reply_text").alias("reply_text"),
                   F.col("reply.error_message").alias("error_message"),
                   F.col("reply.failed").alias("failed")).write.parquet(path)
    return spark.read.parquet(path)


def encode_descriptions(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None,
                        max_length: int = 512, pad_to: int | None = None) -> DataFrame:
    """Subword ids and attention masks of the non-blank incoming descriptions."""
    path = tokenizer_file or EN.default_tokenizer_file()
    if path is None:
        raise FileNotFoundError("no tokenizer file given and none bundled")
    rows = drop_blank_text(load_table(spark, data_dir, "incoming_descriptions"), "description")
    encoded = EN.encode_subwords(rows.select("desc_id", "description"), "description", path,
                                 max_length, pad_to)
    return encoded.select("desc_id", F.col("encoded.input_ids").alias("input_ids"),
                          F.col("encoded.attention_mask").alias("attention_mask"),
                          F.size("encoded.input_ids").alias("n_tokens"))


def score_descriptions_external(spark: SparkSession, data_dir: str,
                                make_predict_fn: Callable[[], Callable[..., np.ndarray]],
                                tokenizer_file: str | None = None, max_length: int = 512,
                                batch_size: int = 64) -> DataFrame:
    """Encode descriptions padded to ``max_length`` and run the network in batches."""
    encoded = encode_descriptions(spark, data_dir, tokenizer_file, max_length, pad_to=max_length)
    scored = EN.score_external(encoded, make_predict_fn, ["input_ids", "attention_mask"],
                               [[max_length], [max_length]], batch_size)
    return scored.select("desc_id", "logits")
