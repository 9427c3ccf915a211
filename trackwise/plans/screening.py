"""Screening of articles nobody has judged, so that paid model calls go to promising ones first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.functions.replies import parse_verdict
from trackwise.operators import model as M
from trackwise.operators import replies as RP
from trackwise.operators.prepare import split_bucket
from trackwise.plans.articles import REPLIES, unique_long_articles
from trackwise.session import new_run_dir
from trackwise.sources.tables import load_table

ALL_TOKENS = 2 ** 31 - 1


def judged_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every long article with its recorded ``verdict``, null if it has none."""
    replies = RP.effective_replies(load_table(spark, data_dir, REPLIES))
    verdicts = replies.where("call = 'evaluate' and not failed and reply_text is not null").select(
        "article_id", parse_verdict(F.col("reply_text"))["relevant"].alias("verdict"))
    return unique_long_articles(spark, data_dir).join(verdicts, "article_id", "left")


def screen_unjudged_articles(spark: SparkSession, data_dir: str, held_out: float = 0.2,
                             reg_param: float = 0.01) -> DataFrame:
    """Score articles by how likely they are relevant, learning from the verdicts so far.

    Returns the articles without a verdict and, to check the model by, those
    with one of the ``held_out`` share of texts that it did not learn from.
    Without any verdict to learn from, scores are null.
    """
    path = new_run_dir(spark, "judged-articles")
    checked = split_bucket(F.sha2("content", 256)) < int(held_out * 2 ** 32)
    judged_articles(spark, data_dir).withColumn("checked", checked).write.parquet(path)
    rows = spark.read.parquet(path)
    learned = rows.where("verdict is not null and not checked").select(
        F.col("content").alias("text"), F.array((F.col("verdict") == "Y").cast("double")).alias("labels"))
    asked = rows.where("verdict is null or checked")
    if learned.isEmpty():
        return asked.select("article_id", "verdict", F.lit(None).cast("double").alias("score"))
    model = M.train_multilabel(learned, ["relevant"], reg_param=reg_param, max_tokens=ALL_TOKENS)
    return M.score_texts(asked, model, "content").select(
        "article_id", "verdict", F.col("scores")[0].alias("score"))
