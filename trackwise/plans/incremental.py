"""Extend a stored enriched-articles table with new, pending and changed articles.

Only articles that are not in the table yet (new or formerly pending), that
have more or fewer rows than the table holds, or whose effective evaluate or
summarize reply id differs from the one stored with their rows are recomputed. Their buckets of the table are rewritten
with the untouched rows kept as they were; all other buckets stay as they
are. Afterwards the table equals a full replay over the whole inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.operators import replies as RP
from trackwise.operators import triage as TR
from trackwise.plans.articles import ENRICHED_BUCKETS, read_enriched_table
from trackwise.streaming.state import BUCKET, bucket_of


def extend_enriched(spark: SparkSession, articles: DataFrame, replies: DataFrame, base: str,
                    buckets: int = ENRICHED_BUCKETS) -> DataFrame:
    """Merge new, pending and changed articles into the table under ``base``."""
    ev_id, sm_id = TR.REPLY_ID_COLUMNS
    stored = spark.read.parquet(f"{base}/enriched")
    by_article = RP.replies_by_article(replies)
    current = by_article.select("article_id", F.col("evaluate.reply_id").alias("_ev_now"),
                                F.col("summarize.reply_id").alias("_sm_now"))
    have = stored.groupBy("article_id", ev_id, sm_id).agg(F.count(F.lit(1)).alias("_stored_rows"))
    todo = (articles.groupBy("article_id").agg(F.count(F.lit(1)).alias("_rows"))
            .join(have, "article_id", "left").join(current, "article_id", "left")
            .filter(~F.col("_rows").eqNullSafe(F.col("_stored_rows"))
                    | ~F.col(ev_id).eqNullSafe(F.col("_ev_now"))
                    | ~F.col(sm_id).eqNullSafe(F.col("_sm_now")))
            .select("article_id")).checkpoint(eager=True)
    touched = sorted(r[0] for r in todo.select(bucket_of("article_id", buckets)).distinct()
                     .collect())
    if touched:
        redo_articles = articles.join(todo, "article_id", "left_semi")
        redo = TR.enrich_from_replies(redo_articles, by_article.join(todo, "article_id", "left_semi"),
                                      with_reply_ids=True)
        pending = (redo.filter(F.col(TR.STATE_COL) == "pending")
                   .select("article_id", F.col(TR.NEXT_CALL_COL).alias("next_call")).distinct())
        fresh = TR.finished(redo).withColumn(BUCKET, bucket_of("article_id", buckets))
        kept = (stored.filter(F.col(BUCKET).isin(touched))
                .join(todo, "article_id", "left_anti"))
        merged = kept.unionByName(fresh.select(*kept.columns)).checkpoint(eager=True)
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(f"{base}/enriched"))
        old_pending = spark.read.parquet(f"{base}/pending")
        still = old_pending.join(todo, "article_id", "left_anti").unionByName(pending)
        still.checkpoint(eager=True).write.mode("overwrite").parquet(f"{base}/pending")
    return read_enriched_table(spark, base)

