"""The screening model beats chance on verdicts it did not see."""

from __future__ import annotations

from pyspark.sql import functions as F

from trackwise.operators.metrics import roc_auc
from trackwise.plans import screening as SJ


def test_unjudged_articles_are_ranked(spark, sf01):
    rows = SJ.judged_articles(spark, sf01).cache()
    found = SJ.screen_unjudged_articles(spark, sf01).cache()
    assert found.where("verdict is null").count() == rows.where("verdict is null").count()
    checked, judged = (x.where("verdict is not null") for x in (found, rows))
    assert 0.1 < checked.count() / judged.count() < 0.33
    auc = roc_auc(checked.select(F.lit("all").alias("label"), "score",
                                 (F.col("verdict") == "Y").cast("int").alias("truth")), ["label"])
    assert auc.first()["auc"] >= 0.7
    same = found.join(rows.select("article_id", "content"), "article_id").groupBy("content").agg(
        F.countDistinct("score").alias("n"))
    assert same.where("n > 1").count() == 0
