"""Jobs for the editors of the tracker: what changed, and what is still to fill in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.config import LABELS
from trackwise.functions.numeric import sigmoid_scores
from trackwise.operators import deals as D
from trackwise.operators.market import market_report
from trackwise.operators.prepare import split_bucket
from trackwise.operators.suggest import described, field_suggestions
from trackwise.operators.tracker import upsert_snapshots
from trackwise.plans.scores import latest_scores
from trackwise.plans.tracker import TRACKER
from trackwise.session import new_run_dir
from trackwise.sources.tables import load_table


def tracker_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed in each deal from one quarterly snapshot to the next, field by field."""
    return D.field_changes(load_table(spark, data_dir, TRACKER))


def suggest_missing_fields(spark: SparkSession, data_dir: str, threshold: float = 0.5
                           ) -> DataFrame:
    """Empty fields of current deals whose latest recorded score is above ``threshold``."""
    runs = load_table(spark, data_dir, "model_runs").dropDuplicates(["run_id"])
    scores = load_table(spark, data_dir, "model_scores").where("target = 'tracker'")
    latest = latest_scores(scores, runs).where(F.size("logits") == len(LABELS))
    confidences = latest.join(runs.select("run_id", "label_columns"), "run_id").select(
        F.col("row_id").alias("entry_id"), "run_id", F.col("label_columns").alias("names"),
        sigmoid_scores("logits").alias("conf"))
    return D.expected_fields(load_table(spark, data_dir, TRACKER), confidences, threshold)


def tracker_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals, new deals and disclosed value per quarter, by region, country, vendor and more."""
    return market_report(load_table(spark, data_dir, TRACKER))


def suggest_field_values(spark: SparkSession, data_dir: str, held_out: float = 0.2) -> DataFrame:
    """What to write into the empty fields of current deals, by how other deals are described.

    To show how far to trust them, deals of the ``held_out`` share that no model
    learned from also get suggestions for the fields they have.
    """
    path = new_run_dir(spark, "described-deals")
    described(upsert_snapshots(load_table(spark, data_dir, TRACKER))).write.parquet(path)
    checked = split_bucket("deal_id") < int(held_out * 2 ** 32)
    return field_suggestions(spark.read.parquet(path), checked)
