"""Predictions, reports, score checks and run metrics over recorded runs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from trackwise.operators import metrics as MT
from trackwise.operators import scores as S
from trackwise.plans import scores as SJ
from trackwise.plans import scores_sql as SQL


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", [
    "predict_from_run_scores", "rescore_tracker_rows", "positive_label_rows", "run_totals",
    "prediction_rates_by_source", "preview_predictions", "model_info_table",
    "latest_score_per_row", "compare_run_metrics", "threshold_sweep", "evaluate_run_scores",
])
def test_job_matches_sql(spark, sf001, con, name):
    assert_same(getattr(SJ, name)(spark, sf001), con, getattr(SQL, name.upper() + "_SQL"))


def test_prediction_report_writes_three_tables(spark, sf001, con, tmp_path):
    stats = SJ.prediction_report(spark, sf001, out_dir=str(tmp_path))
    assert_same(stats, con, SQL.PREDICTION_REPORT_SQL)
    folder = tmp_path / "predictions_20250701_000000"
    assert {p.name for p in folder.iterdir()} >= {"Predictions", "Summary_Statistics", "Model_Info"}
    assert "Prediction_Rate_%" in spark.read.parquet(str(folder / "Summary_Statistics")).columns


def test_quarantine_matches_sql(spark, sf001, con, tmp_path):
    df = SJ.quarantine_invalid_scores(spark, sf001, out_dir=str(tmp_path))
    assert_same(df, con, SQL.QUARANTINE_INVALID_SCORES_SQL)
    clean = spark.read.parquet(str(tmp_path / "clean"))
    assert "reason" not in clean.columns
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == df.count()
    total = con.execute("SELECT count(*) FROM (SELECT DISTINCT * FROM model_scores)").fetchall()[0][0]
    assert clean.count() + df.count() == total


def test_odd_predictions(spark, odd_dir):
    assert_same(SJ.predict_from_run_scores(spark, odd_dir), duck(odd_dir),
                SQL.PREDICT_FROM_RUN_SCORES_SQL)


def test_prediction_maps_have_every_label(spark, sf001):
    df = SJ.prediction_maps(spark, sf001)
    sizes = {r[0] for r in df.select(F.size("predictions")).distinct().collect()}
    assert sizes == {18}


def test_quantiles_within_rank_error(spark, sf001):
    preds = SJ.predict_from_run_scores(spark, sf001).cache()
    q = {r["label"]: r for r in SJ.confidence_quantiles_approx(spark, sf001).collect()}
    col = "country_confidence"
    values = sorted(v[0] for v in preds.select(col).collect() if not math.isnan(v[0]))
    n = len(values)
    for name, p in [("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q95", 0.95)]:
        x = q["Country"][name]
        assert x in values
        assert sum(v < x for v in values) <= (p + 0.01) * n
        assert sum(v <= x for v in values) >= (p - 0.01) * n


# Worked example: labels A, B, C at threshold 0.5.
TRUTH = [[1, 0, 0], [1, 1, 0], [0, 1, 0], [0, 0, 0], [0, 0, 0]]
SCORES = [[0.9, 0.2, 0.1], [0.5, 0.8, 0.1], [0.7, 0.6, 0.2], [0.1, 0.7, 0.3], [0.1, 0.1, 0.1]]


def test_worked_example(spark):
    df = spark.createDataFrame([(i, s, [float(t) for t in tr]) for i, (s, tr) in
                                enumerate(zip(SCORES, TRUTH))], "id int, s array<double>, t array<double>")
    scored = S.with_scores(df, scores="s")
    preds = S.prediction_columns(scored, ["A", "B", "C"], ["id"])
    got = [r["predicted_labels_summary"] for r in preds.orderBy("id").collect()]
    assert got == ["A", "B", "A; B", "B", "None"]
    stats = {r["Label"]: r for r in S.prediction_summary(preds, ["A", "B", "C"]).collect()}
    assert (stats["A"]["Predicted_Count"], stats["A"]["Prediction_Rate_pct"]) == (2, 40.0)
    assert stats["B"]["Avg_Confidence"] == 0.48 and stats["C"]["Max_Confidence"] == 0.3
    metrics = {r["metric"]: r["value"] for r in MT.evaluation_metrics(
        scored, ["A", "B", "C"], F.col("_pred"), F.transform("t", lambda x: x.cast("int"))).collect()}
    assert round(metrics["macro_precision"], 4) == 0.3889
    assert metrics["macro_recall"] == 0.5 and round(metrics["macro_f1"], 4) == 0.4333
    assert metrics["exact_match_accuracy"] == 0.4 and round(metrics["B_precision"], 4) == 0.6667


def test_rate_rounds_half_to_even(spark):
    df = spark.createDataFrame([(i, [1.0 if i == 0 else 0.0]) for i in range(32)], "id int, s array<double>")
    preds = S.prediction_columns(S.with_scores(df, scores="s"), ["A"], ["id"])
    assert S.prediction_summary(preds, ["A"]).first()["Prediction_Rate_pct"] == 3.12


def test_nan_and_infinite_logits(spark):
    nan, inf = float("nan"), float("inf")
    df = spark.createDataFrame([(1, [nan, inf, -inf])], "id int, l array<double>")
    row = S.prediction_columns(S.with_scores(df, "l"), ["A", "B", "C"], ["id"]).first()
    assert math.isnan(row["a_confidence"]) and row["a_predicted"] == 0
    assert row["b_confidence"] == 1.0 and row["b_predicted"] == 1 and row["c_confidence"] == 0.0
    assert row["max_confidence"] == 1.0 and row["avg_confidence"] == 0.5


def test_roc_auc_matches_pairwise_count(spark):
    import random
    rng = random.Random(7)
    rows = [(rng.choice([0.1, 0.2, 0.3, 0.5, rng.random()]), rng.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame([("x", s, t) for s, t in rows], "label string, score double, truth int")
    auc = MT.roc_auc(df, ["label"]).first()["auc"]
    pos = [s for s, t in rows if t == 1]
    neg = [s for s, t in rows if t == 0]
    pairs = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert abs(auc - pairs / (len(pos) * len(neg))) < 1e-12
