"""Presence classifier: planted labels, constants, save and reload, predictions."""

from __future__ import annotations

import math
import uuid

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from trackwise.operators import model as M
from trackwise.plans import classifier as CJ


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up texts: label 0 follows the word 'alpha', label 1 the word 'beta', label 2 is constant.
    rows = []
    for i in range(120):
        a, b = i % 2, (i // 2) % 2
        words = ["filler", f"w{i % 7}"] + (["alpha"] if a else []) + (["beta"] if b else [])
        rows.append((i, " ".join(words), [float(a), float(b), 0.0]))
    return spark.createDataFrame(rows, "id int, text string, labels array<double>")


def test_planted_labels_are_learned(spark, planted):
    model = M.train_multilabel(planted, ["A", "B", "C"], max_iter=50)
    scored = M.score_texts(planted, model, "text").collect()
    for r in scored:
        s = r["scores"]
        assert all(0.0 <= x <= 1.0 for x in s)
        assert (s[0] > 0.5) == (r["labels"][0] == 1.0)
        assert (s[1] > 0.5) == (r["labels"][1] == 1.0)
        assert s[2] == 0.0
    assert model.constants["C"] == 0.0


def test_fits_hold_only_words_that_tell_texts_apart(spark, planted):
    model = M.train_multilabel(planted, ["A", "B", "C"], max_iter=5)
    # w0 to w6, alpha and beta; every text holds 'filler'.
    assert [s.numFeatures for s in model.pipeline.stages[-2:]] == [9, 9]


def next_job(spark) -> int:
    """The number Spark gives to a job that starts now."""
    sc, group = spark.sparkContext, uuid.uuid4().hex
    sc.setJobGroup(group, "")
    try:
        sc.parallelize([1], 1).count()
        return sc.statusTracker().getJobIdsForGroup(group)[0]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_more_labels_do_not_report_more_steps(spark, planted):
    """Each job of a fit reports to the driver; labels that are fitted together share them."""
    def jobs(n: int) -> int:
        rows = planted.withColumn("labels", F.array_repeat(F.col("labels")[0], n))
        features = M.fit_features(rows, [f"L{i}" for i in range(n)])
        first = next_job(spark)
        M.fit_heads(features, [(0.1, 5), (0.1, 10)])
        return next_job(spark) - first

    assert jobs(6) == jobs(1)


@pytest.mark.parametrize("setting", [(0.0, 10), (0.01, 50), (0.1, 3)])
def test_weights_are_those_of_spark_ml(spark, planted, setting):
    # Labels that the words tell only in part, so that weights stay finite.
    rows = planted.withColumn("labels", F.array(*[
        F.when(F.col("id") % m == 0, 1 - F.col("labels")[i]).otherwise(F.col("labels")[i])
        for i, m in ((0, 5), (1, 7))]))
    features = M.fit_features(rows, ["A", "B"])
    heads = M.fit_heads(features, [(0.0, 20), setting])[1]
    for i, head in heads.items():
        alone = LogisticRegression(featuresCol=M.FEATURES, labelCol=f"_y{i}", regParam=setting[0],
                                   maxIter=setting[1], family="binomial").fit(features.rows)
        assert head.intercept == pytest.approx(alone.intercept, abs=1e-6)
        assert head.coefficients.toArray() == pytest.approx(alone.coefficients.toArray(), abs=1e-6)


def test_equal_texts_can_be_trained_on(spark):
    rows = spark.createDataFrame([("same words", [float(i % 4 == 0)]) for i in range(8)],
                                 "text string, labels array<double>")
    scores = M.score_texts(rows, M.train_multilabel(rows, ["A"], max_iter=20), "text").collect()
    assert all(math.isclose(r["scores"][0], 0.25, abs_tol=1e-3) for r in scores)


def test_only_first_tokens_count(spark):
    long_text = " ".join(["pad"] * 600 + ["alpha"])
    df = spark.createDataFrame([(long_text,)], "text string")
    toks = M.featurize_text(df, "text", max_tokens=512).first()["tokens"]
    assert len(toks) == 512 and "alpha" not in toks


def test_save_reload_identical(spark, planted, tmp_path):
    model = M.train_multilabel(planted, ["A", "B", "C"], max_iter=20)
    path = str(tmp_path / "m")
    M.save_model(model, path)
    back = M.load_model(spark, path)
    assert back.labels == ["A", "B", "C"] and back.groups == model.groups
    a = [r["scores"] for r in M.score_texts(planted, model, "text").orderBy("id").collect()]
    b = [r["scores"] for r in M.score_texts(planted, back, "text").orderBy("id").collect()]
    assert a == b


def test_missing_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        M.load_model(spark, str(tmp_path / "nothing-here"))
    with pytest.raises(ValueError):
        CJ.predict_with_model(spark.createDataFrame([("x",)], "description string"), None)


def test_batch_independence(spark, planted):
    model = M.train_multilabel(planted, ["A", "B", "C"], max_iter=20)
    alone = M.score_texts(planted.filter("id = 5"), model, "text").first()["scores"]
    many = M.score_texts(planted.repartition(5), model, "text").filter("id = 5").first()["scores"]
    assert alone == many


def test_tracker_training_and_predictions(spark, sf001, tmp_path):
    path = str(tmp_path / "tracker-model")
    metrics = CJ.train_presence_classifier(spark, sf001, model_path=path,
                                           metrics_dir=str(tmp_path / "metrics"))
    rows = {r["label"]: r for r in metrics.collect()}
    assert len(rows) == 18
    assert all(0 <= r["f1"] <= 1 for r in rows.values())
    assert M.model_exists(path)
    preds = CJ.predict_descriptions_model(spark, sf001, model_path=path, threshold=0.3)
    r = preds.first()
    conf = [r[c] for c in preds.columns
            if c.endswith("_confidence") and c not in ("max_confidence", "avg_confidence")]
    dec = [r[c] for c in preds.columns if c.endswith("_predicted")]
    assert all(0 <= c <= 1 for c in conf)
    assert dec == [1 if c > 0.3 else 0 for c in conf]
    assert r["total_predicted_labels"] == sum(dec)
    assert math.isclose(r["avg_confidence"], sum(conf) / 18)


def test_trained_model_ranks_descriptions(spark, sf01, tmp_path):
    """With a few hundred validation rows these fields can be told from the description."""
    train, _ = CJ._split(spark, sf01)
    path = str(tmp_path / "model")
    M.save_model(M.train_multilabel(train, reg_param=0.1, max_iter=50), path)
    found = {r.label: r for r in CJ.train_presence_classifier(
        spark, sf01, model_path=path, metrics_dir=str(tmp_path / "metrics")).collect()}
    assert found["Country"].val_rows >= 200
    assert all(found[x].auc >= 0.75 for x in ("Country", "Vendor", "Value (US$m)"))


def test_tune_picks_one(spark, sf001):
    train_val = CJ._split(spark, sf001)
    _, history = CJ.tune(*train_val, candidates=[(0.0, 5), (0.1, 5)])
    assert [h[0] for h in history] == [1, 2]
