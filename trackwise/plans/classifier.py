"""Classifier jobs: tune, train (or load), save and reload, and predict.

The training rows are the train side of the seeded split of the prepared
tracker; validation rows only score candidates and report metrics.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.config import LABELS
from trackwise.functions.numeric import decisions
from trackwise.operators import metrics as MT
from trackwise.operators import model as M
from trackwise.operators import scores as S
from trackwise.operators.prepare import drop_blank_text, require_columns
from trackwise.plans.scores import INCOMING_KEEP
from trackwise.plans.tracker import training_set
from trackwise.session import new_run_dir, work_dir
from trackwise.sources.tables import load_table

log = logging.getLogger(__name__)

# Candidate settings, in order: regularisation strength, then iteration budget.
CANDIDATES: tuple[tuple[float, int], ...] = (
    (0.0, 10), (0.0, 50), (0.01, 10), (0.01, 50), (0.1, 10), (0.1, 50))


# Bumped whenever features or training change, so older saved models are not reused.
MODEL_FORMAT = 4


def default_model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the model trained on a data folder is kept, under the work folder."""
    key = hashlib.sha1(f"{data_dir.rstrip('/')}:{MODEL_FORMAT}".encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/trackwise/models/presence-{key}"


def macro_f1(scored: DataFrame, labels: Sequence[str], threshold: float = 0.5) -> float:
    """Mean per-label F1 at the threshold (a label with no positives counts 0)."""
    m = MT.evaluation_metrics(scored, labels, decisions("scores", threshold),
                              F.transform("labels", lambda x: x.cast("int")))
    return float(m.filter(F.col("metric") == "macro_f1").first()["value"])


def macro_f1_by(scored: DataFrame, labels: Sequence[str], key: str,
                threshold: float = 0.5) -> dict[int, float]:
    """Macro F1 at the threshold for each value of ``key``, from one aggregate."""
    m = MT.evaluation_metrics(scored, labels, decisions("scores", threshold),
                              F.transform("labels", lambda x: x.cast("int")), keys=[key])
    return {r[key]: float(r["value"]) for r in
            m.filter(F.col("metric") == "macro_f1").select(key, "value").collect()}


def tune(train: DataFrame, val: DataFrame, labels: Sequence[str] = LABELS,
         candidates: Sequence[tuple[float, int]] = CANDIDATES
         ) -> tuple[M.PresenceModel, list[tuple[int, float, int, float]]]:
    """Fit every candidate; keep the best validation macro F1, the earliest on ties.

    Features are fitted once on the training rows and the validation rows
    are featurized once; each candidate then only adds its per-label heads,
    and all candidates are scored and compared in one pass.
    """
    train, val = train.cache(), val.cache()
    features = M.fit_features(train, labels)
    val_features = features.featurizer.transform(
        val.withColumn(M.MODEL_TEXT, F.col("text").cast("string"))).select(
        "labels", M.FEATURES).cache()
    try:
        heads = M.fit_heads(features, list(candidates))
        scored = M.score_candidates(val_features, heads, labels, features.constants)
        f1s = macro_f1_by(scored, labels, "_candidate")
        history: list[tuple[int, float, int, float]] = []
        best_k, best_f1 = 0, -1.0
        for k in range(len(heads)):
            f1 = f1s.get(k, 0.0)
            history.append((k + 1, candidates[k][0], candidates[k][1], f1))
            if f1 > best_f1:
                best_k, best_f1 = k, f1
    finally:
        for table in (features.rows, val_features, train, val):
            table.unpersist()
    best = M.assemble(features, heads[best_k], candidates[best_k])
    return best, history


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = training_set(spark, data_dir)
    return rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "validation")


def tune_classifier_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per candidate setting with its validation macro F1 and the choice."""
    train, val = _split(spark, data_dir)
    _, history = tune(train, val)
    best = max(history, key=lambda h: (h[3], -h[0]))[0]
    rows = [(k, float(reg), int(it), float(f1), k == best) for k, reg, it, f1 in history]
    return spark.createDataFrame(
        rows, "candidate int, reg_param double, max_iter int, macro_f1 double, chosen boolean")


def train_or_load(spark: SparkSession, data_dir: str, model_path: str | None = None
                  ) -> M.PresenceModel:
    """Load the model saved at the path, or tune, train and save one there."""
    path = model_path or default_model_path(spark, data_dir)
    if M.model_exists(path):
        return M.load_model(spark, path)
    train, val = _split(spark, data_dir)
    model, history = tune(train, val)
    log.info("candidates (number, reg, iterations, macro F1): %s", history)
    M.save_model(model, path)
    return model


def train_presence_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None,
                              metrics_dir: str | None = None) -> DataFrame:
    """Train (or load) the classifier and report per-label validation metrics."""
    model = train_or_load(spark, data_dir, model_path)
    _, val = _split(spark, data_dir)
    scored = M.score_texts(val, model, "text")
    names = F.array(*[F.lit(x) for x in model.labels])
    zipped = F.arrays_zip(names.alias("label"), F.col("scores").alias("score"),
                          F.col("labels").alias("truth"))
    long = scored.select(F.posexplode(zipped).alias("position", "z")).select(
        F.col("z.label").alias("label"), (F.col("position") + 1).cast("int").alias("position"),
        F.col("z.score").alias("score"), F.col("z.truth").cast("int").alias("truth"),
        F.when(~F.isnan("z.score") & (F.col("z.score") > 0.5), 1).otherwise(0).alias("pred"))
    conf = MT.label_confusion(long, ["label", "position"])
    auc = MT.roc_auc(long, ["label"])
    out = conf.join(auc, "label", "left").select(
        "label", "position", F.col("rows").alias("val_rows"),
        (F.col("tp") + F.col("fn")).cast("bigint").alias("val_positives"),
        "precision", "recall", "f1", "auc")
    path = metrics_dir or new_run_dir(spark, "validation-metrics")
    out.coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def incoming_to_score(spark: SparkSession, data_dir: str) -> DataFrame:
    incoming = require_columns(load_table(spark, data_dir, "incoming_descriptions"), "description")
    return drop_blank_text(incoming, "description")


def predict_with_model(df: DataFrame, model: M.PresenceModel | None, threshold: float = 0.5,
                       keep: Sequence[str] = INCOMING_KEEP) -> DataFrame:
    """Per-label decisions and confidences from the classifier, plus row summaries."""
    if model is None:
        raise ValueError("no model is loaded")
    scored = M.score_texts(df, model, "description", "_scores")
    staged = S.with_scores(scored, scores="_scores", threshold=threshold)
    return S.prediction_columns(staged, model.labels, keep)


def predict_descriptions_model(spark: SparkSession, data_dir: str, threshold: float = 0.5,
                               model_path: str | None = None) -> DataFrame:
    model = train_or_load(spark, data_dir, model_path)
    return predict_with_model(incoming_to_score(spark, data_dir), model, threshold)


def save_and_reload_model(spark: SparkSession, data_dir: str, model_path: str | None = None
                          ) -> DataFrame:
    """Train a model, save it to a fresh folder, load it back and compare scores."""
    model, _ = tune(*_split(spark, data_dir))
    fresh = model_path or new_run_dir(spark, "saved-model")
    M.save_model(model, fresh)
    reloaded = M.load_model(spark, fresh)
    same_labels = (reloaded.labels == model.labels and reloaded.groups == model.groups)
    rows = incoming_to_score(spark, data_dir).select("desc_id", "description")
    scored = M.score_texts(M.score_texts(rows, model, "description", "a"),
                           reloaded, "description", "b")
    diff = F.array_max(F.transform(F.arrays_zip("a", "b"),
                                   lambda z: F.abs(z["a"] - z["b"])))
    return scored.select("desc_id", diff.alias("max_abs_diff"),
                         F.lit(bool(same_labels)).alias("labels_equal"))


def featurize_descriptions(spark: SparkSession, data_dir: str, max_tokens: int = 512,
                           num_features: int = M.DEFAULT_FEATURES) -> DataFrame:
    """Truncated word tokens and hashed term frequencies of tracker and incoming texts."""
    tracker = load_table(spark, data_dir, "tracker_rows").select(
        F.lit("tracker").alias("origin"), F.col("entry_id").alias("row_id"),
        F.col("description").alias("text"))
    incoming = load_table(spark, data_dir, "incoming_descriptions").select(
        F.lit("incoming").alias("origin"), F.col("desc_id").alias("row_id"),
        F.col("description").alias("text"))
    rows = tracker.unionByName(incoming).filter(F.col("text").isNotNull())
    feats = M.featurize_text(rows, "text", max_tokens, num_features)
    return feats.select("origin", "row_id", F.size("tokens").alias("n_tokens"), "tokens", "tf")

