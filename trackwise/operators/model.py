"""Multi-label presence classifier on Spark MLlib.

Text becomes lower-cased word tokens (the first 512 only), hashed term
frequencies and IDF weights fitted on training rows; each label then gets
its own binary logistic regression, so labels are independent and scores
need not sum to 1. A label that is constant on the training rows is scored
as that constant without a fit.

Features are computed once and cached; all labels are fitted together, so
each pass over the rows serves every one of them.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import (HashingTF, IDF, SQLTransformer, VarianceThresholdSelector,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.config import LABELS, TICK_GROUPS
from trackwise.operators.logistic import fit_logistic

TOKEN_PATTERN = r"(?U)\w+"
FEATURES = "_features"
MODEL_TEXT = "_model_text"
# Hashed feature space: 2^16 buckets keeps each per-label model at 0.5 MB.
DEFAULT_FEATURES = 1 << 16


@dataclass
class PresenceModel:
    """A fitted pipeline plus the label order and tick groups it was trained with."""

    pipeline: PipelineModel
    labels: list[str]
    groups: dict[str, list[str]]
    constants: dict[str, float | None]
    params: dict = field(default_factory=dict)


def tokens_expr(text: str, max_tokens: int = 512) -> Column:
    """The first ``max_tokens`` lower-cased word tokens of a text column."""
    return F.slice(F.regexp_extract_all(F.lower(F.col(text)), F.lit(TOKEN_PATTERN), 0), 1, max_tokens)


def featurizer(text_col: str = MODEL_TEXT, max_tokens: int = 512,
               num_features: int = DEFAULT_FEATURES) -> Pipeline:
    """Tokens -> hashed term frequencies -> IDF -> varying features, as a savable ML pipeline.

    A feature with one value on all training rows has no weight in any fit.
    Without them a fit's steps hold as many numbers as the training texts
    have different words, not one for each of ``num_features``.
    """
    # SQL string literals unescape backslashes, so the pattern's are doubled.
    pattern = TOKEN_PATTERN.replace("\\", "\\\\")
    tokenize = SQLTransformer(statement=(
        f"SELECT *, slice(regexp_extract_all(lower(`{text_col}`), '{pattern}', 0), 1, "
        f"{max_tokens}) AS _tokens FROM __THIS__"))
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features)
    idf = IDF(inputCol="_tf", outputCol="_tfidf")
    varying = VarianceThresholdSelector(featuresCol="_tfidf", outputCol=FEATURES)
    return Pipeline(stages=[tokenize, tf, idf, varying])


def featurize_text(df: DataFrame, text_col: str = "text", max_tokens: int = 512,
                   num_features: int = DEFAULT_FEATURES) -> DataFrame:
    """Truncated word tokens and hashed term-frequency vectors (no fitting)."""
    tokenized = df.withColumn("tokens", tokens_expr(text_col, max_tokens))
    return HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features).transform(tokenized)


@dataclass
class TrainingFeatures:
    """Features of the training rows, fitted once and shared by every candidate."""

    featurizer: PipelineModel
    rows: DataFrame
    labels: list[str]
    constants: dict[str, float | None]
    to_fit: list[int]


def fit_features(train: DataFrame, labels: Sequence[str] = LABELS, text_col: str = "text",
                 labels_col: str = "labels", max_tokens: int = 512,
                 num_features: int = DEFAULT_FEATURES) -> TrainingFeatures:
    """Fit tokens, hashing and IDF on training rows; cache the feature rows.

    Labels that are constant on the training rows are recorded as constants
    (MLlib would otherwise need a degenerate fit for them).
    """
    train = train.withColumn(MODEL_TEXT, F.col(text_col).cast("string"))
    feat_model = featurizer(MODEL_TEXT, max_tokens, num_features).fit(train)
    if not feat_model.stages[-1].selectedFeatures:  # all texts alike: a fit needs some feature
        feat_model = PipelineModel([*feat_model.stages[:-1], VectorAssembler(
            inputCols=["_tfidf"], outputCol=FEATURES)])
    n = len(labels)
    rows = feat_model.transform(train).select(
        FEATURES, *[F.col(labels_col)[i].alias(f"_y{i}") for i in range(n)]).cache()
    stats = rows.agg(F.count(F.lit(1)).alias("n"),
                     *[F.sum(f"_y{i}").alias(f"s{i}") for i in range(n)]).first()
    constants: dict[str, float | None] = {}
    to_fit = []
    for i, label in enumerate(labels):
        s = stats[f"s{i}"] or 0.0
        if stats["n"] == 0 or s == 0:
            constants[label] = 0.0
        elif s == stats["n"]:
            constants[label] = 1.0
        else:
            constants[label] = None
            to_fit.append(i)
    return TrainingFeatures(feat_model, rows, list(labels), constants, to_fit)


def fit_heads(features: TrainingFeatures, settings: Sequence[tuple[float, int]],
              parallelism: int | None = None) -> list[dict[int, object]]:
    """One logistic regression per (setting, non-constant label).

    All are fitted together over the cached feature rows, in steps of at most
    ``parallelism`` tasks.
    """
    labels = [f"_y{i}" for i in features.to_fit]
    fitted = fit_logistic(features.rows, FEATURES, labels, settings, parallelism)
    heads: list[dict[int, object]] = [{} for _ in settings]
    for (k, at), (coefficients, intercept) in fitted.items():
        i, (reg, iters) = features.to_fit[at], settings[k]
        lr = LogisticRegression(featuresCol=FEATURES, labelCol=f"_y{i}", maxIter=iters,
                                regParam=reg, family="binomial", probabilityCol=f"_prob{i}",
                                rawPredictionCol=f"_raw{i}", predictionCol=f"_pred{i}")
        heads[k][i] = logistic_model(features.rows.sparkSession, lr, coefficients, intercept)
    return heads


def logistic_model(spark: SparkSession, settings: LogisticRegression, coefficients: np.ndarray,
                   intercept: float) -> LogisticRegressionModel:
    """A Spark ML model with the given weights and the estimator's columns and settings."""
    # PySpark has no constructor for it.
    java = spark.sparkContext._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        settings.uid, _py2java(spark.sparkContext, Vectors.dense(coefficients)), intercept)
    return settings._copyValues(LogisticRegressionModel(java))


def assemble(features: TrainingFeatures, heads: dict[int, object], setting: tuple[float, int],
             groups: Mapping[str, Sequence[str]] = TICK_GROUPS, max_tokens: int = 512,
             num_features: int = DEFAULT_FEATURES) -> PresenceModel:
    stages = list(features.featurizer.stages) + [heads[i] for i in sorted(heads)]
    params = {"reg_param": setting[0], "max_iter": setting[1], "max_tokens": max_tokens,
              "num_features": num_features}
    return PresenceModel(PipelineModel(stages), list(features.labels),
                         {k: list(v) for k, v in groups.items()}, dict(features.constants), params)


def train_multilabel(train: DataFrame, labels: Sequence[str] = LABELS, reg_param: float = 0.0,
                     max_iter: int = 50, text_col: str = "text", labels_col: str = "labels",
                     max_tokens: int = 512, num_features: int = DEFAULT_FEATURES,
                     groups: Mapping[str, Sequence[str]] = TICK_GROUPS,
                     parallelism: int | None = None) -> PresenceModel:
    """Fit one logistic regression per label on the training rows.

    ``train`` holds ``text`` and an ordered ``array<double>`` of 0/1 labels.
    """
    features = fit_features(train, labels, text_col, labels_col, max_tokens, num_features)
    try:
        heads = fit_heads(features, [(reg_param, max_iter)], parallelism)[0]
    finally:
        features.rows.unpersist()
    return assemble(features, heads, (reg_param, max_iter), groups, max_tokens, num_features)


def score_texts(df: DataFrame, model: PresenceModel | None, text_col: str = "description",
                scores_col: str = "scores") -> DataFrame:
    """Append one probability per label, in label order, as ``array<double>``."""
    if model is None:
        raise ValueError("no model is loaded")
    staged = df.withColumn(MODEL_TEXT, F.col(f"`{text_col}`").cast("string"))
    out = model.pipeline.transform(staged)
    probs = []
    for i, label in enumerate(model.labels):
        const = model.constants.get(label)
        probs.append(F.lit(float(const)) if const is not None
                     else vector_to_array(F.col(f"_prob{i}"))[1])
    keep = [f"`{c}`" for c in df.columns]
    return out.select(*keep, F.array(*probs).alias(scores_col))


def save_model(model: PresenceModel, path: str) -> str:
    """Persist the pipeline and a JSON record of labels, tick groups and settings."""
    model.pipeline.write().overwrite().save(f"{path}/pipeline")
    meta = {"label_columns": model.labels,
            "tech_cols": model.groups.get("Technology", []),
            "use_case_cols": model.groups.get("Use cases", []),
            "add_tech_cols": model.groups.get("Additional technologies", []),
            "constants": {k: v for k, v in model.constants.items()},
            "params": model.params}
    spark = SparkSession.getActiveSession()
    (spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1)
     .write.mode("overwrite").text(f"{path}/label_mapping"))
    return path


def model_exists(path: str) -> bool:
    """True when a saved model is at a local or Hadoop-compatible path."""
    spark = SparkSession.getActiveSession()
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{path}/label_mapping")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def load_model(spark: SparkSession, path: str) -> PresenceModel:
    """Restore a saved model; a missing folder raises FileNotFoundError."""
    if not model_exists(path):
        raise FileNotFoundError(f"no saved model at {path}")
    text = "\n".join(r["value"] for r in spark.read.text(f"{path}/label_mapping").collect())
    meta = json.loads(text)
    groups = {"Technology": meta["tech_cols"], "Use cases": meta["use_case_cols"],
              "Additional technologies": meta["add_tech_cols"]}
    return PresenceModel(PipelineModel.load(f"{path}/pipeline"), meta["label_columns"], groups,
                         meta["constants"], meta["params"])


def score_candidates(features_df: DataFrame, candidates: Sequence[dict[int, object]],
                     labels: Sequence[str], constants: dict[str, float | None],
                     scores_col: str = "scores", key: str = "_candidate") -> DataFrame:
    """Every candidate's scores from one pass over already featurized rows.

    Copies of all heads write their probabilities to distinct columns in a
    single transform; the result has one row per (input row, candidate),
    with ``key`` numbering the candidates from 0 in the given order.
    """
    stages, per = [], []
    for k, heads in enumerate(candidates):
        probs = []
        for i, label in enumerate(labels):
            const = constants.get(label)
            if const is not None:
                probs.append(F.lit(float(const)))
                continue
            head = heads[i].copy()
            head.setProbabilityCol(f"_p{k}_{i}").setRawPredictionCol("").setPredictionCol("")
            stages.append(head)
            probs.append(vector_to_array(F.col(f"_p{k}_{i}"))[1])
        per.append(F.struct(F.lit(k).alias(key), F.array(*probs).alias(scores_col)))
    out = PipelineModel(stages).transform(features_df) if stages else features_df
    keep = [c for c in features_df.columns if c != FEATURES]
    return out.select(*[F.col(f"`{c}`") for c in keep], F.inline(F.array(*per)))
