"""Jobs over recorded model runs: predictions, reports, checks and metrics.

A run's metadata (label order, tick groups, threshold, name, path) comes
from the ``model_runs`` table: one row per saved model, read by key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trackwise.config import LABELS
from trackwise.functions.numeric import decisions, sigmoid_scores
from trackwise.operators import metrics as MT
from trackwise.operators import scores as S
from trackwise.operators.prepare import drop_blank_text, label_columns, require_columns
from trackwise.functions.text import is_blank
from trackwise.plans.tracker import prepared_tracker
from trackwise.session import new_run_dir
from trackwise.sources.tables import load_table
from trackwise.sources.versions import read_current, write_next

DEFAULT_RUN = "r2025q1-base"
DEFAULT_RUN_AT = dt.datetime(2025, 7, 1, 0, 0, 0)
INCOMING_KEEP = ["desc_id", "description", "source", "batch_id", "submitted_at"]
SWEEP = [round(0.05 * i, 2) for i in range(1, 20)]


@dataclass(frozen=True)
class RunInfo:
    run_id: str
    model_name: str
    model_path: str
    threshold: float
    labels: tuple[str, ...]
    tech_cols: tuple[str, ...]
    use_case_cols: tuple[str, ...]
    add_tech_cols: tuple[str, ...]


def run_info(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN) -> RunInfo:
    """The metadata row of one run (a keyed lookup of one row)."""
    rows = (load_table(spark, data_dir, "model_runs").filter(F.col("run_id") == run_id)
            .limit(2).collect())
    if not rows:
        raise KeyError(f"no model run {run_id!r}")
    r = rows[0]
    return RunInfo(r["run_id"], r["model_name"], r["model_path"], float(r["threshold"]),
                   tuple(r["label_columns"]), tuple(r["tech_cols"]), tuple(r["use_case_cols"]),
                   tuple(r["add_tech_cols"]))


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "model_scores")


def kept_descriptions(rows: DataFrame, text: str = "description",
                      removed: Observation | None = None) -> DataFrame:
    """The rows whose text is neither null nor blank.

    ``removed`` counts the rows ``loaded`` and ``removed`` while the result is
    computed, without a scan of its own; read its ``get`` after the first action.
    """
    if removed is not None:
        empty = F.coalesce(is_blank(text), F.lit(True))
        rows = rows.observe(removed, F.count(F.lit(1)).alias("loaded"),
                            F.count_if(empty).alias("removed"))
    return drop_blank_text(rows, text)


def scored_incoming(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN,
                    threshold: float = 0.5, removed: Observation | None = None
                    ) -> tuple[DataFrame, RunInfo]:
    """Non-blank incoming descriptions joined to their usable run scores."""
    info = run_info(spark, data_dir, run_id)
    incoming = require_columns(load_table(spark, data_dir, "incoming_descriptions"), "description")
    kept = kept_descriptions(incoming, "description", removed)
    scores = S.usable_scores(_scores(spark, data_dir), len(info.labels), run_id, "incoming")
    joined = kept.join(scores.select(F.col("row_id").alias("desc_id"), "logits"), "desc_id")
    return S.with_scores(joined, "logits", threshold), info


def predict_from_run_scores(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN,
                            threshold: float = 0.5, removed: Observation | None = None
                            ) -> DataFrame:
    """Per-label decisions and confidences of new descriptions from a recorded run.

    ``removed`` tells how many rows were left out as empty (see ``kept_descriptions``).
    """
    scored, info = scored_incoming(spark, data_dir, run_id, threshold, removed)
    return S.prediction_columns(scored, info.labels, INCOMING_KEEP)


def rescore_tracker_rows(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN,
                         threshold: float = 0.5) -> DataFrame:
    """Predictions for the tracker's own non-blank descriptions from a recorded run."""
    info = run_info(spark, data_dir, run_id)
    rows = drop_blank_text(prepared_tracker(spark, data_dir), "description")
    scores = S.usable_scores(_scores(spark, data_dir), len(info.labels), run_id, "tracker")
    joined = rows.join(scores.select(F.col("row_id").alias("entry_id"), "logits"), "entry_id")
    return S.prediction_columns(S.with_scores(joined, "logits", threshold), info.labels,
                                ["entry_id", "description"])


def prediction_maps(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN,
                    threshold: float = 0.5) -> DataFrame:
    scored, info = scored_incoming(spark, data_dir, run_id, threshold)
    return S.prediction_maps(scored, info.labels, "desc_id", "description")


def positive_label_rows(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN,
                        threshold: float = 0.5) -> DataFrame:
    scored, info = scored_incoming(spark, data_dir, run_id, threshold)
    return S.positive_labels(scored, info.labels, "desc_id")


def run_totals(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN,
               threshold: float = 0.5) -> DataFrame:
    return S.run_totals(predict_from_run_scores(spark, data_dir, run_id, threshold))


def preview_predictions(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN,
                        threshold: float = 0.5) -> DataFrame:
    return S.preview(predict_from_run_scores(spark, data_dir, run_id, threshold),
                     "desc_id", "description")


def prediction_rates_by_source(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN,
                               threshold: float = 0.5) -> DataFrame:
    info = run_info(spark, data_dir, run_id)
    return S.rates_by(predict_from_run_scores(spark, data_dir, run_id, threshold), "source",
                      info.labels)


def confidence_quantiles_approx(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN,
                                threshold: float = 0.5) -> DataFrame:
    info = run_info(spark, data_dir, run_id)
    return S.confidence_quantiles(predict_from_run_scores(spark, data_dir, run_id, threshold),
                                  info.labels)


def shortest_decimal(x: float) -> str:
    """'0.5', '0.35', '1' style text of a number (shortest round-trip form)."""
    text = repr(float(x))
    return text[:-2] if text.endswith(".0") else text


def model_info(predictions: DataFrame, info: RunInfo, threshold: float,
               run_at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """The two-column model and settings table of a prediction run."""
    n = F.col("_n").cast("string")
    fixed = [("Model Information", F.lit("")), ("Model Name", F.lit(info.model_name)),
             ("Model Path", F.lit(info.model_path)), ("Number of Labels", F.lit(str(len(info.labels)))),
             ("", F.lit("")), ("Prediction Settings", F.lit("")),
             ("Confidence Threshold", F.lit(shortest_decimal(threshold))),
             ("Number of Descriptions Processed", n),
             ("Prediction Date", F.lit(run_at.strftime("%Y-%m-%d %H:%M:%S"))),
             ("", F.lit("")), ("Labels Used", F.lit(""))]
    fixed += [(f"Label {i + 1}", F.lit(label)) for i, label in enumerate(info.labels)]
    structs = [F.struct(F.lit(i + 1).alias("position"), F.lit(p).alias("Parameter"),
                        v.alias("Value")) for i, (p, v) in enumerate(fixed)]
    return predictions.agg(F.count(F.lit(1)).alias("_n")).select(F.inline(F.array(*structs)))


def model_info_table(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN,
                     threshold: float = 0.5, run_at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    info = run_info(spark, data_dir, run_id)
    return model_info(predict_from_run_scores(spark, data_dir, run_id, threshold), info,
                      threshold, run_at)


def report_folder(run_at: dt.datetime) -> str:
    return "predictions_" + run_at.strftime("%Y%m%d_%H%M%S")


def prediction_report(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN,
                      threshold: float = 0.5, run_at: dt.datetime = DEFAULT_RUN_AT,
                      out_dir: str | None = None) -> DataFrame:
    """Write Predictions, Summary_Statistics and Model_Info; return the statistics.

    Predictions are written first and the two small tables are derived from
    the written table, so the scoring plan runs once.
    """
    info = run_info(spark, data_dir, run_id)
    base = f"{out_dir or new_run_dir(spark, 'reports')}/{report_folder(run_at)}"
    write_report(predict_from_run_scores(spark, data_dir, run_id, threshold), info, threshold,
                 run_at, base)
    return (spark.read.parquet(f"{base}/Summary_Statistics")
            .withColumnRenamed("Prediction_Rate_%", "Prediction_Rate_pct"))


def write_report(predictions: DataFrame, info: RunInfo, threshold: float, run_at: dt.datetime,
                 base: str) -> DataFrame:
    """Write the three tables of a prediction report under ``base``; return the predictions."""
    predictions.write.parquet(f"{base}/Predictions")
    written = predictions.sparkSession.read.schema(predictions.schema).parquet(f"{base}/Predictions")
    stats = S.prediction_summary(written, info.labels)
    (stats.orderBy("position").drop("position")
     .withColumnRenamed("Prediction_Rate_pct", "Prediction_Rate_%")
     .coalesce(1).write.parquet(f"{base}/Summary_Statistics"))
    model_info(written, info, threshold, run_at).coalesce(1).write.parquet(f"{base}/Model_Info")
    return written


# --------------------------------------------------------------------------- checks

def quarantine_reasons(scores: DataFrame, runs: DataFrame, tracker: DataFrame,
                       incoming: DataFrame, n_labels: int = len(LABELS)) -> DataFrame:
    """Every distinct score row with its first failing check (null when clean)."""
    unique = scores.dropDuplicates(["run_id", "target", "row_id"])
    run_ids = runs.select("run_id", F.lit(True).alias("_run_ok")).distinct()
    rows = (tracker.select(F.lit("tracker").alias("target"), F.col("entry_id").alias("row_id"))
            .unionByName(incoming.select(F.lit("incoming").alias("target"),
                                         F.col("desc_id").alias("row_id")))
            .distinct().withColumn("_row_ok", F.lit(True)))
    checked = unique.join(run_ids, "run_id", "left").join(rows, ["target", "row_id"], "left")
    logits = F.col("logits")
    bad_value = F.exists(logits, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    reason = (F.when(F.col("_run_ok").isNull(), F.lit("unknown_run"))
              .when(~F.col("target").isin("tracker", "incoming"), F.lit("bad_target"))
              .when(F.col("_row_ok").isNull(), F.lit("unknown_row"))
              .when(logits.isNull(), F.lit("null_logits"))
              .when(F.size(logits) != n_labels, F.lit("wrong_length"))
              .when(bad_value, F.lit("non_finite")))
    return checked.select(*scores.columns, reason.alias("reason"))


def quarantine_invalid_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None
                              ) -> DataFrame:
    """Write usable score rows to ``clean`` and the others, with a reason, to ``quarantine``."""
    base = out_dir or new_run_dir(spark, "score-checks")
    checked = quarantine_reasons(_scores(spark, data_dir), load_table(spark, data_dir, "model_runs"),
                                 load_table(spark, data_dir, "tracker_rows"),
                                 load_table(spark, data_dir, "incoming_descriptions"))
    # Both tables come from one pass over the checks, held on disk in between.
    checked = checked.persist(StorageLevel.DISK_ONLY)
    checked.filter(F.col("reason").isNull()).drop("reason").write.parquet(f"{base}/clean")
    checked.filter(F.col("reason").isNotNull()).write.parquet(f"{base}/quarantine")
    checked.unpersist()
    return spark.read.parquet(f"{base}/quarantine").select(
        "run_id", "target", "row_id", "scored_at", "reason")


def latest_scores(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per (target, row_id): the latest recording across known runs."""
    unique = scores.dropDuplicates(["run_id", "target", "row_id"]).join(
        runs.select("run_id", "trained_at"), "run_id")
    order = F.struct("scored_at", "trained_at", "run_id")
    best = F.struct("run_id", "scored_at", "logits", "trained_at")
    out = unique.groupBy("target", "row_id").agg(
        F.max_by(best, order).alias("b"), F.count(F.lit(1)).alias("runs"),
        F.array_sort(F.collect_set("run_id")).alias("_run_ids"))
    return out.select("target", "row_id", F.col("b.run_id").alias("run_id"),
                      F.col("b.scored_at").alias("scored_at"), F.col("b.logits").alias("logits"),
                      F.col("runs").cast("bigint"), F.col("b.trained_at").alias("_trained_at"),
                      "_run_ids")


def merge_latest_scores(spark: SparkSession, scores: DataFrame, runs: DataFrame, table_path: str
                        ) -> DataFrame:
    """Merge score rows into the current-scores table; only a later row replaces one.

    The table keeps each row's run-id set (bounded by the number of runs), so
    merging the same rows twice changes nothing.
    """
    current = read_current(spark, table_path)
    fresh = latest_scores(scores, runs)
    if current is not None:
        fresh = fresh.unionByName(current)
        order = F.struct("scored_at", "_trained_at", "run_id")
        best = F.struct("run_id", "scored_at", "logits", "_trained_at")
        fresh = fresh.groupBy("target", "row_id").agg(
            F.max_by(best, order).alias("b"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("_run_ids")))).alias("_run_ids")
        ).select("target", "row_id", "b.run_id", "b.scored_at", "b.logits",
                 F.size("_run_ids").cast("bigint").alias("runs"), "b._trained_at", "_run_ids")
    return write_next(fresh, table_path)


def latest_score_per_row(spark: SparkSession, data_dir: str, table_path: str | None = None
                         ) -> DataFrame:
    path = table_path or new_run_dir(spark, "current-scores")
    stored = merge_latest_scores(spark, _scores(spark, data_dir),
                                 load_table(spark, data_dir, "model_runs"), path)
    return stored.select("target", "row_id", "run_id", "scored_at", "logits", "runs")


# --------------------------------------------------------------------------- metrics

def _truth_map(prepared: DataFrame) -> Column:
    names = F.array(*[F.lit(label) for label in LABELS])
    return F.map_from_arrays(names, F.array(*[F.col(c) for c in label_columns(LABELS)]))


def scored_tracker(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Usable tracker scores of known runs joined to the prepared truth.

    Columns: run_id, entry_id, labels (the run's label order), conf, truth
    (0/1 in the run's label order).
    """
    prepared = prepared_tracker(spark, data_dir)
    truth = prepared.select(F.col("entry_id").alias("row_id"), _truth_map(prepared).alias("_truth"))
    runs = load_table(spark, data_dir, "model_runs").select("run_id", "label_columns")
    scores = _scores(spark, data_dir).filter(F.col("target") == "tracker")
    if run_id is not None:
        scores = scores.filter(F.col("run_id") == run_id)
    usable = (scores.join(runs, "run_id")
              .filter(F.col("logits").isNotNull()
                      & (F.size("logits") == F.size("label_columns")))
              .dropDuplicates(["run_id", "target", "row_id"]))
    joined = usable.join(truth, "row_id")
    return joined.select(
        "run_id", F.col("row_id").alias("entry_id"), F.col("label_columns").alias("labels"),
        sigmoid_scores("logits").alias("conf"),
        F.transform("label_columns", lambda lb: F.coalesce(F.col("_truth")[lb], F.lit(0)))
        .alias("truth"))


def evaluate_run_scores(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN
                        ) -> DataFrame:
    """58 (metric, value) rows of one run against the tracker truth at 0.5."""
    info = run_info(spark, data_dir, run_id)
    scored = scored_tracker(spark, data_dir, run_id)
    out = MT.evaluation_metrics(scored, info.labels, decisions("conf", 0.5), F.col("truth"))
    return out.select("metric", "value")


def compare_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (run, label): rows, tp, fp, fn, precision, recall, F1 at 0.5."""
    scored = scored_tracker(spark, data_dir)
    long = MT.explode_labels(scored, F.col("labels"), decisions("conf", 0.5), F.col("truth"),
                             keep=["run_id"])
    return MT.label_confusion(long, ["run_id", "label"]).select(
        "run_id", "label", "rows", "tp", "fp", "fn", "precision", "recall", "f1")


def threshold_sweep(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Per (threshold 0.05..0.95, label): tp, fp, fn, precision, recall, F1."""
    scored = scored_tracker(spark, data_dir, run_id)
    long = MT.explode_labels(scored, F.col("labels"), F.col("conf"), F.col("truth"))
    return MT.threshold_confusion(long.withColumnRenamed("pred", "score"), SWEEP)

