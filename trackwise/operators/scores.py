"""Per-label scores to predictions: sigmoid, threshold, wide columns, summaries.

Scores travel as one ``array<double>`` per row in label order and are only
widened into ``{label}_predicted`` / ``{label}_confidence`` pairs at the end,
so every step is a projection with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackwise.config import label_slug
from trackwise.functions.numeric import decisions, round_half_even, sigmoid_scores
from trackwise.functions.text import clip_for_display, col_of
from trackwise.operators.reports import unpivot_labels

CONF = "_conf"
PRED = "_pred"

def usable_scores(scores: DataFrame, n_labels: int, run_id: str | None = None,
                  target: str | None = None) -> DataFrame:
    """Score rows with non-null logits of the right length, copies counted once."""
    out = scores
    if run_id is not None:
        out = out.filter(F.col("run_id") == run_id)
    if target is not None:
        out = out.filter(F.col("target") == target)
    out = out.filter(F.col("logits").isNotNull() & (F.size("logits") == n_labels))
    return out.dropDuplicates(["run_id", "target", "row_id"])


def with_scores(df: DataFrame, logits: str | Column = "logits", threshold: float = 0.5,
                scores: str | Column | None = None) -> DataFrame:
    """Add the confidence and decision arrays (``_conf``, ``_pred``).

    Confidences are the sigmoid of the logits unless ``scores`` gives them
    directly; a decision is 1 when its confidence is strictly above the
    threshold, and NaN is never above it.
    """
    conf = col_of(scores) if scores is not None else sigmoid_scores(col_of(logits))
    staged = df.withColumn(CONF, conf)
    return staged.withColumn(PRED, decisions(F.col(CONF), threshold))


def summary_columns(labels: Sequence[str]) -> dict[str, Column]:
    """Row summaries over all labels: count, max and mean (NaN skipped), names."""
    finite = F.filter(F.col(CONF), lambda x: ~F.isnan(x))
    n_finite = F.size(finite)
    total = F.aggregate(F.col(PRED), F.lit(0), lambda acc, x: acc + x)
    mean = F.when(n_finite > 0, F.aggregate(finite, F.lit(0.0), lambda acc, x: acc + x) / n_finite)
    names = F.concat_ws("; ", *[F.when(F.element_at(F.col(PRED), i + 1) == 1, F.lit(label))
                                for i, label in enumerate(labels)])
    return {
        "total_predicted_labels": total.cast("int"),
        "max_confidence": F.array_max(finite),
        "avg_confidence": mean,
        "predicted_labels_summary": F.coalesce(F.nullif(names, F.lit("")), F.lit("None")),
    }


def prediction_columns(df: DataFrame, labels: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``keep`` + '{label}_predicted', '{label}_confidence' pairs + row summaries."""
    pairs: list[Column] = []
    for i, label in enumerate(labels):
        slug = label_slug(label)
        pairs.append(F.element_at(F.col(PRED), i + 1).cast("int").alias(f"{slug}_predicted"))
        pairs.append(F.element_at(F.col(CONF), i + 1).cast("double").alias(f"{slug}_confidence"))
    summaries = [c.alias(name) for name, c in summary_columns(labels).items()]
    return df.select(*[col_of(k) for k in keep], *pairs, *summaries)


def prediction_maps(df: DataFrame, labels: Sequence[str], id_col: str, text_col: str
                    ) -> DataFrame:
    """One record per row: label -> decision and label -> confidence maps."""
    names = F.array(*[F.lit(label) for label in labels])
    return df.select(col_of(id_col), col_of(text_col).alias("text"),
                     F.map_from_arrays(names, F.col(PRED)).alias("predictions"),
                     F.map_from_arrays(names, F.col(CONF)).alias("confidence_scores"))


def positive_labels(df: DataFrame, labels: Sequence[str], *keys: str) -> DataFrame:
    """``keys`` of each row with every predicted label, its 1-based position and confidence."""
    names = F.array(*[F.lit(label) for label in labels])
    zipped = F.arrays_zip(names.alias("label"), F.col(PRED).alias("pred"),
                          F.col(CONF).alias("confidence"))
    exploded = df.select(*map(col_of, keys), F.posexplode(zipped).alias("_pos", "_z"))
    return exploded.filter(F.col("_z.pred") == 1).select(
        *map(col_of, keys), F.col("_z.label").alias("label"), (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_z.confidence").alias("confidence"))


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def prediction_summary(predictions: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Per label over all rows: predicted count, rate %, mean / max / min confidence.

    One aggregate over the wide table computes all labels at once; NaN
    confidences are skipped; rates have 2 decimals and confidences 4, rounded
    half to even on the scaled value.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, label in enumerate(labels):
        slug = label_slug(label)
        conf = _finite(col_of(f"{slug}_confidence"))
        aggs += [F.sum(col_of(f"{slug}_predicted")).cast("bigint").alias(f"_p{i}"),
                 F.avg(conf).alias(f"_a{i}"), F.max(conf).alias(f"_x{i}"), F.min(conf).alias(f"_m{i}")]
    wide = predictions.agg(*aggs)
    k = range(len(labels))
    long = unpivot_labels(wide, ["_n"], {
        "Predicted_Count": [F.coalesce(F.col(f"_p{i}"), F.lit(0)).cast("bigint") for i in k],
        "Avg_Confidence": [F.col(f"_a{i}") for i in k],
        "Max_Confidence": [F.col(f"_x{i}") for i in k],
        "Min_Confidence": [F.col(f"_m{i}") for i in k],
    }, labels)
    n = F.col("_n")
    rate = F.when(n == 0, F.lit(0.0)).otherwise(
        round_half_even(F.col("Predicted_Count") / n * F.lit(100.0), 2))
    return long.select(
        F.col("label").alias("Label"), "Predicted_Count", n.cast("bigint").alias("Total_Descriptions"),
        rate.alias("Prediction_Rate_pct"),
        round_half_even("Avg_Confidence", 4).alias("Avg_Confidence"),
        round_half_even("Max_Confidence", 4).alias("Max_Confidence"),
        round_half_even("Min_Confidence", 4).alias("Min_Confidence"),
        F.col("position"))


def run_totals(predictions: DataFrame) -> DataFrame:
    """Descriptions processed, mean labels per description (1 dp), mean confidence (3 dp)."""
    return predictions.agg(
        F.count(F.lit(1)).alias("descriptions"),
        round_half_even(F.avg("total_predicted_labels"), 1).alias("avg_labels_per_description"),
        round_half_even(F.avg(_finite(F.col("avg_confidence"))), 3).alias("avg_confidence"))


def rates_by(predictions: DataFrame, key: str, labels: Sequence[str]) -> DataFrame:
    """Per value of ``key`` and label: rows, predicted count and rate."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.sum(col_of(f"{label_slug(lb)}_predicted")).cast("bigint").alias(f"_p{i}")
             for i, lb in enumerate(labels)]
    wide = predictions.groupBy(col_of(key).alias(key)).agg(*aggs)
    long = unpivot_labels(wide, [key, "rows"], {
        "predicted": [F.coalesce(F.col(f"_p{i}"), F.lit(0)).cast("bigint") for i in range(len(labels))],
    }, labels)
    return long.select(key, "label", F.col("rows").cast("bigint"), "predicted",
                       (F.col("predicted") / F.col("rows")).alias("rate"))


def confidence_quantiles(predictions: DataFrame, labels: Sequence[str],
                         quantiles: Sequence[float] = (0.25, 0.5, 0.75, 0.95),
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of each label's non-NaN confidences.

    One aggregate with a quantile sketch per label (relative rank error
    1 / accuracy); each answer is one of the values. No row is exploded.
    """
    aggs = []
    for i, label in enumerate(labels):
        conf = _finite(col_of(f"{label_slug(label)}_confidence"))
        aggs += [F.count(conf).alias(f"_n{i}"),
                 F.percentile_approx(conf, list(quantiles), accuracy).alias(f"_q{i}")]
    wide = predictions.agg(*aggs)
    k = range(len(labels))
    fields = {"n": [F.col(f"_n{i}").cast("bigint") for i in k]}
    for j, q in enumerate(quantiles):
        name = f"q{int(round(q * 100)):02d}"
        fields[name] = [F.when(F.col(f"_n{i}") > 0, F.col(f"_q{i}")[j]) for i in k]
    return unpivot_labels(wide, [], fields, labels).drop("position")


def preview(predictions: DataFrame, id_col: str, text_col: str, n: int = 3, clip: int = 100
            ) -> DataFrame:
    """The ``n`` rows with the smallest ids, long text cut to ``clip`` code points."""
    top = predictions.orderBy(col_of(id_col)).limit(n)
    return top.select(col_of(id_col), clip_for_display(text_col, clip).alias(text_col),
                      "predicted_labels_summary", "max_confidence")
