"""Multi-label evaluation: per-label confusion counts, F1 and macro metrics.

F1 is 2tp / (2tp + fp + fn); precision, recall and F1 are 0 when their
denominator is 0, and macro metrics are unweighted means over all labels
(a label with no positives and no predictions contributes 0).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackwise.functions.numeric import safe_ratio
from trackwise.functions.text import col_of


def _prf(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": safe_ratio(tp, tp + fp),
        "recall": safe_ratio(tp, tp + fn),
        "f1": safe_ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn),
    }


def label_confusion(long: DataFrame, keys: Sequence[str], pred: str = "pred",
                    truth: str = "truth") -> DataFrame:
    """tp, fp, fn, rows and precision / recall / F1 per group of ``keys``.

    ``long`` holds one row per (scored row, label) with 0/1 ``pred`` and
    ``truth``; the counts are one grouped aggregate with map-side combining.
    """
    p, t = col_of(pred) == 1, col_of(truth) == 1
    agg = long.groupBy(*[col_of(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(p & t).alias("tp"), F.count_if(p & ~t).alias("fp"),
        F.count_if(~p & t).alias("fn"))
    m = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    return agg.select(*keys, F.col("rows").cast("bigint"), F.col("tp").cast("bigint"),
                      F.col("fp").cast("bigint"), F.col("fn").cast("bigint"),
                      *[v.alias(k) for k, v in m.items()])


def explode_labels(df: DataFrame, labels: Column, preds: Column, truth: Column,
                   keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., label, position, pred, truth) rows from aligned label arrays."""
    z = F.arrays_zip(labels.alias("label"), preds.alias("pred"), truth.alias("truth"))
    return df.select(*[col_of(k) for k in keep], F.posexplode(z).alias("position", "z")).select(
        *keep, F.col("z.label").alias("label"), (F.col("position") + 1).alias("position"),
        F.col("z.pred").alias("pred"), F.col("z.truth").alias("truth"))


def evaluation_metrics(df: DataFrame, labels: Sequence[str], preds: Column, truth: Column,
                       keys: Sequence[str] = ()) -> DataFrame:
    """58-style (metric, value) rows: 4 global metrics, then 3 per label in order.

    One global aggregate over the aligned 0/1 arrays; an empty input gives 0
    for every metric. With ``keys``, one set of rows per key group, from a
    single grouped aggregate (the key columns lead each row).
    """
    aggs = [F.count(F.lit(1)).alias("_rows"),
            F.count_if(F.exists(F.arrays_zip(preds.alias("p"), truth.alias("t")),
                                lambda z: z["p"] != z["t"])).alias("_wrong")]
    for i in range(len(labels)):
        p, t = F.element_at(preds, i + 1) == 1, F.element_at(truth, i + 1) == 1
        aggs += [F.count_if(p & t).alias(f"_tp{i}"), F.count_if(p & ~t).alias(f"_fp{i}"),
                 F.count_if(~p & t).alias(f"_fn{i}")]
    wide = df.groupBy(*[col_of(k) for k in keys]).agg(*aggs) if keys else df.agg(*aggs)
    per_label: list[tuple[str, Column]] = []
    f1s, precisions, recalls = [], [], []
    for i, label in enumerate(labels):
        m = _prf(F.col(f"_tp{i}"), F.col(f"_fp{i}"), F.col(f"_fn{i}"))
        precisions.append(m["precision"])
        recalls.append(m["recall"])
        f1s.append(m["f1"])
        per_label += [(f"{label}_precision", m["precision"]), (f"{label}_recall", m["recall"]),
                      (f"{label}_f1", m["f1"])]
    n = max(len(labels), 1)

    def mean(cs: list[Column]) -> Column:
        total = cs[0]
        for c in cs[1:]:
            total = total + c
        return total / F.lit(float(n))

    exact = safe_ratio(F.col("_rows") - F.col("_wrong"), F.col("_rows"))
    rows = [("macro_precision", mean(precisions)), ("macro_recall", mean(recalls)),
            ("macro_f1", mean(f1s)), ("exact_match_accuracy", exact)] + per_label
    structs = [F.struct(F.lit(k).alias("metric"), v.cast("double").alias("value"), F.lit(j).alias("_o"))
               for j, (k, v) in enumerate(rows)]
    return wide.select(*[col_of(k) for k in keys], F.inline(F.array(*structs)))


def threshold_confusion(long: DataFrame, thresholds: Sequence[float], score: str = "score",
                        truth: str = "truth", key: str = "label") -> DataFrame:
    """Per (threshold, label): tp, fp, fn and precision / recall / F1.

    All thresholds are counted in one grouped aggregate over (row, label)
    pairs; a NaN score is never above a threshold.
    """
    s, t = col_of(score), col_of(truth) == 1
    aggs = []
    for j, th in enumerate(thresholds):
        p = (~F.isnan(s)) & (s > F.lit(float(th)))
        aggs += [F.count_if(p & t).alias(f"_tp{j}"), F.count_if(p & ~t).alias(f"_fp{j}"),
                 F.count_if(~p & t).alias(f"_fn{j}")]
    wide = long.groupBy(col_of(key).alias(key)).agg(*aggs)
    structs = [F.struct(F.lit(float(th)).alias("threshold"), F.col(f"_tp{j}").alias("tp"),
                        F.col(f"_fp{j}").alias("fp"), F.col(f"_fn{j}").alias("fn"))
               for j, th in enumerate(thresholds)]
    out = wide.select(key, F.inline(F.array(*structs)))
    m = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    return out.select("threshold", key, F.col("tp").cast("bigint"), F.col("fp").cast("bigint"),
                      F.col("fn").cast("bigint"), *[v.alias(k) for k, v in m.items()])


def roc_auc(long: DataFrame, keys: Sequence[str], score: str = "score", truth: str = "truth",
            bins: int = 65_536) -> DataFrame:
    """ROC AUC per group by the rank-sum formula, ties given average ranks.

    Equal scores are first counted together. Ranks come from two levels of
    running counts: over fixed-width score bins (at most ``bins`` rows per
    group are ordered) and over the distinct scores inside one bin, so no
    task orders a whole group. Scores are expected in [0, 1]. Null when a
    group holds one class only.
    """
    from pyspark.sql.window import Window
    s = col_of(score)
    ks = list(keys)
    per_score = long.filter(s.isNotNull() & ~F.isnan(s)).groupBy(
        *[col_of(k) for k in ks], s.alias("_s")).agg(
        F.count(F.lit(1)).alias("_c"), F.count_if(col_of(truth) == 1).alias("_pos"))
    per_score = per_score.withColumn(
        "_bin", F.least(F.greatest(F.floor(F.col("_s") * bins), F.lit(0)), F.lit(bins)).cast("int"))
    before = Window.unboundedPreceding
    per_bin = per_score.groupBy(*ks, "_bin").agg(F.sum("_c").alias("_bc"))
    w_bin = Window.partitionBy(*ks).orderBy("_bin").rowsBetween(before, -1)
    offsets = per_bin.withColumn("_off", F.coalesce(F.sum("_bc").over(w_bin), F.lit(0))).drop("_bc")
    w_in = Window.partitionBy(*ks, "_bin").orderBy("_s").rowsBetween(before, -1)
    ranked = (per_score.withColumn("_in", F.coalesce(F.sum("_c").over(w_in), F.lit(0)))
              .join(offsets, ks + ["_bin"]))
    below = F.col("_off") + F.col("_in")
    # Average rank of a block of equal scores: below + (c + 1) / 2.
    ranked = ranked.withColumn("_rank_sum", F.col("_pos") * (below + (F.col("_c") + 1) / 2))
    agg = ranked.groupBy(*ks).agg(F.sum("_rank_sum").alias("_rs"), F.sum("_pos").alias("_p"),
                                  F.sum("_c").alias("_n"))
    neg = F.col("_n") - F.col("_p")
    auc = F.when((F.col("_p") > 0) & (neg > 0),
                 (F.col("_rs") - F.col("_p") * (F.col("_p") + 1) / 2) / (F.col("_p") * neg))
    return agg.select(*ks, auc.alias("auc"))
