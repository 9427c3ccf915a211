"""Aggregate reports: label distributions, accounting, rates and run summaries.

Wide reports aggregate every label in one pass (one partial and one final
aggregate) and only then unpivot to one row per label, so the number of
labels never multiplies the number of scans or shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackwise.config import LABELS, MISSING_TOKENS
from trackwise.functions.numeric import round_half_even, safe_ratio
from trackwise.functions.text import col_of, is_blank, is_missing_token
from trackwise.operators.prepare import label_columns


def unpivot_labels(df: DataFrame, keys: Sequence[str], fields: dict[str, Sequence[Column]],
                   labels: Sequence[str] = LABELS) -> DataFrame:
    """Turn per-label value columns into one row per (keys, label).

    ``fields[name][i]`` is the value of ``name`` for the i-th label.
    """
    structs = []
    for i, label in enumerate(labels):
        parts = [F.lit(label).alias("label"), F.lit(i + 1).alias("position")]
        parts += [vals[i].alias(name) for name, vals in fields.items()]
        structs.append(F.struct(*parts))
    return df.select(*[col_of(k) for k in keys], F.inline(F.array(*structs)))


def label_distribution(prepared: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Positives, total and percentage (1 decimal, half to even) per label."""
    cols = label_columns(labels)
    sums = prepared.agg(F.count(F.lit(1)).alias("_total"),
                        *[F.sum(col_of(c)).cast("bigint").alias(f"_p{i}") for i, c in enumerate(cols)])
    total = F.col("_total")
    out = unpivot_labels(sums, ["_total"], {
        "positives": [F.coalesce(F.col(f"_p{i}"), F.lit(0)).cast("bigint") for i in range(len(cols))],
    }, labels)
    return out.select(
        "label", F.col("position").cast("int"), "positives", total.cast("bigint").alias("total"),
        F.when(total == 0, F.lit(0.0)).otherwise(
            round_half_even(F.col("positives") / total * F.lit(100.0), 1)).alias("pct"))


def row_accounting(tracker: DataFrame, text_col: str = "description",
                   tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Rows loaded, removed for a missing description, kept, kept but blank."""
    t = col_of(text_col)
    removed = t.isNull() | is_missing_token(t, tokens)
    return tracker.agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(removed).alias("removed_empty"),
        F.count_if(~removed & is_blank(t)).alias("kept_blank"),
    ).select("rows_loaded", "removed_empty",
             (F.col("rows_loaded") - F.col("removed_empty")).alias("kept"), "kept_blank")


def label_rates_by(prepared: DataFrame, key: str, labels: Sequence[str] = LABELS) -> DataFrame:
    """Per value of ``key`` and label: rows, positives and their unrounded rate."""
    cols = label_columns(labels)
    sums = prepared.groupBy(col_of(key).alias(key)).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(col_of(c)).cast("bigint").alias(f"_p{i}") for i, c in enumerate(cols)])
    out = unpivot_labels(sums, [key, "rows"], {
        "positives": [F.coalesce(F.col(f"_p{i}"), F.lit(0)).cast("bigint") for i in range(len(cols))],
    }, labels)
    return out.select(key, "label", F.col("rows").cast("bigint"), "positives",
                      safe_ratio("positives", "rows").alias("rate"))


def value_counts(df: DataFrame, dimensions: Sequence[str], where: dict[str, Column] | None = None
                 ) -> DataFrame:
    """Row counts per (dimension, value) for several columns in one shuffle.

    Each row emits one (dimension, value) pair per dimension it qualifies
    for; a single grouped count with map-side combining then counts them.
    """
    where = where or {}
    pairs = [F.when(where.get(d, F.lit(True)),
                    F.struct(F.lit(d).alias("dimension"), col_of(d).cast("string").alias("value")))
             for d in dimensions]
    exploded = df.select(F.explode(F.filter(F.array(*pairs), lambda p: p.isNotNull())).alias("p"))
    return (exploded.groupBy(F.col("p.dimension").alias("dimension"), F.col("p.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("n")))
