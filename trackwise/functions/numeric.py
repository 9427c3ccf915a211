"""Numeric column helpers: NumPy-style rounding, sigmoid scores, decisions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackwise.functions.text import col_of


def round_half_even(c: str | Column, digits: int) -> Column:
    """Scale, round half to even, scale back: NumPy's ``round`` (3.125 -> 3.12).

    Spark's ``round`` rounds half up and ``bround`` rounds the decimal value,
    which disagrees with the scaled binary value on many inputs.
    """
    scale = float(10 ** digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def sigmoid(c: str | Column) -> Column:
    """1 / (1 + e^-x) for one value: NaN stays NaN, +inf gives 1, -inf gives 0."""
    x = col_of(c)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def sigmoid_scores(c: str | Column) -> Column:
    """Element-wise sigmoid of an array of logits (independent per label)."""
    return F.transform(col_of(c), lambda x: F.lit(1.0) / (F.lit(1.0) + F.exp(-x)))


def decision(score: str | Column, threshold: float | Column = 0.5) -> Column:
    """1 when the score is strictly above the threshold; NaN and null give 0.

    Spark orders NaN above every number, so NaN is tested first.
    """
    s = col_of(score)
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(s.isNull() | F.isnan(s), F.lit(0)).when(s > t, F.lit(1)).otherwise(F.lit(0))


def decisions(scores: str | Column, threshold: float | Column = 0.5) -> Column:
    """Element-wise :func:`decision` over an array of scores."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.transform(
        col_of(scores),
        lambda s: F.when(s.isNull() | F.isnan(s), F.lit(0)).when(s > t, F.lit(1)).otherwise(F.lit(0)),
    )


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    n, d = col_of(num).cast("double"), col_of(den).cast("double")
    return F.when(d == 0, F.lit(0.0)).otherwise(n / d)
