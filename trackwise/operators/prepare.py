"""Tracker preparation: ticks, collapsed tick groups, presence labels, splits.

Everything here is a projection or a filter built from native expressions,
so a prepared table stays one whole-stage-codegen span over the scan.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from trackwise.config import LABELS, MISSING_TOKENS, TICK_GROUPS, label_slug, tracker_column
from trackwise.functions.text import col_of, is_blank, is_missing_token, strip_ws

log = logging.getLogger(__name__)

# A cell "reads as a number" only in plain decimal or exponent form; Java's
# parser alone would also accept suffixes such as '1d'.
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_TRUE_WORDS = ("True", "true")


def _resolve(df: DataFrame, name: str) -> str | None:
    """The input's own spelling of a column name, matched case-insensitively."""
    lowered = name.lower()
    for c in df.columns:
        if c.lower() == lowered:
            return c
    return None


def tracker_field(df: DataFrame, heading: str) -> str | None:
    """The input's column for a tracker heading, under its table name or the heading itself."""
    found = _resolve(df, tracker_column(heading))
    if found is None:
        slug = label_slug(heading)
        found = next((c for c in df.columns if label_slug(c) == slug), None)
    return found


def require_columns(df: DataFrame, *names: str) -> DataFrame:
    """Raise before any work when a required column is missing."""
    missing = [n for n in names if _resolve(df, n) is None]
    if missing:
        raise ValueError(f"input lacks required column(s) {missing}; it has {df.columns}")
    return df


def drop_null_text(df: DataFrame, col: str = "description",
                   tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Drop rows whose text is null or a missing-value token; blanks stay."""
    c = col_of(col)
    return df.filter(c.isNotNull() & ~is_missing_token(c, tokens))


def drop_blank_text(df: DataFrame, col: str = "description") -> DataFrame:
    """Drop null and whitespace-only text; kept text is not trimmed."""
    c = col_of(col)
    return df.filter(c.isNotNull() & ~is_blank(c))


def tick_value(cell: str | Column) -> Column:
    """1 when a tick cell, without outer blanks, is the number 1 or True/true."""
    v = strip_ws(col_of(cell).cast("string"))
    numeric_one = v.rlike(_NUMBER) & (v.try_cast("double") == F.lit(1.0))
    return F.when(v.isin(*_TRUE_WORDS) | numeric_one, F.lit(1)).otherwise(F.lit(0))


def present(df: DataFrame, column: str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """1 when a cell holds a value: not null, NaN, a missing token or blank."""
    dtype = df.schema[column].dataType
    c = col_of(column)
    if isinstance(dtype, T.StringType):
        ok = c.isNotNull() & ~c.isin(list(tokens)) & ~is_blank(c)
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        ok = c.isNotNull() & ~F.isnan(c)
    else:
        ok = c.isNotNull()
    return F.when(ok, F.lit(1)).otherwise(F.lit(0))


def normalize_ticks(df: DataFrame, groups: Mapping[str, Sequence[str]] = TICK_GROUPS,
                    strict: bool = False) -> tuple[DataFrame, list[str]]:
    """Turn every tick cell into 0/1 in place.

    Returns the table and the groups whose columns are all present. With
    ``strict`` a missing tick column raises; otherwise its group is left
    uncollapsed and the other ticks are still normalised.
    """
    updates: dict[str, Column] = {}
    complete: list[str] = []
    for group, ticks in groups.items():
        cols = [tracker_field(df, t) for t in ticks]
        if any(c is None for c in cols):
            absent = [t for t, c in zip(ticks, cols) if c is None]
            if strict:
                raise ValueError(f"tick columns {absent} of group {group!r} are missing")
            log.warning("tick columns %s of group %r are missing; group left as is", absent, group)
        else:
            complete.append(group)
        for c in cols:
            if c is not None:
                updates[c] = tick_value(c)
    return (df.withColumns(updates) if updates else df), complete


def collapse_flags(df: DataFrame, groups: Mapping[str, Sequence[str]] = TICK_GROUPS,
                   only: Sequence[str] | None = None) -> DataFrame:
    """Rebuild each group column: ticked heading names in group order, ', '-joined."""
    updates: dict[str, Column] = {}
    for group, ticks in groups.items():
        if only is not None and group not in only:
            continue
        names = [F.when(col_of(tracker_field(df, t)) == 1, F.lit(t)) for t in ticks]
        target = tracker_field(df, group) or tracker_column(group)
        updates[target] = F.concat_ws(", ", *names)
    return df.withColumns(updates) if updates else df


def presence_labels(df: DataFrame, labels: Sequence[str] = LABELS,
                    tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Append '{label}_label': 1 when the label's field is filled in.

    A label whose column is absent gets 0 everywhere and a warning.
    """
    new: dict[str, Column] = {}
    for label in labels:
        source = tracker_field(df, label)
        name = f"{label_slug(label)}_label"
        if source is None:
            log.warning("column for label %r is absent; its label is 0", label)
            new[name] = F.lit(0)
        else:
            new[name] = present(df, source, tokens)
    return df.withColumns(new)


def label_columns(labels: Sequence[str] = LABELS) -> list[str]:
    return [f"{label_slug(label)}_label" for label in labels]


def prepare_training_table(df: DataFrame, text_col: str = "description",
                           labels: Sequence[str] = LABELS,
                           groups: Mapping[str, Sequence[str]] = TICK_GROUPS,
                           strict: bool = False) -> DataFrame:
    """Tracker rows -> labelled training rows (ticks, collapsed groups, labels).

    Rows without a description (null or a missing token) are dropped; blank
    descriptions stay unchanged. All other cells pass through.
    """
    require_columns(df, text_col)
    text = _resolve(df, text_col)
    ticked, complete = normalize_ticks(df, groups, strict)
    collapsed = collapse_flags(ticked, groups, only=complete)
    kept = drop_null_text(collapsed, text)
    return presence_labels(kept, labels)


def label_vector(df: DataFrame, text_col: str = "description",
                 labels: Sequence[str] = LABELS, keep: Sequence[str] = ()) -> DataFrame:
    """Project to ``text`` and an ordered ``array<double>`` of the labels."""
    vec = F.array(*[col_of(c).cast("double") for c in label_columns(labels)])
    return df.select(*[col_of(k) for k in keep], col_of(text_col).alias("text"),
                     vec.alias("labels"))


def split_bucket(id_col: str | Column, seed: int | str = 42) -> Column:
    """A uniform 32-bit bucket of (seed, id): the first 8 hex digits of an MD5."""
    digest = F.md5(F.concat(F.lit(str(seed)), F.lit(":"), col_of(id_col).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def train_val_split(df: DataFrame, id_col: str = "entry_id", test_size: float = 0.2,
                    seed: int | str = 42, split_col: str = "split") -> DataFrame:
    """Add 'train' / 'validation' by hashing each id with the seed.

    Membership depends only on the id and the seed, never on partitioning or
    row order, so reruns and rescaled clusters give the same split.
    """
    cut = F.lit(int(test_size * 2 ** 32))
    return df.withColumn(split_col, F.when(split_bucket(id_col, seed) < cut, F.lit("validation"))
                         .otherwise(F.lit("train")))


def _histogram(df: DataFrame, key: Column) -> list[tuple[int, int]]:
    # At most 65,536 rows by construction (16-bit keys), whatever the data size.
    rows = df.groupBy(key.alias("k")).count().collect()
    return sorted((int(r["k"]), int(r["count"])) for r in rows)


def _locate(hist: list[tuple[int, int]], need: int) -> tuple[int, int]:
    """The key holding the need-th smallest row and how many come before it."""
    before = 0
    for key, count in hist:
        if before + count >= need:
            return key, before
        before += count
    raise ValueError("histogram holds fewer rows than requested")


def split_exact_holdout(df: DataFrame, id_col: str = "entry_id", test_size: float = 0.2,
                        seed: int | str = 42, split_col: str = "split") -> DataFrame:
    """Like :func:`train_val_split`, with exactly ceil(test_size * n) validation rows.

    Validation holds the rows with the smallest (bucket, id) pairs. The cut is
    found from two 16-bit histograms of the bucket, so no step sorts or ranks
    the whole table in one task; only rows sharing the boundary bucket value
    (expected n / 2^32 of them) are ranked by id.
    """
    b = split_bucket(id_col, seed)
    hist1 = _histogram(df, F.shiftright(b, 16))
    n = sum(c for _, c in hist1)
    k = math.ceil(test_size * n)
    val, train = F.lit("validation"), F.lit("train")
    if k <= 0:
        return df.withColumn(split_col, train)
    hi, before_hi = _locate(hist1, k)
    hist2 = _histogram(df.filter(F.shiftright(b, 16) == hi), b.bitwiseAND(F.lit(0xFFFF)))
    lo, before_lo = _locate(hist2, k - before_hi)
    boundary = (hi << 16) | lo
    take = k - before_hi - before_lo
    clear = df.filter(b != boundary).withColumn(
        split_col, F.when(b < boundary, val).otherwise(train))
    rank = F.row_number().over(Window.partitionBy(b).orderBy(col_of(id_col)))
    tied = (df.filter(b == boundary).withColumn("_rank", rank)
            .withColumn(split_col, F.when(F.col("_rank") <= take, val).otherwise(train))
            .drop("_rank"))
    return clear.unionByName(tied)
