"""How deals develop from one quarterly tracker snapshot to the next.

All steps start from ``deal_versions``, one row per deal and snapshot. It is a
partial aggregate, so a deal with very many rows shrinks to one row per
quarter before anything gathers a deal's history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from trackwise.config import LABELS
from trackwise.functions.text import col_of, strip_ws
from trackwise.operators import prepare as P
from trackwise.operators.tracker import snapshot_order


def _value(df: DataFrame, label: str) -> Column:
    """A field as (text, amount): numbers are amounts, all else is text; both null when empty."""
    text, amount = F.lit(None).cast("string"), F.lit(None).cast("double")
    source = P.tracker_field(df, label)
    if source is not None:
        filled = P.present(df, source) == 1
        if isinstance(df.schema[source].dataType, T.NumericType):
            amount = F.when(filled, col_of(source).cast("double"))
        else:
            text = F.when(filled, strip_ws(col_of(source).cast("string")))
    return F.struct(text.alias("text"), amount.alias("amount"))


def is_filled(value: Column) -> Column:
    return value["text"].isNotNull() | value["amount"].isNotNull()


def deal_versions(tracker: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """One row per deal and snapshot, from its row there with the highest entry id.

    ``fields`` holds the values in label order and ``filled`` whether any of
    the deal's rows in that snapshot has the field; ``quarter`` sorts snapshots.
    """
    ticked, complete = P.normalize_ticks(tracker)
    rows = P.collapse_flags(ticked, only=complete)
    rows = rows.select("deal_id", "snapshot", "entry_id", "description",
                       F.array(*[_value(rows, label) for label in labels]).alias("fields"))
    latest = F.max_by(F.struct("entry_id", "description", "fields"), "entry_id")
    filled = F.array(*[F.bool_or(is_filled(F.col("fields")[i])) for i in range(len(labels))])
    return (rows.groupBy("deal_id", "snapshot").agg(latest.alias("row"), filled.alias("filled"))
            .select("deal_id", "snapshot", snapshot_order("snapshot").alias("quarter"), "row.*",
                    "filled"))


def field_changes(tracker: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """One row per field that differs between a deal's version and the one before it."""
    order = Window.partitionBy("deal_id").orderBy("quarter", "snapshot")
    pairs = (deal_versions(tracker, labels)
             .select("deal_id", "snapshot", F.lag("snapshot").over(order).alias("previous_snapshot"),
                     F.lag("fields").over(order).alias("old"), F.col("fields").alias("new"))
             .where("previous_snapshot is not null"))
    names = F.array(*[F.lit(label) for label in labels])
    each = pairs.select("deal_id", "snapshot", "previous_snapshot",
                        F.explode(F.arrays_zip(names.alias("label"), "old", "new")).alias("f"))
    old, new = F.col("f.old"), F.col("f.new")
    change = (F.when(~is_filled(old), "filled").when(~is_filled(new), "cleared")
              .otherwise("changed"))
    return each.where(~old.eqNullSafe(new)).select(
        "deal_id", "snapshot", F.col("f.label").alias("label"), "previous_snapshot",
        change.alias("change"), old["text"].alias("old_value"), new["text"].alias("new_value"),
        old["amount"].alias("old_usd_m"), new["amount"].alias("new_usd_m"))


def expected_fields(tracker: DataFrame, confidences: DataFrame, threshold: float = 0.5,
                    labels: Sequence[str] = LABELS) -> DataFrame:
    """Empty fields of current deals that a model expects to be filled in.

    ``confidences`` has, per ``entry_id``, the ``run_id`` and arrays ``names``
    and ``conf``. Deals without a description are left out, since the model
    then had nothing to read. ``last_filled`` is the latest earlier snapshot
    that had the field.
    """
    version = F.struct("quarter", "snapshot", "entry_id", "description", "fields")
    deals = deal_versions(tracker, labels).groupBy("deal_id").agg(
        F.max(F.struct("quarter", "snapshot")).alias("now"),
        F.max_by(version, F.struct("quarter", "snapshot")).alias("row"),
        F.collect_list(F.struct("quarter", "snapshot", "filled")).alias("history"))
    current = P.drop_blank_text(P.drop_null_text(
        deals.select("deal_id", "now", "history", "row.entry_id", "row.description", "row.fields")))
    each = current.join(confidences, "entry_id").select(
        "deal_id", "entry_id", "run_id", "now", "history", "fields",
        F.explode(F.arrays_zip("names", "conf")).alias("p"))
    at = F.array_position(F.array(*[F.lit(label) for label in labels]), F.col("p.names")).cast("int")
    conf = F.col("p.conf")
    wanted = (each.withColumn("at", at)
              .where((F.col("at") > 0) & ~F.isnan(conf) & (conf > threshold))
              .where(~is_filled(F.element_at("fields", F.col("at")))))
    earlier = F.filter("history", lambda h: (h["quarter"] < F.col("now.quarter"))
                       & F.element_at(h["filled"], F.col("at")))
    last = F.array_max(F.transform(earlier, lambda h: F.struct(h["quarter"], h["snapshot"])))
    return wanted.select("deal_id", F.col("p.names").alias("label"), "entry_id", "run_id",
                         conf.alias("confidence"), last["snapshot"].alias("last_filled"))
