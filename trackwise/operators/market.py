"""The market that the tracker follows, counted by quarter and by field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackwise.config import TICK_GROUPS
from trackwise.operators.deals import deal_versions

DIMENSIONS = ("Region", "Country", "Industry", "Vendor", "Deal structure", *TICK_GROUPS)
VALUE = "Value (US$m)"


def _under(name: str, values: Column) -> Column:
    return F.transform(values, lambda v: F.struct(F.lit(name).alias("dimension"), v.alias("value")))


def market_report(tracker: DataFrame) -> DataFrame:
    """Deals, new deals and disclosed value per snapshot, dimension and value.

    A deal counts once in each snapshot, by its version there, and once under
    each ticked heading of a tick group. 'All' covers every deal.
    """
    versions = deal_versions(tracker, [*DIMENSIONS, VALUE])
    first = F.row_number().over(Window.partitionBy("deal_id").orderBy("quarter", "snapshot")) == 1
    pairs = [F.array(F.struct(F.lit("All").alias("dimension"), F.lit(None).cast("string").alias("value")))]
    for i, name in enumerate(DIMENSIONS):
        text = F.col("fields")[i]["text"]
        values = F.when(text.isNotNull(), F.split(text, ", ")) if name in TICK_GROUPS else F.array(text)
        values = F.coalesce(values, F.array(F.lit(None).cast("string")))
        pairs.append(_under(name, values))
    amount = F.col("fields")[len(DIMENSIONS)]["amount"]
    # A window beside the explode would number the exploded rows.
    each = versions.withColumn("new", first).select(
        "snapshot", "quarter", "new", amount.alias("usd"), F.explode(F.concat(*pairs)).alias("p"))
    counts = each.groupBy("snapshot", "quarter", "p.dimension", "p.value").agg(
        F.count("*").alias("deals"), F.count_if("new").alias("new_deals"),
        F.count("usd").alias("priced_deals"), F.sum("usd").alias("total_usd_m"))
    # One row for each quarter.
    order = versions.select("snapshot", "quarter").distinct().select(
        "snapshot", F.row_number().over(Window.orderBy("quarter", "snapshot")).alias("number"))
    before = Window.partitionBy("dimension", "value").orderBy("number")
    previous = F.when(F.lag("number").over(before) == F.col("number") - 1, F.lag("deals").over(before))
    return counts.join(order, "snapshot").select(
        "snapshot", "dimension", "value", "deals", "new_deals",
        F.coalesce(previous, F.lit(0)).cast("long").alias("previous_deals"), "priced_deals",
        "total_usd_m")
