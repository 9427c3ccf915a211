"""Suggest values for empty tracker fields, learned from how other deals are described."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer, UnivariateFeatureSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackwise.functions.text import col_of, strip_ws
from trackwise.operators import prepare as P
from trackwise.operators.model import tokens_expr

FIELDS = ("Type", "Activity", "Industry", "Country", "Region", "Other partner type",
          "Main network type", "Deal structure")
#: A model keeps a number for each value and feature, so there are few features.
FEATURES = 1 << 12


def known_value(df: DataFrame, label: str) -> Column:
    """A field's cell without outer blanks if it is filled and has a letter, else null."""
    source = P.tracker_field(df, label)
    value = strip_ws(source)
    return F.when((P.present(df, source) == 1) & value.rlike(r"\p{L}"), value)


def described(df: DataFrame) -> DataFrame:
    """The rows whose description says something, with the words it has as ``features``."""
    rows = P.drop_blank_text(P.drop_null_text(df)).withColumn("_tokens", tokens_expr("description"))
    return HashingTF(inputCol="_tokens", outputCol="features", numFeatures=FEATURES,
                     binary=True).transform(rows).drop("_tokens")


def field_suggestions(deals: DataFrame, held_out: Column, fields: Sequence[str] = FIELDS
                      ) -> DataFrame:
    """The likeliest value of each empty field, and of filled ones where ``held_out`` holds.

    ``deals`` comes from ``described``, has one row per deal and is read a few
    times for each field. Held-out deals teach nothing. Only words that go with
    a field's values count, by a chi-squared test, since most words of a
    description are about something else. A field without any known value to
    learn from gives no rows.
    """
    learn, asked = deals.where(~held_out), deals
    found = None
    for label in fields:
        rows = learn.select("features", known_value(learn, label).alias("value")).where(
            "value is not null")
        if rows.isEmpty():
            continue
        # Values of equal frequency are numbered in alphabetical order.
        index = StringIndexer(inputCol="value", outputCol="number", handleInvalid="error").fit(rows)
        rows, words = index.transform(rows), "features"
        related = UnivariateFeatureSelector(
            featuresCol="features", outputCol="_related", labelCol="number", selectionMode="fdr"
        ).setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(0.05).fit(rows)
        if related.selectedFeatures:
            rows, words = related.transform(rows), "_related"
        model = NaiveBayes(featuresCol=words, labelCol="number").fit(rows)
        known = known_value(asked, label)
        empty = P.present(asked, P.tracker_field(asked, label)) == 0
        scored = asked.where(empty | (held_out & known.isNotNull()))
        scored = model.transform(related.transform(scored) if words == "_related" else scored)
        names = F.array(*[F.lit(x) for x in index.labelsArray[0]])
        part = scored.select(
            "deal_id", F.lit(label).alias("label"), "entry_id", known.alias("known_value"),
            F.element_at(names, F.col("prediction").cast("int") + 1).alias("suggested_value"),
            F.array_max(vector_to_array(col_of("probability"))).alias("confidence"))
        found = part if found is None else found.union(part)
    if found is None:
        found = asked.where("false").select(
            "deal_id", F.lit("").alias("label"), "entry_id", F.lit("").alias("known_value"),
            F.lit("").alias("suggested_value"), F.lit(0.0).alias("confidence"))
    return found
