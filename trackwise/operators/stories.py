"""News told once: articles with the same text as one story, and summaries checked against it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackwise.functions.text import WS_CLASS, col_of, strip_ws


def same_text_key(content: str | Column) -> Column:
    """Equal for texts that differ in white space only; short, so texts are not shuffled."""
    return F.sha2(F.regexp_replace(strip_ws(content), WS_CLASS + "+", " "), 256)


def stories(articles: DataFrame, lead: Sequence[str], published: str = "published_at",
            key: str = "article_id") -> DataFrame:
    """One row per story: the ``lead`` columns of its first article, its outlets and articles.

    ``articles`` has one row per ``key``. The first article is the one published
    first (unknown times last), then the one with the lowest ``key``.
    """
    order = F.struct(F.col(published).isNull().alias("unknown"), published, key)
    first = F.min_by(F.struct(*lead), order)
    return (articles.select(same_text_key("content").alias("_text"), "outlet", *{*lead, published, key})
            .groupBy("_text").agg(first.alias("lead"),
                                  F.array_sort(F.collect_set("outlet")).alias("outlets"),
                                  F.count("*").alias("articles"))
            .select("lead.*", "outlets", "articles"))


def digest_lines(digest: DataFrame) -> DataFrame:
    """``week`` and ``value``: each story as a block of text, topics as headings, in reading order.

    Every week's rows lie together and sorted, so each week is written as one document.
    """
    topic = F.coalesce("topic_category", F.lit("Other"))
    place = F.row_number().over(Window.partitionBy("week", topic).orderBy("story_id"))
    heading = F.when(place == 1, F.concat(F.lit("# "), topic, F.lit("\n\n"))).otherwise("")
    block = F.concat(heading, F.concat_ws("\n", "headline", "summary", F.concat_ws(
        ", ", "outlets"), "url"), F.lit("\n"))
    return (digest.select(F.coalesce(F.col("week").cast("string"), F.lit("undated")).alias("week"),
                          block.alias("value"), topic.alias("topic"), "story_id")
            .repartition("week").sortWithinPartitions("week", "topic", "story_id")
            .select("week", "value"))


def distinct_words(text: str | Column) -> Column:
    """The distinct runs of letters and digits in a text, in small letters."""
    found = F.regexp_extract_all(col_of(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_distinct(F.transform(found, F.lower))


def grounding(articles: DataFrame) -> DataFrame:
    """How much of each article's summary uses words that its text does not have."""
    none = F.array().cast("array<string>")
    read = articles.select("article_id", F.coalesce(distinct_words("summary"), none).alias("said"),
                           F.coalesce(distinct_words("content"), none).alias("source"))
    unsupported = F.array_sort(F.array_except("said", "source"))
    return read.select("article_id", F.size("said").cast("long").alias("words"),
                       unsupported.alias("unsupported_words")).withColumn(
        "unsupported_share", F.when(F.col("words") > 0, F.size("unsupported_words") / F.col("words"))
        .otherwise(0.0))
