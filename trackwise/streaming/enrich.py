"""Continuous triage: articles and recorded replies arrive as streams, in any order.

State is kept for each article: its rows and the effective reply to each call.
An arrival touches the state of its own article only. New rows go to the
output with the replies known so far; a reply that becomes the effective one
sends all rows of its article again under the next version, and the outcome
counts move from the old values to the new ones. A row waits as pending while
a reply it needs is missing, so a live caller can see which calls remain.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from trackwise.operators import replies as RP
from trackwise.operators import triage as TR
from trackwise.session import ship_package
from trackwise.streaming.changes import (VERSION, current_rows, from_state, keyed_state, source,
                                         state_schema, to_state, write_changes)

#: 1 for rows that hold from this version on, -1 for outcomes that no longer do.
CHANGE = "_change"
_REPLY = (T.StructType().add("reply_id", "long").add("attempt", "integer").add("reply_text", "string")
          .add("error_message", "string").add("failed", "boolean").add("replied_at", "long"))


class ArticleState(StatefulProcessor):
    """Rows and effective replies of each article."""

    def __init__(self, article: T.StructType):
        self.article = article

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.rows = handle.getListState("rows", self.article)
        self.replies = {call: handle.getValueState(call, _REPLY) for call in RP.CALLS}
        self.version = handle.getValueState("version", "n int")

    def handleInputRows(self, key, rows, timerValues=None) -> Iterator[Row]:
        before = {c: s.get() if s.exists() else None for c, s in self.replies.items()}
        now, fresh = dict(before), []
        for row in rows:
            if row.article is not None:
                fresh.append(tuple(row.article.values()))
            elif row.call in now:
                reply, held = tuple(row.reply.values()), now[row.call]
                # Field order of _REPLY: the latest attempt counts, then the latest reply.
                if held is None or (reply[1], reply[5], reply[0]) > (held[1], held[5], held[0]):
                    now[row.call] = reply
        version = self.version.get()[0] if self.version.exists() else 0
        changed = [c for c in now if now[c] != before[c]]
        if changed:
            for old in self.rows.get():
                yield self._row(key, old, before, version + 1, -1)
            for call in changed:
                self.replies[call].update(now[call])
            version += 1
            self.version.update((version,))
            for old in self.rows.get():
                yield self._row(key, old, now, version, 1)
        for row in fresh:
            self.rows.appendValue(row)
            yield self._row(key, row, now, version, 1)

    def _row(self, key, article, replies, version: int, change: int) -> Row:
        return Row(article_id=key[0], article=dict(zip(self.article.fieldNames(), article)), **{
            c: r and dict(zip(_REPLY.fieldNames(), r)) for c, r in replies.items()},
            **{VERSION: version, CHANGE: change})

    def close(self) -> None:
        pass


def start_triage_stream(spark: SparkSession, articles_dir: str, replies_dir: str, out_dir: str,
                        articles_schema: T.StructType, replies_schema: T.StructType,
                        max_files_per_trigger: int | None = None, available_now: bool = True
                        ) -> StreamingQuery:
    """Start the continuous triage; returns the running query.

    Writes ``rows`` (every version of every article's rows) and ``counts``
    (changes of the outcome counts) under ``out_dir``.
    """
    ship_package(spark)
    names = [f.name for f in articles_schema.fields]
    kept = state_schema(articles_schema)
    articles = source(spark, articles_dir, articles_schema, max_files_per_trigger).select(
        "article_id", to_state(articles_schema).alias("article"),
        F.lit(None).cast("string").alias("call"), F.lit(None).cast(_REPLY).alias("reply"))
    replies = source(spark, replies_dir, replies_schema, max_files_per_trigger).select(
        "article_id", F.lit(None).cast(kept).alias("article"), "call",
        F.struct(*RP.REPLY_FIELDS, F.col("error_message").isNotNull(), F.unix_micros("replied_at"))
        .cast(_REPLY).alias("reply"))
    output = T.StructType([articles_schema["article_id"], T.StructField("article", kept),
                           *[T.StructField(c, _REPLY) for c in RP.CALLS],
                           T.StructField(VERSION, T.IntegerType()),
                           T.StructField(CHANGE, T.IntegerType())])
    found = articles.unionByName(replies).groupBy("article_id").transformWithState(
        ArticleState(kept), output, "Update", "None")
    flat = found.select(*from_state(articles_schema, "article"), *RP.CALLS, VERSION, CHANGE)
    text = TR.content_column(flat)
    staged = TR.apply_outcomes(flat, F.col(text), F.col("evaluate"), F.col("summarize"),
                               keep=[*names, VERSION, CHANGE])

    def save(batch: DataFrame, batch_id: int) -> None:
        changes = write_changes(batch, f"{out_dir}/rows", batch_id)
        write_changes(count_changes(changes), f"{out_dir}/counts", batch_id)

    with keyed_state(spark):
        writer = (staged.writeStream.outputMode("update").foreachBatch(save)
                  .option("checkpointLocation", f"{out_dir}/_checkpoint"))
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def count_changes(changes: DataFrame) -> DataFrame:
    """How much each outcome count changes with these rows."""
    done = changes.where(F.col(TR.STATE_COL) != "pending")
    relevant = F.col("relevant") == "Y"
    dimensions = ["relevant", "topic_category", "news_category", "tech_mentions"]
    pairs = [F.when(F.lit(True) if d == "relevant" else relevant,
                    F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")))
             for d in dimensions]
    each = done.select(CHANGE, F.explode(F.filter(F.array(*pairs), lambda p: p.isNotNull())).alias("p"))
    return each.groupBy("p.dimension", "p.value").agg(F.sum(CHANGE).alias("n"))


def _current(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_rows(spark, f"{out_dir}/rows", "article_id").where(F.col(CHANGE) == 1).drop(
        CHANGE, VERSION)


def read_enriched(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every finished article row with its six results."""
    return TR.finished(_current(spark, out_dir))


def read_pending(spark: SparkSession, out_dir: str) -> DataFrame:
    """Articles still waiting for a model reply, with the call each needs next."""
    return TR.pending_calls(_current(spark, out_dir))


def read_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The triage counts over everything processed so far."""
    return (spark.read.parquet(f"{out_dir}/counts").groupBy("dimension", "value")
            .agg(F.sum("n").alias("n")).where("n <> 0"))
