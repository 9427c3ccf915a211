"""Call a user-supplied model client once per row, from Spark tasks.

The client is built on the executor by a factory (so it never has to be
pickled with open connections) and called once per non-null prompt; a
null prompt makes no call. Each reply or error is kept on its row, so one
failing call never fails the job. Concurrency is bounded by the number of
partitions the prompts are spread over, and ``delay_s`` paces the calls of
each task, so at most ``concurrency / delay_s`` calls per second are made.

Calls are paid and not idempotent: the UDF is marked nondeterministic so
Spark evaluates it once per row in a plan, and callers write the replies
before reporting on them (a retried task repeats only its own calls).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackwise.session import ship_package

REPLY_TYPE = T.StructType([
    T.StructField("reply_text", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("called", T.BooleanType()),
])


class ModelClient(Protocol):
    """Anything with ``generate(prompt) -> str``; raising marks the call failed."""

    def generate(self, prompt: str) -> str: ...


def prompt_udf(client_factory: Callable[[], ModelClient], delay_s: float):
    @F.pandas_udf(REPLY_TYPE)
    def call(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for prompts in batches:
            texts, errors, called = [], [], []
            for prompt in prompts:
                if prompt is None or (isinstance(prompt, float) and pd.isna(prompt)):
                    texts.append(None)
                    errors.append(None)
                    called.append(False)
                    continue
                try:
                    texts.append(str(client.generate(prompt)))
                    errors.append(None)
                except Exception as exc:
                    texts.append(None)
                    errors.append(str(exc) or type(exc).__name__)
                called.append(True)
                if delay_s > 0:
                    time.sleep(delay_s)
            yield pd.DataFrame({"reply_text": texts, "error_message": errors, "called": called})

    return call.asNondeterministic()


def as_reply(raw: Column) -> Column:
    """``struct<reply_text, error_message, failed>``, or null when no call was made."""
    return F.when(raw.getField("called"), F.struct(
        raw.getField("reply_text").alias("reply_text"),
        raw.getField("error_message").alias("error_message"),
        raw.getField("error_message").isNotNull().alias("failed")))


def map_prompts(df: DataFrame, prompt_col: str, client_factory: Callable[[], ModelClient],
                concurrency: int | None = None, delay_s: float = 0.0,
                out_col: str = "reply") -> DataFrame:
    """Add ``out_col``: the client's reply or error for each row's prompt.

    ``concurrency`` spreads the rows over that many partitions first, which
    bounds how many calls run at the same time across the cluster.
    """
    ship_package(df.sparkSession)
    staged = df.repartition(concurrency) if concurrency else df
    raw = prompt_udf(client_factory, delay_s)(F.col(prompt_col))
    return staged.withColumn("_raw_reply", raw).withColumn(
        out_col, as_reply(F.col("_raw_reply"))).drop("_raw_reply")
