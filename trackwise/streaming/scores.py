"""Continuous labelling: descriptions and their run scores arrive as streams.

The two streams are joined by Structured Streaming, whose state keeps each
description until its score arrives and each score until its description
does. Repeated deliveries of a score count once. Predictions go to a file
sink, so every description is written exactly once, also after a restart.

There is no bound on how late the other side may arrive, so the state holds
one entry for each description and score. On large streams keep it in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trackwise.operators import scores as S
from trackwise.operators.prepare import drop_blank_text
from trackwise.streaming.changes import source

INCOMING_KEEP = ["desc_id", "description", "source", "batch_id", "submitted_at"]


def start_score_stream(spark: SparkSession, incoming_dir: str, scores_dir: str, out_dir: str,
                       incoming_schema: T.StructType, scores_schema: T.StructType,
                       labels: list[str], run_id: str, threshold: float = 0.5,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start continuous scoring from a recorded run; predictions go to ``out_dir/predictions``."""
    descriptions = drop_blank_text(source(spark, incoming_dir, incoming_schema,
                                          max_files_per_trigger), "description")
    scores = (source(spark, scores_dir, scores_schema, max_files_per_trigger)
              .where((F.col("run_id") == run_id) & (F.col("target") == "incoming")
                     & (F.size("logits") == len(labels)))
              .select(F.col("row_id").alias("desc_id"), "logits").dropDuplicates(["desc_id"]))
    ready = S.with_scores(descriptions.join(scores, "desc_id"), "logits", threshold)
    writer = (S.prediction_columns(ready, labels, INCOMING_KEEP).writeStream.format("parquet")
              .option("path", f"{out_dir}/predictions")
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/predictions")
