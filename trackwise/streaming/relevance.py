"""Per-day triage verdict counts on a stream of enriched article rows.

Rows fetched more than seven days after publication (or with no
publication time) are late: they go to their own file sink and are not
counted. The others are de-duplicated by article id with streaming state
and counted per (UTC publication day, verdict); the counts are kept in
complete mode, so the result does not depend on arrival order. Both parts
checkpoint, so a restart neither loses nor double counts rows.

The de-duplication state holds one entry per counted article; on large
streams use the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trackwise.sources.versions import read_current, write_next

LATE_AFTER = "INTERVAL 7 DAYS"


def utc_day(ts: str) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000))
                                 .cast("int"))


def is_late(published: str = "published_at", fetched: str = "fetched_at") -> F.Column:
    return F.col(published).isNull() | (F.col(fetched) > F.col(published) + F.expr(LATE_AFTER))


def start_relevance_by_day(spark: SparkSession, enriched_dir: str, out_dir: str,
                           schema: T.StructType, max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the late-row sink and the per-day counts; returns both queries."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(enriched_dir).withColumn("_late", is_late())

    late = (rows.filter(F.col("_late")).drop("_late").writeStream.format("parquet")
            .option("path", f"{out_dir}/late_rows")
            .option("checkpointLocation", f"{out_dir}/_checkpoint_late"))
    counts_path = f"{out_dir}/counts"

    def save(batch: DataFrame, batch_id: int) -> None:
        write_next(batch, counts_path)

    counted = (rows.filter(~F.col("_late"))
               .select("article_id", utc_day("published_at").alias("day"), "relevant")
               .dropDuplicates(["article_id"])
               .groupBy("day", "relevant").agg(F.count(F.lit(1)).alias("n"))
               .writeStream.outputMode("complete").foreachBatch(save)
               .option("checkpointLocation", f"{out_dir}/_checkpoint_counts"))
    if available_now:
        late, counted = late.trigger(availableNow=True), counted.trigger(availableNow=True)
    return late.start(), counted.start()


def read_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_current(spark, f"{out_dir}/counts").select("day", "relevant", "n")
