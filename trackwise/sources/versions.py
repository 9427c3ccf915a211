"""Tables that merges replace as a whole, one complete version after the other.

A merge reads the current version and writes the next one beside it. Spark
marks a written folder as complete at the very end, and readers take the last
complete version, so a crash in between leaves the table as it was. Earlier
versions stay until you delete them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"v(\d{8})")


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """The numbers of all versions and whether each is complete."""
    context = spark.sparkContext
    hadoop = context._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return {}
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return {int(m[1]): files.exists(hadoop.Path(f"{path}/{m[0]}/_SUCCESS"))
            for m in map(_NAME.fullmatch, names) if m}


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The last complete version of a table, or None before the first."""
    complete = [n for n, done in _versions(spark, path).items() if done]
    return spark.read.parquet(f"{path}/v{max(complete):08d}") if complete else None


def write_next(table: DataFrame, path: str) -> DataFrame:
    """Write ``table`` as the next version and return it as written.

    Two merges at once would write the same version; the later one fails.
    """
    spark = table.sparkSession
    number = max(_versions(spark, path), default=0) + 1
    table.write.parquet(f"{path}/v{number:08d}")
    return spark.read.schema(table.schema).parquet(f"{path}/v{number:08d}")
