"""Tables that streams keep current by appending changes.

Each micro-batch writes what changed to a partition of its own, so its cost
depends on its rows and not on the table's size. A micro-batch that runs again
after a restart replaces its partition. Every row carries the version of its
key, and readers take the rows of each key's last version.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH, VERSION = "_micro_batch", "_version"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def source(spark: SparkSession, folder: str, schema: T.StructType, max_files: int | None = None
           ) -> DataFrame:
    """A stream of the Parquet files that arrive in a folder."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which keyed state needs."""
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_PROVIDER)
        else:
            spark.conf.set(_PROVIDER, before)


def write_changes(changes: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write one micro-batch's rows and return them as written."""
    part = f"{path}/{BATCH}={batch_id}"
    changes.write.mode("overwrite").parquet(part)
    return changes.sparkSession.read.schema(changes.schema).parquet(part)


def current_rows(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The rows of each key's last version, with the version."""
    log = spark.read.parquet(path).drop(BATCH)
    last = log.groupBy(F.col(key).alias("_key")).agg(F.max(VERSION).alias("_last"))
    return log.join(last, F.col(key).eqNullSafe(F.col("_key")) & (F.col(VERSION) == F.col("_last"))
                    ).drop("_key", "_last")


#: Times and dates as whole numbers: Python state hands them back as such.
_NUMBERS = {T.TimestampType: (T.LongType(), F.unix_micros, F.timestamp_micros),
            T.DateType: (T.IntegerType(), F.unix_date, F.date_from_unix_date)}


def state_schema(schema: T.StructType) -> T.StructType:
    """The schema of rows as kept in state."""
    return T.StructType([T.StructField(f.name, _NUMBERS.get(type(f.dataType), (f.dataType,))[0])
                         for f in schema])


def to_state(schema: T.StructType) -> Column:
    """All columns as one struct for the state."""
    return F.struct(*[_NUMBERS[type(f.dataType)][1](f.name).alias(f.name)
                      if type(f.dataType) in _NUMBERS else F.col(f.name) for f in schema])


def from_state(schema: T.StructType, struct: str) -> list[Column]:
    """The columns of a struct that came from the state."""
    return [(_NUMBERS[type(f.dataType)][2](F.col(f"{struct}.{f.name}"))
             if type(f.dataType) in _NUMBERS else F.col(f"{struct}.{f.name}")).alias(f.name)
            for f in schema]
