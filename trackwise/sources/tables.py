"""Table loading by name or file extension, and table writers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

READERS = ("csv", "parquet", "xlsx")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``{data_dir}/{name}.parquet`` as a DataFrame (a lazy, pruned scan)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def reader_for(path: str) -> str:
    """The reader a path's extension selects, case ignored; raise on others."""
    ext = os.path.splitext(path.rstrip("/"))[1].lower().lstrip(".")
    if ext not in READERS:
        raise ValueError(f"unsupported file extension {ext!r} for {path}; expected one of {READERS}")
    return ext


def read_table(spark: SparkSession, path: str, require: str | None = None,
               sheet: int | str = 0) -> DataFrame:
    """Load a table with the reader its extension names (csv, parquet, xlsx).

    An unknown extension raises before anything is read; ``require`` names a
    column the table must have, checked on the schema without running a job.
    """
    fmt = reader_for(path)
    if fmt == "csv":
        from trackwise.sources.csv import read_csv
        df = read_csv(spark, path)
    elif fmt == "parquet":
        df = spark.read.parquet(path)
    else:
        from trackwise.sources.workbooks import read_workbooks
        df = read_workbooks(spark, path, sheet=sheet).drop("_file", "_row")
    if require is not None:
        from trackwise.operators.prepare import require_columns
        require_columns(df, require)
    return df
