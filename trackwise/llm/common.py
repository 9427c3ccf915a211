"""Helpers the corpus operators share: tables, free column names, Arrow text access."""

from __future__ import annotations

import weakref
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.session import new_run_dir, ship_package

#: ASCII blanks, the only characters that separate words in the corpus operators.
BLANKS = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Cuts lineage: a lost executor then costs a reread, not a recomputation.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


#: Where ``written`` put the tables that are still in use.
_FOLDERS: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def discard(table: DataFrame) -> None:
    """Delete the files of a table made by ``written``, once nothing reads it any more."""
    context = table.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def fold_of(doc_id: Column, folds: int) -> Column:
    """crc32 of the id's decimal text modulo ``folds``; a null id falls in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, schema)


def large_batches(batches: Iterable[pa.RecordBatch], rows: int = 50_000
                  ) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches, for work that costs less a row on many at once."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def utf8_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's start and end in them (null: empty)."""
    wide = pa.types.is_large_string(column.type)
    if not wide and not pa.types.is_string(column.type):
        column, wide = column.cast(pa.large_string()), True
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        zeros = np.zeros(len(column), np.int64)
        return np.zeros(0, np.uint8), zeros, zeros
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[
        column.offset:column.offset + len(column) + 1].astype(np.int64)
    starts, ends = ends[:-1], ends[1:]
    if column.null_count:
        ends = np.where(column.is_valid().to_numpy(zero_copy_only=False), ends, starts)
    return np.frombuffer(data, np.uint8), starts, ends


def byte_windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int, stride: int,
                 block: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Windows that together cover every byte of every row, at most ``block`` at a time.

    Yields the windows (zero behind a row's end), the row each belongs to and
    how many of its bytes are the row's. An empty row has no window.
    """
    sizes = ends - starts
    counts = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - length) // stride)), 0)
    last = np.cumsum(counts)
    columns = np.arange(length)
    for low in range(0, int(last[-1]) if len(last) else 0, block):
        number = np.arange(low, min(low + block, int(last[-1])))
        row = np.searchsorted(last, number, side="right")
        at = starts[row] + (number - (last[row] - counts[row])) * stride
        valid = np.minimum(ends[row] - at, length)
        where = np.minimum(at[:, None] + columns, len(data) - 1)
        windows = data[where]
        windows[columns >= valid[:, None]] = 0
        yield windows, row, valid
