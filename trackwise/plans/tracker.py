"""Tracker jobs: preparation, label statistics, splits, export and upsert.

Each job reads the tracker table from a data folder, runs a DataFrame plan
and, where the job produces a table for others, writes it under the
session's work folder (or a folder the caller names).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackwise.config import LABELS
from trackwise.operators import prepare as P
from trackwise.operators import reports as R
from trackwise.operators.tracker import SNAPSHOTS_COL, upsert_snapshots
from trackwise.session import new_run_dir
from trackwise.sources.csv import write_csv
from trackwise.sources.tables import load_table
from trackwise.sources.versions import read_current, write_next

TRACKER = "tracker_rows"


def prepared_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.prepare_training_table(load_table(spark, data_dir, TRACKER))


def prepare_training_table(spark: SparkSession, data_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Prepare the tracker and write it as header CSV (the training export)."""
    prepared = prepared_tracker(spark, data_dir)
    write_csv(prepared, out_dir or new_run_dir(spark, "training-csv"))
    return prepared


def preview_training_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` prepared tracker rows by entry id, to eyeball the preparation.

    Spark plans this as a per-partition top-n merged once, so only ``n`` rows
    per partition ever move, whatever the tracker's size.
    """
    return prepared_tracker(spark, data_dir).orderBy("entry_id").limit(n)


def tracker_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each of the 18 fields is filled in, before any split."""
    return R.label_distribution(prepared_tracker(spark, data_dir))


def tracker_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded, removed for a missing description, kept, kept blank."""
    return R.row_accounting(load_table(spark, data_dir, TRACKER))


def label_rates_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill rate of every field per quarterly snapshot."""
    return R.label_rates_by(prepared_tracker(spark, data_dir), "snapshot")


def train_val_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42
                    ) -> DataFrame:
    """Seeded hash split of the prepared rows: entry_id and split."""
    prepared = prepared_tracker(spark, data_dir)
    return P.train_val_split(prepared, "entry_id", test_size, seed).select("entry_id", "split")


def split_exact_holdout(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42
                        ) -> DataFrame:
    """Hash split holding out exactly ceil(test_size * n) prepared rows."""
    prepared = prepared_tracker(spark, data_dir).select("entry_id")
    return P.split_exact_holdout(prepared, "entry_id", test_size, seed).select("entry_id", "split")


def training_set(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42
                 ) -> DataFrame:
    """entry_id, text, the ordered label vector and the split of each prepared row."""
    prepared = P.train_val_split(prepared_tracker(spark, data_dir), "entry_id", test_size, seed)
    return P.label_vector(prepared, "description", LABELS, keep=["entry_id", "split"]).select(
        "entry_id", "text", "labels", "split")


def export_training_set(spark: SparkSession, data_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Write the training set, one file set per split, and return it as written."""
    path = out_dir or new_run_dir(spark, "training-set")
    training_set(spark, data_dir).write.partitionBy("split").parquet(path)
    return spark.read.parquet(path).select("entry_id", "text", "labels", "split")


def merge_tracker(spark: SparkSession, batch: DataFrame, table_path: str) -> DataFrame:
    """Merge snapshot rows into the table at ``table_path`` and return its next version."""
    return write_next(upsert_snapshots(batch, read_current(spark, table_path)), table_path)


def upsert_tracker_snapshots(spark: SparkSession, data_dir: str, table_path: str | None = None
                             ) -> DataFrame:
    """Merge every snapshot row into the current tracker table, one row per deal."""
    path = table_path or new_run_dir(spark, "tracker-current")
    stored = merge_tracker(spark, load_table(spark, data_dir, TRACKER), path)
    return stored.drop(SNAPSHOTS_COL)
