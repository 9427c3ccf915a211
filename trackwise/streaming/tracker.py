"""Continuous tracker upsert: snapshot rows arrive as a stream, in any order.

State is kept for each deal: its latest row and the snapshots it was seen in.
An arrival reads and writes the state of its own deal only, and the deal's row
goes to the output again if it changed. An older snapshot arriving late adds
to the history but never replaces a newer row.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from trackwise.operators.tracker import SNAPSHOTS_COL, history_columns, snapshot_order
from trackwise.session import ship_package
from trackwise.streaming.changes import (VERSION, current_rows, from_state, keyed_state, source,
                                         state_schema, to_state, write_changes)


class DealState(StatefulProcessor):
    """The latest row and the snapshots of each deal."""

    def __init__(self, row: T.StructType):
        self.row = row
        self.names = row.fieldNames()
        self.entry = self.names.index("entry_id")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState("latest", self.row)
        self.order = handle.getValueState("order", "quarter int")
        self.snapshots = handle.getListState("snapshots", "snapshot string")
        self.version = handle.getValueState("version", "n int")

    def handleInputRows(self, key, rows, timerValues=None) -> Iterator[Row]:
        latest = self.latest.get() if self.latest.exists() else None
        quarter = self.order.get()[0] if latest is not None else None
        seen = {s[0] for s in self.snapshots.get()}
        known, before = len(seen), latest
        for r in rows:
            row = tuple(r.row.values())
            rank = (r.quarter is not None, r.quarter or 0, row[self.entry])
            if latest is None or rank > (quarter is not None, quarter or 0, latest[self.entry]):
                latest, quarter = row, r.quarter
            if r.snapshot is not None and r.snapshot not in seen:
                seen.add(r.snapshot)
                self.snapshots.appendValue((r.snapshot,))
        if latest is not before or len(seen) > known:
            version = self.version.get()[0] + 1 if self.version.exists() else 1
            self.latest.update(latest)
            self.order.update((quarter,))
            self.version.update((version,))
            yield Row(deal_id=key[0], row=dict(zip(self.names, latest)),
                      **{SNAPSHOTS_COL: sorted(seen), VERSION: version})

    def close(self) -> None:
        pass


def start_tracker_stream(spark: SparkSession, rows_dir: str, out_dir: str, schema: T.StructType,
                         max_files_per_trigger: int | None = None, available_now: bool = True
                         ) -> StreamingQuery:
    """Start the upsert; every version of every deal's row goes to ``out_dir/deals``."""
    ship_package(spark)
    rows = source(spark, rows_dir, schema, max_files_per_trigger).select(
        "deal_id", to_state(schema).alias("row"), "snapshot",
        snapshot_order("snapshot").alias("quarter"))
    output = T.StructType([schema["deal_id"], T.StructField("row", state_schema(schema)),
                           T.StructField(SNAPSHOTS_COL, T.ArrayType(T.StringType())),
                           T.StructField(VERSION, T.IntegerType())])
    changed = rows.groupBy("deal_id").transformWithState(DealState(state_schema(schema)), output,
                                                         "Update", "None")
    deals = changed.select(*from_state(schema, "row"), *history_columns(), VERSION)
    def save(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, f"{out_dir}/deals", batch_id)

    with keyed_state(spark):
        writer = (deals.writeStream.outputMode("update").foreachBatch(save)
                  .option("checkpointLocation", f"{out_dir}/_checkpoint"))
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_current(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current row of every deal."""
    return current_rows(spark, f"{out_dir}/deals", "deal_id").drop(VERSION)
