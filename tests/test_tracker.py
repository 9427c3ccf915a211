"""Tracker preparation, label statistics, splits, export and upsert."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from trackwise.config import LABELS, TICK_GROUPS, tracker_column
from trackwise.operators import prepare as P
from trackwise.plans import tracker as TJ
from trackwise.plans import tracker_sql as SQL
from trackwise.sources.versions import read_current


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_prepare_matches_sql(spark, sf001, con, tmp_path):
    df = TJ.prepare_training_table(spark, sf001, out_dir=str(tmp_path / "csv"))
    assert_same(df, con, SQL.PREPARE_TRAINING_TABLE_SQL)


def test_preview_training_rows(spark, sf001, con):
    df = TJ.preview_training_rows(spark, sf001)
    assert df.count() == 10
    assert_same(df, con, SQL.PREVIEW_TRAINING_ROWS_SQL)


def test_label_distribution(spark, sf001, con):
    assert_same(TJ.tracker_label_distribution(spark, sf001), con, SQL.TRACKER_LABEL_DISTRIBUTION_SQL)


def test_row_accounting(spark, sf001, con):
    assert_same(TJ.tracker_row_accounting(spark, sf001), con, SQL.TRACKER_ROW_ACCOUNTING_SQL)


def test_label_rates_by_snapshot(spark, sf001, con):
    assert_same(TJ.label_rates_by_snapshot(spark, sf001), con, SQL.LABEL_RATES_BY_SNAPSHOT_SQL)


def test_train_val_split(spark, sf001, con):
    assert_same(TJ.train_val_split(spark, sf001), con, SQL.TRAIN_VAL_SPLIT_SQL)


def test_upsert_matches_sql(spark, sf001, con, tmp_path):
    df = TJ.upsert_tracker_snapshots(spark, sf001, table_path=str(tmp_path / "current"))
    assert_same(df, con, SQL.UPSERT_TRACKER_SNAPSHOTS_SQL)


def test_upsert_is_idempotent_and_order_free(spark, sf001, con, tmp_path):
    rows = spark.read.parquet(f"{sf001}/tracker_rows.parquet")
    path = str(tmp_path / "current")
    late = rows.filter(F.col("snapshot").isin("1Q25", "2Q25"))
    early = rows.filter(~F.col("snapshot").isin("1Q25", "2Q25"))
    TJ.merge_tracker(spark, late, path)
    TJ.merge_tracker(spark, early, path)
    TJ.merge_tracker(spark, rows, path)
    stored = read_current(spark, path).drop("_snapshots")
    assert_same(stored, con, SQL.UPSERT_TRACKER_SNAPSHOTS_SQL)


def test_split_exact_holdout_count(spark, sf001):
    df = TJ.split_exact_holdout(spark, sf001)
    n = df.count()
    v = df.filter(F.col("split") == "validation").count()
    assert v == math.ceil(0.2 * n)
    again = TJ.split_exact_holdout(spark, sf001)
    assert sorted(again.collect()) == sorted(df.collect())


def test_split_exact_holdout_ties_and_partitioning(spark):
    ids = spark.range(0, 2003).withColumnRenamed("id", "entry_id")
    one = P.split_exact_holdout(ids.repartition(1), "entry_id")
    many = P.split_exact_holdout(ids.repartition(7), "entry_id")
    assert sorted(one.collect()) == sorted(many.collect())
    assert one.filter(F.col("split") == "validation").count() == math.ceil(0.2 * 2003)
    # Validation is exactly the smallest (bucket, id) pairs.
    b = P.split_bucket("entry_id")
    ranked = [r["entry_id"] for r in ids.select("entry_id", b.alias("b")).orderBy("b", "entry_id")
              .limit(math.ceil(0.2 * 2003)).collect()]
    got = {r["entry_id"] for r in one.filter(F.col("split") == "validation").collect()}
    assert got == set(ranked)


def test_split_is_partition_independent(spark, sf001):
    prepared = TJ.prepared_tracker(spark, sf001)
    a = P.train_val_split(prepared.repartition(1), "entry_id").select("entry_id", "split")
    b = P.train_val_split(prepared.repartition(5), "entry_id").select("entry_id", "split")
    assert sorted(a.collect()) == sorted(b.collect())
    n = a.count()
    v = a.filter(F.col("split") == "validation").count()
    assert abs(v - 0.2 * n) <= 3 * math.sqrt(0.16 * n) + 1


def test_export_training_set(spark, sf001, tmp_path):
    out = tmp_path / "set"
    df = TJ.export_training_set(spark, sf001, out_dir=str(out))
    assert {p.name for p in out.iterdir() if p.is_dir()} == {"split=train", "split=validation"}
    row = df.orderBy("entry_id").first()
    assert len(row["labels"]) == 18
    assert df.count() == TJ.prepared_tracker(spark, sf001).count()


def test_tick_and_presence_cases(spark):
    cells = ["1", "1.0", "True", "true", " 1", "0", "0.0", "False", "2", "x", "yes", "", None,
             "1d", " 1　"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(P.tick_value("c")).collect()]
    assert got == [1, 1, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1]
    pres = spark.createDataFrame([(v,) for v in ["0", "-", "TBC", "NA", "n/a", " NA", " ", "",
                                                 None, "nan", "x"]], "c string")
    got = [r[0] for r in pres.select(P.present(pres, "c")).collect()]
    assert got == [1, 1, 1, 0, 0, 1, 0, 0, 0, 0, 1]


def test_collapse_group_order_and_absent_label(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("description", T.StringType())] + [
        T.StructField(c, T.StringType()) for c in
        ["private_5g", "private_lte", "cbrs", "multefire", "network_slicing",
         "fixed_wireless_access_fwa", "iot", "enterprise_workforce", "edge_computing", "slice",
         "ai", "other"]])
    df = spark.createDataFrame([("d", "1", None, "1", "0", None, None, None, None, None, None,
                                 None, None)], schema)
    out = P.prepare_training_table(df).first()
    assert out["technology"] == "Private 5G, CBRS"
    assert out["use_cases"] == "" and out["use_cases_label"] == 0
    assert out["organization_label"] == 0 and out["technology_label"] == 1


def test_require_description(spark):
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        P.prepare_training_table(df)


def test_original_headings_give_the_same_labels(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/tracker_rows.parquet")
    headings = [*LABELS, *[t for ticks in TICK_GROUPS.values() for t in ticks]]
    renamed = rows.withColumnsRenamed({tracker_column(h): h for h in headings})
    assert "Telecoms operator" in renamed.columns and "Value (US$m)" in renamed.columns
    labels = ["entry_id", *P.label_columns()]
    found, expected = (P.prepare_training_table(df).select(labels) for df in (renamed, rows))
    assert sorted(found.collect()) == sorted(expected.collect())
