"""Jobs on a user's own files; all cells are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Observation

from test_workbooks import write_workbook
from trackwise.plans import user_files as U
from trackwise.plans.scores import predict_from_run_scores


def test_triage_keeps_every_column_of_mixed_workbooks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    write_workbook(tmp_path / "in" / "a.xlsx", [
        ["article_id", "Story", "outlet", "outlet", None, "x"],
        ["1", "a long enough story", "first", "second", "nameless", "y"], ["2", "short"],
        ["3", "nobody judged this one"]])
    write_workbook(tmp_path / "in" / "b.xlsx", [["article_id", None, "Desk"], ["1", None, "d"]])
    at = dt.datetime(2025, 1, 1)
    replies = spark.createDataFrame(
        [(1, 1, "evaluate", 1, "m", "Relevance: N\nReason: off topic", None, at, at)],
        "reply_id long, article_id long, call string, attempt int, model string, reply_text string, "
        "error_message string, requested_at timestamp, replied_at timestamp")
    out = str(tmp_path / "new" / "folder")
    rows = {(r.article_id, r.content): r.asDict() for r in
            U.triage_workbooks(spark, str(tmp_path / "in"), replies, out).collect()}
    assert set(rows) == {(1, "a long enough story"), (2, "short"), (1, None)}
    first = rows[1, "a long enough story"]
    assert (first["outlet"], first["outlet_2"], first["column_5"], first["x"]) == (
        "first", "second", "nameless", "y")
    assert (first["relevant"], first["reason"]) == ("N", "off topic")
    assert rows[1, None]["Desk"] == "d" and rows[1, None]["summary"].startswith("Error")
    assert [tuple(r) for r in spark.read.parquet(f"{out}/pending").collect()] == [(3, "evaluate")]


def test_narrow_workbooks_are_rejected(spark, tmp_path):
    write_workbook(tmp_path / "good.xlsx", [["article_id", "text"], ["1", "two"]])
    write_workbook(tmp_path / "narrow.xlsx", [["article_id"], ["1"]])
    with pytest.raises(ValueError, match="narrow.xlsx"):
        U.triage_workbooks(spark, str(tmp_path), spark.range(0))


@pytest.fixture(scope="module")
def model(spark):
    from trackwise.operators.model import train_multilabel
    rows = [(f"deal {'Germany' * (i % 2)} text {i % 5}", [float(i % 2), 1.0, float(i % 3 == 0)])
            for i in range(60)]
    return train_multilabel(spark.createDataFrame(rows, "text string, labels array<double>"),
                            ["Country", "Type", "Value (US$m)"], max_iter=5)


def test_description_file_keeps_columns_and_writes_the_report(spark, tmp_path, model):
    path = tmp_path / "mine.csv"
    path.write_text('Ref,Note,DESCRIPTION\n1, kept ,"a deal in Germany,\nsigned"\n2,NA,NA\n'
                    '3,x,"  "\n4,NA,deal text 1\n')
    seen = Observation()
    out = str(tmp_path / "report")
    rows = U.label_descriptions(spark, str(path), model, "/models/m", out_dir=out, removed=seen,
                                run_at=dt.datetime(2025, 1, 1)).orderBy("Ref").collect()
    assert [(r.Ref, r.Note, r.DESCRIPTION) for r in rows] == [
        ("1", " kept ", "a deal in Germany,\nsigned"), ("4", None, "deal text 1")]
    assert seen.get == {"loaded": 4, "removed": 2}
    assert all(r.type_predicted == 1 and r.type_confidence == 1.0 for r in rows)
    info = {r.Parameter: r.Value for r in spark.read.parquet(f"{out}/Model_Info").collect()}
    assert info["Model Path"] == "/models/m" and info["Number of Descriptions Processed"] == "2"
    assert spark.read.parquet(f"{out}/Summary_Statistics").count() == 3
    labels = spark.read.parquet(f"{out}/Positive_Labels").where("label = 'Type'").collect()
    assert sorted((r.Ref, r.position, r.confidence) for r in labels) == [("1", 2, 1.0), ("4", 2, 1.0)]


def test_description_files_of_other_kinds_are_rejected(spark, tmp_path, model):
    with pytest.raises(ValueError, match="csv or .xlsx"):
        U.label_descriptions(spark, str(tmp_path / "x.parquet"), model, "m")
    (tmp_path / "y.csv").write_text("Ref,Text\n1,a\n")
    with pytest.raises(ValueError, match="Description"):
        U.label_descriptions(spark, str(tmp_path / "y.csv"), model, "m")


def test_removed_rows_are_counted_without_another_scan(spark, sf001):
    seen = Observation()
    predict_from_run_scores(spark, sf001, removed=seen).collect()
    table = spark.read.parquet(f"{sf001}/incoming_descriptions.parquet").collect()
    empty = sum(not (r.description or "").strip() for r in table)
    assert seen.get == {"loaded": len(table), "removed": empty} and empty > 0


def test_tracker_workbooks_may_differ_in_columns(spark, tmp_path, caplog):
    ticks = ["Private 5G", "Private LTE", "CBRS", "MulteFire", "Network Slicing",
             "Fixed Wireless Access (FWA)"]
    top = [["title"], [], [], []]
    write_workbook(tmp_path / "a.xlsx", [*top, [None] * 3 + ["Entry", "Description", "Country", *ticks],
                                         [None] * 3 + ["1", " kept ", "NA", "1", None, "True"],
                                         [None] * 3 + ["2", "n/a", "Peru"]])
    write_workbook(tmp_path / "b.xlsx", [*top, [None] * 3 + [*ticks, "Vendor", "Description", "Entry"],
                                         [None] * 3 + ["0", "1", *[None] * 4, "Acme", "text", "3"]])
    out = str(tmp_path / "csv")
    rows = {r.Entry: r for r in U.prepare_tracker_workbooks(spark, str(tmp_path), out, sheet="S")
            .collect()}
    assert set(rows) == {"1", "3"} and rows["1"].Description == " kept "
    assert (rows["1"].technology, rows["3"].technology) == ("Private 5G, CBRS", "Private LTE")
    assert [(r.country_label, r.vendor_label, r.technology_label, r.region_label)
            for r in (rows["1"], rows["3"])] == [(0, 0, 1, 0), (0, 1, 1, 0)]
    assert "Region" in caplog.text
    header = spark.read.option("header", True).csv(out).columns
    assert {"Entry", "Description", "Country", "Fixed Wireless Access (FWA)"} <= set(header)
    write_workbook(tmp_path / "c.xlsx", [*top, [None] * 3 + ["Entry", "Text"]])
    with pytest.raises(ValueError, match="c.xlsx"):
        U.prepare_tracker_workbooks(spark, str(tmp_path), sheet="S")
