"""Folders of workbooks whose files differ in their headings; all cells are made up."""

from __future__ import annotations

import zipfile
from xml.sax.saxutils import escape

from trackwise.plans.ingest import ingest_article_workbooks
from trackwise.sources.workbooks import column_names

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"


def write_workbook(path, rows: list[list[str | None]]) -> None:
    """A workbook with one sheet of text cells; None leaves a cell out."""
    cells = "".join(
        f'<row r="{i}">' + "".join(
            f'<c r="{chr(65 + j)}{i}" t="inlineStr"><is><t>{escape(v)}</t></is></c>'
            for j, v in enumerate(row) if v is not None) + "</row>"
        for i, row in enumerate(rows, 1))
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("_rels/.rels", f'<Relationships xmlns="{PACKAGE}"><Relationship Id="a" '
                   f'Type="{DOCS}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{DOCS}"><sheets>'
                   '<sheet name="S" sheetId="1" r:id="b"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PACKAGE}"><Relationship '
                   f'Id="b" Type="{DOCS}/worksheet" Target="worksheets/s.xml"/></Relationships>')
        z.writestr("xl/worksheets/s.xml",
                   f'<worksheet xmlns="{MAIN}"><sheetData>{cells}</sheetData></worksheet>')


def test_text_is_the_second_column_and_no_heading_is_lost(spark, tmp_path):
    write_workbook(tmp_path / "a.xlsx", [["Id", "content", "Outlet"], ["1", "first", "x"]])
    write_workbook(tmp_path / "b.xlsx", [["id", "Article text", "Note", "note"],
                                         ["2", "second", "n", "m"], ["3", None, None, None, "far"]])
    write_workbook(tmp_path / "c.xlsx", [["Id"], ["4", "no heading"]])
    df = ingest_article_workbooks(spark, str(tmp_path))
    rows = {r["Id"]: r.asDict() for r in df.collect()}
    assert {k: r["content"] for k, r in rows.items()} == {
        "1": "first", "2": "second", "3": None, "4": "no heading"}
    assert (rows["2"]["Note"], rows["2"]["note_2"]) == ("n", "m")
    assert rows["1"]["Outlet"] == "x" and rows["2"]["Outlet"] is None
    assert rows["3"]["column_5"] == "far" and rows["3"]["_row"] == 3


def test_column_names_are_unique():
    names = column_names({0: "A", 2: "a", 3: "content"}, 4, fixed={1: "content"})
    assert names == {0: "A", 1: "content", 2: "a_2", 3: "content_2", 4: "column_5"}
