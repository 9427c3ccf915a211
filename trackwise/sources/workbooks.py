"""Read a folder of XLSX workbooks into one table, decoding files on executors.

Files are read by Spark's ``binaryFile`` source (so any Hadoop file system
works), spread one file per task, and decoded with the standard library's
``zipfile`` and streaming XML parser inside ``mapInPandas``. Every cell is
emitted as text exactly as stored (shared or inline strings, numbers as
written, booleans as TRUE/FALSE); empty cells are null. Each output row
carries its file name (``_file``) and 1-based sheet row (``_row``).

Every file is mapped by its own headings, so files may order columns
differently. Unless ``columns`` names the headings to read, decoded rows are
written once with their headings, and the result has the columns of all files.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from xml.etree.ElementTree import iterparse

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackwise.session import new_run_dir, ship_package

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Rows handed to Arrow at a time, so a large sheet never sits whole in memory.
BATCH_ROWS = 10_000


def column_index(letters: str) -> int:
    """0-based index of a column name: 'A' -> 0, 'D' -> 3, 'AW' -> 48."""
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _cell_ref(ref: str) -> tuple[int, int]:
    m = re.match(r"([A-Za-z]+)(\d+)", ref)
    if not m:
        raise ValueError(f"bad cell reference {ref!r}")
    return column_index(m.group(1)), int(m.group(2))


_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def unescape_text(text: str) -> str:
    """Decode the _xHHHH_ escapes spreadsheet writers use for control characters."""
    if "_x" not in text:
        return text
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    name = "xl/sharedStrings.xml"
    if name not in zf.namelist():
        return []
    out: list[str] = []
    with zf.open(name) as fh:
        for _, el in iterparse(fh, events=("end",)):
            if el.tag == MAIN_NS + "si":
                out.append(unescape_text("".join(t.text or "" for t in el.iter(MAIN_NS + "t"))))
                el.clear()
    return out


def _sheet_path(zf: zipfile.ZipFile, sheet: int | str) -> str:
    """Zip member of a sheet chosen by 0-based position or by name."""
    with zf.open("xl/workbook.xml") as fh:
        sheets = [(s.get("name"), s.get(REL_NS + "id"))
                  for _, s in iterparse(fh) if s.tag == MAIN_NS + "sheet"]
    with zf.open("xl/_rels/workbook.xml.rels") as fh:
        targets = {r.get("Id"): r.get("Target") for _, r in iterparse(fh)
                   if r.tag == PKG_REL_NS + "Relationship"}
    if isinstance(sheet, int):
        if sheet >= len(sheets):
            raise ValueError(f"workbook has {len(sheets)} sheets, not {sheet + 1}")
        rid = sheets[sheet][1]
    else:
        found = [rid for name, rid in sheets if name == sheet]
        if not found:
            raise ValueError(f"workbook has no sheet {sheet!r}; sheets: {[n for n, _ in sheets]}")
        rid = found[0]
    target = targets[rid]
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join("xl", target))


def iter_sheet_rows(content: bytes, sheet: int | str = 0) -> Iterator[tuple[int, dict[int, str]]]:
    """(1-based row number, {0-based column: text}) for every row that has cells."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = _shared_strings(zf)
        with zf.open(_sheet_path(zf, sheet)) as fh:
            row_no, cells, next_row = 0, {}, 1
            for event, el in iterparse(fh, events=("start", "end")):
                tag = el.tag
                if event == "start":
                    if tag == MAIN_NS + "row":
                        r = el.get("r")
                        row_no = int(r) if r else next_row
                        cells = {}
                    continue
                if tag == MAIN_NS + "c":
                    ref = el.get("r")
                    col = _cell_ref(ref)[0] if ref else (max(cells) + 1 if cells else 0)
                    kind = el.get("t", "n")
                    if kind == "inlineStr":
                        is_el = el.find(MAIN_NS + "is")
                        value = (unescape_text("".join(t.text or "" for t in is_el.iter(MAIN_NS + "t")))
                                 if is_el is not None else None)
                    else:
                        v = el.find(MAIN_NS + "v")
                        raw = v.text if v is not None else None
                        if raw is None:
                            value = None
                        elif kind == "s":
                            value = shared[int(raw)]
                        elif kind == "str":
                            value = unescape_text(raw)
                        elif kind == "b":
                            value = "TRUE" if raw.strip() in ("1", "true") else "FALSE"
                        else:
                            value = raw
                    if value is not None and value != "":
                        cells[col] = value
                    el.clear()
                elif tag == MAIN_NS + "row":
                    yield row_no, cells
                    next_row = row_no + 1
                    el.clear()


def _usecols(usecols: str | None) -> tuple[int, int | None]:
    if not usecols:
        return 0, None
    first, _, last = usecols.partition(":")
    return column_index(first), (column_index(last) if last else None)


def column_names(header: dict[int, str], upto: int, first: int = 0,
                 fixed: Mapping[int, str] | None = None) -> dict[int, str]:
    """A name for every column from ``first`` to ``upto``, each different whatever the case.

    ``fixed`` names columns by position. Columns without a heading are called
    column_N; a repeated heading gets a number behind it.
    """
    fixed = fixed or {}
    names = {c: n for c, n in fixed.items() if first <= c <= upto}
    taken = {"_file", "_row", *(n.lower() for n in fixed.values())}
    for c in range(first, upto + 1):
        if c in names:
            continue
        base = name = header.get(c, "").strip() or f"column_{c + 1}"
        number = 2
        while name.lower() in taken:
            name, number = f"{base}_{number}", number + 1
        taken.add(name.lower())
        names[c] = name
    return names


def _all_columns_decoder(sheet: int | str, header_row: int, usecols: str | None,
                         fixed: Mapping[int, str]):
    """Rows as heading-to-cell maps, and per file one header row that maps names to positions."""
    first, last = _usecols(usecols)

    def frame(name: str, rows: list[tuple[int, dict]]) -> pd.DataFrame:
        return pd.DataFrame({"_file": name, "_row": [r for r, _ in rows],
                             "cells": [c for _, c in rows]})

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                file_name, header, names, rows = posixpath.basename(path), {}, {}, []
                for row_no, cells in iter_sheet_rows(bytes(content), sheet):
                    if row_no < header_row:
                        continue
                    cells = {c: v for c, v in cells.items()
                             if c >= first and (last is None or c <= last)}
                    if row_no == header_row:
                        header = cells
                    # Cells may lie behind the last heading.
                    if max(cells, default=-1) > max(names, default=-1):
                        names = column_names(header, max(cells), first, fixed)
                    if row_no > header_row:
                        rows.append((row_no, {names[c]: v for c, v in cells.items()}))
                    if len(rows) >= BATCH_ROWS:
                        yield frame(file_name, rows)
                        rows = []
                yield frame(file_name, [*rows, (header_row, {n: str(c) for c, n in names.items()})])

    return decode


def _decoder(names: Sequence[str], sheet: int | str, header_row: int, usecols: str | None):
    first, last = _usecols(usecols)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                file_name = posixpath.basename(path)
                position: dict[str, int] = {}
                out: dict[str, list] = {"_file": [], "_row": [], **{n: [] for n in names}}
                for row_no, cells in iter_sheet_rows(bytes(content), sheet):
                    if row_no < header_row:
                        continue
                    if row_no == header_row:
                        for c, text in cells.items():
                            if c >= first and (last is None or c <= last) and text in names:
                                position.setdefault(text, c)
                        continue
                    out["_file"].append(file_name)
                    out["_row"].append(row_no)
                    for n in names:
                        c = position.get(n)
                        out[n].append(cells.get(c) if c is not None else None)
                    if len(out["_row"]) >= BATCH_ROWS:
                        yield pd.DataFrame(out)
                        out = {k: [] for k in out}
                if out["_row"]:
                    yield pd.DataFrame(out)

    return decode


def _spread_files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """Path and content of every workbook, dealt to as many tasks as there are files.

    A hash of the path names the task, so the contents are read once, without
    a pass that samples them.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option(
        "recursiveFileLookup", "true").load(path)
    n = len(files.inputFiles())
    if n == 0:
        raise FileNotFoundError(f"no workbook files under {path}")
    task = F.pmod(F.xxhash64("path"), F.lit(n)).cast("int")
    return files.select("path", "content").repartitionById(n, task)


def _reject_incomplete(rows: DataFrame, header_row: int, min_columns: int,
                       require: Sequence[str]) -> None:
    """Raise if a workbook has too few columns or lacks a required heading."""
    headings = F.transform(F.map_keys("cells"), lambda h: F.lower(F.btrim(h)))
    lacking = [~F.array_contains(headings, name.lower()) for name in require]
    wrong = F.size("cells") < min_columns
    for lacks in lacking:
        wrong = wrong | lacks
    found = rows.where((F.col("_row") == header_row) & wrong).select("_file").limit(5).collect()
    if found:
        needs = f"at least {min_columns} columns" + (f" and headings {list(require)}" if require else "")
        raise ValueError(f"workbooks need {needs}; not so: {sorted(r[0] for r in found)}")


def read_workbooks(spark: SparkSession, path: str, sheet: int | str = 0, header_row: int = 1,
                   usecols: str | None = None, columns: Sequence[str] | None = None,
                   glob: str = "*.[xX][lL][sS][xX]", fixed: Mapping[int, str] | None = None,
                   min_columns: int = 0, require: Sequence[str] = ()) -> DataFrame:
    """All data rows of one sheet of every workbook under ``path``, as text.

    ``sheet`` is a 0-based position or a sheet name; ``header_row`` is the
    1-based row holding the column names; ``usecols`` limits the columns to
    a range such as 'D:AW'. Rows above the header and cells outside the
    range are skipped while decoding.

    With ``columns``, only those headings are read. Without, every column of
    every file is kept: the result has the union of all files' headings, in
    the order of their positions. ``fixed`` then names columns by 0-based
    position, whatever their headings, and a workbook with fewer than
    ``min_columns`` columns or without a heading in ``require`` is an error.
    """
    ship_package(spark)
    files = _spread_files(spark, path, glob)
    if columns is not None:
        names = list(columns)
        schema = T.StructType([T.StructField("_file", T.StringType()),
                               T.StructField("_row", T.IntegerType())]
                              + [T.StructField(n, T.StringType()) for n in names])
        return files.mapInPandas(_decoder(names, sheet, header_row, usecols), schema)
    decoded = new_run_dir(spark, "workbook-rows")
    files.mapInPandas(_all_columns_decoder(sheet, header_row, usecols, fixed or {}),
                      "_file string, _row int, cells map<string, string>").write.parquet(decoded)
    rows = spark.read.parquet(decoded)
    if min_columns or require:
        _reject_incomplete(rows, header_row, min_columns, require)
    found = (rows.where(F.col("_row") == header_row).select(F.explode("cells").alias("name", "at"))
             .groupBy("name").agg(F.min(F.col("at").cast("int")).alias("at"))
             .orderBy("at", "name").collect())
    # Headings that differ in case only are one column.
    spellings: dict[str, list[str]] = {}
    for r in found:
        spellings.setdefault(r["name"].lower(), []).append(r["name"])
    return rows.where(F.col("_row") > header_row).select("_file", "_row", *[
        F.coalesce(*[F.element_at("cells", F.lit(n)) for n in same]).alias(same[0])
        for same in spellings.values()])


def text_columns(df: DataFrame, timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> DataFrame:
    """Every column as text; timestamps in a fixed format, dates as yyyy-MM-dd."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            out.append(F.date_format(c, timestamp_format).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            out.append(F.date_format(c, "yyyy-MM-dd").alias(f.name))
        else:
            out.append(c.cast("string").alias(f.name))
    return df.select(*out)
