"""Ingest jobs: article and tracker workbooks, tracker CSV exports, tables by extension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackwise.config import TRACKER_SCHEMA, schema_names
from trackwise.operators.prepare import require_columns
from trackwise.sources.csv import read_csv
from trackwise.sources.tables import read_table, reader_for
from trackwise.sources.workbooks import read_workbooks, text_columns

TRACKER_COLUMNS = schema_names(TRACKER_SCHEMA)


def ingest_article_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """First sheet of every article workbook, header on row 1, all cells as text.

    The article text is the second column of each file by position, whatever
    its heading, and is returned as ``content``. Other columns keep their
    headings; a heading that only some files have is null for the rest.
    """
    return read_workbooks(spark, folder, sheet=0, header_row=1, fixed={1: "content"}, min_columns=2)


def ingest_tracker_sheets(spark: SparkSession, folder: str,
                          columns: Sequence[str] = TRACKER_COLUMNS, first_column: str = "D",
                          sheet: str = "Data", header_row: int = 5) -> DataFrame:
    """Sheet 'Data' of every tracker workbook: headings on row 5, data from column D.

    Only the named columns are returned; other sheets, title rows and filler
    columns are skipped while decoding.
    """
    return read_workbooks(spark, folder, sheet=sheet, header_row=header_row,
                          usecols=f"{first_column}:", columns=list(columns))


def read_tracker_csv(spark: SparkSession, path: str | Sequence[str],
                     missing_tokens: bool = True) -> DataFrame:
    """Tracker CSV exports with the tracker schema; missing tokens become null."""
    return read_csv(spark, path, T._parse_datatype_string(TRACKER_SCHEMA), missing_tokens)


def load_by_extension(spark: SparkSession, paths: Sequence[str],
                      require: str = "description") -> DataFrame:
    """Load each path with the reader its extension names and stack them as text.

    Every extension is checked before anything is read, so one unknown
    format rejects the whole request; each table must have ``require``.
    ``format`` names the reader used.
    """
    formats = [reader_for(p) for p in paths]
    tables = []
    for path, fmt in zip(paths, formats):
        df = text_columns(read_table(spark, path, require=require))
        tables.append(df.withColumn("format", F.lit(fmt)))
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


__all__ = ["ingest_article_workbooks", "ingest_tracker_sheets", "read_tracker_csv",
           "load_by_extension", "require_columns"]
