"""Header CSV with spreadsheet semantics: quoted multi-line fields, missing tokens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackwise.config import MISSING_TOKENS
from trackwise.functions.text import col_of


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | None = None,
             missing_tokens: bool = True, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Read header CSV files; every field may be quoted and span lines.

    Cells are read as text first, so a missing token such as 'NA' in a
    numeric column becomes null instead of failing the whole record. String
    cells equal to a missing token (exactly, blanks and case included) become
    null unless ``missing_tokens`` is off; nothing is trimmed. With a schema,
    columns are then cast by name, and a NaN double becomes null.

    Multi-line records make a file unsplittable, so parallelism is one task
    per file: write exports as many moderate files, not one huge one.
    """
    raw = (spark.read.option("header", True).option("multiLine", True)
           .option("quote", '"').option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("inferSchema", False).option("mode", "FAILFAST")
           .csv(path if isinstance(path, str) else list(path)))
    cleaned = raw
    if missing_tokens:
        cleaned = raw.select(*[F.when(col_of(c).isin(list(tokens)), F.lit(None).cast("string"))
                               .otherwise(col_of(c)).alias(c) for c in raw.columns])
    if schema is None:
        return cleaned
    out = []
    for field in schema.fields:
        c = col_of(field.name)
        if isinstance(field.dataType, T.StringType):
            out.append(c.alias(field.name))
            continue
        typed = c.try_cast(field.dataType)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            typed = F.when(F.isnan(typed), F.lit(None).cast(field.dataType)).otherwise(typed)
        out.append(typed.alias(field.name))
    return cleaned.select(*out)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", quote_all: bool = False) -> str:
    """Write header CSV without an index; values are never trimmed.

    Quotes inside values are doubled and fields with line breaks quoted, so
    :func:`read_csv` reads every record back whole.
    """
    (df.write.mode(mode).option("header", True).option("quote", '"').option("escape", '"')
     .option("quoteAll", quote_all)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd")
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .csv(path))
    return path
