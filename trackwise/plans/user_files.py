"""Jobs on files a user brings: article workbooks, description files and tracker workbooks.

Only the column a job needs is asked for. Every other column of the user's
files stays in the result under its own heading.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trackwise.config import LABELS, label_slug
from trackwise.functions.text import col_of, null_missing_tokens
from trackwise.operators import model as M
from trackwise.operators import prepare as P
from trackwise.operators import replies as RP
from trackwise.operators import scores as S
from trackwise.operators import triage as TR
from trackwise.plans.ingest import ingest_article_workbooks
from trackwise.plans.scores import RunInfo, kept_descriptions, write_report
from trackwise.session import new_run_dir
from trackwise.sources.csv import write_csv
from trackwise.sources.tables import read_table, reader_for
from trackwise.sources.workbooks import read_workbooks

log = logging.getLogger(__name__)


def triage_workbooks(spark: SparkSession, folder: str, replies: DataFrame,
                     out_dir: str | None = None, id_column: str = "article_id") -> DataFrame:
    """Triage the articles of a user's workbooks from recorded model replies.

    The text is the second column of each workbook. Writes ``enriched`` (every
    input column, blank and repeated headings included, plus six results) and
    ``pending`` (articles without a reply yet) under ``out_dir``, and returns
    the enriched rows as written. Replies are found by ``id_column``.
    """
    read = ingest_article_workbooks(spark, folder)
    P.require_columns(read, id_column)
    others = [c for c in read.columns if c.lower() not in (id_column.lower(), "content")]
    articles = read.select(col_of(id_column).try_cast("long").alias("article_id"), "content",
                           *[col_of(c) for c in others])
    base = out_dir or new_run_dir(spark, "triaged-workbooks")
    staged = TR.enrich_from_replies(articles, RP.replies_by_article(replies))
    finished = TR.finished(staged)
    finished.write.parquet(f"{base}/enriched")
    TR.pending_calls(staged).write.parquet(f"{base}/pending")
    return spark.read.schema(finished.schema).parquet(f"{base}/enriched")


def label_descriptions(spark: SparkSession, path: str, model: M.PresenceModel, model_path: str,
                       threshold: float = 0.5, out_dir: str | None = None,
                       run_at: dt.datetime | None = None, text: str = "Description",
                       removed: Observation | None = None) -> DataFrame:
    """Label the descriptions of a user's CSV file or workbook with the trained classifier.

    Writes ``Predictions`` (every input column as text plus decisions and
    confidences), ``Summary_Statistics``, ``Model_Info`` and
    ``Positive_Labels`` (a row for each predicted label) and returns the
    predictions as written. Rows with an empty description are left out;
    ``removed`` tells how many, as ``loaded`` and ``removed``.
    """
    if reader_for(path) not in ("csv", "xlsx"):
        raise ValueError(f"descriptions come as .csv or .xlsx, not {path}")
    table = read_table(spark, path, require=text)
    table = table.select(*[null_missing_tokens(c).alias(c) for c in table.columns])
    columns = table.columns
    text = next(c for c in columns if c.lower() == text.lower())
    removed = removed or Observation()
    kept = kept_descriptions(table, text, removed)
    scored = S.with_scores(M.score_texts(kept, model, text, "_scores"), scores="_scores",
                           threshold=threshold)
    info = RunInfo("user-file", "presence classifier", model_path, threshold, tuple(model.labels),
                   *[tuple(g) for g in model.groups.values()])
    base = out_dir or new_run_dir(spark, "labelled-file")
    written = write_report(S.prediction_columns(scored, model.labels, columns), info, threshold,
                           run_at or dt.datetime.now(), base)
    log.info("descriptions loaded and removed as empty: %s", removed.get)
    pairs = [(f"{label_slug(x)}_predicted", f"{label_slug(x)}_confidence") for x in model.labels]
    keys = [c for c in columns if c != text] or [text]
    S.positive_labels(written.select(*map(col_of, keys), F.array(*[p for p, _ in pairs]).alias(S.PRED),
                                     F.array(*[c for _, c in pairs]).alias(S.CONF)),
                      model.labels, *keys).write.parquet(f"{base}/Positive_Labels")
    return written


def prepare_tracker_workbooks(spark: SparkSession, folder: str, out_dir: str | None = None,
                              sheet: str = "Data", header_row: int = 5, first_column: str = "D",
                              labels: Sequence[str] = LABELS) -> DataFrame:
    """Turn tracker workbooks with their original headings into labelled training rows.

    Writes the prepared table as header CSV under the original headings and
    returns it. A field whose column a workbook lacks counts as empty there.
    """
    cells = read_workbooks(spark, folder, sheet=sheet, header_row=header_row,
                           usecols=f"{first_column}:", require=["Description"])
    prepared = P.prepare_training_table(cells.drop("_file", "_row"), "Description", labels)
    write_csv(prepared, out_dir or new_run_dir(spark, "tracker-csv"), quote_all=True)
    return prepared
