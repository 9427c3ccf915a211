"""DuckDB reference SQL for the jobs over recorded model runs (default run, 0.5)."""

from __future__ import annotations

from trackwise.config import LABELS, label_slug
from trackwise.plans.sqlbits import WS, lit, prepared_tracker_sql, q, sigmoid

RUN = "r2025q1-base"
N = len(LABELS)


def _scores(target: str, run: str = RUN) -> str:
    return (f"(SELECT DISTINCT run_id, row_id, logits FROM model_scores WHERE run_id = {lit(run)} "
            f"AND target = {lit(target)} AND logits IS NOT NULL AND len(logits) = {N})")


def _conf(i: int) -> str:
    return sigmoid(f"logits[{i + 1}]")


def _pred(i: int, threshold: str = "0.5") -> str:
    c = _conf(i)
    return f"(CASE WHEN isnan({c}) THEN 0 WHEN {c} > {threshold} THEN 1 ELSE 0 END)"


def _prediction_select(keep: str) -> str:
    pairs = ", ".join(f"CAST({_pred(i)} AS INTEGER) AS {q(label_slug(lb) + '_predicted')}, "
                      f"{_conf(i)} AS {q(label_slug(lb) + '_confidence')}"
                      for i, lb in enumerate(LABELS))
    conf_list = "[" + ", ".join(_conf(i) for i in range(N)) + "]"
    finite = f"list_filter({conf_list}, lambda x: NOT isnan(x))"
    total = " + ".join(_pred(i) for i in range(N))
    names = ", ".join(f"CASE WHEN {_pred(i)} = 1 THEN {lit(lb)} END" for i, lb in enumerate(LABELS))
    return (f"SELECT {keep}, {pairs}, CAST({total} AS INTEGER) AS total_predicted_labels, "
            f"list_max({finite}) AS max_confidence, list_avg({finite}) AS avg_confidence, "
            f"coalesce(nullif(concat_ws('; ', {names}), ''), 'None') AS predicted_labels_summary")


PREDICT_FROM_RUN_SCORES_SQL = (
    f"{_prediction_select('i.desc_id, i.description, i.source, i.batch_id, i.submitted_at')} "
    f"FROM incoming_descriptions i JOIN {_scores('incoming')} s ON s.row_id = i.desc_id "
    f"WHERE i.description IS NOT NULL AND trim(i.description, {WS}) <> ''")

RESCORE_TRACKER_ROWS_SQL = (
    f"{_prediction_select('p.entry_id, p.description')} FROM ({prepared_tracker_sql()}) p "
    f"JOIN {_scores('tracker')} s ON s.row_id = p.entry_id WHERE trim(p.description, {WS}) <> ''")

_PRED = f"({PREDICT_FROM_RUN_SCORES_SQL})"


def _per_label(body: str) -> str:
    return " UNION ALL ".join(body.format(i=i + 1, label=lit(lb), p=q(label_slug(lb) + "_predicted"),
                                          c=q(label_slug(lb) + "_confidence"))
                              for i, lb in enumerate(LABELS))


def _finite(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END"


POSITIVE_LABEL_ROWS_SQL = (
    f"WITH p AS {_PRED} " + _per_label(
        "SELECT desc_id, {label} AS label, {i} AS position, {c} AS confidence FROM p WHERE {p} = 1"))

PREDICTION_REPORT_SQL = (
    f"WITH p AS {_PRED} SELECT Label, Predicted_Count, Total_Descriptions, "
    f"round_even(Predicted_Count * 100.0 / Total_Descriptions, 2) AS Prediction_Rate_pct, "
    f"round_even(a, 4) AS Avg_Confidence, round_even(x, 4) AS Max_Confidence, "
    f"round_even(m, 4) AS Min_Confidence FROM (" + _per_label(
        "SELECT {label} AS Label, CAST(sum({p}) AS BIGINT) AS Predicted_Count, "
        "count(*) AS Total_Descriptions, avg(" + _finite("{c}") + ") AS a, max("
        + _finite("{c}") + ") AS x, min(" + _finite("{c}") + ") AS m FROM p") + ")")

RUN_TOTALS_SQL = (
    f"SELECT count(*) AS descriptions, round_even(avg(total_predicted_labels), 1) "
    f"AS avg_labels_per_description, round_even(avg({_finite('avg_confidence')}), 3) "
    f"AS avg_confidence FROM {_PRED}")

PREDICTION_RATES_BY_SOURCE_SQL = (
    f"WITH p AS {_PRED} " + _per_label(
        "SELECT source, {label} AS label, count(*) AS rows, CAST(sum({p}) AS BIGINT) AS predicted, "
        "sum({p}) / count(*) AS rate FROM p GROUP BY source"))

PREVIEW_PREDICTIONS_SQL = (
    f"SELECT desc_id, CASE WHEN length(description) > 100 THEN substr(description, 1, 100) || '...' "
    f"ELSE description END AS description, predicted_labels_summary, max_confidence "
    f"FROM {_PRED} ORDER BY desc_id LIMIT 3")

_INFO_ROWS = [("Model Information", "''"), ("Model Name", "r.model_name"),
              ("Model Path", "r.model_path"), ("Number of Labels", lit(str(N))), ("", "''"),
              ("Prediction Settings", "''"), ("Confidence Threshold", lit("0.5")),
              ("Number of Descriptions Processed", "CAST(n.n AS VARCHAR)"),
              ("Prediction Date", lit("2025-07-01 00:00:00")), ("", "''"), ("Labels Used", "''")]

MODEL_INFO_TABLE_SQL = (
    f"WITH n AS (SELECT count(*) AS n FROM {_PRED}), r AS (SELECT * FROM model_runs WHERE run_id = "
    f"{lit(RUN)}) " + " UNION ALL ".join(
        f"SELECT {i + 1} AS position, {lit(p)} AS Parameter, {v} AS Value FROM n, r"
        for i, (p, v) in enumerate(_INFO_ROWS)) + " UNION ALL " + " UNION ALL ".join(
        f"SELECT {12 + i} AS position, {lit(f'Label {i + 1}')}, r.label_columns[{i + 1}] FROM r"
        for i in range(N)))

# --------------------------------------------------------------------------- checks

QUARANTINE_INVALID_SCORES_SQL = (
    "WITH u AS (SELECT DISTINCT * FROM model_scores), c AS (SELECT u.*, CASE "
    "WHEN run_id NOT IN (SELECT run_id FROM model_runs) THEN 'unknown_run' "
    "WHEN target NOT IN ('tracker', 'incoming') THEN 'bad_target' "
    "WHEN (target = 'tracker' AND row_id NOT IN (SELECT entry_id FROM tracker_rows)) OR "
    "(target = 'incoming' AND row_id NOT IN (SELECT desc_id FROM incoming_descriptions)) "
    "THEN 'unknown_row' WHEN logits IS NULL THEN 'null_logits' "
    f"WHEN len(logits) <> {N} THEN 'wrong_length' "
    "WHEN len(list_filter(logits, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'non_finite' END AS reason "
    "FROM u) SELECT run_id, target, row_id, scored_at, reason FROM c WHERE reason IS NOT NULL")

LATEST_SCORE_PER_ROW_SQL = (
    "WITH u AS (SELECT DISTINCT s.*, r.trained_at FROM model_scores s JOIN model_runs r USING (run_id)) "
    "SELECT target, row_id, run_id, scored_at, logits, runs FROM (SELECT *, row_number() OVER "
    "(PARTITION BY target, row_id ORDER BY scored_at DESC, trained_at DESC, run_id DESC) AS rn, "
    "count(*) OVER (PARTITION BY target, row_id) AS runs FROM u) WHERE rn = 1")

# --------------------------------------------------------------------------- metrics

_TRUTH = (
    f"WITH p AS MATERIALIZED ({prepared_tracker_sql()}), "
    f"s AS MATERIALIZED (SELECT DISTINCT run_id, row_id, logits FROM model_scores "
    f"WHERE target = 'tracker' AND logits IS NOT NULL AND len(logits) = {N} "
    f"AND run_id IN (SELECT run_id FROM model_runs)), "
    f"long AS MATERIALIZED (" + " UNION ALL ".join(
        f"SELECT s.run_id, s.row_id, {i} AS o, {lit(lb)} AS label, {sigmoid(f'logits[{i + 1}]')} AS c, "
        f"p.{q(label_slug(lb) + '_label')} AS t FROM s JOIN p ON s.row_id = p.entry_id"
        for i, lb in enumerate(LABELS)) + ")")


def _counts(threshold: str = "0.5") -> str:
    p = f"(NOT isnan(c) AND c > {threshold})"
    return (f"count(*) FILTER (WHERE {p} AND t = 1) AS tp, "
            f"count(*) FILTER (WHERE {p} AND t = 0) AS fp, "
            f"count(*) FILTER (WHERE NOT {p} AND t = 1) AS fn")


def _prf(tp: str = "tp", fp: str = "fp", fn: str = "fn") -> str:
    return (f"CASE WHEN {tp} + {fp} = 0 THEN 0.0 ELSE {tp} / ({tp} + {fp}) END AS precision, "
            f"CASE WHEN {tp} + {fn} = 0 THEN 0.0 ELSE {tp} / ({tp} + {fn}) END AS recall, "
            f"CASE WHEN 2 * {tp} + {fp} + {fn} = 0 THEN 0.0 ELSE 2 * {tp} / (2 * {tp} + {fp} + {fn}) "
            f"END AS f1")


COMPARE_RUN_METRICS_SQL = (
    f"{_TRUTH} SELECT run_id, label, rows, tp, fp, fn, {_prf()} FROM (SELECT run_id, label, "
    f"count(*) AS rows, {_counts()} FROM long GROUP BY run_id, label)")

_THRESHOLDS = "[" + ", ".join(str(round(0.05 * k, 2)) for k in range(1, 20)) + "]"
_P_TH = "(NOT isnan(c) AND c > th)"

THRESHOLD_SWEEP_SQL = (
    f"{_TRUTH} SELECT th::DOUBLE AS threshold, label, tp, fp, fn, {_prf()} FROM (SELECT th, label, "
    f"count(*) FILTER (WHERE {_P_TH} AND t = 1) AS tp, "
    f"count(*) FILTER (WHERE {_P_TH} AND t = 0) AS fp, "
    f"count(*) FILTER (WHERE NOT {_P_TH} AND t = 1) AS fn "
    f"FROM long, (SELECT unnest({_THRESHOLDS}) AS th) WHERE run_id = {lit(RUN)} GROUP BY th, label)")

# Macro means add the per-label values in label order, as the job does, so
# the two agree to the last bit.
EVALUATE_RUN_SCORES_SQL = (
    f"{_TRUTH}, per AS (SELECT o, label, {_prf()} FROM (SELECT o, label, {_counts()} FROM long "
    f"WHERE run_id = {lit(RUN)} GROUP BY o, label)), "
    f"rowwise AS (SELECT row_id, bool_and((NOT isnan(c) AND c > 0.5) = (t = 1)) AS ok FROM long "
    f"WHERE run_id = {lit(RUN)} GROUP BY row_id), "
    f"ex AS (SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE ok) / count(*) END "
    f"AS v FROM rowwise) "
    f"SELECT 'macro_precision' AS metric, coalesce(list_reduce(list(precision ORDER BY o), lambda a, b: a + b) / {N}, 0.0) AS value FROM per "
    f"UNION ALL SELECT 'macro_recall', coalesce(list_reduce(list(recall ORDER BY o), lambda a, b: a + b) / {N}, 0.0) FROM per "
    f"UNION ALL SELECT 'macro_f1', coalesce(list_reduce(list(f1 ORDER BY o), lambda a, b: a + b) / {N}, 0.0) FROM per "
    f"UNION ALL SELECT 'exact_match_accuracy', v FROM ex "
    f"UNION ALL SELECT label || '_precision', precision FROM per "
    f"UNION ALL SELECT label || '_recall', recall FROM per "
    f"UNION ALL SELECT label || '_f1', f1 FROM per")
