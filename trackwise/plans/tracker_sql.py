"""DuckDB reference SQL for the tracker jobs (tests compare each job with it)."""

from __future__ import annotations

from trackwise.config import LABELS, MISSING_TOKENS, label_slug
from trackwise.plans.sqlbits import bucket, in_list, lit, prepared_tracker_sql, q, strip

PREPARED = prepared_tracker_sql()


def _label_rows(select_from: str, keys: str = "") -> str:
    parts = []
    for i, label in enumerate(LABELS):
        col = q(label_slug(label) + "_label")
        parts.append(f"SELECT {keys}{lit(label)} AS label, {i + 1} AS position, "
                     f"CAST(sum({col}) AS BIGINT) AS positives, count(*) AS total "
                     f"FROM {select_from}" + (f" GROUP BY {keys.rstrip(', ')}" if keys else ""))
    return " UNION ALL ".join(parts)


PREPARE_TRAINING_TABLE_SQL = PREPARED

TRACKER_LABEL_DISTRIBUTION_SQL = (
    f"WITH p AS ({PREPARED}) SELECT label, CAST(position AS INTEGER) AS position, positives, "
    f"CAST(total AS BIGINT) AS total, round_even(positives * 100.0 / total, 1) AS pct "
    f"FROM ({_label_rows('p')})")

TRACKER_ROW_ACCOUNTING_SQL = (
    f"SELECT count(*) AS rows_loaded, "
    f"count(*) FILTER (WHERE description IS NULL OR description IN {in_list(MISSING_TOKENS)}) "
    f"AS removed_empty, "
    f"count(*) FILTER (WHERE NOT (description IS NULL OR description IN {in_list(MISSING_TOKENS)})) "
    f"AS kept, "
    f"count(*) FILTER (WHERE NOT (description IS NULL OR description IN {in_list(MISSING_TOKENS)}) "
    f"AND {strip('description')} = '') AS kept_blank FROM tracker_rows")

LABEL_RATES_BY_SNAPSHOT_SQL = (
    f"WITH p AS ({PREPARED}) SELECT snapshot, label, CAST(total AS BIGINT) AS rows, positives, "
    f"positives / total AS rate FROM ({_label_rows('p', 'snapshot, ')})")

TRAIN_VAL_SPLIT_SQL = (
    f"WITH p AS ({PREPARED}) SELECT entry_id, CASE WHEN {bucket('42', 'entry_id')} < "
    f"{int(0.2 * 2 ** 32)} THEN 'validation' ELSE 'train' END AS split FROM p")

_SNAP_KEY = ("CAST(substr(snapshot, 3) AS INTEGER) * 10 + CAST(substr(snapshot, 1, 1) AS INTEGER)")

UPSERT_TRACKER_SNAPSHOTS_SQL = (
    f"WITH r AS (SELECT *, {_SNAP_KEY} AS k FROM tracker_rows), "
    f"h AS (SELECT deal_id, arg_min(snapshot, k) AS first_snapshot, "
    f"count(DISTINCT snapshot) AS n_snapshots FROM r GROUP BY deal_id), "
    f"l AS (SELECT * EXCLUDE (rn, k) FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY deal_id ORDER BY k DESC, entry_id DESC) AS rn FROM r) WHERE rn = 1) "
    f"SELECT l.*, h.first_snapshot, h.n_snapshots FROM l JOIN h USING (deal_id)")

PREVIEW_TRAINING_ROWS_SQL = f"SELECT * FROM ({PREPARED}) ORDER BY entry_id LIMIT 10"
