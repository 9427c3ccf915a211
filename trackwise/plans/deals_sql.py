"""DuckDB reference SQL for the deal history jobs (tests compare each job with it)."""

from __future__ import annotations

from trackwise.config import LABELS, MISSING_TOKENS, TICK_GROUPS, label_slug, tracker_column
from trackwise.plans.scores_sql import LATEST_SCORE_PER_ROW_SQL
from trackwise.plans.sqlbits import in_list, lit, prepared_tracker_sql, q, sigmoid, strip

AMOUNT = "Value (US$m)"


def _field(label: str) -> str:
    column, filled = q(tracker_column(label)), f"{q(label_slug(label) + '_label')} = 1"
    text = "NULL" if label == AMOUNT else strip(f"CAST({column} AS VARCHAR)")
    amount = column if label == AMOUNT else "NULL"
    return (f"SELECT deal_id, snapshot, entry_id, {lit(label)} AS label, {filled} AS filled, "
            f"CAST(CASE WHEN {filled} THEN {text} END AS VARCHAR) AS v, "
            f"CAST(CASE WHEN {filled} THEN {amount} END AS DOUBLE) AS usd, "
            "CAST(substr(snapshot, 3) AS INTEGER) * 10 + CAST(substr(snapshot, 1, 1) AS INTEGER) "
            "AS k FROM p")


FIELDS = (f"p AS ({prepared_tracker_sql(described=False)}), "
          f"f AS ({' UNION ALL '.join(map(_field, LABELS))})")

TRACKER_CHANGE_LOG_SQL = f"""
WITH {FIELDS},
versions AS (SELECT * FROM f QUALIFY row_number() OVER (
    PARTITION BY deal_id, snapshot, label ORDER BY entry_id DESC) = 1),
pairs AS (SELECT *, lag(snapshot) OVER w AS previous_snapshot, lag(filled) OVER w AS had,
    lag(v) OVER w AS old_value, lag(usd) OVER w AS old_usd_m
    FROM versions WINDOW w AS (PARTITION BY deal_id, label ORDER BY k))
SELECT deal_id, snapshot, label, previous_snapshot,
    CASE WHEN NOT had THEN 'filled' WHEN NOT filled THEN 'cleared' ELSE 'changed' END AS change,
    old_value, v AS new_value, old_usd_m, usd AS new_usd_m
FROM pairs WHERE previous_snapshot IS NOT NULL
    AND (old_value IS DISTINCT FROM v OR old_usd_m IS DISTINCT FROM usd)
"""

SUGGEST_MISSING_FIELDS_SQL = f"""
WITH {FIELDS},
latest AS ({LATEST_SCORE_PER_ROW_SQL}),
current AS (SELECT deal_id, entry_id, description FROM p QUALIFY row_number() OVER (
    PARTITION BY deal_id ORDER BY CAST(substr(snapshot, 3) AS INTEGER) DESC,
    CAST(substr(snapshot, 1, 1) AS INTEGER) DESC, entry_id DESC) = 1),
scored AS (SELECT c.deal_id, c.entry_id, s.run_id, unnest(r.label_columns) AS label,
    unnest(s.logits) AS logit
    FROM current c JOIN latest s ON s.target = 'tracker' AND s.row_id = c.entry_id
    JOIN (SELECT DISTINCT run_id, label_columns FROM model_runs) r ON r.run_id = s.run_id
    WHERE len(s.logits) = {len(LABELS)} AND c.description NOT IN {in_list(MISSING_TOKENS)}
    AND {strip('c.description')} <> '')
SELECT s.deal_id, s.label, s.entry_id, s.run_id, {sigmoid('s.logit')} AS confidence,
    (SELECT arg_max(h.snapshot, h.k) FROM f h WHERE h.deal_id = s.deal_id AND h.label = s.label
     AND h.filled AND h.k < f.k) AS last_filled
FROM scored s JOIN f ON f.entry_id = s.entry_id AND f.label = s.label
WHERE NOT f.filled AND NOT isnan(s.logit) AND {sigmoid('s.logit')} > 0.5
"""

_VERSION = "SELECT deal_id, snapshot, k"
TRACKER_MARKET_REPORT_SQL = f"""
WITH {FIELDS},
v AS (SELECT *, min(k) OVER (PARTITION BY deal_id) AS k0 FROM f QUALIFY row_number() OVER (
    PARTITION BY deal_id, snapshot, label ORDER BY entry_id DESC) = 1),
d AS ({_VERSION}, k0, 'All' AS dimension, CAST(NULL AS VARCHAR) AS value FROM v WHERE label = 'Region'
    UNION ALL {_VERSION}, k0, label, v FROM v
    WHERE label IN ('Region', 'Country', 'Industry', 'Vendor', 'Deal structure')
    UNION ALL {_VERSION}, k0, label, unnest(CASE WHEN v IS NULL THEN [NULL] ELSE string_split(v, ', ') END)
    FROM v WHERE label IN {in_list(TICK_GROUPS)}),
g AS (SELECT d.snapshot, d.k, dimension, value, count(*) AS deals,
    count(*) FILTER (WHERE d.k = k0) AS new_deals, count(usd) AS priced_deals, sum(usd) AS total_usd_m
    FROM d JOIN (SELECT deal_id, snapshot, usd FROM v WHERE label = {lit(AMOUNT)}) USING (deal_id, snapshot)
    GROUP BY ALL),
s AS (SELECT k, lag(k) OVER (ORDER BY k) AS before FROM (SELECT DISTINCT k FROM v))
SELECT g.snapshot, g.dimension, g.value, g.deals, g.new_deals, coalesce(p.deals, 0) AS previous_deals,
    g.priced_deals, g.total_usd_m
FROM g JOIN s USING (k) LEFT JOIN g AS p ON p.k = s.before AND p.dimension = g.dimension
    AND p.value IS NOT DISTINCT FROM g.value
"""
