"""Shared fragments for the DuckDB reference SQL kept beside each job.

The reference SQL states what a job returns in a second engine, so tests can
compare the two. These helpers spell the library's text rules in DuckDB.
"""

from __future__ import annotations

from collections.abc import Iterable

from trackwise.config import LABELS, MISSING_TOKENS, TICK_GROUPS, label_slug, tracker_column
from trackwise.functions.text import WHITESPACE

# The 29 Unicode whitespace characters as a DuckDB string expression.
WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def q(name: str) -> str:
    """A quoted identifier."""
    return '"' + name.replace('"', '""') + '"'


def lit(text: str) -> str:
    """A quoted string literal."""
    return "'" + text.replace("'", "''") + "'"


def in_list(values: Iterable[str]) -> str:
    return "(" + ", ".join(lit(v) for v in values) + ")"


def strip(expr: str) -> str:
    return f"trim({expr}, {WS})"


def tick(expr: str) -> str:
    v = strip(f"CAST({expr} AS VARCHAR)")
    return (f"CASE WHEN {v} IN ('True', 'true') OR (regexp_full_match({v}, '{NUMBER}') "
            f"AND TRY_CAST({v} AS DOUBLE) = 1) THEN 1 ELSE 0 END")


def present_text(expr: str) -> str:
    return (f"CASE WHEN {expr} IS NOT NULL AND {expr} NOT IN {in_list(MISSING_TOKENS)} "
            f"AND {strip(expr)} <> '' THEN 1 ELSE 0 END")


def prepared_tracker_sql(source: str = "tracker_rows", described: bool = True) -> str:
    """The prepared tracker (ticks, rebuilt groups, 18 labels) as a SELECT.

    Unless ``described`` is false, rows without a description are left out.
    """
    tick_cols = [tracker_column(t) for ticks in TICK_GROUPS.values() for t in ticks]
    ticked = ", ".join(f"{tick(q(c))} AS {q(c)}" for c in tick_cols)
    groups = []
    for group, ticks in TICK_GROUPS.items():
        parts = ", ".join(f"CASE WHEN {tick(q(tracker_column(t)))} = 1 THEN {lit(t)} END"
                          for t in ticks)
        groups.append(f"concat_ws(', ', {parts}) AS {q(tracker_column(group))}")
    base = f"SELECT * REPLACE ({ticked}, {', '.join(groups)}) FROM {source}"
    if described:
        base += (f" WHERE description IS NOT NULL "
                 f"AND description NOT IN {in_list(MISSING_TOKENS)}")
    labels = []
    for label in LABELS:
        col = q(tracker_column(label))
        if label == "Value (US$m)":
            expr = f"CASE WHEN {col} IS NOT NULL AND NOT isnan({col}) THEN 1 ELSE 0 END"
        elif label == "Date":
            expr = f"CASE WHEN {col} IS NOT NULL THEN 1 ELSE 0 END"
        else:
            expr = present_text(col)
        labels.append(f"{expr} AS {q(label_slug(label) + '_label')}")
    return f"SELECT *, {', '.join(labels)} FROM ({base})"


def sigmoid(expr: str) -> str:
    """1 / (1 + e^-x) with NaN kept and infinities sent to 0 and 1."""
    return (f"(CASE WHEN isnan({expr}) THEN {expr} WHEN {expr} = 'inf'::DOUBLE THEN 1.0 "
            f"WHEN {expr} = '-inf'::DOUBLE THEN 0.0 WHEN -{expr} > 700 THEN 0.0 "
            f"ELSE 1.0 / (1.0 + exp(-{expr})) END)")


def bucket(salt: str, id_expr: str) -> str:
    return f"('0x' || substr(md5({lit(salt)} || ':' || CAST({id_expr} AS VARCHAR)), 1, 8))::BIGINT"
