"""DuckDB reference SQL for the article and reply jobs."""

from __future__ import annotations

from trackwise import config as C
from trackwise.functions.text import WHITESPACE
from trackwise.plans.sqlbits import WS, lit

# Unicode whitespace as an RE2 character class.
WS_RE = "[" + "".join(f"\\x{{{ord(c):04x}}}" for c in WHITESPACE) + "]"

UNIQUE_REPLIES = "(SELECT DISTINCT * FROM model_replies)"
ORDER = "attempt DESC, replied_at DESC, reply_id DESC"


def _capture(text: str, field: str) -> str:
    pattern = lit(field + ":" + WS_RE + "*([^\\n]*)")
    return (f"CASE WHEN regexp_matches({text}, {pattern}) "
            f"THEN trim(regexp_extract({text}, {pattern}, 1), {WS}) END")


def _relevance(text: str) -> str:
    pattern = lit("Relevance:" + WS_RE + "*([YN])")
    return f"coalesce(nullif(regexp_extract({text}, {pattern}, 1), ''), 'N')"


def _topic(text: str) -> str:
    line = f"lower({_capture(text, 'Topic Category')})"
    branches = " ".join(f"WHEN {line} LIKE {lit('%' + needle + '%')} THEN {lit(name)}"
                        for needle, name in C.TOPIC_RULES)
    return f"CASE {branches} ELSE 'N/A' END"


def verdict_columns(raw: str) -> str:
    """relevant, topic_category, news_category, reason of a reply text column."""
    t = f"trim({raw}, {WS})"
    rel = _relevance(t)
    return (f"{rel} AS relevant, CASE WHEN {rel} = 'Y' THEN {_topic(t)} ELSE 'N/A' END "
            f"AS topic_category, CASE WHEN {rel} = 'Y' THEN coalesce("
            f"{_capture(t, 'News Category')}, 'N/A') ELSE 'N/A' END AS news_category, "
            f"coalesce({_capture(t, 'Reason')}, {lit(C.NO_REASON)}) AS reason")


def tags(text: str) -> str:
    hits = []
    for name in sorted(C.TECH_TAXONOMY):
        alternation = "|".join(C.TECH_TAXONOMY[name])
        pattern = lit(f"(?i)(^|[^\\p{{L}}\\p{{N}}_])(?:{alternation})($|[^\\p{{L}}\\p{{N}}_])")
        hits.append(f"CASE WHEN regexp_matches({text}, {pattern}) THEN {lit(name)} END")
    joined = f"concat_ws(', ', {', '.join(hits)})"
    return f"CASE WHEN {text} IS NULL THEN 'None' ELSE coalesce(nullif({joined}, ''), 'None') END"


PARSE_EVALUATION_REPLIES_SQL = (
    f"SELECT reply_id, article_id, {verdict_columns('reply_text')} FROM {UNIQUE_REPLIES} "
    f"WHERE call = 'evaluate' AND reply_text IS NOT NULL")

DEDUPE_MODEL_REPLIES_SQL = (
    f"SELECT article_id, call, reply_id, attempt, error_message IS NOT NULL AS failed, reply_text, "
    f"error_message, attempts FROM (SELECT *, row_number() OVER (PARTITION BY article_id, call "
    f"ORDER BY {ORDER}) AS rn, count(*) OVER (PARTITION BY article_id, call) AS attempts "
    f"FROM {UNIQUE_REPLIES} WHERE article_id IN (SELECT article_id FROM articles)) WHERE rn = 1")

TAG_ARTICLE_TECHNOLOGIES_SQL = (
    f"SELECT DISTINCT article_id, {tags('content')} AS tech_mentions FROM articles")


def _effective(call: str) -> str:
    return (f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY {ORDER}) "
            f"AS rn FROM {UNIQUE_REPLIES} WHERE call = {lit(call)}) WHERE rn = 1)")


_STATED = (
    f"WITH a AS (SELECT articles.*, ev.reply_id IS NOT NULL AS has_ev, ev.reply_text AS ev_text, "
    f"ev.error_message AS ev_err, sm.reply_id IS NOT NULL AS has_sm, sm.reply_text AS sm_text, "
    f"sm.error_message AS sm_err FROM articles LEFT JOIN {_effective('evaluate')} ev USING (article_id) "
    f"LEFT JOIN {_effective('summarize')} sm USING (article_id)), "
    f"p AS (SELECT *, {verdict_columns('ev_text')} FROM a), "
    f"s AS (SELECT *, CASE WHEN content IS NULL OR length(content) < 10 THEN 'short' "
    f"WHEN NOT has_ev THEN 'pending' WHEN ev_err IS NOT NULL THEN 'failed_e' "
    f"WHEN relevant <> 'Y' THEN 'not_relevant' WHEN NOT has_sm THEN 'pending' "
    f"WHEN sm_err IS NOT NULL THEN 'failed_s' ELSE 'relevant' END AS st FROM p)")


def _pick(short: str, not_rel: str, rel: str, err: str) -> str:
    return (f"CASE WHEN st = 'short' THEN {short} WHEN st LIKE 'failed%' THEN {err} "
            f"WHEN st = 'not_relevant' THEN {not_rel} ELSE {rel} END")


_ERR_TEXT = "'Error: ' || CASE WHEN st = 'failed_e' THEN ev_err ELSE sm_err END"

ENRICH_ARTICLES_REPLAYED_SQL = (
    f"{_STATED} SELECT article_id, content, headline, outlet, url, lang, published_at, fetched_at, "
    f"{_pick(lit('N'), lit('N'), lit('Y'), lit('Error'))} AS relevant, "
    f"{_pick(lit('N/A'), lit('N/A'), 'topic_category', lit('Error'))} AS topic_category, "
    f"{_pick(lit('N/A'), lit('N/A'), 'news_category', lit('Error'))} AS news_category, "
    f"{_pick(lit(C.SHORT_REASON), 'reason', 'reason', _ERR_TEXT)} AS reason, "
    f"{_pick(lit(C.SHORT_SUMMARY), lit(C.NOT_RELEVANT_SUMMARY), 'sm_text', _ERR_TEXT)} AS summary, "
    f"{_pick(lit('N/A'), lit('N/A'), tags('content'), lit('Error'))} AS tech_mentions "
    f"FROM s WHERE st <> 'pending'")

_ENRICHED = f"({ENRICH_ARTICLES_REPLAYED_SQL})"

PENDING_TRIAGE_ARTICLES_SQL = (
    f"{_STATED} SELECT DISTINCT article_id, CASE WHEN NOT has_ev THEN 'evaluate' ELSE 'summarize' END "
    f"AS next_call FROM s WHERE st = 'pending'")

TRIAGE_REPORT_SQL = (
    f"WITH e AS {_ENRICHED} "
    f"SELECT 'relevant' AS dimension, relevant AS value, count(*) AS n FROM e GROUP BY relevant "
    f"UNION ALL SELECT 'topic_category', topic_category, count(*) FROM e WHERE relevant = 'Y' "
    f"GROUP BY topic_category "
    f"UNION ALL SELECT 'news_category', news_category, count(*) FROM e WHERE relevant = 'Y' "
    f"GROUP BY news_category "
    f"UNION ALL SELECT 'tech_mentions', tech_mentions, count(*) FROM e WHERE relevant = 'Y' "
    f"GROUP BY tech_mentions")

OUTLET_RELEVANCE_RATES_SQL = (
    f"WITH e AS {_ENRICHED} SELECT outlet, count(DISTINCT article_id) AS articles, "
    f"count(DISTINCT article_id) FILTER (WHERE relevant = 'Y') AS relevant, "
    f"count(DISTINCT article_id) FILTER (WHERE relevant = 'Error') AS errors, "
    f"count(DISTINCT article_id) FILTER (WHERE relevant = 'Y') / count(DISTINCT article_id) AS rate "
    f"FROM e GROUP BY outlet")

TECH_MENTIONS_BY_MONTH_SQL = (
    f"WITH e AS {_ENRICHED}, c AS (SELECT article_id, strftime(published_at, '%Y-%m') AS month, "
    f"unnest(string_split(tech_mentions, ', ')) AS category FROM e WHERE relevant = 'Y') "
    f"SELECT month, category, count(DISTINCT article_id) AS n FROM c WHERE category <> 'None' "
    f"GROUP BY month, category")

REPLY_ERROR_RATES_SQL = (
    f"WITH u AS {UNIQUE_REPLIES}, "
    f"eff AS (SELECT model, call, article_id, error_message IS NOT NULL AS eff_failed FROM "
    f"(SELECT *, row_number() OVER (PARTITION BY model, call, article_id ORDER BY {ORDER}) AS rn "
    f"FROM u) WHERE rn = 1), "
    f"first AS (SELECT DISTINCT model, call, article_id FROM u WHERE attempt = 1 AND "
    f"error_message IS NOT NULL), "
    f"rec AS (SELECT eff.model, eff.call, count(*) AS recovered FROM eff JOIN first USING "
    f"(model, call, article_id) WHERE NOT eff_failed GROUP BY ALL), "
    f"tot AS (SELECT model, call, count(*) AS calls, count(*) FILTER (WHERE error_message IS NOT NULL) "
    f"AS failed, count(DISTINCT article_id) AS articles FROM u GROUP BY ALL) "
    f"SELECT model, call, calls, failed, failed / calls AS failed_share, articles, "
    f"coalesce(recovered, 0)::BIGINT AS recovered FROM tot LEFT JOIN rec USING (model, call)")

_PREFIX, _SUFFIX = C.EVALUATION_TEMPLATE.split("{content}")
RENDER_ARTICLE_PROMPTS_SQL = (
    f"SELECT DISTINCT article_id, {lit(_PREFIX)} || content || {lit(_SUFFIX)} AS prompt "
    f"FROM articles WHERE content IS NOT NULL AND length(content) >= 10")

_SPREFIX, _SSUFFIX = C.SUMMARY_TEMPLATE.split("{content}")
RENDER_SUMMARY_PROMPTS_SQL = (
    f"WITH ev AS {_effective('evaluate')}, y AS (SELECT article_id FROM (SELECT article_id, "
    f"error_message, {verdict_columns('reply_text')} FROM ev WHERE article_id IN "
    f"(SELECT article_id FROM articles)) WHERE error_message IS NULL AND relevant = 'Y') "
    f"SELECT DISTINCT article_id, {lit(_SPREFIX)} || content || {lit(_SSUFFIX)} AS prompt "
    f"FROM articles WHERE content IS NOT NULL AND length(content) >= 10 "
    f"AND article_id IN (SELECT article_id FROM y)")

SUMMARY_WORD_BUDGET_REPORT_SQL = (
    f"WITH s AS (SELECT model, len(regexp_extract_all(reply_text, '[^{WS_RE[1:]}+')) AS words "
    f"FROM {UNIQUE_REPLIES} WHERE call = 'summarize' AND error_message IS NULL "
    f"AND reply_text IS NOT NULL) "
    f"SELECT model, count(*) AS summaries, count(*) FILTER (WHERE words > 100) AS over_budget, "
    f"count(*) FILTER (WHERE words > 100) / count(*) AS over_share, avg(words) AS mean_words, "
    f"max(words) AS longest FROM s GROUP BY model")
