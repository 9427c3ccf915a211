"""DuckDB reference SQL for the jobs on relevant news."""

from __future__ import annotations

from trackwise.config import MISSING_TOKENS
from trackwise.plans.articles_sql import ENRICH_ARTICLES_REPLAYED_SQL, WS_RE
from trackwise.plans.sqlbits import in_list, strip
from trackwise.plans.tracker_sql import UPSERT_TRACKER_SNAPSHOTS_SQL


def _name(column: str) -> str:
    name = strip(column)
    return (f"CASE WHEN {name} NOT IN {in_list(MISSING_TOKENS)} "
            f"AND regexp_matches({name}, '\\p{{L}}') THEN {name} END")


def _holds(name: str) -> str:
    # Most names are not even part of the text, which is quicker to tell.
    return (f"CASE WHEN contains(lower(content), lower({name})) THEN regexp_matches(content, "
            f"'(?i)(^|[^\\p{{L}}\\p{{N}}_])' || regexp_escape({name}) || '($|[^\\p{{L}}\\p{{N}}_])') "
            f"ELSE false END")


MATCH_NEWS_TO_TRACKER_SQL = (
    f"WITH a AS (SELECT DISTINCT article_id, content FROM ({ENRICH_ARTICLES_REPLAYED_SQL}) "
    f"WHERE relevant = 'Y'), "
    f"d AS (SELECT {_name('organization')} AS organization, {_name('country')} AS country "
    f"FROM ({UPSERT_TRACKER_SNAPSHOTS_SQL})), "
    f"o AS (SELECT DISTINCT organization FROM d WHERE organization IS NOT NULL), "
    f"c AS (SELECT DISTINCT country FROM d WHERE country IS NOT NULL), "
    f"ac AS (SELECT article_id, country FROM a, c WHERE {_holds('country')}), "
    f"ao AS (SELECT article_id, organization FROM a, o WHERE {_holds('organization')}), "
    f"m AS (SELECT ao.article_id, ao.organization, count(*) AS deals, count(ac.country) "
    f"AS country_deals FROM ao JOIN d USING (organization) LEFT JOIN ac "
    f"ON ac.article_id = ao.article_id AND ac.country = d.country GROUP BY ALL) "
    f"SELECT * FROM m UNION ALL SELECT article_id, NULL, 0, 0 FROM a "
    f"WHERE article_id NOT IN (SELECT article_id FROM m)")

_NEWS = f"(SELECT DISTINCT * FROM ({ENRICH_ARTICLES_REPLAYED_SQL}) WHERE relevant = 'Y')"
_TEXT = f"regexp_replace({strip('content')}, '{WS_RE}+', ' ', 'g')"
WEEKLY_NEWS_DIGEST_SQL = (
    f"WITH a AS (SELECT *, {_TEXT} AS body FROM {_NEWS}), "
    f"s AS (SELECT body, list_sort(list(DISTINCT outlet)) AS outlets, count(*) AS articles "
    f"FROM a GROUP BY body), "
    f"l AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY body "
    f"ORDER BY published_at NULLS LAST, article_id) = 1) "
    f"SELECT article_id AS story_id, CAST(date_trunc('week', CAST(published_at AS DATE)) AS DATE) AS week, "
    f"topic_category, news_category, headline, url, summary, outlets, articles FROM l JOIN s USING (body)")

_WORDS = "list_distinct(list_transform(regexp_extract_all({}, '[\\p{{L}}\\p{{Nd}}]+'), lambda x: lower(x)))"
AUDIT_SUMMARY_GROUNDING_SQL = (
    f"WITH w AS (SELECT article_id, coalesce({_WORDS.format('summary')}, []) AS said, "
    f"coalesce({_WORDS.format('content')}, []) AS source FROM {_NEWS}), "
    f"u AS (SELECT article_id, len(said) AS words, "
    f"list_sort(list_filter(said, lambda x: NOT list_contains(source, x))) AS unsupported_words FROM w) "
    f"SELECT *, CASE WHEN words > 0 THEN len(unsupported_words) / words ELSE 0 END AS unsupported_share "
    f"FROM u")


def _cells(column: str) -> str:
    return f"SELECT DISTINCT '{column}' AS field, {_name(column)} AS name FROM deals"


def _field(column: str) -> str:
    return f"max(CASE WHEN field = '{column}' THEN names END) AS {column}"


_FIELDS = ("organization", "vendor", "industry", "country")
DRAFT_TRACKER_ENTRIES_SQL = (
    f"WITH deals AS MATERIALIZED ({UPSERT_TRACKER_SNAPSHOTS_SQL}), "
    f"cells AS MATERIALIZED ({' UNION ALL '.join(map(_cells, _FIELDS))}), "
    f"covered AS MATERIALIZED (SELECT article_id FROM ({MATCH_NEWS_TO_TRACKER_SQL}) "
    f"WHERE country_deals > 0), "
    f"told AS MATERIALIZED (SELECT w.*, content, published_at FROM ({WEEKLY_NEWS_DIGEST_SQL}) w "
    f"JOIN {_NEWS} a ON a.article_id = w.story_id "
    f"WHERE story_id NOT IN (SELECT article_id FROM covered)), "
    f"found AS (SELECT story_id, field, string_agg(name, ', ' ORDER BY name) AS names "
    f"FROM told, cells WHERE name IS NOT NULL AND {_holds('name')} GROUP BY ALL), "
    f"wide AS (SELECT story_id, {', '.join(map(_field, _FIELDS))} FROM found GROUP BY story_id) "
    f"SELECT story_id, summary AS description, {', '.join(_FIELDS)}, "
    f"CAST(published_at AS DATE) AS deal_date, topic_category, news_category, url "
    f"FROM told LEFT JOIN wide USING (story_id)")
