"""Technology tags: whole-word keyword categories found in a text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackwise.config import NO_TAGS, TECH_TAXONOMY
from trackwise.functions.text import col_of, whole_word_pattern


def tag_keywords(text: str | Column,
                 taxonomy: Mapping[str, Sequence[str]] = TECH_TAXONOMY) -> Column:
    """Found categories sorted by code point and joined by ', ', or 'None'.

    Each category is one compiled alternation tested with ``rlike``, so a
    text is scanned at most once per category and stops at the first hit.
    Keywords may overlap ('edge AI' sets both edge computing and AI/ML).
    """
    t = col_of(text)
    hits = [F.when(t.rlike(whole_word_pattern(taxonomy[name])), F.lit(name))
            for name in sorted(taxonomy)]
    joined = F.concat_ws(", ", *hits)
    return F.when(t.isNull(), F.lit(NO_TAGS)).otherwise(
        F.coalesce(F.nullif(joined, F.lit("")), F.lit(NO_TAGS)))
