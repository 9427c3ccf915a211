"""String helpers that keep spreadsheet and Python text semantics on the JVM."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackwise.config import MISSING_TOKENS

# Every character Python's str.isspace() accepts (29 of them). Spark's trim
# removes only the ASCII space, so blanks are stripped with this set.
WHITESPACE: str = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())

# The same set as a Java regex character class, written as \uXXXX escapes.
WS_CLASS: str = "[" + "".join(f"\\u{ord(c):04x}" for c in WHITESPACE) + "]"


def col_of(c: str | Column) -> Column:
    return F.col(f"`{c}`") if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace, as str.strip() does."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def is_blank(c: str | Column) -> Column:
    """True when the text is empty after stripping; null stays null."""
    return strip_ws(c) == F.lit("")


def is_missing_token(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True when the cell equals a spreadsheet missing-value token exactly."""
    return col_of(c).isin(list(tokens))


def null_missing_tokens(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The cell, or null when it is a missing-value token."""
    cc = col_of(c)
    return F.when(cc.isin(list(tokens)), F.lit(None).cast("string")).otherwise(cc)


def java_literal(text: str) -> str:
    """A regex that matches ``text`` literally in Java and Python."""
    return re.escape(text)


def whole_word_pattern(keywords: Iterable[str]) -> str:
    """Case-insensitive whole-word alternation of literal keywords.

    A keyword counts only when it is neither preceded nor followed by a
    Unicode letter, digit or underscore, which is what Python's Unicode
    ``\\b`` means; look-arounds keep Java from using its ASCII-only ``\\b``.
    The look-ahead for the keywords' possible first characters comes first:
    it changes no match, but lets most text positions fail on one character
    check instead of a look-behind plus every alternative.
    """
    keywords = list(keywords)
    alternation = "|".join(java_literal(k) for k in keywords)
    firsts = sorted({k[0] for k in keywords if k})
    guard = ("(?=[" + "".join(f"\\x{{{ord(c):x}}}" for c in firsts) + "])"
             if firsts and all(keywords) else "")
    return rf"(?iu){guard}(?<![\p{{L}}\p{{N}}_])(?:{alternation})(?![\p{{L}}\p{{N}}_])"


def bind_once(value: Column, body) -> Column:
    """``body(v)`` where ``v`` is ``value`` evaluated once per row.

    A Column used several times inside one expression is evaluated each time
    it appears; passing it through a one-element array and a lambda binds it
    to a variable, so an expensive value (a regex scan) runs once.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def word_count(c: str | Column) -> Column:
    """Words as Python's ``str.split()`` counts them: runs between Unicode blanks."""
    return F.regexp_count(col_of(c), F.lit("[^" + WS_CLASS[1:] + "+"))


def clip_for_display(c: str | Column, n: int, suffix: str = "...") -> Column:
    """The first ``n`` code points plus ``suffix`` when longer, else unchanged."""
    cc = col_of(c)
    return F.when(F.length(cc) > n, F.concat(F.substring(cc, 1, n), F.lit(suffix))).otherwise(cc)
