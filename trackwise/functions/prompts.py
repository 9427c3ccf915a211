"""Fill prompt templates on the JVM without interpreting the article text."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackwise.functions.text import col_of


def render_prompt(template: str, fields: Mapping[str, str | Column] | None = None,
                  content: str | Column | None = None) -> Column:
    """The template with each ``{name}`` replaced by a column's value.

    The template is split once, at plan time, with Python's format syntax:
    ``{{`` and ``}}`` are literal braces. Values are inserted as stored, so
    braces, CR and blanks inside the text stay literal. A null value gives a
    null prompt, which the model-call operators skip.
    """
    values: dict[str, str | Column] = dict(fields or {})
    if content is not None:
        values["content"] = content
    parts: list[Column] = []
    for literal, name, spec, conv in string.Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name is None:
            continue
        if spec or conv:
            raise ValueError(f"format specs are not supported in prompt templates: {{{name}}}")
        if name not in values:
            raise KeyError(f"prompt template names an unknown field: {name}")
        parts.append(col_of(values[name]).cast("string"))
    if not parts:
        return F.lit("")
    return F.concat(*parts)
