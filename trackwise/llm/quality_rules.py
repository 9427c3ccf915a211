"""Rule-based quality filter: a short-circuit cascade ordered by rejection per cost.

Everything runs as DataFrame expressions. Each document's words are found
once; the base measures come from them. The rules behind the base check are
tried one after the other in one CASE expression, which stops at the first
that rejects, so a rule late in the order is only evaluated for documents
that all earlier ones let through. The order comes from a sample: the rule
that rejects most documents per second of work goes first. Order never
changes which documents are kept.

Null text has no words and fails the base check, as do empty and very short
texts. Repeated rows are judged alike. Columns of the input keep their names
and values.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.functions.text import bind_once
from trackwise.llm.common import BLANKS, free_name, read_table

#: Words in a window whose repetition counts as repeated text.
WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """Rejects a document where ``rejects(measures)`` is true.

    ``measures`` is the struct that :func:`measures` builds, with ``text`` and
    ``words`` in it, so a rule may also look at the text itself.
    """

    name: str
    rejects: Callable[[Column], Column]


def _letters(words: Column, pattern: str) -> Column:
    return F.size(F.filter(words, lambda w: w.rlike(pattern)))


#: Thresholds leave ordinary prose with lists, addresses or quoted headings alone.
RULES = (
    Rule("many symbols", lambda m: m["n_symbols"] * 10 > m["n_words"] * 3),
    Rule("mostly repeated lines", lambda m: m["n_dup_lines"] * 10 > m["n_lines"] * 5),
    Rule("words too short or long", lambda m: ~(m["word_chars"] / m["n_words"]).between(2, 25)),
    Rule("mostly capitals", lambda m: F.regexp_count(m["text"], F.lit(r"\p{Lu}")) * 2
         > F.regexp_count(m["text"], F.lit(r"\p{L}"))),
    Rule("few words with letters", lambda m: _letters(m["words"], r"\p{L}") * 10
         < m["n_words"] * 6),
)


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a window of five words that the text holds twice or more.

    Windows are compared by 64-bit hash. Sorting hashes with their positions
    puts equal windows side by side, so the work grows as n log n even where
    one phrase fills the text; texts without any repetition skip the sort.
    """
    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def repeated(ordered: Column) -> Column:
        same = F.transform(ordered, lambda e, i: F.when(
            F.coalesce(F.get(ordered, i - 1)["h"] == e["h"], F.lit(False))
            | F.coalesce(F.get(ordered, i + 1)["h"] == e["h"], F.lit(False)), e["i"]))
        return bind_once(F.sort_array(F.array_compact(same)), covered)

    def of_windows(windows: Column) -> Column:
        pairs = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return (F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0))
                .otherwise(bind_once(F.sort_array(pairs), repeated)))

    def of_hashes(hashes: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(hashes) - WINDOW),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
        return bind_once(windows, of_windows)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return (F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(bind_once(hashes, of_hashes))
            .cast("long"))


def measures(df: DataFrame, name: str, text: str = "text") -> DataFrame:
    """Add a struct column ``name`` with the words of ``text`` and what the rules measure."""
    body, words, lines = (free_name(df, f"{name}_{x}") for x in ("text", "words", "lines"))
    kept = [F.col(f"`{c}`") for c in df.columns]
    df = df.select(*kept, F.coalesce(F.col(f"`{text}`"), F.lit("")).alias(body))
    df = df.select(*kept, body, F.array_remove(F.split(body, BLANKS), "").alias(words),
                   F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
                   .alias(lines))
    return df.select(*kept, F.struct(
        F.col(body).alias("text"), F.col(words).alias("words"),
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.size(lines).cast("long").alias("n_lines"),
        repeated_window_words(F.col(words)).alias("n_repeat_words")).alias(name))


def base_failed(m: Column) -> Column:
    """Too few words, or over a fifth of them in repeated windows."""
    return (m["n_words"] < 10) | (m["n_repeat_words"] * 100 > m["n_words"] * 20)


def order_rules(df: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text",
                sample_rows: int = 1000) -> tuple[Rule, ...]:
    """``rules`` by documents rejected per second of work, most first.

    Both figures come from about ``sample_rows`` documents that pass the base
    check, drawn evenly from the whole table: each rule runs alone over their
    stored measures, and a run without a rule gives the time that all share.
    Rules that reject none of the sample go last, cheapest first.
    """
    total = df.count()
    if not total:
        return rules
    sample = (measures(df.select(F.col(f"`{text}`").alias("text"))
                       .sample(min(1.0, sample_rows / total), seed=1), "m")
              .where(~base_failed(F.col("m"))).persist(StorageLevel.MEMORY_AND_DISK))

    def timed(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        found = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, found

    try:
        timed(F.lit(True))
        shared, _ = timed(F.lit(True))
        found = {}
        for rule in rules:
            seconds, rejected = timed(rule.rejects(F.col("m")))
            cost = max(seconds - shared, 1e-3)
            found[rule.name] = (-rejected / cost, cost)
    finally:
        sample.unpersist()
    return tuple(sorted(rules, key=lambda r: found[r.name]))


def cascade(m: Column, rules: tuple[Rule, ...]) -> Column:
    """Name of the first rule in order that rejects, null if none does."""
    verdict = F.when(base_failed(m), F.lit("base"))
    for rule in rules:
        verdict = verdict.when(rule.rejects(m), F.lit(rule.name))
    return verdict


def judge_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document the base measures, whether the base check failed and the verdict."""
    ordered = order_rules(docs, rules)
    m = F.col("m")
    rows = measures(docs.select("doc_id", "text"), "m")
    return rows.select(
        "doc_id", *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                            "n_repeat_words")],
        base_failed(m).alias("base_failed"), cascade(m, ordered).isNull().alias("kept"))


def keep_good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that no rule rejects, with their columns as they were."""
    ordered, name = order_rules(docs, rules), free_name(docs, "measures")
    return measures(docs, name).where(cascade(F.col(name), ordered).isNull()).drop(name)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of the ``documents`` table."""
    return judge_documents(read_table(spark, data_dir, "documents"))
