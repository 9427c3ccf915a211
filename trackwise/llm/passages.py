"""Long passages that several documents share, found through sparse suffixes.

Only suffixes (a text from some word on) at chosen positions are kept: the
positions where a hash of the next words is smallest in its surroundings.
The choice depends on the words alone, so every copy of a passage keeps the
same ones. Each run of ``min_words`` words, called a window, belongs to one
kept suffix, whose first words lie in it, so the copies of a window meet
among the suffixes that start alike.

Where all suffixes that start alike have the same windows, the smallest and
the largest doc_id tell who shares them. Where their windows differ, the same
is asked of each window by itself, so no pair of documents is missed however
many share the first words. Both are grouped aggregates, and a passage that
very many documents hold is spread over tasks.

Words are compared by hash (64 bits for a suffix's first words, 32 more for
each of its windows) and with their capitals. A passage that stands several
times in a text is reported at each place if another document holds it too.
Repetition within one document only is left alone, as are null, empty and
short texts and rows without doc_id.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackwise.llm.common import free_name, map_batches, read_table, utf8_view, written

MIN_WORDS = 50
#: One suffix is kept among as many neighbouring positions, at least.
SPACING = 16
#: Words whose hash decides which positions are kept.
SEED_WORDS = 4
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, base)]))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def suffixes(words: list[bytes], min_words: int) -> tuple[np.ndarray, ...] | None:
    """Hashes of all windows, each kept suffix's first window and the hash of its first words.

    A suffix's windows follow each other, up to the next suffix's first one.
    """
    if len(words) < min_words:
        return None
    digest = xxhash.xxh3_64_intdigest
    each = np.array([digest(w) for w in words], np.uint64)
    n, head = len(each), min_words - SPACING + 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(each * _powers(_ODD, n)[:n])])
    undo = _powers(_INVERSE, n)

    def runs(length: int) -> np.ndarray:
        return _mixed((sums[length:] - sums[:-length]) * undo[:n - length + 1])

    order = runs(SEED_WORDS)[:n - head + 1]
    near = np.lib.stride_tricks.sliding_window_view(order, SPACING)
    at, first = np.unique(near.argmin(axis=1) + np.arange(len(near)), return_index=True)
    return (runs(min_words) >> np.uint64(32)).astype(np.uint32), first, runs(head)[at]


def kept_suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """Rows (key, doc_id, at, windows); ``at`` is the first window's place under the text's CRC."""
    def found(batches):
        for b in batches:
            data, starts, ends = utf8_view(b.column("text"))
            rows, parts, size = [], [], 0
            for row, (i, j) in enumerate(zip(starts.tolist(), ends.tolist())):
                raw = data[i:j].tobytes()
                if kept := suffixes(raw.split(), min_words):
                    windows, first, keys = kept
                    mark = (zlib.crc32(raw) & 0x7FFFFFFF) << 32
                    parts.append((windows, first + size, keys, first + mark))
                    rows.append(np.full(len(first), row))
                    size += len(windows)
            if not parts:
                continue
            windows, first, keys, at = (np.concatenate(x) for x in zip(*parts))
            lists = pa.ListArray.from_arrays(pa.array(np.append(first, size), pa.int32()),
                                             pa.array(windows.view(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), b.column("doc_id").take(pa.array(np.concatenate(rows))),
                 pa.array(at), lists], ["key", "doc_id", "at", "windows"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text").where("doc_id is not null"), found,
                       f"key long, doc_id {kind}, at long, windows array<int>")


def shared_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Where passages that also stand in another document lie.

    One row per passage and document: doc_id, ``text_mark`` (CRC-32 of the
    text, 31 bits), ``start_word``, ``end_word`` (exclusive), ``is_copy`` and
    ``other_doc_id``, one document that shares it. Copies are the passages
    that a document with a smaller id holds as well, so what remains when all
    copies are cut still holds every passage once.
    """
    if min_words < 2 * SPACING:
        raise ValueError(f"min_words must be at least {2 * SPACING}")
    ends = F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest")
    kept = kept_suffixes(docs, min_words)
    content = F.xxhash64("windows")
    # Spark splits a skewed join only if neither side comes straight from an aggregate.
    keys = written(kept.groupBy("key").agg(*ends, (F.min(content) == F.max(content)).alias("alike"))
                   .where("lowest < highest"), "shared-keys")
    near = written(kept.join(keys, "key"), "shared-suffixes")
    alike = near.where("alike").select("doc_id", "at", F.size("windows").alias("many"),
                                       "lowest", "highest")
    single = near.where("not alike").select("key", "doc_id", "at",
                                            F.posexplode("windows").alias("step", "window"))
    holders = written(single.groupBy("key", "window").agg(*ends).where("lowest < highest"),
                      "shared-windows")
    apart = single.join(holders, ["key", "window"]).select(
        "doc_id", (F.col("at") + F.col("step")).alias("at"), F.lit(1).alias("many"),
        "lowest", "highest")
    start = F.col("at").bitwiseAND(0xFFFFFFFF)
    matches = (alike.union(apart)
               .select("doc_id", F.shiftright("at", 32).alias("text_mark"), start.alias("start_word"),
                       (start + F.col("many") + (min_words - 1)).alias("end_word"),
                       F.explode(F.array("lowest", "highest")).alias("other_doc_id"))
               .where("doc_id <> other_doc_id"))
    return joined_spans(matches.withColumn("is_copy", F.expr("other_doc_id < doc_id")))


def joined_spans(matches: DataFrame) -> DataFrame:
    """Overlapping or touching matches of a text as one span, copies apart from first occurrences."""
    own = ["doc_id", "text_mark", "is_copy"]
    spans = matches.groupBy(*own, "start_word").agg(
        F.max("end_word").alias("end_word"), F.min("other_doc_id").alias("other_doc_id"))
    order = Window.partitionBy(*own).orderBy("start_word")
    so_far = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start_word") > so_far, F.lit(True)).cast("int")
    return (spans.withColumn("opens", opens).withColumn("span", F.sum("opens").over(order))
            .groupBy(*own, "span").agg(F.min("start_word").alias("start_word"),
                                       F.max("end_word").alias("end_word"),
                                       F.min("other_doc_id").alias("other_doc_id"))
            .select("doc_id", "text_mark", "start_word", "end_word", "is_copy", "other_doc_id"))


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words in ``spans`` and the blanks behind them."""
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for first, end in sorted(spans):
        kept.append(text[at:starts[first]])
        at = max(at, starts[min(end, len(starts) - 1)])
    return "".join(kept) + text[at:]


def cut_copied_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every row of ``docs`` with its columns; copies of passages are cut from ``text``."""
    spans, mark, owner, of_text = (free_name(docs, x) for x in ("spans", "mark", "owner", "of_text"))
    copies = (shared_passages(docs, min_words).where("is_copy")
              .groupBy(F.col("doc_id").alias(owner), F.col("text_mark").alias(of_text))
              .agg(F.collect_list(F.struct("start_word", "end_word")).alias(spans)))
    marked = docs.withColumn(mark, F.crc32(F.col("text").cast("binary")).bitwiseAND(0x7FFFFFFF))
    found = marked.join(copies, (F.col("doc_id") == F.col(owner))
                        & (F.col(mark) == F.col(of_text)), "left")
    rows = found.select(*[F.col(f"`{c}`") for c in docs.columns], spans)
    index = docs.columns.index("text")

    def cut(batches):
        for b in batches:
            texts = b.column("text").to_pylist()
            for i, found in enumerate(b.column(spans).to_pylist()):
                if found:
                    texts[i] = cut_words(texts[i], [(s["start_word"], s["end_word"]) for s in found])
            columns = list(b.columns[:-1])
            columns[index] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, b.schema.names[:-1])

    return map_batches(rows, cut, ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema))


def document_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share, with the documents that hold them."""
    return shared_passages(read_table(spark, data_dir, "documents")).drop("text_mark")
