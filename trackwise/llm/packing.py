"""Packing of documents into training sequences of a fixed number of tokens.

Only a document longer than a sequence is cut. Which piece goes where depends
on lengths alone, so the plan is made from their histogram: at most one count
per possible length, however large the corpus. A sequence is filled greedily,
longest fitting piece first. If a gap stays, its smallest piece makes room
for two unpacked ones that fill the expanded gap more tightly. The finished
pattern is repeated while its lengths last. Pieces then find their places by
their rank among the pieces of equal length.

Null and empty texts hold their end id alone. Repeated rows are packed like
any other rows. Columns of the input beside the length are kept. A text of any
length is encoded whole, in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackwise.llm.bpe import SYMBOLS, kept, library_ids, vocabulary_path
from trackwise.llm.common import map_batches, read_table, utf8_view, written

SEQUENCE = 2048
END_ID = 0
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_level_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids by a vocabulary file of the ``tokenizers`` library.

    Such a vocabulary's ids are its merge ranks, which is all that ``tiktoken``
    needs; ids equal those of ``tokenizers``.
    """
    import json

    import tiktoken
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte_of = {s: b for b, s in SYMBOLS.items()}
    ranks = {bytes(byte_of[s] for s in token): i for token, i in spec["model"]["vocab"].items()
             if token not in special}
    quick = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks,
                              special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            return quick.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # Its splitter gives up on runs of about a million blanks.
            return np.array(library_ids(path, text), np.uint32)

    return encode


def token_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE, end_id: int = END_ID
                 ) -> DataFrame:
    """Documents as pieces of at most ``size`` tokens; only the first of several may be shorter."""
    def pieces(batches):
        encode = kept("byte-level", vocabulary, lambda: byte_level_encoder(vocabulary))
        end = np.array([end_id], "<u4")
        for b in batches:
            data, starts, ends = utf8_view(b.column("text"))
            rows, found = [], []
            for row, (start, stop) in enumerate(zip(starts.tolist(), ends.tolist())):
                text = data[start:stop].tobytes().decode()
                ids = np.append(encode(text), end)
                at, number, step = 0, 0, len(ids) % size or size
                while at < len(ids):
                    part = ids[at:at + step].astype("<u4").tobytes()
                    rows.append(row)
                    found.append((number, at, step, zlib.crc32(part)))
                    at, number, step = at + step, number + 1, size
            columns = np.array(found, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id").take(pa.array(rows, pa.int64())),
                 pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), pieces,
                       f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how often each is used, which together use up ``counts``."""
    left = np.zeros(size + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    lengths, plan = np.arange(size + 1), []
    while left.any():
        spare, pattern, gap = left.copy(), [], size
        while gap and len(fits := np.flatnonzero(spare[:gap + 1])):
            pattern.append(int(fits[-1]))
            spare[fits[-1]] -= 1
            gap -= pattern[-1]
        if gap and len(pattern) > 1:
            room, smallest = gap + pattern[-1], pattern[-1]
            # The largest unpacked length up to each length; a pair takes two different pieces.
            below = np.maximum.accumulate(np.where(spare > 0, lengths, 0))
            first = np.flatnonzero(spare[:room])
            first = first[first > 0]
            second = below[room - first]
            alone = (second == first) & (spare[first] < 2)
            second = np.where(alone, below[np.maximum(first - 1, 0)], second)
            total = np.where(second > 0, first + second, 0)
            if len(total) and total.max() > smallest:
                best = int(total.argmax())
                pattern[-1:] = [int(first[best]), int(second[best])]
        used, number = np.unique(pattern, return_counts=True)
        times = int((left[used] // number).min())
        left[used] -= times * number
        plan.append((pattern, times))
    return plan


def _places(plan: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), by length and rank."""
    rank, sequence, rows = {}, 0, []
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            rows.append((length, rank.get(length, 0), sequence, offset))
            rank[length] = rank.get(length, 0) + times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def ranked(df: DataFrame, group: str, order: list[str], rank: str) -> DataFrame:
    """Number the rows of each ``group`` value from 0, without gaps.

    A group may hold most rows, so it is numbered in slices of some ten
    thousand rows, each behind the counted sizes of those before it.
    """
    slices = max(1, df.count() // 20_000)
    df = df.withColumn("slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    sizes = df.groupBy(group, "slice").count()
    before = sizes.select(group, "slice", (F.sum("count").over(
        Window.partitionBy(group).orderBy("slice")) - F.col("count")).alias("before"))
    own = F.row_number().over(Window.partitionBy(group, "slice").orderBy(*order)) - 1
    return (df.withColumn(rank, own).join(before, [group, "slice"])
            .withColumn(rank, F.col(rank) + F.col("before")).drop("slice", "before"))


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece of a written table with a ``length``."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(plan_sequences(counts, size))
    names = pieces.columns
    rows = ranked(pieces, "length", [c for c in names if c != "length"], "rank")

    def place(batches):
        keys = (places[:, 0] << 44) + places[:, 1]
        for b in batches:
            rank = b.column("rank").to_numpy()
            at = np.searchsorted(keys, (b.column("length").to_numpy() << 44) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*[b.column(c) for c in names], pa.array(places[at, 2] + rank - places[at, 1]),
                 pa.array(places[at, 3])], [*names, "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return map_batches(rows.select(*names, F.col("rank").cast("long")), place,
                       f"{fields}, sequence_id long, offset long")


def pack_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Every piece of every document with its sequence and its place there."""
    return pack_pieces(written(token_pieces(docs, vocabulary), "pieces"))


def packed_documents(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 2048 tokens."""
    return pack_texts(read_table(spark, data_dir, "documents"),
                      vocabulary_path("byte_bpe_50k.json", folder))
