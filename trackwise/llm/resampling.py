"""Drawing documents so that their word use comes closer to that of a target collection.

Features are words and pairs of neighbouring words, hashed to a fixed number
of buckets. Both collections are counted over all their texts; a bucket gains
as much as it is more frequent in the target, and the array of gains scores
every document by the mean over its features. Noise drawn from a hash of the
id turns the highest scores into a sample weighted by the scores.

The draw does not sort the table. Rows are compared by score, then id. A few
random rows serve as pivots, and exact counts of the rows before, at and
behind each of them tell between which two the last winner lies, until it is
found. Only the winners are then sorted and ranked.

Null and empty texts have no features and weight 0. A null id comes first
among equal scores. Repeated rows are drawn one by one and get different
ranks; which of them is drawn at the very end makes no difference. Empty
tables give no rows, and without a target text all gains stay near zero.
"""

from __future__ import annotations

import math
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackwise.llm.common import map_batches, read_table, utf8_view, written

BUCKETS = 10_000
LEAST_WORDS, PERCENT = 20, 25
SEED = 7
#: Rows that divide the candidates in each round of the search for the last winner.
PIVOTS = 16
#: Every ASCII byte that is no digit or small letter separates words.
_BLANKED = bytes(c if c >= 0x80 or chr(c).isdigit() or chr(c).islower() else 0x20
                 for c in range(256))


def feature_buckets(text: bytes, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every word and pair of neighbouring words."""
    words = text.lower().translate(_BLANKED).split()
    crc = zlib.crc32
    single = list(map(crc, words))
    pairs = [crc(b" " + word, before) for before, word in zip(single, words[1:])]
    return len(words), np.array(single + pairs, np.int64) % buckets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for b in batches:
            data, starts, ends = utf8_view(b.column("text"))
            for i, j in zip(starts.tolist(), ends.tolist()):
                total += np.bincount(feature_buckets(data[i:j].tobytes(), buckets)[1],
                                     minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = np.zeros(buckets, np.int64)
    for r in (map_batches(texts.select("text"), count, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        found[r.bucket] = r.n
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    size, s_all, t_all = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(doc_id: object, seed: int = SEED) -> int:
    """Gumbel noise in thousandths, from a hash of the id."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scored(docs: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every row."""
    def score(batches):
        for b in batches:
            data, starts, ends = utf8_view(b.column("text"))
            rows = []
            for key, i, j in zip(b.column("doc_id").to_pylist(), starts.tolist(), ends.tolist()):
                words, found = feature_buckets(data[i:j].tobytes(), len(gains))
                weight = int(gains[found].sum()) // len(found) if len(found) else 0
                rows.append((words, len(found), weight, weight + noise(key, seed)))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), *map(pa.array, columns)],
                                             ["doc_id", "n_words", "n_features", "weight", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), score,
                       f"doc_id {kind}, n_words long, n_features long, weight long, score long")


def _key(score: str, tie: str) -> Column:
    return F.struct((-F.col(score)).alias("score"), F.col(tie).alias("tie"))


def last_winner(rows: DataFrame, number: int, score: str = "score", tie: str = "doc_id"
                ) -> Column | None:
    """The sort key of row ``number`` from the top; None if there are fewer rows.

    Each round counts the rows before and at some random candidates, exactly
    and for all of them at once, and keeps those between the nearest two.
    """
    keys = rows.select(_key(score, tie).alias("key"))
    fields = keys.schema["key"].dataType.fields
    between, turn = keys, 0

    def literal(key: tuple) -> Column:
        return F.struct(*[F.lit(value).cast(f.dataType).alias(f.name)
                          for value, f in zip(key, fields)])

    while number > 0:
        drawn = between.orderBy(F.xxhash64("key", F.lit(turn))).limit(PIVOTS).collect()
        if not drawn:
            return None
        pivots = sorted({tuple(r.key) for r in drawn}, key=lambda k: (k[0], k[1] is not None, k[1]))
        every = F.array(*map(literal, pivots))
        # A key lies at or before the pivot whose number is that of smaller pivots.
        counts = {(r.place, r.at): r["count"] for r in between.groupBy(
            F.size(F.filter(every, lambda p: p < F.col("key"))).alias("place"),
            F.array_contains(every, F.col("key")).alias("at")).count().collect()}
        low = high = None
        for i, pivot in enumerate(pivots):
            if number <= counts.get((i, False), 0):
                high = pivot
                break
            number -= counts.get((i, False), 0)
            if number <= counts[i, True]:
                return literal(pivot)
            number -= counts[i, True]
            low = pivot
        if low:
            between = between.where(F.col("key") > literal(low))
        if high:
            between = between.where(F.col("key") < literal(high))
        turn += 1
    return None


def with_ranks(rows: DataFrame, number: int, may_win: Column, score: str = "score",
               tie: str = "doc_id", rank: str = "rank") -> DataFrame:
    """Every row with its place from 1 among the ``number`` highest scores, else null.

    Only rows that meet ``may_win`` take part; ``rows`` is read several times.
    """
    wins = F.lit(False)
    number = min(number, rows.where(may_win).count())
    if number > 0:
        wins = may_win & (_key(score, tie) <= last_winner(rows.where(may_win), number, score, tie))
    winners = rows.where(wins)
    # Scores are whole numbers within narrow limits, so this table stays small.
    sizes = winners.groupBy(score).count()
    higher = sizes.select(F.col(score).alias("level"), (F.sum("count").over(
        Window.orderBy(F.desc(score))) - F.col("count")).alias("higher"))
    own = F.row_number().over(Window.partitionBy(score).orderBy(tie))
    ranked = (winners.withColumn(rank, own.cast("long"))
              .join(higher, F.col(score) == F.col("level"))
              .withColumn(rank, F.col(rank) + F.col("higher"))
              .withColumn(rank, F.when(F.col(rank) <= number, F.col(rank))))
    others = rows.where(~wins).withColumn(rank, F.lit(None).cast("long"))
    return ranked.select(*rows.columns, rank).union(others)


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT,
             least_words: int = LEAST_WORDS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words towards ``target``.

    Returns doc_id, n_words, n_features, weight, score and rank (null: not drawn) of every row.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    table = written(scored(docs, gains, seed), "weights")
    enough = F.col("n_words") >= least_words
    return with_ranks(table, percent * table.where(enough).count() // 100, enough)


def document_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the ``documents`` table towards the word use of ``benchmark``."""
    return resample(read_table(spark, data_dir, "documents"),
                    read_table(spark, data_dir, "benchmark")).drop("n_words")
