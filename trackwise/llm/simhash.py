"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Every text gets a 64-bit fingerprint from its word shingles. Fingerprints
that differ in at most four bits are linked, and linked documents form a
group. The search loses no such pair: each bit position carries a vector of
five bits, and each of the 31 tables keeps the positions whose vector has an
odd overlap with the table's number. Four differing positions span at most
four of the five dimensions, so some table keeps none of them, and there the
two fingerprints are equal.

Equal fingerprints are one entry in the search. A table's bucket with many
entries is covered again over the bits it does not fix; what then shares a
bucket differs in at most 16 bit positions, which bounds its size for any
corpus. Buckets yield links along a spanning forest, not all pairs.

Null and blank texts have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.llm.common import map_batches, read_table, utf8_view, written
from trackwise.llm.components import connected_components

SHINGLE, RADIUS, BITS, SEED = 4, 4, 64, 42
#: Entries up to which a bucket is searched as it is.
SMALL_BUCKET = 1000


def text_fingerprint(raw: bytes, shingle: int = SHINGLE) -> int:
    """A bit is set if over half of the shingles' XXH64 values have it set."""
    words = raw.lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    last = min(shingle, len(words)) - 1
    hashes = np.array([digest(joined[a:b], SEED) for a, b in
                       zip(starts[:len(words) - last].tolist(), ends[last:].tolist())], "<u8")
    ones = np.zeros(BITS, np.int64)
    for low in range(0, len(hashes), 1 << 16):
        part = hashes[low:low + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(
            0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id and the fingerprint as a signed 64-bit integer."""
    def hashed(batches):
        for b in batches:
            data, starts, ends = utf8_view(b.column("text"))
            found = [text_fingerprint(data[i:j].tobytes(), shingle)
                     for i, j in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))],
                ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), hashed, f"doc_id {kind}, fp long")


def covering_masks(positions: list[int], radius: int = RADIUS) -> list[int]:
    """Masks over ``positions`` such that any ``radius`` of them are left out by one mask."""
    last = (1 << (radius + 1)) - 1
    vectors = {p: 1 + i % last for i, p in enumerate(positions)}
    return [reduce(int.__or__, [1 << p for p, v in vectors.items() if (v & table).bit_count() % 2],
                   0) for table in range(1, last + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _tables(masks: list[int], fp: Column) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(t).alias("t"), fp.bitwiseAND(F.lit(_signed(m)))
                                        .alias("key")) for t, m in enumerate(masks)]))


def bucket_links(fps: np.ndarray, radius: int = RADIUS) -> list[tuple[int, int]]:
    """Links (first, other) that join all fingerprints reachable within ``radius``.

    Each search takes the entries it reaches out of play, so a dense bucket
    costs little more than one comparison with each entry.
    """
    found, waiting = [], np.arange(len(fps))
    while len(waiting) > 1:
        first, waiting = int(waiting[0]), waiting[1:]
        front = [first]
        while front and len(waiting):
            near = np.bitwise_count(fps[waiting] ^ fps[front.pop()]) <= radius
            reached = waiting[near].tolist()
            waiting = waiting[~near]
            front += reached
            found += [(first, i) for i in reached]
    return found


def _links_in(buckets: DataFrame, radius: int) -> DataFrame:
    """Links between the representatives listed in ``members`` (fp, rep) of each row."""
    kind = buckets.schema["members"].dataType.elementType["rep"].dataType.simpleString()

    def linked(batches):
        for b in batches:
            lists = b.column("members")
            flat = lists.flatten()
            fps = flat.field("fp").to_numpy(zero_copy_only=False).view(np.uint64)
            ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
            pairs = [(low + i, low + j) for low, high in zip([0, *ends[:-1].tolist()], ends.tolist())
                     for i, j in bucket_links(fps[low:high], radius)]
            a, z = np.array(pairs, np.int64).reshape(-1, 2).T
            reps = flat.field("rep")
            yield pa.RecordBatch.from_arrays([reps.take(pa.array(a)), reps.take(pa.array(z))],
                                             ["a", "b"])

    return map_batches(buckets.select("members"), linked, f"a {kind}, b {kind}")


def fingerprint_links(entries: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) between ``rep`` values whose ``fp`` are within ``radius`` bits.

    ``entries`` has each fingerprint once. The links join the same groups as
    all such pairs would.
    """
    masks, member = covering_masks(list(range(BITS)), radius), F.struct("fp", "rep")
    tables = entries.select("fp", "rep", _tables(masks, F.col("fp")).alias("in")
                            ).select("fp", "rep", "in.t", "in.key")
    shared = written(tables.groupBy("t", "key").count().where("count > 1"), "buckets")
    small = (tables.join(shared.where(F.col("count") <= SMALL_BUCKET), ["t", "key"])
             .groupBy("t", "key").agg(F.collect_list(member).alias("members")))
    links = _links_in(small, radius)
    large = shared.where(F.col("count") > SMALL_BUCKET)
    if large.isEmpty():
        return links
    again = F.lit(None)
    for t, mask in enumerate(masks):
        free = [p for p in range(BITS) if not mask >> p & 1]
        inner = F.array(*[F.lit(_signed(m | mask)) for m in covering_masks(free, radius)])
        again = F.when(F.col("t") == t, inner).otherwise(again)
    finer = (tables.join(large, ["t", "key"]).select("fp", "rep", "t", F.posexplode(again))
             .groupBy("t", "pos", F.col("fp").bitwiseAND(F.col("col")))
             .agg(F.collect_list(member).alias("members")).where(F.size("members") > 1))
    return links.unionByName(_links_in(finer, radius))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """doc_id, ``fp`` and ``component_id``, the smallest doc_id that links lead to."""
    prints = written(fingerprints(docs, shingle), "fingerprints")
    entries = written(prints.groupBy("fp").agg(F.min("doc_id").alias("rep")), "entries")
    groups = connected_components(fingerprint_links(entries, radius))
    known = written(
        entries.join(groups, entries["rep"] == groups["node"], "left")
        .select("fp", F.coalesce("component", "rep").alias("component_id")), "groups")
    return prints.join(known, "fp").select("doc_id", "fp", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents that come first in their near-duplicate group, with their columns as they were.

    Rows that repeat a doc_id stay together, since the group is the id's; rows
    without an id stay.
    """
    later = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)
