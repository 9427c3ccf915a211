"""Exact nearest vectors by inner product, with one safe cutoff per query.

Every vector lies in the cell of its nearest pivot, a randomly drawn vector.
A query's product with any vector of a cell is at most its product with the
pivot plus its own length times the cell's radius. Three phases follow:

1. Each query gathers the best scores of the cell that promises most.
2. The k-th best of them is a safe cutoff. It goes to all cells, and those that
   cannot reach it are skipped.
3. The others score the vectors that may reach the cutoff exactly. The best k are
   kept; equal scores go to the smaller id.

Cells with very many vectors are split, and queries come in blocks, so neither
side is ever whole in one place. Components are whole numbers: floor(256 x).
Vectors that are null or hold a null or non-finite component take no part.
Vectors are only compared with vectors of the same length. Fewer than k
candidates give fewer rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.llm.common import read_table, written
from trackwise.session import ship_package

#: Vectors in a cell, about, and at most as many pivots, which go to every task.
CELL_VECTORS, MOST_PIVOTS = 1024, 4096
#: Vectors and queries that meet in one place, at most about.
PART_VECTORS, PART_QUERIES = 8192, 8192


def whole_vectors(df: DataFrame) -> DataFrame:
    """vec_id and ``v``, the embedding's components as whole numbers in doubles."""
    x = F.col("embedding").cast("array<double>")
    usable = F.col("embedding").isNotNull() & ~F.exists(
        x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))
    return df.where(F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform(x, lambda c: F.floor(c * 256).cast("double")).alias("v"))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), np.float64).reshape(len(vectors), -1)


class Cells:
    """Pivots with the radius and the number of parts of their cells."""

    def __init__(self, pivots: list[list[float]]):
        self.of_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        lengths = np.array([len(p) for p in pivots])
        for n in set(lengths.tolist()):
            own = np.flatnonzero(lengths == n)
            self.of_length[n] = own, np.array([pivots[i] for i in own], np.float64)
        # The last cell is for vectors whose length no pivot has.
        self.radius, self.parts = np.full(len(pivots) + 1, np.inf), np.ones(len(pivots) + 1, int)

    def place(self, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest pivot of vectors of one length, and the distance to it."""
        if v.shape[1] not in self.of_length:
            return np.full(len(v), len(self.radius) - 1), np.full(len(v), np.inf)
        own, pivots = self.of_length[v.shape[1]]
        near = ((pivots ** 2).sum(axis=1) - 2 * v @ pivots.T).argmin(axis=1)
        return own[near], np.linalg.norm(v - pivots[near], axis=1)

    def reachable(self, q: np.ndarray, cutoff: float | None) -> list[int]:
        """Cells that may hold a product of ``cutoff`` or more; without one, the most promising."""
        if len(q) not in self.of_length:
            return [len(self.radius) - 1]
        own, pivots = self.of_length[len(q)]
        most = pivots @ q + np.linalg.norm(q) * self.radius[own]
        if cutoff is None:
            return [int(own[most.argmax()])]
        return own[most * (1 + 1e-9 * np.sign(most)) + 1e-6 >= cutoff].tolist()


def make_cells(vectors: DataFrame) -> tuple[DataFrame, Cells]:
    """The vectors with their ``cell``, written, and the cells."""
    number = min(MOST_PIVOTS, max(1, vectors.count() // CELL_VECTORS))
    cells = Cells([r.v for r in vectors.orderBy(F.xxhash64("vec_id", F.lit("pivot")), "vec_id")
                   .limit(number).collect()])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for _, same in b.groupby(b["v"].map(len)):
                cell, far = cells.place(_matrix(same["v"]))
                yield same.assign(cell=cell, far=far)

    table = written(vectors.mapInPandas(
        place, "vec_id long, v array<double>, cell int, far double"), "cells")
    for r in table.groupBy("cell").agg(F.max("far").alias("far"), F.count("*").alias("n")).collect():
        cells.radius[r.cell], cells.parts[r.cell] = r.far * (1 + 1e-9), -(-r.n // PART_VECTORS)
    return table, cells


def _exact_scores(k: int):
    """The best ``k`` vectors of one part of a cell that reach each query's cutoff."""
    def scores(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        ids, found = vectors["vec_id"].to_numpy(), [(0, 0, 0)][:0]
        if len(vectors) and len(queries):
            v, q = _matrix(vectors["v"]), _matrix(queries["v"])
            low, whole = v.astype(np.float32), v.astype(np.int64)
            # The most that single-precision products can be off.
            error = (np.linalg.norm(v, axis=1).max() * np.linalg.norm(q, axis=1)
                     * (v.shape[1] + 3) * 2.0 ** -23)
            cutoffs = queries["cutoff"].fillna(-np.inf)
            for i, (query, cutoff) in enumerate(zip(queries["vec_id"], cutoffs)):
                rough = low @ q[i].astype(np.float32)
                if len(rough) > k:
                    # Its own vector may be among the best.
                    cutoff = max(cutoff, np.partition(rough, -k - 1)[-k - 1] - error[i])
                enough = np.flatnonzero((rough + error[i] >= cutoff) & (ids != query))
                score = whole[enough] @ q[i].astype(np.int64)
                best = np.lexsort((ids[enough], -score))[:k]
                found += [(query, ids[enough[j]], score[j]) for j in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")
    return scores


def compare(table: DataFrame, cells: Cells, queries: DataFrame, k: int, blocks: int,
            all_cells: bool) -> DataFrame:
    """Each query's best ``k`` in every cell it visits: all that may reach its cutoff, or one."""
    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(cell=[cells.reachable(np.array(v), cutoff if all_cells else None)
                                 for v, cutoff in zip(b["v"], b["cutoff"].fillna(-np.inf))])

    last_part = (F.element_at(F.lit(cells.parts), F.col("cell") + 1) - 1).cast("int")
    block = F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks))
    visiting = (queries.mapInPandas(visits, "vec_id long, v array<double>, cutoff double, cell array<int>")
                .withColumn("cell", F.explode("cell")).withColumn("block", block)
                .withColumn("part", F.explode(F.sequence(F.lit(0), last_part))))
    own_part = F.pmod(F.xxhash64("vec_id"), last_part + 1).cast("int")
    held = (table.withColumn("part", own_part)
            .withColumn("block", F.explode(F.sequence(*[F.lit(n).cast("long") for n in (0, blocks - 1)]))))
    # Only cells that a query visits are gathered.
    held = held.join(visiting.select("cell", "block").distinct(), ["cell", "block"], "left_semi")
    keys = [F.size("v").alias("size"), "cell", "part", "block"]
    return held.groupBy(*keys).cogroup(visiting.groupBy(*keys)).applyInPandas(
        _exact_scores(k), "query_id long, vec_id long, score long")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query with every vector but its own."""
    ship_package(vectors.sparkSession)
    table, cells = make_cells(vectors)
    blocks = max(1, -(-queries.count() // PART_QUERIES))
    none = F.lit(None).cast("double")
    first = compare(table, cells, queries.select("vec_id", "v", none.alias("cutoff")), k, blocks, False)
    cutoff = first.groupBy("query_id").agg(
        F.get(F.sort_array(F.collect_list("score"), asc=False), k - 1).alias("cutoff"))
    sharp = written(queries.join(cutoff, F.col("query_id") == F.col("vec_id"), "left")
                    .select("vec_id", "v", F.col("cutoff").cast("double")), "cutoffs")
    best = compare(table, cells, sharp, k, blocks, True)
    order = F.struct((-F.col("score")).alias("s"), F.col("vec_id").alias("id"))
    return (best.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(order)), 1, k)
                                         .alias("top"))
            .select("query_id", F.posexplode("top").alias("i", "x"))
            .select("query_id", (F.col("i") + 1).cast("int").alias("rank"),
                    F.col("x.id").alias("vec_id"), (-F.col("x.s")).alias("score")))


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5, every: int = 50
                       ) -> DataFrame:
    """The ``k`` nearest embeddings of each one whose id is divisible by ``every``."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"))
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % every == 0), k)
