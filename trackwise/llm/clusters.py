"""k-means clusters of whole-number vectors, exact, with few distance computations.

Every vector carries its cluster, its exact distance to that centroid and a
lower bound for its distance to all others. When centroids move, the bound
shrinks, but by less than the longest move: the members of a cluster lie in a
sphere around the old centroid, and seen from the middle of another centroid's
move, all of that sphere may lie off to the side or behind. The plane through
that middle and both centroids tells how much nearer the moved centroid can be
to any point of the sphere. Only vectors whose own centroid is not surely
nearest after that are compared with all centroids.

Distances and sums are whole numbers, so results do not depend on how rows are
partitioned. Equal distances go to the smaller cluster number, and a cluster
without vectors keeps its centroid.

Vectors take part if they have the stated number of components, none of them
null, infinite or NaN, or so large (two million) that squared distances would
not fit 64 bits. Repeated rows count as often as they occur. With fewer
vectors than clusters there are as many clusters as vectors; an empty table
gives no rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.llm.common import discard, map_batches, read_table, written

COMPONENTS, SCALE = 64, 64
CLUSTERS, ROUNDS = 16, 3
_LIMIT = float(1 << 21)


def whole_vectors(df: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """vec_id and ``v``, the embedding's components times ``scale``, rounded down."""
    x = F.col("embedding").cast("array<double>")
    usable = (F.size(x) == components) & ~F.exists(
        x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= _LIMIT))
    return df.where(F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform(x, lambda c: F.floor(c * scale).cast("int")).alias("v"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose hashed ids come first; one row for each."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.select("v").orderBy(order.asc_nulls_last(), "v").limit(clusters).collect()
    return np.array([r.v for r in rows], np.int64)


def squared(v: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, vectors x centroids."""
    return np.stack([((v - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def gains(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How much nearer any other centroid can have come to a member of each cluster.

    For a point x and a centroid that moved from a to b, with m in the middle,
    |x-a| - |x-b| is at most |b-a| times the cosine of the angle at m between x
    and b. The smallest such angle over a sphere of members is that of its
    centre less the angle under which its radius appears from m.
    """
    old, new = old.astype(float), new.astype(float)
    move = new - old
    length = np.linalg.norm(move, axis=1)
    to_centre = old[:, None] - (old + new)[None] / 2
    away = np.linalg.norm(to_centre, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((to_centre * move[None]).sum(axis=2) / (away * length), -1, 1))
        width = np.arcsin(np.minimum(radius[:, None] / away, 1))
    angle = np.where((away <= radius[:, None]) | (length == 0), 0, np.maximum(angle - width, 0))
    nearer = length * np.maximum(np.cos(angle), 0)
    np.fill_diagonal(nearer, 0)
    return nearer.max(axis=1, initial=0)


def reassign(v: np.ndarray, cluster: np.ndarray, bound: np.ndarray, centroids: np.ndarray,
             nearer: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Clusters, squared distances, new bounds and how many vectors were compared with all."""
    distance = ((v - centroids[cluster]) ** 2).sum(axis=1)
    # Rounding errors are far below this margin.
    bound = (bound - nearer[cluster]) * (1 - 1e-9) - 1e-6
    open_ = np.flatnonzero(np.sqrt(distance) >= bound)
    if len(open_):
        every = squared(v[open_], centroids)
        best = every.argmin(axis=1)
        rows = np.arange(len(open_))
        cluster, distance = cluster.copy(), distance.copy()
        cluster[open_], distance[open_] = best, every[rows, best]
        others = every.astype(float)
        others[rows, best] = np.inf
        bound[open_] = np.sqrt(others.min(axis=1))
    return cluster, distance, bound, len(open_)


def _assigned(table: DataFrame, centroids: np.ndarray, nearer: np.ndarray) -> DataFrame:
    def assign(batches):
        for b in batches:
            v = b.column("v").flatten().to_numpy().reshape(-1, centroids.shape[1]).astype(np.int64)
            cluster, distance, bound, _ = reassign(
                v, b.column("cluster").to_numpy(), b.column("bound").to_numpy(), centroids, nearer)
            yield pa.RecordBatch.from_arrays(
                [b.column("vec_id"), b.column("v"), pa.array(cluster, pa.int32()),
                 pa.array(distance), pa.array(bound)],
                ["vec_id", "v", "cluster", "distance", "bound"])

    kind = table.schema["vec_id"].dataType.simpleString()
    return map_batches(table, assign, f"vec_id {kind}, v array<int>, cluster int, distance long, "
                                      "bound double")


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Every vector with its cluster and squared distance, and the final centroids.

    ``rounds`` times all vectors are assigned and centroids moved to the mean,
    rounded down; then vectors are assigned once more.
    """
    centroids = first_centroids(vectors, clusters, seed)
    size = centroids.shape[1] if len(centroids) else 0
    table, nearer = vectors.select(
        "vec_id", "v", F.lit(0).alias("cluster"), F.lit(float("-inf")).alias("bound")
    ), np.zeros(len(centroids))
    sums = [F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(size)]
    for number in range(rounds + 1):
        before, table = table, written(_assigned(table, centroids, nearer), "clusters")
        if number:
            discard(before)
        if number == rounds or not size:
            break
        moved, radius = centroids.copy(), np.zeros(len(centroids))
        for r in table.groupBy("cluster").agg(F.count("*"), F.max("distance"), *sums).collect():
            moved[r[0]] = [total // r[1] for total in r[3:]]
            radius[r[0]] = np.sqrt(r[2]) * (1 + 1e-9)
        nearer, centroids = gains(centroids, moved, radius), moved
    return table.select("vec_id", "cluster", "distance"), centroids


def document_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the ``embeddings`` table: each vector's cluster, distance, inertia and centroid."""
    found, centroids = cluster_vectors(whole_vectors(read_table(spark, data_dir, "embeddings")))
    digests = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest())
               for i, c in enumerate(centroids)]
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    return (found.join(F.broadcast(spark.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in digests],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")), "cluster")
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
