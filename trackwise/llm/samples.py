"""Bounded, evenly drawn training samples of labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Training texts of all labels together, unless there are more labels than this.
ALL_ROWS = 100_000


def _share(*parts: object) -> Column:
    """A number from 0 to 1 (exclusive) that depends on ``parts`` alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 30)) / F.lit(1 << 30)


def labelled_excerpts(docs: DataFrame, labels: DataFrame, label: str, rows_per_label: int,
                      excerpts: int, chars: int) -> list[tuple[object, list[bytes]]]:
    """About ``rows_per_label`` documents of each label, as excerpts of ``chars`` characters.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``label``. Documents are picked by a hash of their id, so the same tables
    give the same sample however they are partitioned. They are picked from
    ids and labels alone; only then are the texts of those few read. Excerpts
    start anywhere in the whole text; a text shorter than all of them together
    is taken whole. The result is bounded by the parameters, and every label
    is in it: with very many labels, each has fewer documents.
    """
    filled = docs.where(F.length("text") > 0).select("doc_id")
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("y"))
    known = known.join(filled, "doc_id").distinct()
    counts = known.groupBy("y").count().collect()
    if not counts:
        return []
    each = max(1, min(rows_per_label, ALL_ROWS // len(counts)))
    spark = docs.sparkSession
    shares = spark.createDataFrame([(r.y, min(1.0, each / r["count"])) for r in counts],
                                   f"y {known.schema['y'].dataType.simpleString()}, share double")
    # At most ``each`` rows a label are expected; the limit holds off a freak draw.
    picked = (known.join(F.broadcast(shares), "y").where(_share("doc_id", F.lit("sample")) < F.col("share"))
              .select("doc_id", "y").orderBy("doc_id", "y").limit(2 * each * len(counts)).collect())
    chosen = spark.createDataFrame(picked, known.select("doc_id", "y").schema)
    spare = F.length("text") - chars
    parts = F.when(F.length("text") <= excerpts * chars, F.array("text")).otherwise(F.array(*[
        F.substring("text", (spare * _share("doc_id", F.lit(i))).cast("int") + 1, F.lit(chars))
        for i in range(excerpts)]))
    rows = (docs.select("doc_id", "text").where(F.length("text") > 0)
            .join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "y", parts.alias("x")).collect())
    return [(r.y, [x.encode() for x in r.x]) for r in sorted(rows)]


class Adam:
    """Adam steps over a dict of numpy parameters."""

    def __init__(self, params: dict[str, np.ndarray], rate: float):
        self.params, self.rate, self.step = params, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in params.items()}
        self.square = {k: np.zeros_like(v) for k, v in params.items()}

    def update(self, grads: dict[str, np.ndarray], scale: float = 1.0) -> None:
        self.step += 1
        norm = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
        clip = min(1.0, 5.0 / (norm + 1e-12))
        rate = self.rate * scale * np.sqrt(1 - 0.999 ** self.step) / (1 - 0.9 ** self.step)
        for k, g in grads.items():
            g = g * clip
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.params[k] -= (rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)
                               ).astype(np.float32)
