"""Learned quality filter: a byte-level convolutional network trained in numpy.

Overlapping chunks cover the whole text. In each chunk, learned filters slide
over the bytes' learned vectors and their strongest responses are kept
(max-pooling), which tell both what occurs in the chunk and how varied it is.
A small layer turns them into a chunk's features; their mean over all chunks
gives one probability for the document. Training uses a bounded sample of
labelled documents; scoring streams every byte in Arrow batches.

Null and empty texts are scored as one empty chunk. Without both labels in
the sample, every text gets the share of good documents among the labelled
ones (0.5 without labels).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.llm.common import byte_windows, fold_of, free_name, map_batches, read_table, utf8_view
from trackwise.llm.samples import Adam, labelled_excerpts

CHUNK, OVERLAP = 256, 32
FOLDS, TEST_FOLD = 5, 0
THRESHOLD = 0.3


class ByteConvolution:
    """Bytes -> vectors -> filters -> max over the chunk -> hidden layer -> mean -> probability."""

    def __init__(self, prior: float = 0.5, depth: int = 6, width: int = 7, filters: int = 32,
                 hidden: int = 12, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * shape[0] ** -0.5).astype(np.float32)
        self.width, self.prior, self.trained = width, prior, False
        self.params = {"bytes": draw(256, depth) * 8, "filters": draw(width * depth, filters),
                       "filter_bias": np.zeros(filters, np.float32),
                       "hidden": draw(filters, hidden), "hidden_bias": np.zeros(hidden, np.float32),
                       "out": draw(hidden, 1), "out_bias": np.zeros(1, np.float32)}

    def _chunks(self, chunks: np.ndarray) -> tuple[np.ndarray, ...]:
        p = self.params
        many, length = chunks.shape
        vectors = p["bytes"][chunks].reshape(many, -1)
        depth = p["bytes"].shape[1]
        patches = np.lib.stride_tricks.sliding_window_view(
            vectors, self.width * depth, axis=1)[:, ::depth]
        strength = patches.reshape(-1, self.width * depth) @ p["filters"]
        strength = strength.reshape(many, length - self.width + 1, -1)
        peak = strength.argmax(axis=1)
        top = np.take_along_axis(strength, peak[:, None], 1)[:, 0] + p["filter_bias"]
        pooled = np.tanh(top)
        return patches, peak, pooled, np.tanh(pooled @ p["hidden"] + p["hidden_bias"])

    def features(self, chunks: np.ndarray) -> np.ndarray:
        return self._chunks(chunks)[3]

    def probability(self, mean_features: np.ndarray) -> np.ndarray:
        if not self.trained:
            return np.full(len(mean_features), self.prior)
        z = mean_features @ self.params["out"][:, 0] + self.params["out_bias"]
        return 1 / (1 + np.exp(-z))

    def gradients(self, chunks: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """``chunks``: documents x chunks of each x bytes."""
        p, (docs, each, length) = self.params, chunks.shape
        flat = chunks.reshape(-1, length)
        patches, peak, pooled, features = self._chunks(flat)
        mean = features.reshape(docs, each, -1).mean(axis=1)
        z = mean @ p["out"][:, 0] + p["out_bias"]
        error = ((1 / (1 + np.exp(-z)) - target) / docs).astype(np.float32)
        back = np.repeat(error[:, None] * p["out"].T / each, each, 0) * (1 - features ** 2)
        at_top = (back @ p["hidden"].T) * (1 - pooled ** 2)
        rows = np.arange(len(flat))[:, None]
        used = patches[rows, peak]
        to_patch = at_top[:, :, None] * p["filters"].T[None]
        g_bytes, depth = np.zeros_like(p["bytes"]), p["bytes"].shape[1]
        for k in range(self.width):
            np.add.at(g_bytes, flat[rows, peak + k], to_patch[:, :, k * depth:(k + 1) * depth])
        return {"bytes": g_bytes, "filters": np.einsum("cfk,cf->kf", used, at_top),
                "filter_bias": at_top.sum(0), "hidden": pooled.T @ back,
                "hidden_bias": back.sum(0), "out": (error @ mean)[:, None],
                "out_bias": error.sum(keepdims=True)}


def train_quality(sample: list[tuple[int, list[bytes]]], steps: int = 500, batch: int = 48,
                  seed: int = 7) -> ByteConvolution:
    """Fit on (label, excerpts) pairs, as many of either label in each step."""
    groups = [[xs for y, xs in sample if y == label] for label in (0, 1)]
    prior = len(groups[1]) / len(sample) if sample else 0.5
    model, rng = ByteConvolution(prior, seed=seed), np.random.default_rng(seed)
    if not all(groups):
        return model
    model.trained, adam = True, Adam(model.params, 0.01)
    for step in range(steps):
        target = np.arange(batch) % 2
        chunks = np.zeros((batch, 2, CHUNK), np.uint8)
        for i, y in enumerate(target):
            xs = groups[y][rng.integers(len(groups[y]))]
            for j in range(2):
                x = np.frombuffer(xs[rng.integers(len(xs))], np.uint8)
                at = rng.integers(max(1, len(x) - CHUNK + 1))
                chunks[i, j, :len(x[at:at + CHUNK])] = x[at:at + CHUNK]
        adam.update(model.gradients(chunks, target), 1 - step / steps)
    return model


def score_quality(docs: DataFrame, model: ByteConvolution, score: str = "score",
                  block: int = 256) -> DataFrame:
    """Every row of ``docs`` with all its columns and the probability that its text is good."""
    def rate(batches):
        size = len(model.params["out"])
        nothing = model.features(np.zeros((1, CHUNK), np.uint8))[0]
        for b in batches:
            data, starts, ends = utf8_view(b.column("text"))
            total, count = np.zeros((b.num_rows, size)), np.zeros(b.num_rows)
            for chunks, row, _ in byte_windows(data, starts, ends, CHUNK, CHUNK - OVERLAP, block):
                np.add.at(total, row, model.features(chunks))
                np.add.at(count, row, 1)
            total[count == 0] = nothing
            found = model.probability(total / np.maximum(count, 1)[:, None])
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(found, pa.float64())],
                                             [*b.schema.names, score])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_batches(docs, rate, f"{fields}, `{score}` double")


def learned_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 1500) -> ByteConvolution:
    """A model from the labelled documents outside the test fold.

    ``sample_rows`` bounds the training texts of each label.
    """
    training = fold_of(F.col("doc_id"), FOLDS) != TEST_FOLD
    return train_quality(labelled_excerpts(docs.where(training), labels.where(training), "quality",
                                           sample_rows, excerpts=12, chars=300))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from the labelled ones of four folds out of five."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = learned_model(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", (fold_of(F.col("doc_id"), FOLDS) == TEST_FOLD).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_likely_good(docs: DataFrame, model: ByteConvolution,
                     threshold: float = THRESHOLD) -> DataFrame:
    """The documents scored ``threshold`` or more, with their columns as they were."""
    score = free_name(docs, "score")
    return (score_quality(docs, model, score)
            .where(F.col(f"`{score}`") >= threshold).drop(score))
