"""Language identification: a bidirectional gated recurrent network over bytes.

The network reads a window of bytes forwards and backwards, and labels every
byte position with a distribution over the languages; a document's
probabilities are the mean over all its positions. It is trained in numpy by
backpropagation through time on a bounded sample, then applied to every byte
of every text in Arrow batches. Long texts are a sequence of windows, so
memory does not grow with a text's length.

Null texts and texts without a letter are ``und`` with score 0; so is every
text when no labelled text was there to learn from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.llm.common import byte_windows, fold_of, map_batches, read_table, utf8_view
from trackwise.llm.samples import Adam, labelled_excerpts

WINDOW = 96
UNKNOWN = "und"
#: Capital letters A-Z are read as small ones, so headings in capitals are no riddle.
SMALL = np.arange(256, dtype=np.uint8)
SMALL[65:91] += 32
FOLDS, TEST_FOLD = 4, 2


class ByteTagger:
    """Two gated recurrent layers (one per direction) under one softmax per byte.

    Per direction: reset r, update z and candidate c from the byte's learned
    vector and the last state h, with h' = z h + (1 - z) c and the reset gate
    applied to the state's part of the candidate.
    """

    def __init__(self, labels: list[str], size: int = 12, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.labels, self.size = labels, size
        self.params = {"out_bias": np.zeros(len(labels), np.float32)}
        for way in ("f", "b"):
            self.params |= {f"{way}_in": draw(256, 3 * size, scale=0.3),
                            f"{way}_state": draw(size, 3 * size, scale=size ** -0.5),
                            f"{way}_out": draw(size, len(labels), scale=size ** -0.5)}

    def _step(self, way: str, column: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        n = self.size
        x = self.params[f"{way}_in"][column]
        s = h @ self.params[f"{way}_state"]
        gates = np.tanh((x[:, :2 * n] + s[:, :2 * n]) * 0.5) * 0.5 + 0.5
        r, z = gates[:, :n], gates[:, n:]
        c = np.tanh(x[:, 2 * n:] + r * s[:, 2 * n:])
        return c + z * (h - c), r, z, c, s[:, 2 * n:]

    def positions(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of every byte: windows x positions x languages."""
        windows = SMALL[windows]
        many, length = windows.shape
        scores = np.empty((length, many, len(self.labels)), np.float32)
        for way, order in (("f", range(length)), ("b", range(length - 1, -1, -1))):
            h = np.zeros((many, self.size), np.float32)
            for t in order:
                h = self._step(way, windows[:, t], h)[0]
                part = h @ self.params[f"{way}_out"]
                scores[t] = part + self.params["out_bias"] if way == "f" else scores[t] + part
        np.exp(scores - scores.max(axis=2, keepdims=True), out=scores)
        scores /= scores.sum(axis=2, keepdims=True)
        return scores.transpose(1, 0, 2)

    def gradients(self, windows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all positions, by backpropagation through time."""
        windows = SMALL[windows]
        (many, length), n, p = windows.shape, self.size, self.params
        tape = {}
        for way, order in (("f", list(range(length))), ("b", list(range(length))[::-1])):
            h, steps = np.zeros((many, n), np.float32), []
            for t in order:
                new, *rest = self._step(way, windows[:, t], h)
                steps.append((t, h, new, *rest))
                h = new
            tape[way] = steps
        scores = np.zeros((length, many, len(self.labels)), np.float32) + p["out_bias"]
        for way, steps in tape.items():
            for t, _, new, *_ in steps:
                scores[t] += new @ p[f"{way}_out"]
        error = np.exp(scores - scores.max(axis=2, keepdims=True))
        error /= error.sum(axis=2, keepdims=True)
        error[:, np.arange(many), target] -= 1
        error /= many * length
        grads = {"out_bias": error.sum(axis=(0, 1))}
        for way, steps in tape.items():
            g_in, g_state = np.zeros_like(p[f"{way}_in"]), np.zeros_like(p[f"{way}_state"])
            g_out, back = np.zeros_like(p[f"{way}_out"]), np.zeros((many, n), np.float32)
            for t, old, new, r, z, c, s in reversed(steps):
                g_out += new.T @ error[t]
                dh = back + error[t] @ p[f"{way}_out"].T
                dc = dh * (1 - z) * (1 - c * c)
                gates = np.concatenate([dc * s * r * (1 - r), dh * (old - c) * z * (1 - z)], 1)
                g_state += old.T @ np.concatenate([gates, dc * r], 1)
                np.add.at(g_in, windows[:, t], np.concatenate([gates, dc], 1))
                back = dh * z + np.concatenate([gates, dc * r], 1) @ p[f"{way}_state"].T
            grads |= {f"{way}_in": g_in, f"{way}_state": g_state, f"{way}_out": g_out}
        return grads


def train_tagger(sample: list[tuple[str, list[bytes]]], steps: int = 500, batch: int = 96,
                 length: int = 40, seed: int = 7) -> ByteTagger | None:
    """Fit a tagger on (language, excerpts) pairs; None if there are none.

    Each step takes the same number of windows of every language, so a rare
    language is learned as well as a frequent one.
    """
    labels = sorted({y for y, _ in sample})
    if not labels:
        return None
    tagger, rng = ByteTagger(labels, seed=seed), np.random.default_rng(seed)
    texts = [[np.frombuffer(x, np.uint8) for y, xs in sample if y == label for x in xs]
             for label in labels]
    adam = Adam(tagger.params, 0.02)
    for step in range(steps if len(labels) > 1 else 0):
        target = (step * batch + np.arange(batch)) % len(labels)
        windows = np.full((batch, length), 32, np.uint8)
        for i, y in enumerate(target):
            x = texts[y][rng.integers(len(texts[y]))]
            at = rng.integers(max(1, len(x) - length + 1))
            windows[i, :len(x[at:at + length])] = x[at:at + length]
        adam.update(tagger.gradients(windows, target), 1 - step / steps)
    return tagger


def predict_language(docs: DataFrame, tagger: ByteTagger | None, block: int = 2048) -> DataFrame:
    """doc_id, lang_pred and score of every document, from its text alone."""
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if tagger is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    def label(batches):
        names = np.array([*tagger.labels, UNKNOWN], object)
        for b in batches:
            view = utf8_view(b.column("text"))
            total = np.zeros((b.num_rows, len(tagger.labels)))
            for windows, row, valid in byte_windows(*view, WINDOW, WINDOW, block):
                each = tagger.positions(windows)
                each[np.arange(WINDOW) >= valid[:, None]] = 0
                np.add.at(total, row, each.sum(axis=1))
            total /= np.maximum(1, view[2] - view[1])[:, None]
            known = b.column("letters").to_numpy(zero_copy_only=False)
            best = np.where(known, total.argmax(axis=1), len(tagger.labels))
            score = np.where(known, np.minimum(total.max(axis=1), 1.0), 0.0)
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text", letters.alias("letters")), label,
                       f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str, sample_rows: int = 400) -> DataFrame:
    """Predict the language of every document, learning from three folds of four.

    ``sample_rows`` bounds the training texts of each language.
    """
    docs = read_table(spark, data_dir, "documents")
    fold = fold_of(F.col("doc_id"), FOLDS)
    training = docs.where(fold != TEST_FOLD)
    tagger = train_tagger(labelled_excerpts(training, training, "lang", sample_rows, excerpts=8,
                                            chars=200))
    return predict_language(docs, tagger).select(
        "doc_id", (fold == TEST_FOLD).alias("held_out"), "lang_pred", "score")
