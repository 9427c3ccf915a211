"""Document likelihood from a lattice of subwords.

A word's probability sums over every way to put it together from the pieces of
an existing subword vocabulary. The sum runs over a lattice from the word's
first byte to its last, in log space. The vocabulary's own scores set the
pieces' first weights; counting how often each piece takes part in the
training words, over all their spellings, then fits them to the corpus.

A second score mixes the lattice with the training texts' word counts, which
predicts known words better. The share of probability that goes to spelled
words comes from how many words the training texts have only once or twice.

Word counts cover all training texts and grow with them. The most frequent
words' scores travel with the tasks (a fixed number), rarer ones are joined.
Null and blank texts have only their end token. Without training texts all
words are spelled from the vocabulary's own weights. Texts and words may have
any length; a very long word is fitted in parts and scored whole.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.llm.bpe import kept, vocabulary_path
from trackwise.llm.common import (fold_of, large_batches, map_batches, read_table, utf8_view,
                                  written)

FOLDS, TEST_FOLD = 10, 0
#: Stands for the end of a text among the words.
END = b""
#: Share of the base distribution that the end token has.
END_SHARE = 0.01
NEVER = -1e30
#: Bytes of a word that are fitted together.
LONGEST_FIT = 4096


class PieceLattice:
    """All ways to spell a word with the pieces of a ``sentencepiece`` vocabulary.

    A word is read behind one blank, as the vocabulary marks word starts. The
    pieces that start with the blank share one distribution; those that go on
    with a word share another with the stop behind its last piece, so the
    probabilities of all words sum to one at most. A piece for every single
    byte makes sure that any word can be spelled.
    """

    def __init__(self, path: str):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces: dict[bytes, float] = {}
        for i in range(model.get_piece_size()):
            if model.is_control(i) or model.is_unknown(i):
                continue
            name = model.id_to_piece(i)
            text = (bytes([int(name[3:5], 16)]) if model.is_byte(i)
                    else name.replace("▁", " ").encode())
            # Words have small letters only and one blank, at their start.
            if text == text.lower() and b" " not in text[1:]:
                pieces[text] = max(pieces.get(text, -math.inf), model.get_score(i))
        self.pieces = sorted(pieces)
        scores = np.array([pieces[p] for p in self.pieces])
        self.starts = np.array([p[:1] == b" " for p in self.pieces])
        self._build()
        # The scores are falling ranks; frequency falls about as one over the rank.
        self.weights = self.normalized(1 / (10 + scores.max() - scores), stop=0.3)

    def _build(self) -> None:
        """A table of states and bytes; state 0 is the root and state 1 leads nowhere."""
        used = sorted({b for p in self.pieces for b in p})
        self.byte_class = np.full(256, len(used), np.int64)
        self.byte_class[used] = np.arange(len(used))
        follow: list[dict[int, int]] = [{}, {}]
        piece_of = [-1, -1]
        for number, piece in enumerate(self.pieces):
            state = 0
            for c in self.byte_class[list(piece)].tolist():
                if c not in follow[state]:
                    follow[state][c] = len(follow)
                    follow.append({})
                    piece_of.append(-1)
                state = follow[state][c]
            piece_of[state] = number
        self.follow = np.ones((len(follow), len(used) + 1), np.int32)
        for state, to in enumerate(follow):
            self.follow[state, list(to)] = list(to.values())
        self.piece_of = np.array(piece_of)

    def normalized(self, amounts: np.ndarray, stop: float) -> np.ndarray:
        """Log weights of the pieces and, last, of the stop."""
        amounts = np.maximum(amounts, 1e-12)
        first = amounts[self.starts].sum()
        rest = amounts[~self.starts].sum()
        share = np.where(self.starts, amounts / first, amounts / rest * (1 - stop))
        return np.log(np.append(share, stop))

    def _arcs(self, classes: np.ndarray, weights: np.ndarray):
        """Every start, end, rows, pieces and log weight by which a piece fits in the words."""
        of_state = np.append(weights[:-1], NEVER)[self.piece_of]
        length = classes.shape[1]
        for start in range(length):
            rows, state = np.arange(len(classes)), np.zeros(len(classes), np.int32)
            for end in range(start, length):
                state = self.follow[state, classes[rows, end]]
                alive = state != 1
                rows, state = rows[alive], state[alive]
                if not len(rows):
                    break
                whole = self.piece_of[state] >= 0
                if whole.any():
                    yield start, end + 1, rows[whole], self.piece_of[state[whole]], \
                        of_state[state[whole]]

    def _groups(self, words: list[bytes], cells: int = 300_000):
        """Words of equal length as matrices of byte classes, of about ``cells`` at most."""
        sizes = np.array([len(w) for w in words])
        order = np.argsort(sizes, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            most = max(1, cells // (int(sizes[part[0]]) + 1))
            for low in range(0, len(part), most):
                rows = part[low:low + most]
                text = b"".join(b" " + words[i] for i in rows.tolist())
                yield rows, self.byte_class[np.frombuffer(text, np.uint8)].reshape(len(rows), -1)

    def log_probabilities(self, words: list[bytes], weights: np.ndarray,
                          counts: np.ndarray | None = None, uses: np.ndarray | None = None
                          ) -> np.ndarray:
        """Natural log of each word's marginal probability, by forward recursion.

        With ``counts``, also adds to ``uses`` how often each piece takes part.
        """
        found = np.empty(len(words))
        for rows, classes in self._groups(words) if words else ():
            length = classes.shape[1]
            ahead = np.full((length + 1, len(rows)), NEVER)
            ahead[0] = 0
            arcs = []
            for start, end, at, piece, weight in self._arcs(classes, weights):
                ahead[end, at] = np.logaddexp(ahead[end, at], ahead[start, at] + weight)
                if uses is not None:
                    arcs.append((start, end, at, piece, weight))
            found[rows] = ahead[length] + weights[-1]
            if uses is not None:
                behind = np.full((length + 1, len(rows)), NEVER)
                behind[length] = 0
                for start, end, at, piece, weight in reversed(arcs):
                    through = behind[end, at] + weight
                    behind[start, at] = np.logaddexp(behind[start, at], through)
                    share = np.exp(ahead[start, at] + through - ahead[length, at])
                    np.add.at(uses, piece, share * counts[rows][at])
        return found


def _lattice(path: str) -> PieceLattice:
    return kept("lattice", path, lambda: PieceLattice(path))


def word_counts(docs: DataFrame, training: Column) -> DataFrame:
    """Every word of all texts with ``c``, its count in the training texts; the end has word ''."""
    def counted(batches):
        for b in batches:
            data, starts, ends = utf8_view(b.column("text"))
            learn = b.column("training").to_numpy(zero_copy_only=False)
            known, seen = Counter(), set()
            for i, j, use in zip(starts.tolist(), ends.tolist(), learn):
                words = data[i:j].tobytes().lower().split()
                if use:
                    known.update(words)
                    known[END] += 1
                else:
                    seen.update(words)
                    seen.add(END)
            new = [w for w in seen if w not in known]
            yield pa.RecordBatch.from_arrays(
                [pa.array([*known, *new], pa.binary()),
                 pa.array([*known.values(), *[0] * len(new)], pa.int64())], ["word", "c"])

    rows = map_batches(docs.select("text", training.alias("training")), counted,
                       "word binary, c long")
    return rows.groupBy("word").agg(F.sum("c").alias("c"))


def fit_pieces(counts: DataFrame, vocabulary: str, rounds: int = 2) -> np.ndarray:
    """Piece weights after ``rounds`` of counting pieces over all training words.

    Each different word counts once: spellings are for words that the training
    texts lack, and those look like its many rare words, not like its few
    frequent ones. One sum per vocabulary piece comes back, whatever the corpus.
    """
    lattice = _lattice(vocabulary)
    weights, size = lattice.weights, len(lattice.pieces)
    words = counts.where("c > 0 and length(word) > 0")

    for _ in range(rounds):
        def used(batches, weights=weights):
            own, uses, total = _lattice(vocabulary), np.zeros(size + 1), 0
            for b in large_batches(batches):
                # A lattice keeps all its arcs, about a kilobyte for each byte of a word.
                parts = [w[i:i + LONGEST_FIT] for w in b.column("word").to_pylist()
                         for i in range(0, len(w), LONGEST_FIT)]
                own.log_probabilities(parts, weights, np.ones(len(parts)), uses)
                total += len(parts)
            uses[size] = total
            some = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(uses[some])], ["p", "n"])

        sums = np.zeros(size + 1)
        for p, n in map_batches(words, used, "p long, n double").groupBy("p").agg(
                F.sum("n")).collect():
            sums[p] = n
        if not sums[size]:
            break
        going_on = sums[:size][~lattice.starts].sum()
        weights = lattice.normalized(sums[:size] + 0.01, sums[size] / (sums[size] + going_on))
    return weights


def word_scores(counts: DataFrame, vocabulary: str) -> DataFrame:
    """Per word its count ``c`` and log10 probabilities: ``base``, ``lattice`` and ``mixed``.

    To mix, a count is lowered by a fixed discount; what all discounts free
    goes to the lattice's spellings.
    """
    weights = fit_pieces(counts, vocabulary)
    total = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"),
                       F.count_if(F.col("c") > 0).alias("v"), F.count_if(F.col("c") == 1).alias("once"),
                       F.count_if(F.col("c") == 2).alias("twice")).first()
    n, v = total["n"], total["v"]
    discount = min(0.95, max(0.05, total["once"] / max(1, total["once"] + 2 * total["twice"])))
    escape = discount * v / n if n else 1.0
    floor = 0.1 * (v + 1)

    def scored(batches):
        own = _lattice(vocabulary)
        for b in large_batches(batches):
            words, c = b.column("word").to_pylist(), b.column("c").to_numpy().astype(float)
            ends = np.array([w == END for w in words], bool)
            spelled = np.where(ends, math.log(END_SHARE), math.log(1 - END_SHARE)
                               + own.log_probabilities(words, weights))
            with np.errstate(divide="ignore"):
                seen = np.log(np.maximum(c - discount, 0) / max(n, 1))
            yield pa.RecordBatch.from_arrays(
                [b.column("word"), b.column("c"), pa.array(np.log10((c + 0.1) / (n + floor))),
                 pa.array(spelled / math.log(10)),
                 pa.array(np.logaddexp(seen, math.log(escape) + spelled) / math.log(10))],
                ["word", "c", "base", "lattice", "mixed"])

    return map_batches(counts, scored,
                       "word binary, c long, base double, lattice double, mixed double")


def score_texts(docs: DataFrame, training: Column, vocabulary: str, frequent: int = 100_000
                ) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score, score and mixed_score of every row.

    ``score`` is the log10 probability by the lattice alone.

    ``frequent`` bounds how many words' scores go to every task.
    """
    counts = written(word_counts(docs, training), "word-counts")
    scores = written(word_scores(counts, vocabulary), "word-scores")
    total = counts.agg(F.coalesce(F.sum("c"), F.lit(0))).first()[0]
    top = (scores.where("length(word) <= 64").orderBy(F.desc("c"), "word").limit(frequent)
           .collect())
    # The last row is for words that are not in the table.
    table = docs.sparkSession.sparkContext.broadcast((
        {bytes(r["word"]): i for i, r in enumerate(top)},
        np.array([*[(r["c"] > 0, r["base"], r["lattice"], r["mixed"]) for r in top], (0, 0, 0, 0)],
                 float)))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def summed(batches):
        place, values = table.value
        for part, b in enumerate(batches):
            data, starts, ends = utf8_view(b.column("text"))
            rows, rare = [], []
            for row, (i, j) in enumerate(zip(starts.tolist(), ends.tolist())):
                words = data[i:j].tobytes().lower().split()
                words.append(END)
                found = np.fromiter(map(place.get, words, repeat(-1)), np.int64, len(words))
                missed = Counter([words[k] for k in np.flatnonzero(found < 0).tolist()])
                rare += [(row, w, n) for w, n in missed.items()]
                seen, *logs = values[found].sum(0).tolist()
                rows.append((len(words), int(seen), *logs))
            # One row for each text, then one for each rarer word in it.
            at = [*range(b.num_rows), *[r[0] for r in rare]]
            gap = [None] * len(rare)
            columns = [[*c, *gap] for c in zip(*rows)] if rows else [[]] * 5
            words = [*[None] * b.num_rows, *[r[1] for r in rare]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part * (1 << 24) + i for i in at], pa.int64()),
                 b.column("doc_id").take(pa.array(at, pa.int64())),
                 pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 *[pa.array(c, pa.float64()) for c in columns[2:]], pa.array(words, pa.binary()),
                 pa.array([*[None] * b.num_rows, *[r[2] for r in rare]], pa.int64())],
                ["row", "doc_id", "n_tokens", "n_known", "base", "lattice", "mixed", "word", "n"])

    sums = written(
        map_batches(docs.select("doc_id", "text"), summed,
                    f"row long, doc_id {kind}, n_tokens long, n_known long, base double, "
                    "lattice double, mixed double, word binary, n long")
        .withColumn("task", F.spark_partition_id()), "text-sums")
    rare = (sums.where("word is not null").select("task", "row", "doc_id", "word", "n")
            .join(scores, "word").select(
                "task", "row", "doc_id", F.lit(0).cast("long").alias("n_tokens"),
                F.when(F.col("c") > 0, F.col("n")).otherwise(0).alias("n_known"),
                *[(F.col(c) * F.col("n")).alias(c) for c in ("base", "lattice", "mixed")]))
    whole = sums.where("word is null").select(rare.columns)
    return (whole.unionByName(rare).groupBy("task", "row", "doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), F.sum("base").alias("base_score"),
        F.sum("lattice").alias("score"), F.sum("mixed").alias("mixed_score")).drop("task", "row"))


def document_likelihoods(spark: SparkSession, data_dir: str, folder: str | None = None
                         ) -> DataFrame:
    """Score every document with a model of nine tenths of them."""
    held_out = fold_of(F.col("doc_id"), FOLDS) == TEST_FOLD
    found = score_texts(read_table(spark, data_dir, "documents"), ~held_out,
                        vocabulary_path("piece_bpe_32k.model", folder))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score", "mixed_score")
