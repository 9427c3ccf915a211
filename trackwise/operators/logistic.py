"""Logistic regressions for many labels and settings, fitted together on executors.

Every fit takes its steps at the same time, so one pass over the rows serves
them all. A step has two parts: tasks that hold rows add up losses and
gradients, and tasks that hold fits choose each fit's next weights. Weights
and gradients move between the two in shuffles. The driver learns only how many
fits are unfinished and receives each finished model once, so what it gets
does not depend on the number of steps.

The method is that of Spark ML's ``LogisticRegression``: L-BFGS with a strong
Wolfe line search (Nocedal and Wright, Numerical Optimization, algorithms 7.4,
3.5 and 3.6) over standardised features, with the same start and stopping
rules. A fit with fewer iterations is a stop on the way of a longer one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.linalg import DenseVector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from trackwise.session import ship_package, work_dir

# A task holds at least one block of rows, or as many weights, before work is split further.
BLOCK_ROWS = 4096
TASK_WEIGHTS = 1 << 18
MEMORY = 10  # past steps from which a fit estimates curvature
TOLERANCE = 1e-6
SEARCH_TRIES = 10
JOB_STEPS = 5  # steps that run as one job; the next ones follow if a fit is unfinished
# Steps between writes of the fits to the checkpoint folder, which end their lineage.
CHECKPOINT_STEPS = 10


@dataclass
class Fit:
    """One label's way to its weights (the last one is the intercept) at one regularisation strength."""

    label: int
    reg: float
    budgets: list[int]
    point: np.ndarray  # where the loss and gradient are wanted next
    done: bool = False
    kept: dict[int, np.ndarray] = field(default_factory=dict)  # weights by iteration budget
    weights: np.ndarray | None = None
    value: float = math.inf
    gradient: np.ndarray | None = None
    iteration: int = 0
    first_value: float = math.inf
    recent: list[float] = field(default_factory=lambda: [math.inf])
    past: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)  # newest first
    restarted: bool = False
    direction: np.ndarray | None = None
    # Line search: step length, tries, and the bracket as (length, value, slope).
    length: float = 0.0
    tries: int = 0
    start: tuple[float, float, float] = (0.0, 0.0, 0.0)
    low: tuple[float, float, float] = (0.0, 0.0, 0.0)
    high: tuple[float, float, float] | None = None

    def advance(self, value: float, gradient: np.ndarray) -> None:
        """Take the mean loss and its gradient at ``point``; choose the next point or finish."""
        coefficients = self.point[:-1]
        value += 0.5 * self.reg * float(coefficients @ coefficients)
        gradient[:-1] += self.reg * coefficients
        if self.weights is None:
            self.first_value = value
            self._move(value, gradient)
        else:
            self._search(value, gradient)

    def _search(self, value: float, gradient: np.ndarray) -> None:
        here = (self.length, value, float(gradient @ self.direction))
        _, value0, slope0 = self.start
        self.tries += 1
        too_high = value > value0 + 1e-4 * self.length * slope0
        flat = abs(here[2]) <= 0.9 * abs(slope0)
        if self.high is None:
            if not math.isfinite(value):
                self._try(self.length / 2)
            elif too_high or (value >= self.low[1] and self.tries > 1):
                self._zoom(self.low, here)
            elif flat:
                self._accept(value, gradient)
            elif here[2] >= 0:
                self._zoom(here, self.low)
            else:
                self.low = here
                self._try(self.length * 1.5)
        elif too_high or value >= self.low[1]:
            self.high = here
            self._try(between(self.low, self.high))
        elif flat:
            self._accept(value, gradient)
        else:
            if here[2] * (self.high[0] - self.low[0]) >= 0:
                self.high = self.low
            self.low = here
            self._try(between(self.low, self.high))

    def _zoom(self, low: tuple[float, float, float], high: tuple[float, float, float]) -> None:
        self.low, self.high, self.tries = low, high, 0
        self._try(between(low, high))

    def _try(self, length: float) -> None:
        if self.tries >= SEARCH_TRIES:
            self._restart()
            return
        self.length = length
        self.point = self.weights + length * self.direction

    def _accept(self, value: float, gradient: np.ndarray) -> None:
        if self.length * np.linalg.norm(self.gradient) < 1e-10:
            self._restart()
            return
        self.past = [(self.point - self.weights, gradient - self.gradient), *self.past][:MEMORY]
        self.iteration += 1
        self.recent = [*self.recent, value][-20:]
        self.restarted = False
        self._move(value, gradient)

    def _move(self, value: float, gradient: np.ndarray) -> None:
        """Stand at ``point``: keep it for budgets that end here, and stop or look further."""
        self.weights, self.value, self.gradient = self.point, value, gradient
        if self.iteration in self.budgets:
            self.kept[self.iteration] = self.weights
        settled = (len(self.recent) > 1
                   and abs(value - max(self.recent)) <= TOLERANCE * self.first_value)
        level = np.linalg.norm(gradient) <= max(TOLERANCE * abs(value), 1e-8)
        if self.iteration >= max(self.budgets) or settled or level:
            self._finish()
        else:
            self._aim()

    def _aim(self) -> None:
        """Start a line search along the L-BFGS direction."""
        direction, shares = self.gradient.copy(), []
        for step, change in self.past:
            shares.append((step @ direction) / (step @ change))
            direction -= shares[-1] * change
        if self.past:
            step, change = self.past[0]
            direction *= (step @ change) / (change @ change)
        for (step, change), share in zip(reversed(self.past), reversed(shares), strict=True):
            direction += (share - (change @ direction) / (step @ change)) * step
        self.direction = -direction
        slope = float(self.gradient @ self.direction)
        if not slope <= 0:
            self._restart()
            return
        self.start = self.low = (0.0, self.value, slope)
        self.high, self.tries = None, 0
        self._try(1.0 if self.iteration else 1.0 / float(np.linalg.norm(self.direction)))

    def _restart(self) -> None:
        """After a failed search forget past steps; after a second one in a row stop."""
        if self.restarted:
            self._finish()
            return
        self.restarted, self.past = True, []
        self._aim()

    def _finish(self) -> None:
        for budget in self.budgets:
            self.kept.setdefault(budget, self.weights)
        self.done, self.past = True, []
        self.point = self.gradient = self.direction = None


def between(a: tuple[float, float, float], b: tuple[float, float, float]) -> float:
    """The minimum of the cubic through two points, kept off the ends of their interval."""
    (t0, f0, d0), (t1, f1, d1) = sorted((a, b), key=lambda point: point[0])
    if t0 == t1:
        return t0
    x = d0 + d1 - 3 * (f0 - f1) / (t0 - t1)
    y = math.sqrt(max(x * x - d0 * d1, 0.0))
    width, bottom = t1 - t0, d1 - d0 + 2 * y
    t = t1 - width * (d1 + y - x) / bottom if bottom else t0 + width / 2
    return min(max(t, t0 + 0.1 * width), t0 + 0.9 * width)


def row_blocks(rows: Iterable, inverse_std: np.ndarray) -> Iterator[tuple]:
    """Rows of (vector, labels...) as (row numbers, columns, scaled values, labels) arrays."""
    def block():
        sizes = [len(c) for c in columns]
        at = np.concatenate(columns)
        return (np.repeat(np.arange(len(sizes)), sizes), at,
                np.concatenate(values) * inverse_std[at], np.array(labels, dtype=float).T)

    columns, values, labels = [], [], []
    for vector, *truth in rows:
        if isinstance(vector, DenseVector):
            at = np.flatnonzero(vector.array)
            columns.append(at)
            values.append(vector.array[at])
        else:
            columns.append(vector.indices)
            values.append(vector.values)
        labels.append(truth)
        if len(labels) == BLOCK_ROWS:
            yield block()
            columns, values, labels = [], [], []
    if labels:
        yield block()


def gradients(items: Iterable[tuple], scaled_mean: np.ndarray) -> Iterator[tuple]:
    """Sums of losses and gradients over this task's blocks, for each fit whose weights come first."""
    points: dict[int, tuple[int, np.ndarray, float]] = {}
    sums: dict[int, list] = {}
    for _, item in items:
        if len(item) == 3:
            fit, label, point = item
            points[fit] = (label, point, point[-1] - point[:-1] @ scaled_mean)
            continue
        row, column, value, labels = item
        for fit, (label, point, offset) in points.items():
            truth = labels[label]
            margin = offset + np.bincount(row, value * point[column], len(truth))
            # exp of minus the size never overflows; half of tanh is the sigmoid less a half.
            loss = np.sum(np.maximum(margin, 0) + np.log1p(np.exp(-np.abs(margin))) - truth * margin)
            error = 0.5 * np.tanh(0.5 * margin) + 0.5 - truth
            total = sums.setdefault(fit, [0.0, np.zeros(len(point))])
            total[0] += float(loss)
            total[1][:-1] += np.bincount(column, value * error[row], len(point) - 1)
            total[1][-1] += error.sum()
    for fit, (loss, gradient) in sums.items():
        yield fit, (loss, gradient)


def advance_all(items: Iterable[tuple], n: int, scaled_mean: np.ndarray) -> Iterator[tuple]:
    """Give each fit the sums that tasks found for it, which come first."""
    sums: dict[int, list] = {}
    for fit, item in items:
        if isinstance(item, Fit):
            if not item.done:
                loss, gradient = sums.pop(fit)
                gradient[:-1] -= scaled_mean * gradient[-1]
                item.advance(loss / n, gradient / n)
            yield fit, item
        elif fit in sums:
            sums[fit][0] += item[0]
            sums[fit][1] += item[1]
        else:
            sums[fit] = [item[0], item[1].copy()]


def fit_logistic(rows: DataFrame, features: str, labels: Sequence[str],
                 settings: Sequence[tuple[float, int]], parallelism: int | None = None
                 ) -> dict[tuple[int, int], tuple[np.ndarray, float]]:
    """Coefficients and intercept by (number of the setting, number of the label).

    ``labels`` are columns of 0 and 1, each with both values; a setting is a
    regularisation strength and an iteration budget. ``parallelism`` bounds the
    tasks of a step (by default the cluster's default parallelism).
    """
    if not labels or not settings:
        return {}
    spark = rows.sparkSession
    sc = spark.sparkContext
    ship_package(spark)
    work_dir(spark)  # sets the checkpoint folder
    found = rows.select(Summarizer.metrics("mean", "std").summary(F.col(features)).alias("s"),
                        F.count(F.lit(1)).alias("n"),
                        F.array(*[F.sum(y) for y in labels]).alias("ones")).first()
    n, std = found["n"], found["s"]["std"].toArray()
    inverse_std = np.divide(1.0, std, out=np.zeros_like(std), where=std != 0)
    scaled_mean = found["s"]["mean"].toArray() * inverse_std
    scale, centre = sc.broadcast(inverse_std), sc.broadcast(scaled_mean)

    budgets: dict[float, list[int]] = {}
    for reg, iterations in settings:
        budgets.setdefault(reg, []).append(iterations)
    keys = [(reg, i) for reg in budgets for i in range(len(labels))]
    odds = [math.log(ones / (n - ones)) for ones in found["ones"]]
    size = len(std)

    holders = -(-n // BLOCK_ROWS)  # tasks that hold rows
    tasks = min(parallelism or sc.defaultParallelism,
                max(holders, -(-len(keys) * size // TASK_WEIGHTS)))
    holders = min(holders, tasks)
    blocks = (rows.select(features, *labels).rdd.mapPartitionsWithIndex(
        lambda i, part: (((i + k) % holders, block) for k, block in
                         enumerate(row_blocks(part, scale.value))))
        .partitionBy(tasks).persist(StorageLevel.MEMORY_AND_DISK))

    def begin(fit: int) -> tuple[int, Fit]:
        reg, i = keys[fit]
        return fit, Fit(i, reg, budgets[reg], np.append(np.zeros(size), odds[i]))

    fits = (sc.parallelize(range(len(keys)), tasks).map(lambda fit: (fit, None)).partitionBy(tasks)
            .map(lambda x: begin(x[0]), preservesPartitioning=True)
            .persist(StorageLevel.MEMORY_AND_DISK))
    step, unfinished, passed = 0, len(keys), []
    try:
        while unfinished:
            points = fits.flatMap(lambda x: [] if x[1].done else [
                (holder, (x[0], x[1].label, x[1].point)) for holder in range(holders)])
            sums = points.partitionBy(tasks).union(blocks).mapPartitions(
                lambda items: gradients(items, centre.value))
            passed.append(fits)
            fits = sums.partitionBy(tasks).union(fits).mapPartitions(
                lambda items: advance_all(items, n, centre.value), preservesPartitioning=True
            ).persist(StorageLevel.MEMORY_AND_DISK)
            step += 1
            if step % CHECKPOINT_STEPS == 0:
                fits.checkpoint()
            if step % JOB_STEPS == 0:
                unfinished = fits.filter(lambda x: not x[1].done).count()
                while passed:
                    passed.pop().unpersist()
        kept = dict(fits.mapValues(lambda fit: fit.kept).collect())
    finally:
        for held in (*passed, fits, blocks):
            held.unpersist()
    out = {}
    for k, (reg, iterations) in enumerate(settings):
        for i in range(len(labels)):
            weights = kept[keys.index((reg, i))][iterations]
            out[k, i] = (weights[:-1] * inverse_std, float(weights[-1] - weights[:-1] @ scaled_mean))
    return out
