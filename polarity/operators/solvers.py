"""Linear SVM with squared hinge loss: gradients are added up by Spark, steps are taken on the driver.

MLlib's SVM knows the plain hinge loss only. The squared one is smooth, so
L-BFGS reaches its optimum in a few dozen passes over the vectors. A pass sends
the weights to all tasks. Each task returns the loss and the gradient of its
rows in blocks of features, and the blocks are added up by Spark, so
the driver receives one vector of the vocabulary's size whatever the number of
rows or tasks.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Features in a block of the gradient, and steps that L-BFGS remembers.
BLOCK, MEMORY = 8192, 10
#: Share of the expected decrease that a step must reach, and halvings before a search gives up.
DECREASE, HALVINGS = 1e-4, 40

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def squared_hinge_sums(vectors: DataFrame, size: int) -> Objective:
    """A function of the weights: the sum of max(0, 1 - y(w.x + b))^2 over all rows, and its gradient.

    ``vectors`` has ``features`` (sparse, ``size`` long) and ``label`` (0 or 1).
    The weights hold one number more than there are features, b.
    """
    starts = range(0, size + 1, BLOCK)
    context = vectors.sparkSession.sparkContext

    def sums(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sent = context.broadcast(weights)

        def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            w, loss, gradient = sent.value, 0.0, np.zeros(size + 1)
            for batch in batches:
                features, y = batch.column("features"), 2 * batch.column("label").to_numpy() - 1
                indices, values = features.field("indices"), features.field("values").flatten().to_numpy()
                row = np.repeat(np.arange(len(y)), indices.value_lengths().to_numpy())
                index = indices.flatten().to_numpy()
                short = np.maximum(0, 1 - y * (np.bincount(row, values * w[index], len(y)) + w[-1]))
                pull = -2 * y * short
                loss += float(short @ short)
                gradient[:-1] += np.bincount(index, values * pull[row], size)
                gradient[-1] += pull.sum()
            blocks = [gradient[start:start + BLOCK].tolist() for start in starts]
            yield pa.RecordBatch.from_arrays([pa.array(starts, pa.int32()), pa.array([loss] + [0.0] * (len(starts) - 1)), pa.array(blocks)],
                                             ["start", "loss", "part"])

        def added(block: pa.Table) -> pa.Table:
            parts = block.column("part").combine_chunks()
            total = parts.flatten().to_numpy().reshape(len(parts), -1).sum(axis=0)
            return pa.table({"start": block.column("start")[:1], "loss": [sum(block.column("loss").to_pylist())], "part": [total.tolist()]})

        schema = "start int, loss double, part array<double>"
        rows = vectors.select("features", "label").mapInArrow(passed, schema).groupBy("start").applyInArrow(added, schema).collect()
        sent.destroy()
        rows.sort(key=lambda r: r["start"])
        return sum(r["loss"] for r in rows), np.concatenate([r["part"] for r in rows])

    return sums


def minimise(objective: Objective, start: np.ndarray, tol: float, max_iter: int) -> tuple[np.ndarray, int]:
    """Minimum of a smooth convex function by L-BFGS, and the iterations taken; ``max_iter`` of them mean that it was not reached.

    Ends when the gradient is at most ``tol`` times as long as at the start.
    """
    point, (value, gradient) = start, objective(start)
    enough, steps = tol * np.linalg.norm(gradient), deque(maxlen=MEMORY)
    for iteration in range(max_iter):
        if np.linalg.norm(gradient) <= enough:
            return point, iteration
        direction, factors = -gradient, []
        for step, change in reversed(steps):
            factors.append((step @ direction) / (step @ change))
            direction = direction - factors[-1] * change
        if steps:
            step, change = steps[-1]
            direction = direction * ((step @ change) / (change @ change))
        else:
            direction = direction / max(1.0, np.linalg.norm(gradient))
        for (step, change), factor in zip(steps, reversed(factors), strict=True):
            direction = direction + (factor - (change @ direction) / (step @ change)) * step
        slope, length = gradient @ direction, 1.0
        for _ in range(HALVINGS):
            new = point + length * direction
            new_value, new_gradient = objective(new)
            if new_value <= value + DECREASE * length * slope:
                break
            length /= 2
        else:
            return point, max_iter
        if (new - point) @ (new_gradient - gradient) > 0:
            steps.append((new - point, new_gradient - gradient))
        point, value, gradient = new, new_value, new_gradient
    return point, max_iter


def fit_squared_hinge(vectors: DataFrame, size: int, c_value: float, intercept: bool, tol: float,
                      max_iter: int) -> tuple[np.ndarray, float, int]:
    """Weights, intercept and iterations of the SVM that minimises C * sum(squared hinge) + ||w||^2 / 2.

    The intercept is not penalised; without ``intercept`` it stays 0.
    """
    sums = squared_hinge_sums(vectors, size)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = sums(weights)
        penalised = np.append(weights[:-1], 0.0)
        gradient = c_value * gradient + penalised
        if not intercept:
            gradient[-1] = 0.0
        return c_value * loss + penalised @ penalised / 2, gradient

    weights, iterations = minimise(objective, np.zeros(size + 1), tol, max_iter)
    return weights[:-1], float(weights[-1]), iterations
