"""Distributed Newton solver for L2-penalised logistic regression without intercept.

The repeater matrices have raw, unscaled features (counts next to money
sums), which makes first-order solvers crawl: L-BFGS needs hundreds of passes
over the data. Newton's method needs about ten. The rows are packed once into
blocks of bounded size, which Spark keeps in memory or on disk. Each pass adds
up the gradient and Hessian of the log-loss over a task's blocks with NumPy, and
``treeReduce`` sums those of all tasks; only they and the weight vector cross
the network, never rows. The driver then solves one d x d system. Suited to up
to a few thousand features.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Ship this module's task functions by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Values in a block: 8 MB.
BLOCK_VALUES = 1 << 20


def _blocks(points: DataFrame, features_col: str, label_col: str, width: int) -> DataFrame:
    """The rows as blocks: their features and labels as the bytes of doubles."""

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(1, BLOCK_VALUES // width)
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                x = part["x"].flatten().to_numpy(zero_copy_only=False)
                y = part["y"].to_numpy(zero_copy_only=False)
                if len(x) != width * len(y):
                    raise ValueError(f"every row needs {width} features")
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()]), pa.array([y.tobytes()])], ["x", "y"])

    rows = points.select(F.col(features_col).cast("array<double>").alias("x"), F.col(label_col).cast("double").alias("y"))
    return rows.mapInArrow(to_blocks, "x binary, y binary")


def _stats(w: np.ndarray):
    """Rows, loss, gradient and Hessian of a task's blocks."""

    def add_up(blocks: Iterator[Row]):
        total = None
        for block in blocks:
            y = np.frombuffer(block.y)
            x = np.frombuffer(block.x).reshape(len(y), -1)
            m = x @ w
            p = 0.5 * (1.0 + np.tanh(0.5 * m))
            own = len(y), float(np.sum(np.logaddexp(0.0, m) - y * m)), x.T @ (p - y), (x.T * (p * (1.0 - p))) @ x
            total = own if total is None else _add(total, own)
        if total is not None:
            yield total

    return add_up


def _add(a, b):
    return a[0] + b[0], a[1] + b[1], a[2] + b[2], a[3] + b[3]


def fit_newton(points: DataFrame, reg: float, features_col: str = "features", label_col: str = "label", max_iter: int = 50, tol: float = 1e-13) -> np.ndarray:
    """Weights minimising mean log-loss + (reg / 2) |w|^2, with no intercept and no scaling.

    Damped Newton steps from w = 0: a step is halved until the objective does
    not rise, so the iteration converges from any start. It ends with the step
    that promises to lower the objective by less than ``tol``; a fit that has
    not come so far after ``max_iter`` steps raises an error.
    """
    first = points.select(F.size(features_col)).first()
    if first is None:
        raise ValueError("there are no rows to learn from")
    width = first[0]
    blocks = _blocks(points, features_col, label_col, width).persist(StorageLevel.MEMORY_AND_DISK)
    try:

        def evaluate(v):
            n, loss, grad, hess = blocks.rdd.mapPartitions(_stats(v)).treeReduce(_add)
            return loss / n + 0.5 * reg * float(v @ v), grad / n + reg * v, hess / n + reg * np.eye(width)

        w = np.zeros(width)
        obj, grad, hess = evaluate(w)
        for _ in range(max_iter):
            step = np.linalg.solve(hess, grad)
            promised = float(grad @ step) / 2
            t = 1.0
            while True:
                cand = w - t * step
                cand_obj, cand_grad, cand_hess = evaluate(cand)
                if cand_obj <= obj + 1e-12 * abs(obj) or t < 1e-6:
                    break
                t *= 0.5
            w, obj, grad, hess = cand, cand_obj, cand_grad, cand_hess
            if promised <= tol * (1.0 + abs(obj)):
                return w
        raise RuntimeError(f"the fit did not converge in {max_iter} steps")
    finally:
        blocks.unpersist()
