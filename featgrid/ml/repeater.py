"""Training and scoring the repeater classifier on feature matrices.

The classifier is a binary logistic regression without intercept on the raw
(unscaled) features, with an L2 penalty: the weights minimise

    mean(log(1 + exp(w.x)) - y * (w.x)) + (reg / 2) * |w|^2

A distributed Newton solver fits it in a few passes (see
:mod:`featgrid.ml.newton`). The original trainer's fixed schedule of
full-batch gradient steps is also available through MLlib's SGD trainer:
every step is one distributed aggregation of the gradient.
"""

from __future__ import annotations

import numpy as np
from pyspark.mllib.classification import LogisticRegressionWithSGD
from pyspark.mllib.regression import LabeledPoint
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featgrid.ml.newton import fit_newton

# L2 strength of the repeater classifier.
REG_PARAM = 0.01


def fit_logistic(points: DataFrame, features_col: str = "features", label_col: str = "label", reg: float = REG_PARAM) -> np.ndarray:
    """Weights of the L2-penalised logistic regression without intercept or feature scaling."""
    return fit_newton(points, reg, features_col, label_col)


def weights_frame(spark: SparkSession, weights) -> DataFrame:
    """One row per weight: ``index`` from 1 and ``weight``."""
    schema = T.StructType([T.StructField("index", T.IntegerType(), False), T.StructField("weight", T.DoubleType(), False)])
    return spark.createDataFrame([(i + 1, float(w)) for i, w in enumerate(weights)], schema)


def margin(features_col: str, weights) -> Column:
    """w.x of an array column against fixed weights."""
    return sum((F.col(features_col).getItem(i) * F.lit(float(w)) for i, w in enumerate(weights)), F.lit(0.0))


def score(points: DataFrame, weights, keep=("id", "label"), features_col: str = "features") -> DataFrame:
    """Each row's kept columns beside its 0/1 prediction: 1.0 when w.x > 0."""
    pred = F.when(margin(features_col, weights) > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return points.select(*keep, pred.alias("prediction"))


def sgd_weights(points: DataFrame, iterations: int = 100, step: float = 1.0, reg: float = REG_PARAM, features_col: str = "features", label_col: str = "label") -> list[float]:
    """Full-batch gradient descent with step ``step / sqrt(t)`` and L2 shrinkage, from w = 0.

    This is MLlib's SGD trainer with every row in every batch and no early
    stop: step t computes g = mean((sigmoid(w.x) - y) x) in one distributed
    aggregation, then sets w = w (1 - reg s) - s g with s = step / sqrt(t).
    Only the weight vector travels between the driver and the executors.
    """
    rows = points.select(F.col(label_col).cast("double").alias("y"), F.col(features_col).alias("x"))
    labelled = rows.rdd.map(lambda r: LabeledPoint(r[0], r[1]))
    model = LogisticRegressionWithSGD.train(
        labelled,
        iterations=iterations,
        step=step,
        miniBatchFraction=1.0,
        regParam=reg,
        regType="l2",
        intercept=False,
        convergenceTol=0.0,
    )
    return [float(v) for v in model.weights.toArray()]


def prediction_metrics(scored: DataFrame, label_col: str = "label", prediction_col: str = "prediction", by: list[str] | None = None) -> DataFrame:
    """Total, correct, accuracy and mean squared error of 0/1 predictions: one row, or one per ``by`` group."""
    label = F.col(label_col).cast("double")
    pred = F.col(prediction_col).cast("double")
    by = by or []
    grouped = scored.groupBy(*by) if by else scored
    return grouped.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(label == pred).alias("correct"),
        F.avg(F.pow(label - pred, 2)).alias("mse"),
    ).select(
        *by,
        "total",
        "correct",
        (F.col("correct") / F.col("total")).alias("accuracy"),
        F.coalesce("mse", F.lit(0.0)).alias("mse"),
    )


def matrix_points(matrix: DataFrame, feature_cols: list[str], label_col: str = "label") -> DataFrame:
    """(id, features array, label) rows of a wide labelled matrix."""
    return matrix.select(
        "id",
        F.array(*[F.col(c).cast("double") for c in feature_cols]).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )

