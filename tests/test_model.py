"""The classifier recovers a planted signal; the gradient schedule matches a direct NumPy run."""

from __future__ import annotations

import numpy as np
import pytest

from featgrid.ml import repeater
from featgrid.ml.newton import fit_newton


@pytest.fixture(scope="module")
def planted(spark):
    rows = [(i, [float(i) - 99.5], 1.0 if i - 99.5 > 0 else 0.0) for i in range(200)]
    return spark.createDataFrame(rows, "id bigint, features array<double>, label double")


def test_planted_signal_is_recovered(planted):
    weights = repeater.fit_logistic(planted)
    metrics = repeater.prediction_metrics(repeater.score(planted, weights)).first()
    assert metrics["total"] == 200 and metrics["correct"] == 200
    assert metrics["accuracy"] == 1.0 and metrics["mse"] == 0.0


def test_newton_reaches_the_penalised_minimum(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 4)) * np.array([1.0, 10.0, 100.0, 0.1])
    y = (x @ np.array([0.5, -0.05, 0.01, 3.0]) + rng.normal(size=500) > 0).astype(float)
    df = spark.createDataFrame([(i, x[i].tolist(), float(y[i])) for i in range(500)], "id bigint, features array<double>, label double")
    w = fit_newton(df.repartition(3), reg=0.01)
    p = 1.0 / (1.0 + np.exp(-(x @ w)))
    grad = x.T @ (p - y) / len(y) + 0.01 * w
    assert np.abs(grad).max() < 1e-9


def test_gradient_schedule_matches_direct_run(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(120, 3)) * 3
    y = (x[:, 0] - x[:, 2] > 0).astype(float)
    df = spark.createDataFrame([(i, x[i].tolist(), float(y[i])) for i in range(120)], "id bigint, features array<double>, label double")
    w = np.zeros(3)
    for t in range(1, 101):
        s = 1.0 / np.sqrt(t)
        g = ((1.0 / (1.0 + np.exp(-(x @ w))) - y)[:, None] * x).mean(axis=0)
        w = w * (1.0 - 0.01 * s) - s * g
    assert np.allclose(repeater.sgd_weights(df), w, rtol=1e-9, atol=1e-12)


def test_metrics_law(spark):
    df = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0), (0.0, 0.0), (1.0, 0.0), (1.0, 1.0)], "label double, prediction double")
    m = repeater.prediction_metrics(df).first()
    assert (m["total"], m["correct"]) == (5, 3)
    assert m["accuracy"] + m["mse"] == pytest.approx(1.0)
