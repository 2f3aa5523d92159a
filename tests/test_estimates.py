"""Jobs without an exact SQL result: estimates within their allowed error, fitted weights near the minimiser."""

from __future__ import annotations

import numpy as np

from featgrid.plans import shopper_features, training
from tests.compare import duck_connection

EXACT_BRANDS = """
WITH j AS (
  SELECT p.id, p.brand,
         CASE WHEN regexp_full_match(trim(p.date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(p.date) AS DATE) END AS day,
         CAST(h.offerdate AS DATE) AS offer_day
  FROM purchases p JOIN offer_history h ON p.id = h.shopperid
)
SELECT id, COUNT(DISTINCT brand) FILTER (WHERE day > offer_day - 90) AS f0, COUNT(DISTINCT brand) AS f1 FROM j GROUP BY id
"""

EXACT_REACH = """
WITH ho AS (SELECT h.*, o.brand AS offer_brand FROM offer_history h JOIN offers o ON h.offer = o.offer)
SELECT ho.offer, COUNT(DISTINCT p.id) AS buyers
FROM ho JOIN purchases p ON p.id = ho.shopperid
WHERE p.brand = ho.offer_brand
  AND regexp_full_match(trim(p.date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND TRY_CAST(trim(p.date) AS DATE) > CAST(ho.offerdate AS DATE) - 30
  AND TRY_CAST(trim(p.date) AS DATE) < CAST(ho.offerdate AS DATE)
GROUP BY ho.offer
"""


def within(estimate, exact):
    return abs(estimate - exact) <= (1 if exact < 10 else 0.1 * exact)


def test_distinct_brand_estimates(spark, mid_dir):
    got = {r["id"]: (r["feature_00000"], r["feature_00001"]) for r in shopper_features.approx_distinct_brands(spark, mid_dir).collect()}
    want = {int(r.id): (int(r.f0), int(r.f1)) for r in duck_connection(mid_dir).execute(EXACT_BRANDS).df().itertuples()}
    assert set(got) == set(want)
    assert all(within(got[k][i], want[k][i]) for k in want for i in (0, 1))


def test_weights_minimise_the_penalised_loss(spark, small_dir):
    points = training.delivered_points(spark, small_dir).toPandas()
    x = np.array(points.features.tolist())
    y = points.label.to_numpy()
    w = training.logreg_weights(spark, small_dir).toPandas().sort_values("index").weight.to_numpy()
    p = 1.0 / (1.0 + np.exp(-(x @ w)))
    grad = x.T @ (p - y) / len(y) + 0.01 * w
    assert np.abs(grad).max() < 1e-8


def test_predictions_follow_the_weights(spark, small_dir):
    scored = training.logreg_predictions(spark, small_dir).toPandas()
    points = training.delivered_points(spark, small_dir).toPandas()
    assert len(scored) == len(points)
    assert sorted(scored.id) == sorted(points.id)
    report = training.repeater_model_from_lines(spark, small_dir).first()
    assert report["correct"] == int((scored.label == scored.prediction).sum())
    assert report["accuracy"] + report["mse"] == 1.0 or abs(report["accuracy"] + report["mse"] - 1.0) < 1e-12


def test_holdout_covers_every_shopper_once(spark, small_dir):
    report = {r["split"]: r for r in training.repeater_model_holdout(spark, small_dir).collect()}
    wide = training.offer_matrix.offer_matrix_wide(spark, small_dir)
    assert set(report) <= {"train", "holdout"}
    assert sum(r["total"] for r in report.values()) == wide.count()
    for r in report.values():
        assert abs(r["accuracy"] + r["mse"] - 1.0) < 1e-12
