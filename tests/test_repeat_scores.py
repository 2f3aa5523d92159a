"""Scores of shoppers and offers against a plain fit on features that DuckDB computes."""

from __future__ import annotations

import glob
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from featgrid.ml import newton, ranking
from featgrid.plans import offer_matrix, repeat_scores
from tests.compare import duck_connection

LISTED = ", ".join(f"feature_{i:05d}" for i in range(128))


def features(base_dir, pairs, anchor):
    """Features per (id, offer): ``pairs`` is a query for them, ``anchor`` the day before which purchases count."""
    con = duck_connection(base_dir)
    select = offer_matrix.PER_OFFER_FEATURE_MATRIX_SQL.replace("JOIN offer_history h ON p.id = h.shopperid", f"JOIN ({pairs}) h ON p.id = h.shopperid")
    select = select.replace("  FROM purchases p", "  FROM (SELECT *, TRY_CAST(trim(date) AS DATE) AS d FROM purchases WHERE regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')) p", 1)
    select = select.replace("ON h.offer = o.offer\n", f"ON h.offer = o.offer WHERE p.d < {anchor}\n", 1)
    assert select.count(anchor) >= 1
    found = {}
    for offer, shopper, feature, value in con.execute(f"SELECT offer, id, feature, value FROM ({select})").fetchall():
        found.setdefault((shopper, offer), np.zeros(128))[int(feature[-5:])] = value
    return con, found


def fit(x, y, reg=0.01):
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -700, 700)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + reg * np.eye(len(w)), x.T @ (p - y) / len(y) + reg * w)
        t, old = 1.0, objective(x, y, w, reg)
        while objective(x, y, w - t * step, reg) > old + 1e-13 and t > 1e-8:
            t /= 2
        w = w - t * step
    return w


def objective(x, y, w, reg):
    m = x @ w
    return np.mean(np.logaddexp(0, m) - y * m) + reg / 2 * w @ w


@pytest.fixture(scope="module")
def learnt(mid_dir):
    con, found = features(mid_dir, "SELECT * FROM offer_history", "CAST(h.offerdate AS DATE)")
    rows = con.execute("SELECT shopperid, offer, repeater = 't', offerdate < '2015-04-01' FROM offer_history JOIN offers USING (offer)").fetchall()
    x = np.array([found.get((shopper, offer), np.zeros(128)) for shopper, offer, _, _ in rows])
    return rows, x, np.array([float(row[2]) for row in rows])


def test_later_offers(spark, mid_dir, scratch_dir, learnt):
    rows, x, y = learnt
    early = np.array([row[3] for row in rows])
    w = fit(x[early], y[early])
    expected = {row[:2]: 1 / (1 + np.exp(-m)) for row, m in zip(rows, x @ w, strict=True) if not row[3]}
    scored = {(row["shopperid"], row["offer"]): row["score"] for row in repeat_scores.later_offer_repeat_scores(spark, mid_dir, out_dir=scratch_dir).collect()}
    assert scored.keys() == expected.keys()
    assert max(abs(scored[key] - expected[key]) for key in expected) < 1e-6
    labels = {row[:2]: row[2] for row in rows}
    pairs = [(a > b) + (a == b) / 2 for i, a in scored.items() if labels[i] for j, b in scored.items() if not labels[j]]
    (report,) = glob.glob(f"{scratch_dir}/auc/*.parquet")
    assert abs(pq.read_table(report)["auc"][0].as_py() - sum(pairs) / len(pairs)) < 1e-9


def test_next_offers(spark, mid_dir, learnt):
    _, x, y = learnt
    w = fit(x, y)
    pairs = "SELECT id AS shopperid, offer, '2015-07-01' AS offerdate FROM (SELECT DISTINCT id FROM purchases), offers"
    con, found = features(mid_dir, pairs, "DATE '2015-07-01'")
    expected = {tuple(row): 1 / (1 + np.exp(-found.get(row, np.zeros(128)) @ w)) for row in con.execute("SELECT DISTINCT id, offer FROM purchases, offers").fetchall()}
    scored = repeat_scores.next_best_offers(spark, mid_dir).collect()
    assert len(scored) == len(expected)
    assert max(abs(row["score"] - expected[row["id"], row["offer"]]) for row in scored) < 1e-6
    ranked = sorted(scored, key=lambda row: (row["id"], -row["score"], row["offer"]))
    size = con.execute("SELECT COUNT(*) FROM offers").fetchone()[0]
    assert [row["rank"] for row in ranked] == [1 + i % size for i in range(len(ranked))]


def test_area_with_ties(spark):
    draw = random.Random(1)
    rows = [(draw.randrange(20) / 7, draw.randrange(2)) for _ in range(300)]
    pairs = [(a > b) + (a == b) / 2 for a, x in rows if x for b, y in rows if not y]
    found = ranking.roc_area(spark.createDataFrame(rows, "score double, label int").repartition(5)).first()["auc"]
    assert abs(found - sum(pairs) / len(pairs)) < 1e-12
    assert ranking.roc_area(spark.createDataFrame(rows, "score double, label int").where("label = 1")).first()["auc"] is None


def test_a_fit_that_does_not_converge_fails(spark):
    points = spark.createDataFrame([([float(i), 1.0], float(i > 4)) for i in range(10)], "features array<double>, label double")
    with pytest.raises(RuntimeError, match="converge"):
        newton.fit_newton(points, 0.01, max_iter=1)
