"""The one-scan extractor equals the plain form: filter, group, aggregate, left-join onto the ids."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from featgrid import FeatureSpec, equal, extract, lookback, sql
from featgrid.functions.scalars import parse_decimal
from featgrid.operators.filters import conjunction

AMOUNTS = ["1", "2.5", "2.50", "-3.99", "10.0", "", "n/a", None, "0", "7.109999999999999", "1e3"]
DATES = ["2015-03-01", "2015-02-10", "2015-01-01", " 2015-02-27", "2015-02-30", None, "15-01-07"]


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = []
    for _ in range(400):
        ident = rnd.choice([1, 2, 3, 4, 5, 4613770259, None]) if rnd.random() > 0.02 else None
        data.append(
            (
                ident,
                rnd.choice([10, 11, 12, None]),
                rnd.choice([1, 2]),
                rnd.choice(DATES),
                rnd.choice(AMOUNTS),
                rnd.choice([1, 2, -1, 0, None]),
                "2015-03-15",
            )
        )
    # Repeat some rows: repeated purchase rows each count.
    data += data[:40]
    schema = "id bigint, category bigint, brand bigint, date string, purchaseamount string, purchasequantity bigint, offerdate string"
    return spark.createDataFrame(data, schema)


def plain(df, spec, fill=True):
    """Plain evaluation: one filtered aggregate and one left join per feature."""
    ids = df.select("id").distinct()
    out = ids
    for f in spec.features():
        passing = df.where(conjunction(f.filters))
        value = parse_decimal(f.source) if f.source == "purchaseamount" else F.col(f.source)
        name = f.function.name
        agg = {
            "count": F.count(F.col(f.source)),
            "exist": (F.count(F.col(f.source)) > 0).cast("int"),
            "sum": F.sum(value).cast("double"),
            "avg": F.avg(value),
            "min": F.min(value),
            "max": F.max(value),
            "sumDistinct": F.sum_distinct(value).cast("double"),
            "countDistinct": F.count_distinct(F.col(f.source)),
            "median": F.median(value),
        }[name]
        block = passing.groupBy(F.col("id").alias("_bid")).agg(agg.alias(f.name))
        out = out.join(block, out["id"].eqNullSafe(block["_bid"]), "left").drop("_bid")
    if fill:
        out = out.fillna(0, subset=[f.name for f in spec.features()])
    return out


def as_dict(df):
    return {r["id"]: tuple(r)[1:] for r in df.collect()}


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(float(a) - float(b)) <= 1e-9 * max(1.0, abs(float(a)), abs(float(b)))


def specs():
    return {
    "grid": FeatureSpec()
    .with_group("cat", [equal("category", 10), equal("category", 11)])
    .with_group("date", [lookback("date", "offerdate", 30), lookback("date", "offerdate", 60)])
    .with_feature("purchaseamount", functions=["all"])
    .with_feature("purchasequantity", groups=["date"], functions=["count", "exist", "sum", "min", "max"]),
    "powerset": FeatureSpec().with_powerset_feature(
        "purchaseamount", [equal("brand", 1), sql("purchasequantity < 0"), lookback("date", "offerdate", 45)], ["count", "avg", "median"]
    ),
    "distinct": FeatureSpec()
    .with_group("b", [equal("brand", 2)])
    .with_feature("purchaseamount", functions=["sumDistinct", "countDistinct", "exist"]),
    }


NAMES = ["distinct", "grid", "powerset"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("fill", [True, False])
def test_matches_plain_form(rows, name, fill):
    spec = specs()[name]
    got, want = as_dict(extract(rows, spec, fill=fill)), as_dict(plain(rows, spec, fill=fill))
    assert set(got) == set(want)
    for key in want:
        for i, (a, b) in enumerate(zip(got[key], want[key])):
            assert close(a, b), (name, key, spec.features()[i].name, a, b)


def test_single_stage_equals_two_stage(rows):
    grid = specs()["grid"]
    spec = FeatureSpec(grid.groups, (grid.declarations[1],))
    assert as_dict(extract(rows, spec, two_stage=False)) == as_dict(extract(rows, spec))
