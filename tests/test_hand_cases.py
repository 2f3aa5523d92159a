"""Small hand-computed cases: boundaries, NULLs, malformed text, wide ids and the default functions."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from featgrid import FeatureSpec, equal, extract, lookback
from featgrid.operators.filters import range_filter
from featgrid.operators.joins import join_history

TRANSACTIONS = [
    # id, category, company, brand, date, purchasequantity, purchaseamount
    (1, 3203, 10, 20, "2013-03-20", 2, "9.5"),
    (1, 3203, 10, 21, "2013-03-02", 1, "10.0"),
    (1, 9909, 11, 21, "2013-01-15", 1, "10"),
    (1, 3203, 11, 21, "2013-04-05", -1, "-2.5"),
    (2, 9909, 11, 21, "2012-12-31", 1, "4.0"),
    (2, 3203, 11, 21, "2013-01-10", 3, None),
    (5000000000, 9909, 11, 21, "not-a-date", 1, "x"),
    (7, 3203, 11, 21, "2013-03-20", 1, "1.0"),
]
HISTORY = [(1, 100, "2013-04-01"), (2, 200, "2013-01-30"), (5000000000, 100, "2013-04-01"), (8, 200, "2013-04-01")]

T_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("category", T.LongType()),
        T.StructField("company", T.LongType()),
        T.StructField("brand", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("purchasequantity", T.LongType()),
        T.StructField("purchaseamount", T.StringType()),
    ]
)
H_SCHEMA = T.StructType(
    [T.StructField("shopperid", T.LongType()), T.StructField("offer", T.LongType()), T.StructField("offerdate", T.StringType())]
)


@pytest.fixture(scope="module")
def joined(spark):
    trans = spark.createDataFrame(TRANSACTIONS, T_SCHEMA)
    hist = spark.createDataFrame(HISTORY, H_SCHEMA)
    return join_history(trans, hist)


def _rows(df):
    return {r["id"]: tuple(r)[1:] for r in df.collect()}


def test_two_groups_count_exist_sum(joined):
    spec = (
        FeatureSpec()
        .with_group("category", [equal("category", 3203)])
        .with_group("date", [lookback("date", "offerdate", 30)])
        .with_feature("purchaseamount", functions=["count", "exist", "sum"])
    )
    got = _rows(extract(joined, spec))
    # Combinations in order: both filters, category only, date only, unfiltered.
    assert got[1] == (2, 1, 7.0, 3, 1, 17.0, 2, 1, 7.0, 4, 1, 27.0)
    assert got[2] == (0, 0, 0.0, 0, 0, 0.0, 0, 0, 0.0, 1, 1, 4.0)
    assert got[5000000000] == (0, 0, 0.0, 0, 0, 0.0, 0, 0, 0.0, 1, 1, 0.0)
    assert set(got) == {1, 2, 5000000000}


def test_default_functions(joined):
    spec = FeatureSpec().with_feature("purchaseamount", groups=[], functions=["all"])
    got = _rows(extract(joined, spec))
    assert got[1] == (4, 10.0, 6.75, -2.5, 27.0, 17.0)


def test_unfilled_shows_null_for_empty_combination(joined):
    spec = (
        FeatureSpec()
        .with_group("category", [equal("category", 3203)])
        .with_feature("purchaseamount", functions=["count", "exist", "sum"])
    )
    got = _rows(extract(joined, spec, fill=False))
    assert got[5000000000] == (None, None, None, 1, 1, None)
    # id 2 has a passing row whose amount is NULL: count 0, sum NULL.
    assert got[2] == (0, 0, None, 1, 1, 4.0)


def test_null_id_is_an_ordinary_entity(spark):
    df = spark.createDataFrame([(None, "1.5"), (None, "2"), (3, "1")], "id bigint, purchaseamount string")
    got = _rows(extract(df, FeatureSpec().with_feature("purchaseamount", groups=[], functions=["count", "sum"])))
    assert got[None] == (2, 3.5)
    assert got[3] == (1, 1.0)


def test_width_limit_fails_before_scan(spark):
    spec = FeatureSpec().with_group("g", [equal("category", i) for i in range(9)]).with_feature("purchaseamount")
    df = spark.createDataFrame([], T_SCHEMA)
    with pytest.raises(ValueError, match="above the limit"):
        extract(df, spec, max_features=10)


def test_header_csv_with_declared_schema(spark, scratch_dir):
    import os

    from featgrid.sources.tables import read_csv_table

    path = os.path.join(scratch_dir, "transactions.csv")
    with open(path, "w") as out:
        out.write("id,category,company,brand,date,purchasequantity,purchaseamount\n")
        for row in TRANSACTIONS:
            out.write(",".join("" if v is None else str(v) for v in row) + "\n")
    trans = read_csv_table(spark, path, T_SCHEMA)
    spec = FeatureSpec().with_group("category", [equal("category", 3203)]).with_feature("purchaseamount", functions=["count", "sum"])
    got = _rows(extract(join_history(trans, spark.createDataFrame(HISTORY, H_SCHEMA)), spec))
    assert got[1] == (3, 17.0, 4, 27.0)


def test_python_key_matches_column_key(joined):
    import datetime as dt

    from featgrid.functions.scalars import text_week_number
    from featgrid.operators.filters import col_bound, python_key, range_filter

    def week(text):
        # Week number of yyyy-MM-dd text, plain Python.
        try:
            return float((dt.date.fromisoformat(text.strip()) - dt.date(2000, 1, 1)).days // 7)
        except (AttributeError, ValueError):
            return None

    def spec(key):
        return (
            FeatureSpec()
            .with_group("weeks", [range_filter("date", low=col_bound("offerdate", "-", 4), key=key)])
            .with_feature("purchaseamount", functions=["count"])
        )

    assert _rows(extract(joined, spec(python_key(week)))) == _rows(extract(joined, spec(text_week_number)))


def test_many_filters_fall_back_to_boolean_flags(spark):
    from featgrid import sql

    rows = [(i % 5, q) for i, q in enumerate(range(-40, 40))]
    df = spark.createDataFrame(rows, "id bigint, purchasequantity bigint")
    bounds = list(range(-35, 35))
    spec = FeatureSpec().with_group("q", [sql(f"purchasequantity > {b}") for b in bounds]).with_feature(
        "purchasequantity", functions=["count"]
    )
    got = _rows(extract(df, spec))
    for ident in range(5):
        mine = [q for i, q in rows if i == ident]
        assert got[ident] == tuple(sum(1 for q in mine if q > b) for b in bounds) + (len(mine),)


def test_range_with_number_bounds_reads_text_as_numbers(spark):
    # Made-up amounts as delivered text.
    rows = spark.createDataFrame([("9.5",), ("10",), ("4",), ("n/a",), (None,)], "amount string")
    kept = rows.where(range_filter("amount", low=5, high=10).column)
    assert [row.amount for row in kept.collect()] == ["9.5"]


def test_sums_keep_amounts_of_any_size(spark):
    rows = [(1, "100000000000000000000"), (1, "1"), (2, "2.5"), (2, "2.49999999999999999999"), (3, "0.10"), (3, "0.2"), (3, "0.1")]
    df = spark.createDataFrame(rows, "id long, amount string")
    spec = FeatureSpec().with_feature("amount", functions=["sum", "avg", "max", "sumDistinct"])
    found = {r[0]: tuple(r[1:]) for r in extract(df, spec).collect()}
    assert found[1] == (1e20, 5e19, 1e20, 1e20)
    assert found[2] == (5.0, 2.5, 2.5, 2.5)
    assert found[3] == pytest.approx((0.4, 0.4 / 3, 0.2, 0.3))
