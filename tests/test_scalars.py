"""Typed views of raw text: day numbers, decimals and exact money sums."""

from __future__ import annotations

from pyspark.sql import functions as F

from featgrid.functions import scalars


def values(spark, texts, fn):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(fn("t")).collect()]


def test_day_numbers(spark):
    texts = ["2012-12-31", "2013-01-01", " 2015-03-02", "2015-02-30", "2014-13-01", "2014/11/05", "05-03-2015", "15-01-07", "", "NULL", None]
    assert values(spark, texts, scalars.text_day_number) == [4748, 4749, 5539, None, None, None, None, None, None, None, None]


def test_any_white_space_is_trimmed(spark):
    assert values(spark, ["\t2013-01-01\n"], scalars.text_day_number) == [4749]
    assert values(spark, ["\t9.5 \r"], scalars.parse_decimal) == [9.5]


def test_week_numbers(spark):
    assert values(spark, ["2000-01-07", "2000-01-08", "2013-01-01"], scalars.text_week_number) == [0, 1, 678]


def test_decimals(spark):
    texts = ["10", "10.0", " 10 ", "-3.99", "2.4900000000000002", "", "n/a", "1,99", "--", "0.o5", "1e3", "+5", None]
    assert values(spark, texts, scalars.parse_decimal) == [10.0, 10.0, 10.0, -3.99, 2.4900000000000002] + [None] * 8


def test_money_sums_are_exact(spark):
    df = spark.createDataFrame([("0.1",), ("0.2",), ("-0.3",), ("2.4900000000000002",), ("-2.49",)], "t string")
    cents, fine = scalars.cents_and_fine("t")
    first = df.limit(3).select(cents.alias("c"), fine.alias("f")).agg(scalars.combine_cents(F.sum("c"), F.sum("f"))).first()[0]
    assert first == 0.0
    rest = df.select(cents.alias("c"), fine.alias("f")).agg(scalars.combine_cents(F.sum("c"), F.sum("f"))).first()[0]
    assert abs(rest - 2e-16) < 1e-30


def test_utc_day_ignores_session_zone(spark):
    df = spark.createDataFrame([("2015-03-01 23:30:00",)], "t string").select(F.to_timestamp("t").alias("ts"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        ts = df.first()[0]
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        day = spark.createDataFrame([(ts,)], "ts timestamp").select(scalars.utc_day("ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert str(day) == "2015-03-01"
