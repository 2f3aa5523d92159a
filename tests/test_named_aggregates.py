"""Aggregates by name on columns of any type, and ranges between columns that hold text."""

from __future__ import annotations

import datetime

from featgrid import FeatureSpec, col_bound, extract, range_filter, sql

SCHEMA = "id long, word string, size double, day date, units string, least string"
DAY = datetime.date(2020, 1, 1)
ROWS = [
    (1, "b", 1.5, DAY, "10", "9.5"),
    (1, "B", 1.5, DAY, "100", "9"),
    (1, "b", -0.0, None, "n/a", "1"),
    (1, "B", 0.0, DAY, "9", "10"),
    (1, None, None, None, "1e3", "7"),
    (2, None, None, None, None, None),
]


def features(spark, spec, **kwargs):
    rows = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    return {row["id"]: tuple(row)[1:] for row in extract(rows, spec, **kwargs).collect()}


def test_functions_keep_the_type_of_their_column(spark):
    functions = ["mode", ("mode", "size"), ("mode", "day"), ("first", "day"), ("approx_count_distinct", "size"), ("approx_count_distinct", "day"), ("countDistinct", "word")]
    found = features(spark, FeatureSpec().with_feature("word", functions=functions))
    assert found[1] == ("B", 0.0, DAY, DAY, 2, 1, 2)
    assert found[2] == (None, 0.0, None, None, 0, 0, 0)


def test_mode_and_median_follow_the_filters(spark):
    spec = FeatureSpec().with_group("small", [sql("size < 1")]).with_feature("word", functions=["mode", ("median", "size"), ("collect_set", "word"), ("stddev", "size")])
    found = features(spark, spec, fill=False)[1]
    assert found[:2] == ("B", 0.0) and sorted(found[2]) == ["B", "b"]
    assert found[4:6] == ("B", 0.75) and round(found[7], 6) == 0.866025


def test_text_columns_compare_as_numbers(spark):
    for bound, expected in ((col_bound("least"), 3), (col_bound("least", "+", 1), 2), (9.5, 3)):
        spec = FeatureSpec().with_group("more", [range_filter("units", low=bound)]).with_feature("units", functions=["count"])
        assert features(spark, spec)[1][0] == expected
