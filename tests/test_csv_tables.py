"""Tables saved as headered CSV come back with every character."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from featgrid.sources import tables


def test_text_survives(spark, scratch_dir):
    texts = ["a,b", 'say "x"', '"', "two\nlines", "a\r\nb", "a\rb", " edges ", "\t", "back\\slash", "\\", '\\"', "#", "ü 日本", "null", "\n", ",", None]
    rows = spark.createDataFrame([(i, text, text) for i, text in enumerate(texts)], "id long, first string, `the last` string").repartition(3)
    path = os.path.join(scratch_dir, "texts.csv")
    tables.write_csv_table(rows, path)
    found = tables.read_csv_table(spark, path)
    assert found.columns == rows.columns
    assert sorted(map(tuple, found.collect()), key=lambda row: int(row[0])) == [(str(i), text, text) for i, text in enumerate(texts)]


def test_columns_are_found_by_name(spark, scratch_dir):
    path = os.path.join(scratch_dir, "moved.csv")
    with open(path, "w") as out:
        out.write('size,more,id\n1.5,x,7\n"",,8\n')
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("size", T.DoubleType())])
    assert list(map(tuple, tables.read_csv_table(spark, path, schema).collect())) == [(7, 1.5), (8, None)]
    with pytest.raises(ValueError, match="other"):
        tables.read_csv_table(spark, path, T.StructType([T.StructField("other", T.LongType())]))


def test_empty_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "none.csv")
    tables.write_csv_table(spark.createDataFrame([], "id long, word string"), path)
    found = tables.read_csv_table(spark, path)
    assert found.columns == ["id", "word"] and found.count() == 0


def test_jobs_read_csv_tables(spark, small_dir, scratch_dir):
    from featgrid.plans.shopper_features import single_group_features

    for name in ("purchases", "offer_history"):
        tables.write_csv_table(tables.read_table(spark, small_dir, name), tables.table_path(scratch_dir, name, "csv"))
    expected = sorted(map(tuple, single_group_features(spark, small_dir).collect()))
    spark.conf.set(tables.FORMAT_CONF, "csv")
    try:
        assert sorted(map(tuple, single_group_features(spark, scratch_dir).collect())) == expected
    finally:
        spark.conf.unset(tables.FORMAT_CONF)
