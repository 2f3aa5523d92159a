"""Matrix files: round trips lose nothing, compaction keeps every line, bad fields fail fast."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Row

from featgrid.plans import offer_matrix
from featgrid.sources import matrix_io


def test_csv_round_trip_is_exact(spark, small_dir, scratch_dir):
    wide = offer_matrix.offer_matrix_wide(spark, small_dir)
    saved = offer_matrix.save_offer_matrix(spark, small_dir, os.path.join(scratch_dir, "m"))
    assert saved.columns == wide.columns
    assert saved.exceptAll(wide).count() == 0 and wide.exceptAll(saved).count() == 0


def test_rerun_replaces_the_output_folder(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "m")
    first = offer_matrix.save_offer_matrix(spark, small_dir, out).count()
    second = offer_matrix.save_offer_matrix(spark, small_dir, out).count()
    assert first == second


def test_parse_skips_blank_lines_and_keeps_repeats(spark):
    # Made-up delivered lines for the test.
    lines = spark.createDataFrame([Row(line="7,1,2.5,1"), Row(line=""), Row(line="7,1,2.5,1"), Row(line="9,0,1e-12,0")])
    got = [tuple(r) for r in matrix_io.parse_matrix_lines(lines).orderBy("id").collect()]
    assert got == [(7, [1.0, 2.5], 1.0), (7, [1.0, 2.5], 1.0), (9, [0.0, 1e-12], 0.0)]


def test_parse_fails_on_a_bad_field(spark):
    lines = spark.createDataFrame([Row(line="7,1,x,1")])
    with pytest.raises(Exception, match="not a number"):
        matrix_io.parse_matrix_lines(lines).collect()


@pytest.mark.parametrize("line", ["7,NaN,1", "7,Infinity,1", "7,1d,1", "7,0x1p3,1", "7,,1"])
def test_parse_takes_plain_numbers_only(spark, line):
    with pytest.raises(Exception, match="not a number"):
        matrix_io.parse_matrix_lines(spark.createDataFrame([Row(line=line)])).collect()


@pytest.mark.parametrize(("line", "width"), [("7,1", None), ("7,1,2,1", 5), ("7,1,2,3,4,1", 5)])
def test_parse_fails_on_a_line_of_another_width(spark, line, width):
    with pytest.raises(Exception, match="wrong number of fields"):
        matrix_io.parse_matrix_lines(spark.createDataFrame([Row(line=line)]), width=width).collect()


def test_compaction_keeps_the_multiset_of_lines(spark, scratch_dir):
    lines = spark.createDataFrame([Row(line=v) for v in ["a,1", "", "b,2", "a,1", "c,3"]])
    out = os.path.join(scratch_dir, "c")
    matrix_io.compact_lines(lines, out, 2)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) <= 2
    assert sorted(r.line for r in matrix_io.read_lines(spark, out).collect()) == ["a,1", "a,1", "b,2", "c,3"]


def test_training_export_layout(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "train")
    offer_matrix.save_training_matrix(spark, small_dir, out)
    lines = [r.value for r in spark.read.text(out).collect()]
    wide = offer_matrix.offer_matrix_wide(spark, small_dir)
    assert len(lines) == wide.count()
    ids = {r.id for r in wide.select("id").collect()}
    for line in lines:
        fields = line.split(",")
        assert len(fields) == 130
        assert int(fields[0]) in ids
        assert fields[-1] in ("0", "1")
