"""The feature dictionary describes every column and checks the declaration against the inputs."""

from __future__ import annotations

import os

import pytest

from featgrid.plans import offer_matrix
from featgrid.sources import tables


def test_describes_every_matrix_column(spark, small_dir):
    rows = {r["feature"]: r for r in offer_matrix.feature_dictionary(spark, small_dir).collect()}
    assert len(rows) == 128
    assert rows["feature_00000"]["filters"] == ["category = 5824", "date > offerdate - 30", "company = 104127141", "brand = 28417"]
    assert rows["feature_00063"]["function"] == "exist" and rows["feature_00063"]["filters"] == []
    assert rows["feature_00064"]["function"] == "sum" and rows["feature_00064"]["source"] == "purchaseamount"
    assert rows["feature_00127"]["source"] == "purchasequantity" and rows["feature_00127"]["combination"] == 31


def test_fails_when_a_declared_column_is_missing(spark, small_dir, scratch_dir):
    tables.purchases(spark, small_dir).drop("brand").write.parquet(os.path.join(scratch_dir, "purchases.parquet"))
    tables.offer_history(spark, small_dir).write.parquet(os.path.join(scratch_dir, "offer_history.parquet"))
    with pytest.raises(Exception, match="brand"):
        offer_matrix.feature_dictionary(spark, scratch_dir)


def test_refuses_a_declaration_above_the_limit(spark, scratch_dir):
    spark.conf.set("spark.featgrid.maxFeatures", "100")
    try:
        with pytest.raises(ValueError, match="above the limit"):
            # The folder holds no tables: the check must come before any read.
            offer_matrix.feature_dictionary(spark, scratch_dir)
    finally:
        spark.conf.unset("spark.featgrid.maxFeatures")
