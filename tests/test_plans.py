"""Plan shape: one scan of the facts, pruned columns, pushed filters, no join per feature, no Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from featgrid.plans import offer_matrix, shopper_features


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_offer_matrix_scans_purchases_once_and_prunes_columns(spark, small_dir):
    text = plan_text(offer_matrix.offer_matrix_wide(spark, small_dir))
    scans = [line for line in text.splitlines() if line.startswith("Location:") and "purchases.parquet" in line]
    assert len(scans) == 1
    read = [line for line in text.splitlines() if line.startswith("ReadSchema: struct<id:bigint,category")]
    assert read and "productsize" not in read[0] and "ingested_at" not in read[0]
    assert "SortMergeJoin" not in text
    joins = [line for line in text.splitlines() if line.startswith("(") and "BroadcastHashJoin" in line]
    assert len(joins) == 1
    assert "EvalPython" not in text


def test_offer_matrix_aggregates_in_two_exchanges(spark, small_dir):
    text = plan_text(offer_matrix.offer_matrix_wide(spark, small_dir))
    exchanges = [line for line in text.splitlines() if line.startswith("(") and ") Exchange" in line]
    # One round-robin spread of the narrow scan, one per aggregation stage.
    assert len(exchanges) <= 3


def test_partial_aggregation_runs_before_the_shuffle(spark, small_dir):
    import re

    text = plan_text(offer_matrix.offer_matrix_wide(spark, small_dir))
    tree = text.split("\n\n")[0].splitlines()
    # The lowest aggregate in the tree is the first to see the joined rows.
    lowest = [line for line in tree if "HashAggregate" in line][-1]
    node = re.search(r"HashAggregate \((\d+)\)", lowest).group(1)
    details = text.split(f"({node}) HashAggregate")[1].split("\n\n")[0]
    assert "partial_count" in details and "partial_sum" in details


@pytest.mark.parametrize(
    "job",
    [offer_matrix.full_grid_features, shopper_features.shopper_amount_profile, shopper_features.named_aggregate_features, shopper_features.declared_feature_extract],
)
def test_distinct_and_named_aggregates_scan_purchases_once(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert len([line for line in text.splitlines() if line.startswith("Location:") and "purchases.parquet" in line]) == 1


def test_sums_read_each_amount_text_once(spark, small_dir):
    plan = offer_matrix.full_grid_features(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "substring_index" not in plan and plan.count("RLIKE ^-?[0-9]+") <= 1
