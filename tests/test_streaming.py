"""Keyed store upserts, streaming totals across a restart, and the daily merge."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from featgrid.plans import offer_matrix
from featgrid.sources import tables
from featgrid.streaming import incremental
from featgrid.streaming.matrix import run_feature_matrix_stream
from featgrid.streaming.store import read_store, upsert_by_key
from featgrid.streaming.totals import run_shopper_totals, shopper_totals


def test_upsert_replaces_by_key_and_is_idempotent(spark, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    upsert_by_key(spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string"), path, ["id"], buckets=4)
    update = spark.createDataFrame([(2, "c"), (3, "d")], "id bigint, v string")
    upsert_by_key(update, path, ["id"], buckets=4)
    upsert_by_key(update, path, ["id"], buckets=4)
    assert sorted(tuple(r) for r in read_store(spark, path).select("id", "v").collect()) == [(1, "a"), (2, "c"), (3, "d")]


def _purchase_rows(spark, base_dir, months):
    p = tables.purchases(spark, base_dir)
    return p.where(F.date_trunc("month", "ingested_at").isin(*[F.lit(m) for m in months]))


def test_stream_totals_survive_a_restart(spark, small_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    store = os.path.join(scratch_dir, "store")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    p = tables.purchases(spark, small_dir)
    months = [r[0] for r in p.select(F.date_trunc("month", "ingested_at")).distinct().orderBy(1).collect()]
    for m in months[:3]:
        _purchase_rows(spark, small_dir, [m]).coalesce(1).write.mode("append").parquet(landing)
    run_shopper_totals(spark, landing, store, checkpoint, max_files_per_trigger=1)
    for m in months[3:]:
        _purchase_rows(spark, small_dir, [m]).coalesce(1).write.mode("append").parquet(landing)
    got = run_shopper_totals(spark, landing, store, checkpoint, max_files_per_trigger=5)
    want = shopper_totals(p)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_daily_merge_matches_batch_at_every_commit(spark, small_dir, scratch_dir):
    store = os.path.join(scratch_dir, "merge")
    days = incremental.load_days(tables.purchases(spark, small_dir))
    incremental.merge_daily_batches(spark, small_dir, store, until=days[2])
    assert incremental.committed_days(spark, store) == set(days[:3])
    before = read_store(spark, os.path.join(store, "matrix"))
    incremental.merge_daily_batches(spark, small_dir, store, until=days[2])
    assert read_store(spark, os.path.join(store, "matrix")).exceptAll(before).count() == 0
    incremental.merge_daily_batches(spark, small_dir, store, group_days=120)
    got = incremental.stored_matrix_long(spark, store)
    want = offer_matrix.to_long(offer_matrix.offer_matrix_wide(spark, small_dir), ["id"])
    assert got.count() == want.count()
    diff = got.join(want.withColumnRenamed("value", "want"), ["id", "feature"], "full_outer")
    assert diff.where(F.abs(F.col("value") - F.col("want")) > 1e-9 * F.greatest(F.lit(1.0), F.abs("want"))).count() == 0
    assert diff.where(F.col("value").isNull() | F.col("want").isNull()).count() == 0


def test_daily_merge_state_after_a_day(spark, small_dir, scratch_dir):
    store = os.path.join(scratch_dir, "merge")
    days = incremental.load_days(tables.purchases(spark, small_dir))
    cut = days[len(days) // 2]
    incremental.merge_daily_batches(spark, small_dir, store, until=cut, group_days=200)
    got = incremental.stored_matrix_long(spark, store)
    end = dt.datetime.combine(cut + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    loaded = tables.purchases(spark, small_dir).where(F.col("ingested_at") < F.lit(end))
    from featgrid.operators.extractor import extract, to_long
    from featgrid.operators.joins import join_history

    want = to_long(extract(join_history(loaded, tables.offer_history(spark, small_dir), ["offerdate"]), offer_matrix.offer_spec()), ["id"])
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_daily_merge_stopped_before_the_commit_counts_nothing_twice(spark, small_dir, scratch_dir, monkeypatch):
    store = os.path.join(scratch_dir, "merge")
    days = incremental.load_days(tables.purchases(spark, small_dir))
    mark = incremental._mark

    def stop_at_commit(spark, store_dir, marks, marked):
        if marks == "commits":
            raise InterruptedError
        mark(spark, store_dir, marks, marked)

    with monkeypatch.context() as stopped:
        stopped.setattr(incremental, "_mark", stop_at_commit)
        with pytest.raises(InterruptedError):
            incremental.merge_daily_batches(spark, small_dir, store, until=days[39], group_days=40)
    assert incremental.committed_days(spark, store) == set()
    incremental.merge_daily_batches(spark, small_dir, store, group_days=len(days))
    assert incremental.committed_days(spark, store) == set(days)
    got = incremental.stored_matrix_long(spark, store)
    want = offer_matrix.to_long(offer_matrix.offer_matrix_wide(spark, small_dir), ["id"])
    diff = got.join(want.withColumnRenamed("value", "want"), ["id", "feature"], "full_outer")
    close = F.abs(F.col("value") - F.col("want")) <= 1e-9 * F.greatest(F.lit(1.0), F.abs("want"))
    assert diff.where(~F.coalesce(close, F.lit(False))).count() == 0


def test_streamed_matrix_reduces_rows_before_the_features_and_survives_a_stop(spark, small_dir, scratch_dir, monkeypatch):
    landing, store, checkpoint = (os.path.join(scratch_dir, name) for name in ("landing", "store", "checkpoint"))
    tables.purchases(spark, small_dir).repartition(4).write.parquet(landing)
    write = incremental.write_buckets

    def stop_before_matrix(rows, path):
        if path.endswith("matrix"):
            raise InterruptedError
        write(rows, path)

    with monkeypatch.context() as stopped:
        stopped.setattr(incremental, "write_buckets", stop_before_matrix)
        with pytest.raises(StreamingQueryException):
            run_feature_matrix_stream(spark, small_dir, landing, store, checkpoint, max_files_per_trigger=2)
    got = run_feature_matrix_stream(spark, small_dir, landing, store, checkpoint, max_files_per_trigger=2)
    want = offer_matrix.to_long(offer_matrix.offer_matrix_wide(spark, small_dir), ["id"])
    diff = got.join(want.withColumnRenamed("value", "want"), ["id", "feature"], "full_outer")
    close = F.abs(F.col("value") - F.col("want")) <= 1e-9 * F.greatest(F.lit(1.0), F.abs("want"))
    assert diff.where(~F.coalesce(close, F.lit(False))).count() == 0
    # One stored partial per shopper and filter pattern.
    partials = read_store(spark, os.path.join(store, "partials"))
    assert partials.count() == partials.select("id", "__pat").distinct().count()
