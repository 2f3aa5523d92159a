"""Keep the offer-response matrix current from daily loads instead of recomputing it.

Purchase rows are batched by the UTC day they were loaded (``ingested_at``)
and applied in day order. The store holds, per shopper and filter pattern,
the running partial aggregates of the extractor's first stage, in hash
buckets of the shopper id, each row stamped with the last load day folded in.
Applying a batch:

1. reduce the batch's rows (joined to the offer history) to partials;
2. read only the buckets those shoppers fall into, add the batch partials of
   every shopper whose stamp is older than the batch, and rewrite those
   buckets; a shopper already stamped with the batch (a rerun after a stop
   between steps) is left as it is, so nothing is counted twice;
3. rewrite the same buckets of the stored matrix from the new partials, so
   every changed shopper's row is replaced by id;
4. record the batch's days as committed. They were recorded as started before
   step 2, so a run after a stop repeats the same batch, whatever has come since.

A rerun skips committed days, so rerunning a committed batch changes
nothing, and a restart resumes after the last committed day. Reads and
writes are bounded by the buckets a batch touches, not by the history.
``group_days`` applies several pending days as one batch when catching up.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featgrid.functions.scalars import utc_day
from featgrid.operators.extractor import features_from_partials, merge_partials, partial_aggregates, to_long
from featgrid.operators.joins import broadcast_if_small
from featgrid.plans.offer_matrix import offer_spec
from featgrid.session import checkpoint_root, fresh_dir
from featgrid.sources import tables
from featgrid.streaming.store import BUCKET, DEFAULT_BUCKETS, bucket_of, read_buckets, read_store, write_buckets

DAY = "load_day"
APPLIED = "applied_through"
# A catch-up run applies its pending days in at most this many merges; a daily run has one pending day.
CATCH_UP_MERGES = 8


def load_days(purchases: DataFrame) -> list[dt.date]:
    """The UTC days of ``ingested_at`` in the log, in order (one value per calendar day)."""
    days = purchases.select(utc_day("ingested_at").alias(DAY)).distinct().orderBy(DAY)
    return [r[0] for r in days.collect()]


def committed_days(spark: SparkSession, store_dir: str, marks: str = "commits") -> set[dt.date]:
    """The days marked as committed, or as started with ``marks="starts"``."""
    try:
        return {r[0] for r in spark.read.parquet(os.path.join(store_dir, marks)).select(DAY).collect()}
    except AnalysisException:
        return set()


def _mark(spark: SparkSession, store_dir: str, marks: str, days: list[dt.date]) -> None:
    schema = T.StructType([T.StructField(DAY, T.DateType(), False), T.StructField("marked_at", T.TimestampType(), False)])
    now = dt.datetime.now(dt.timezone.utc)
    rows = spark.createDataFrame([(d, now) for d in days], schema)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(
        os.path.join(store_dir, marks)
    )


def _offered(spark: SparkSession, base_dir: str) -> DataFrame:
    """The offer history columns the matrix needs, broadcast when a bounded count proves it small."""
    return broadcast_if_small(tables.offer_history(spark, base_dir).select("shopperid", "offer", "offerdate"))


def apply_batch(
    spark: SparkSession,
    base_dir: str,
    store_dir: str,
    days: list[dt.date],
    history: DataFrame | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Apply the rows loaded on ``days`` (consecutive pending days) and commit each day."""
    checkpoint_root(spark)
    spec = offer_spec()
    history = history if history is not None else _offered(spark, base_dir)
    start = dt.datetime.combine(min(days), dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(max(days) + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    purchases = tables.purchases(spark, base_dir)
    loaded = purchases.where((F.col("ingested_at") >= F.lit(start)) & (F.col("ingested_at") < F.lit(end)))
    joined = loaded.join(history, loaded["id"] == history["shopperid"], "inner")
    _mark(spark, store_dir, "starts", days)
    fold_partials(spark, store_dir, joined, spec, max(days), buckets)
    _mark(spark, store_dir, "commits", days)


def fold_partials(spark: SparkSession, store_dir: str, joined: DataFrame, spec, stamp, buckets: int = DEFAULT_BUCKETS) -> None:
    """Fold the partials of ``joined`` rows into the stored state and rewrite the touched matrix buckets.

    ``stamp`` orders the batches (a load day, a micro-batch id). A shopper
    whose state already carries this stamp or a later one was folded in by an
    earlier attempt at the same batch and is left as it is, so repeating a
    batch never counts its rows twice.
    """
    checkpoint_root(spark)
    batch = partial_aggregates(joined, spec, "id").withColumn(BUCKET, bucket_of(["id"], buckets)).persist()
    try:
        # At most `buckets` values.
        touched = [r[0] for r in batch.select(BUCKET).distinct().collect()]
        if not touched:
            return
        state_dir = os.path.join(store_dir, "partials")
        current = read_buckets(spark, state_dir, touched)
        stamped = batch.withColumn(APPLIED, F.lit(stamp))
        if current is None:
            state = stamped
        else:
            applied = current.where(F.col(APPLIED) >= F.lit(stamp)).select("id").distinct()
            fresh = stamped.join(applied, "id", "left_anti")
            state = merge_partials(current.unionByName(fresh), [BUCKET, "id"], {APPLIED: F.max(APPLIED)})
        state = state.checkpoint()
        write_buckets(state, state_dir)
        rows = features_from_partials(state.drop(APPLIED), joined.withColumn(BUCKET, F.lit(0)), spec, ["id", BUCKET])
        write_buckets(rows, os.path.join(store_dir, "matrix"))
    finally:
        batch.unpersist()


def merge_daily_batches(
    spark: SparkSession,
    base_dir: str,
    store_dir: str,
    until: dt.date | None = None,
    group_days: int = 1,
) -> DataFrame:
    """Apply every pending load day up to ``until`` in day order; return the stored matrix (wide).

    A batch that an earlier run started and did not commit is finished first, with the
    same days, so that shoppers it already reached are recognised by their stamp.
    """
    history = _offered(spark, base_dir)
    unfinished = sorted(committed_days(spark, store_dir, "starts") - committed_days(spark, store_dir))
    if unfinished:
        apply_batch(spark, base_dir, store_dir, unfinished, history)
    done = committed_days(spark, store_dir)
    days = load_days(tables.purchases(spark, base_dir))
    last_done = max(done) if done else None
    pending = [d for d in days if (last_done is None or d > last_done) and (until is None or d <= until)]
    for i in range(0, len(pending), group_days):
        apply_batch(spark, base_dir, store_dir, pending[i : i + group_days], history)
    return read_store(spark, os.path.join(store_dir, "matrix"))


def stored_matrix_long(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored matrix as (id, feature, value) rows."""
    stored = read_store(spark, os.path.join(store_dir, "matrix"))
    features = sorted(c for c in stored.columns if c.startswith("feature_"))
    return to_long(stored.select("id", *features), ["id"])


def incremental_feature_merge(
    spark: SparkSession,
    base_dir: str,
    store_dir: str | None = None,
    group_days: int | None = None,
    max_merges: int = CATCH_UP_MERGES,
) -> DataFrame:
    """Bring a stored matrix up to date with every load day of the purchase log; return it in long form.

    Without ``group_days``, pending days are applied in at most ``max_merges``
    consecutive batches, so one pending day is one merge and a long backlog
    does not cost a merge per day. Every day is committed.
    """
    store = store_dir or fresh_dir(spark, "incremental_feature_merge")
    if group_days is None:
        done = committed_days(spark, store)
        last = max(done) if done else None
        pending = [d for d in load_days(tables.purchases(spark, base_dir)) if last is None or d > last]
        group_days = max(1, -(-len(pending) // max_merges))
    merge_daily_batches(spark, base_dir, store, group_days=group_days)
    return stored_matrix_long(spark, store)
