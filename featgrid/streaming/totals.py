"""Running per-shopper totals over the purchase log read as a stream.

Every arriving purchase row updates its shopper's line count, amount total
and latest load time. No watermark is set, so rows are never dropped for
lateness; state holds one small row per shopper. Results are upserted by
shopper into a keyed store, and progress is checkpointed, so a restarted
query resumes where it stopped without losing or double-counting rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featgrid.functions.scalars import cents_and_fine, combine_cents
from featgrid.sources import tables
from featgrid.streaming.store import DEFAULT_BUCKETS, read_store, upsert_by_key


def purchase_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Purchase files arriving in ``landing_dir``, read as a stream with the declared schema, oldest first."""
    reader = spark.readStream.schema(tables.PURCHASES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def shopper_totals(purchases: DataFrame) -> DataFrame:
    """Per shopper: rows, exact amount total (0 when none parse) and the latest ``ingested_at``."""
    cents, fine = cents_and_fine("purchaseamount")
    per_shopper = purchases.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(cents).alias("_cents"),
        F.sum(fine).alias("_fine"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return per_shopper.select(
        "id",
        "rows",
        F.coalesce(combine_cents(F.col("_cents"), F.col("_fine")), F.lit(0.0)).alias("amount"),
        "last_ingested_at",
    )


def run_until_caught_up(query_df: DataFrame, store_dir: str, keys: list[str], checkpoint_dir: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Run a streaming aggregation over everything available now, upserting changed rows by key."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            upsert_by_key(batch, store_dir, keys, buckets)
        finally:
            batch.unpersist()

    run_batches(query_df, upsert, checkpoint_dir, "update")


def run_batches(rows: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint_dir: str, output_mode: str) -> None:
    """Call ``apply`` with every micro-batch available now and its number, and wait for the last."""
    query = (
        rows.writeStream.outputMode(output_mode)
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_shopper_totals(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the totals store up to date with the landed files; return the stored totals."""
    run_until_caught_up(shopper_totals(purchase_stream(spark, landing_dir, max_files_per_trigger)), store_dir, ["id"], checkpoint_dir)
    return read_store(spark, store_dir).select("id", "rows", "amount", "last_ingested_at")


# Per shopper over the whole log: what the stream converges to.
SHOPPER_TOTALS_SQL = r"""SELECT id, COUNT(*) AS rows,
  COALESCE(CAST(SUM(CASE WHEN regexp_full_match(trim(purchaseamount), '-?[0-9]+(\.[0-9]+)?')
                    THEN CAST(trim(purchaseamount) AS DECIMAL(38, 18)) END) AS DOUBLE), 0) AS amount,
  MAX(ingested_at) AS last_ingested_at
FROM purchases GROUP BY id"""
