"""A keyed result table on plain Parquet that accepts idempotent upserts.

Rows are spread over hash buckets of the key (``bucket`` partition column).
An upsert rewrites only the buckets its rows fall into: it reads their
current rows, drops those whose key is updated, adds the new rows, cuts the
lineage with a reliable checkpoint (so the write never reads the files it
replaces) and overwrites just those partitions. Replacing rows by key makes
a repeated upsert of the same rows a no-op, which is what exactly-once
streaming sinks and rerun batches need.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featgrid.session import checkpoint_root

BUCKET = "bucket"
DEFAULT_BUCKETS = 16


def read_store(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored rows (without the bucket column), or None before the first write."""
    try:
        return spark.read.parquet(path).drop(BUCKET)
    except AnalysisException:
        return None


def upsert_by_key(updates: DataFrame, path: str, keys: list[str], buckets: int = DEFAULT_BUCKETS) -> None:
    """Insert or replace ``updates`` rows by ``keys`` in the store at ``path``."""
    spark = updates.sparkSession
    checkpoint_root(spark)
    # Keep the updates: they are read for the bucket list and for the merge.
    staged = updates.withColumn(BUCKET, bucket_of(keys, buckets)).persist()
    try:
        # At most `buckets` values: the partitions this upsert touches.
        touched = [r[0] for r in staged.select(BUCKET).distinct().collect()]
        if not touched:
            return
        current = read_buckets(spark, path, touched)
        if current is not None:
            replaced = staged.select(*[F.col(k).alias(f"__new_{k}") for k in keys])
            cond = reduce(lambda a, b: a & b, [current[k].eqNullSafe(replaced[f"__new_{k}"]) for k in keys])
            kept = current.join(replaced, cond, "left_anti")
            merged = kept.unionByName(staged.select(*current.columns)).checkpoint()
        else:
            merged = staged
        write_buckets(merged, path)
    finally:
        staged.unpersist()


def bucket_of(keys: list[str], buckets: int):
    """The bucket of a row: a hash of its key columns modulo ``buckets``."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def read_buckets(spark: SparkSession, path: str, touched: list[int]) -> DataFrame | None:
    """The stored rows of the given buckets (with the bucket column), or None before the first write."""
    try:
        return spark.read.parquet(path).where(F.col(BUCKET).isin(touched))
    except AnalysisException:
        return None


def write_buckets(rows: DataFrame, path: str) -> None:
    """Replace the buckets present in ``rows``, leaving all other buckets as they are."""
    (
        rows.repartition(BUCKET)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(path)
    )
