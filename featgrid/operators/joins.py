"""Joins of the fact log to its dimensions, safe for small and large sides.

The purchase log is huge and skewed (one shopper can hold a third of all
rows); the offer history has one row per shopper and grows with the number of
shoppers; the offer catalogue is tiny. A plain shuffle join would send every
row of a hot shopper to one task, so:

* a dimension whose row count is proven small by a count is
  broadcast: the join happens map-side and skew never reaches a shuffle;
* otherwise hot keys are found on a sample, their few dimension rows are
  broadcast for those keys only, and the remaining keys use an ordinary
  shuffle join. Results are identical either way; nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension with at most this many rows is broadcast.
BROADCAST_MAX_ROWS = 1_000_000
# Sampling rate and share of the sample that make a key "hot".
HOT_SAMPLE_FRACTION = 0.01
HOT_KEY_SHARE = 0.01
# At most this many hot keys are split off; 1 / HOT_KEY_SHARE bounds it anyway.
HOT_KEY_LIMIT = 1000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows. A plain count: each task sends one number, not rows."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when a count proves it small."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def hot_keys(facts: DataFrame, key: str, fraction: float = HOT_SAMPLE_FRACTION, share: float = HOT_KEY_SHARE) -> list:
    """Keys holding at least ``share`` of a sample of ``facts``.

    Reads only the key column, once: the sampled keys are kept for the two
    small jobs that count them. At most ``1 / share`` keys can qualify (and
    at most ``HOT_KEY_LIMIT`` are kept), so the list collected to the driver
    is bounded whatever the data size.
    """
    sample = facts.select(key).sample(fraction=fraction, seed=17).persist()
    try:
        total = sample.count()
        if total == 0:
            return []
        rows = (
            sample.groupBy(key)
            .count()
            .where(F.col("count") >= F.lit(max(1.0, share * total)))
            .orderBy(F.col("count").desc())
            .limit(HOT_KEY_LIMIT)
            .collect()
        )
    finally:
        sample.unpersist()
    return [r[0] for r in rows if r[0] is not None]


def skew_safe_join(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "inner",
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    hot_share: float = HOT_KEY_SHARE,
) -> DataFrame:
    """Equi-join a large, possibly skewed fact table to a dimension.

    ``how`` is ``inner`` or ``left``; the dimension key should be unique or
    nearly so, as in a star schema.
    """
    cond = facts[fact_key] == dim[dim_key]
    if is_small(dim, broadcast_max_rows):
        return facts.join(F.broadcast(dim), cond, how)
    if facts.isStreaming:
        # A stream cannot be sampled ahead; each micro-batch joins on its own.
        return facts.join(dim, cond, how)
    hot = hot_keys(facts, fact_key, share=hot_share)
    if not hot:
        return facts.join(dim, cond, how)
    hot_lit = [F.lit(v) for v in hot]
    hot_facts = facts.where(F.col(fact_key).isin(*hot_lit))
    cold_facts = facts.where(~F.col(fact_key).isin(*hot_lit) | F.col(fact_key).isNull())
    hot_dim = dim.where(F.col(dim_key).isin(*hot_lit))
    cold_dim = dim.where(~F.col(dim_key).isin(*hot_lit) | F.col(dim_key).isNull())
    hot_part = hot_facts.join(F.broadcast(hot_dim), hot_facts[fact_key] == hot_dim[dim_key], how)
    cold_part = cold_facts.join(cold_dim, cold_facts[fact_key] == cold_dim[dim_key], how)
    return hot_part.unionByName(cold_part)


def join_history(purchases: DataFrame, history: DataFrame, history_columns: list[str] | None = None) -> DataFrame:
    """Purchases inner-joined to the offer history on ``id = shopperid``.

    Shoppers missing on either side vanish; repeated purchase rows each stay.
    ``history_columns`` limits which history columns come along (the join key
    is always kept), so the scan reads only what the job needs.
    """
    if history_columns is not None:
        keep = ["shopperid"] + [c for c in history_columns if c != "shopperid"]
        history = history.select(*keep)
    overlap = [c for c in history.columns if c in purchases.columns and c != "shopperid"]
    for c in overlap:
        history = history.withColumnRenamed(c, f"history_{c}")
    return skew_safe_join(purchases, history, "id", "shopperid")


def distinct_entities(df: DataFrame, id_col: str = "id") -> DataFrame:
    """The distinct ids of an input (map-side partial distinct, then one shuffle)."""
    return df.select(id_col).distinct()


def attach_features(ids: DataFrame, block: DataFrame, id_col: str = "id") -> DataFrame:
    """Left-join a block of feature columns onto the id list, keeping every id.

    :func:`featgrid.extract` never needs this (its one aggregation already
    yields every entity); it is for combining feature blocks computed apart,
    joining once per block rather than once per feature.
    """
    renamed = block.withColumnRenamed(id_col, "__block_id")
    return ids.join(renamed, ids[id_col].eqNullSafe(renamed["__block_id"]), "left").drop("__block_id")


def attach_labels(matrix: DataFrame, labels: DataFrame, id_col: str = "id") -> DataFrame:
    """Append the label columns of ``labels`` to each matrix row with the same id (inner)."""
    return matrix.join(labels, id_col, "inner")


# Only inputs scanned in at most this many partitions are spread: they hold at
# most this many file splits (a few GB), so the extra exchange stays cheap.
SPREAD_MAX_PARTITIONS = 16


def spread_narrow(df: DataFrame, min_partitions: int | None = None, max_partitions: int = SPREAD_MAX_PARTITIONS) -> DataFrame:
    """Round-robin the rows over more tasks when a small input is split into too few.

    A table stored as a few large row groups scans in a few tasks, and all
    per-row work after the scan (parsing, flags, partial aggregation) would
    run in them. An input is spread over ``min_partitions`` tasks (default:
    twice the cluster's parallelism) only when it has fewer partitions than
    that and at most ``max_partitions``; large tables, which always have
    many splits, pass unchanged and never pay for the extra exchange.
    """
    target = min_partitions or 2 * df.sparkSession.sparkContext.defaultParallelism
    current = df.rdd.getNumPartitions()
    if current >= target or current > max_partitions:
        return df
    return df.repartition(target)
