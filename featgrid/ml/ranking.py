"""How well scores rank: exact areas under the ROC curve, and running totals that no single task has to add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featgrid.operators.joins import broadcast_if_small
from featgrid.session import checkpoint_root


def with_totals_before(rows: DataFrame, order: list[str], values: list[str]) -> DataFrame:
    """For each of ``values`` a column ``<value>_before``: its total over all rows that sort earlier by ``order``.

    The rows are sorted into ranges, one per task; each adds up its own, and
    starts from the total of the ranges before. ``order`` must tell all rows apart.
    """
    checkpoint_root(rows.sparkSession)
    # Ranges come from a sample, so they are written down before anything relies on them.
    ranged = rows.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("__range").agg(*[F.sum(value).alias(value) for value in values])
    starts = sums.select("__range", *[F.coalesce(F.sum(value).over(earlier), F.lit(0)).alias(f"__start_{value}") for value in values])
    within = Window.partitionBy("__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = [(F.coalesce(F.sum(value).over(within), F.lit(0)) + F.col(f"__start_{value}")).alias(f"{value}_before") for value in values]
    return ranged.join(broadcast_if_small(starts), "__range").select(*rows.columns, *totals)


def roc_area(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row, ``auc``: the share of pairs of a row with label 1 and one with label 0 that the score ranks right.

    Equal scores count one half. NULL when there are no such pairs.
    """
    counts = scored.groupBy(F.col(score).alias("score")).agg(*_class_counts(F.col(label)))
    return with_totals_before(counts, ["score"], ["negatives"]).agg(area_of_counts().alias("auc"))


def _class_counts(label: Column) -> list[Column]:
    return [F.count_if(label == 1).alias("positives"), F.count_if(label == 0).alias("negatives")]


def area_of_counts() -> Column:
    """The area from rows with positives, negatives and negatives_before, one for each score."""
    ranked = F.sum(F.col("positives").cast("double") * (F.col("negatives_before") + F.col("negatives") / 2))
    pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return F.when(pairs > 0, ranked / pairs)
