"""Ungrouped aggregates over a set of rows, such as one entity's purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featgrid.functions.scalars import cents_and_fine, combine_cents, to_numeric


def scalar_summary(rows: DataFrame, column: str) -> DataFrame:
    """One row: exist, count, sum, avg, min, max and sum_distinct of ``column``.

    ``count`` counts non-null values of the raw column and ``exist`` is
    ``count > 0``. The numeric functions read text as decimal numbers and skip
    NULLs; over no values they are NULL. Sums are exact (whole cents plus the
    part below a cent). Distinct values are found by a grouped aggregate, so
    no set of values is held in one task, then everything is folded into a
    single ungrouped aggregate.
    """
    dtype = rows.schema[column].dataType
    value = to_numeric(F.col(column), dtype)
    if isinstance(dtype, T.StringType):
        cents, fine = cents_and_fine(F.col(column))
    else:
        cents, fine = value, F.lit(0.0)
    base = rows.select(
        F.col(column).isNotNull().alias("present"),
        value.alias("value"),
        cents.alias("cents"),
        fine.alias("fine"),
    )
    distinct = (
        base.where(F.col("value").isNotNull())
        .groupBy(F.col("value").alias("dvalue"))
        .agg(F.max("cents").alias("dcents"), F.max("fine").alias("dfine"))
    )
    merged = base.unionByName(distinct, allowMissingColumns=True)
    n = F.count_if(F.col("present"))
    numeric = F.count("value")

    def exact(c, f):
        if isinstance(dtype, T.StringType):
            return combine_cents(F.sum(c), F.sum(f))
        return F.sum(c).cast("double")

    total = exact(F.col("cents"), F.col("fine"))
    return merged.agg(
        (n > 0).alias("exist"),
        n.alias("count"),
        F.when(numeric > 0, total).alias("sum"),
        F.when(numeric > 0, total / numeric).alias("avg"),
        F.min("value").cast("double").alias("min"),
        F.max("value").cast("double").alias("max"),
        F.when(F.count("dvalue") > 0, exact(F.col("dcents"), F.col("dfine"))).alias("sum_distinct"),
    )
