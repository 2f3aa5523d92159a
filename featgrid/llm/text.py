"""Text columns shared by the corpus operators, in plain Spark SQL functions."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def words(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space. Null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def packed(rows: DataFrame) -> DataFrame:
    """All columns of a table as one column ``row``, so that columns added beside it cannot clash with them."""
    return rows.select(F.struct(*[rows[f"`{name}`"] for name in rows.columns]).alias("row"))


def unpacked(rows: DataFrame, *added: str) -> DataFrame:
    """The packed columns again, then the added ones, which replace columns of the same name."""
    taken = {name.lower() for name in added}
    kept = [name for name in rows.schema["row"].dataType.names if name.lower() not in taken]
    return rows.select(*[F.col("row").getField(name).alias(name) for name in kept], *added)


def row_tag(key: Column, digest: Column) -> Column:
    """A value for a row's key and the digest of its text, also where the key is null."""
    return F.concat_ws("=", digest.cast("string"), key.cast("string"))


def first_rows(rows: DataFrame, tags: DataFrame, tag: Callable[[Column], Column]) -> DataFrame:
    """One row for each of the values in the column ``tag`` of ``tags``; ``tag`` gives a row's own value.

    The rows are moved once, dealt out by that value.
    """
    tagged = packed(rows).withColumn("tag", tag(F.col("row"))).join(tags, "tag", "left_semi")
    turn = F.row_number().over(Window.partitionBy("tag").orderBy("tag"))
    return unpacked(tagged.withColumn("turn", turn).where("turn = 1"))
