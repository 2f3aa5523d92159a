"""Declared schemas and readers for the retail offer-response tables.

Every table is read with an explicit schema, so a file whose columns drift
fails at read time instead of silently changing types, and no job pays for
schema inference. Text columns stay text: parsing happens in typed views.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PURCHASES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("chain", T.LongType()),
        T.StructField("dept", T.LongType()),
        T.StructField("category", T.LongType()),
        T.StructField("company", T.LongType()),
        T.StructField("brand", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("productsize", T.DoubleType()),
        T.StructField("productmeasure", T.StringType()),
        T.StructField("purchasequantity", T.LongType()),
        T.StructField("purchaseamount", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

OFFER_HISTORY = T.StructType(
    [
        T.StructField("shopperid", T.LongType()),
        T.StructField("chain", T.LongType()),
        T.StructField("offer", T.LongType()),
        T.StructField("market", T.LongType()),
        T.StructField("repeattrips", T.LongType()),
        T.StructField("repeater", T.StringType()),
        T.StructField("offerdate", T.StringType()),
    ]
)

OFFERS = T.StructType(
    [
        T.StructField("offer", T.LongType()),
        T.StructField("category", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("company", T.LongType()),
        T.StructField("offervalue", T.DoubleType()),
        T.StructField("brand", T.LongType()),
    ]
)

FEATURE_LINES = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "purchases": PURCHASES,
    "offer_history": OFFER_HISTORY,
    "offers": OFFERS,
    "feature_lines": FEATURE_LINES,
}


# Quotes inside a field are doubled, and white space at its ends belongs to it.
CSV_DIALECT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "lineSep": "\n"}

# How the tables of a folder are stored: "parquet", or "csv" with a header.
FORMAT_CONF = "spark.featgrid.tables.format"


def table_path(base_dir: str, name: str, kind: str = "parquet") -> str:
    """Path of a table stored as ``<base_dir>/<name>.<kind>``."""
    return os.path.join(base_dir, f"{name}.{kind}")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema, in the format that the session names."""
    kind = spark.conf.get(FORMAT_CONF, "parquet")
    if kind == "csv":
        return read_csv_table(spark, table_path(base_dir, name, kind), SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "purchases")


def offer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "offer_history")


def offers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "offers")


def feature_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feature_lines")


def write_csv_table(table: DataFrame, path: str) -> None:
    """Save a table as headered CSV part files that lose no character; NULL and empty text become alike."""
    columns = [F.col(f"`{name}`").cast("string").alias(name) for name in table.columns]
    table.select(*columns).write.mode("overwrite").options(**CSV_DIALECT, header=True, quoteAll=True).csv(path)


def read_csv_table(spark: SparkSession, paths, schema: T.StructType | None = None, line_breaks: bool = True) -> DataFrame:
    """Read headered CSV (a file, folder or glob, or a list of them) by column name.

    With a schema, its columns are read in its types and order, whatever the
    order in the files, and a bad field fails the read; without one, every
    column is text. Empty fields are NULL. Fields with line breaks need a whole
    file to be read by one task; ``line_breaks=False`` splits large files.
    """
    reader = spark.read.options(**CSV_DIALECT, header=True, multiLine=line_breaks)
    names = reader.csv(paths).columns
    declared = {field.name: field for field in schema or ()}
    missing = sorted(declared.keys() - set(names))
    if missing:
        raise ValueError(f"columns not in the CSV header: {missing}")
    found = T.StructType([declared.get(name, T.StructField(name, T.StringType())) for name in names])
    rows = reader.schema(found).options(enforceSchema=False, mode="FAILFAST").csv(paths)
    texts = {field.name for field in found if isinstance(field.dataType, T.StringType)}
    return rows.select(*[F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name) if name in texts else F.col(f"`{name}`") for name in declared or names])


def read_any(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """A Parquet table, or a headered CSV one as text, by its name with the ending."""
    path = os.path.join(base_dir, table)
    return read_csv_table(spark, path) if table.endswith(".csv") else spark.read.parquet(path)
