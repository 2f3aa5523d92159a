"""Exact deduplication by content-defined chunk recipes.

A text is cut where its content says so, each chunk gets a 64-bit identifier, and
the list of identifiers, the recipe, stands for the text from then on: long texts
are read once and never moved. The chunks are deduplicated to check the
identifiers: one that two different chunks share is set aside, and texts that use
it are told apart by their SHA-256 as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featgrid.llm.text import first_rows, read_table, row_tag

#: A chunk ends at the first line or clause end after 512 characters, at 8,192 at the latest.
CHUNK = r"(?s).{512,8192}?(?:\n|[.!?;|]\s|\z)|.{1,8192}"


def chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def colliding_identifiers(pieces: DataFrame) -> DataFrame:
    """Identifiers that different chunks share, from one column ``chunks`` of lists of chunks."""
    store = pieces.select(F.explode("chunks").alias("chunk")).select(F.xxhash64("chunk").alias("id"), F.sha2("chunk", 256).alias("digest"))
    return store.groupBy("id").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where("low <> high").select("id")


def equal_texts(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per input row: key, keep_id, group_size, kept and text_sha256.

    Of the rows with equal text the one with the largest key stays; null keys come
    last, and of rows that repeat key and text one stays. A null text counts as
    empty. An empty table gives an empty one; other columns are ignored.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    recipes = texts.select("key", F.sha2("text", 256).alias("digest"), chunks(F.col("text")).alias("chunks"))
    doubtful = colliding_identifiers(texts.select(chunks(F.col("text")).alias("chunks"))).agg(F.collect_set("id")).scalar()
    recipes = recipes.select("key", "digest", F.transform("chunks", lambda chunk: F.xxhash64(chunk)).alias("recipe"))
    recipes = recipes.withColumn("told_apart_by", F.when(F.arrays_overlap("recipe", doubtful), F.col("digest")))

    rows = recipes.groupBy("recipe", "told_apart_by", "digest", "key").agg(F.count("*").alias("copies"))
    groups = rows.groupBy("recipe", "told_apart_by").agg(F.max("key").alias("keep_id"), F.sum("copies").alias("group_size"), F.max("digest").alias("digest"))
    # Joined by the digest and not by the recipe: both sides are then dealt out anew, and Spark can split a text with very many copies.
    found = rows.select("digest", "key", "copies").join(groups.select("digest", "keep_id", "group_size"), "digest")
    found = found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return found.select(
        F.col("key").alias(key), "keep_id", "group_size", (F.col("key").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), F.col("digest").alias("text_sha256")
    )


def without_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows that stay, with all their columns.

    Only rows whose text occurs again are dropped; see :func:`equal_texts`. The
    texts are moved once, dealt out by key and text.
    """

    stay = equal_texts(docs, text, key).where("kept").select(row_tag(F.col(key), F.col("text_sha256")).alias("tag"))
    return first_rows(docs, stay, lambda row: row_tag(row[key], F.sha2(F.coalesce(row[text], F.lit("")), 256)))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, and which of them stays."""
    return equal_texts(read_table(spark, folder, "documents"))


def exact_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without exact copies."""
    return without_copies(docs)
