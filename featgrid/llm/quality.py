"""Quality rules: counts that flag broken texts, then a comparison with trusted ones.

The verdict on a text that passes the counts is a log-likelihood ratio. Words and
word pairs are hashed into buckets, and two multinomials are counted over them: one
from texts that reviewers marked as good, one from the whole corpus. A text is kept
if, per word and pair, it is not much less likely under the first than the second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featgrid.llm.text import SPACES, packed, read_table, unpacked, words

#: A power of two.
BUCKETS = 8192
#: At most so many trusted texts are counted; the corpus is counted whole.
TRUSTED_TEXTS = 20_000
#: Lowest log-likelihood ratio per word and pair of a text that is kept.
LEAST_RATIO = -0.07
WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def bucket(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def doubled(spans: Column, step: int) -> Column:
    """Hashes of spans twice as long, from the hashes of all spans of ``step`` words in their order."""
    n = F.greatest(F.size(spans) - step, F.lit(0))
    return F.zip_with(F.slice(spans, 1, n), F.slice(spans, step + 1, n), lambda left, right: F.xxhash64(left, right))


def bucket_ratios(docs: DataFrame, trusted: DataFrame, most: int = TRUSTED_TEXTS) -> DataFrame:
    """One row with an array of each bucket's log-likelihood ratio, trusted texts against all.

    ``docs`` has doc_id and text, ``trusted`` the doc_id of good texts, of which at
    most ``most`` are counted, chosen by hash. Without trusted texts all ratios are 0.
    """
    chosen = trusted.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    marked = docs.join(F.broadcast(chosen.withColumn("good", F.lit(1))), "doc_id", "left")
    found = marked.select("good", words(F.col("text")).alias("words")).select("good", "words", F.posexplode("words").alias("at", "word"))
    following = F.get("words", F.col("at") + 1)
    pair = F.when(following.isNotNull(), F.xxhash64(F.xxhash64("word"), F.xxhash64(following)))
    grams = found.select("good", F.explode(F.array(bucket(F.xxhash64("word")), bucket(pair))).alias("bucket")).where("bucket is not null")
    counted = grams.groupBy("bucket").agg(F.count("*").alias("everywhere"), F.count("good").alias("trusted"))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    counted = every.join(counted, "bucket", "left").fillna(0)
    listed = counted.agg(F.array_sort(F.collect_list(F.struct("bucket", "everywhere", "trusted"))).alias("counts"), F.sum("everywhere").alias("all"), F.sum("trusted").alias("good"))

    def ratio(count: Column) -> Column:
        return F.log((count["trusted"] + 1) / (F.col("good") + BUCKETS)) - F.log((count["everywhere"] + 1) / (F.col("all") + BUCKETS))

    return listed.select(F.transform("counts", lambda count: F.when(F.col("good") > 0, ratio(count)).otherwise(0.0)).alias("ratios"))


def repeated_words(windows: Column, ranked: Column, spots: Column) -> tuple[Column, Column, Column]:
    """Three steps, each on the column before it, to the number of words in windows that occur again."""
    again = F.size(F.array_distinct(windows)) < F.size(windows)
    by_hash = F.when(again, F.sort_array(F.transform(windows, lambda window, i: F.struct(window.alias("hash"), i.alias("at")))))

    def like(window: Column, other: Column) -> Column:
        return F.coalesce(window["hash"] == F.get(ranked, other)["hash"], F.lit(False))

    found = F.transform(ranked, lambda window, i: F.when(like(window, i - 1) | like(window, i + 1), window["at"]))
    fresh = F.transform(spots, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(spots, i + 1) - at, F.lit(WINDOW))))
    return by_hash, F.sort_array(F.filter(found, lambda at: at.isNotNull())), F.coalesce(F.aggregate(fresh, F.lit(0), lambda total, n: total + n), F.lit(0))


def judge(docs: DataFrame, ratios: DataFrame, text: str = "text", least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Every row with its counts and the verdict.

    Adds n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines
    with a word that repeat an earlier line), n_repeat_words (words in windows of 8
    that occur twice or more), base_failed (under 20 words, or over 30 % of them in
    repeated windows), ratio (null without words) and kept. Null and empty texts
    have counts of 0 and fail. Added columns replace input columns of the same name.
    """
    rows = packed(docs).withColumn("text", F.coalesce(F.col("row").getField(text), F.lit("")))
    rows = rows.withColumn("words", words(F.col("text"))).withColumn("ones", F.transform("words", lambda word: F.xxhash64(word)))
    rows = rows.withColumn("pairs", doubled(F.col("ones"), 1)).withColumn("fours", doubled(F.col("pairs"), 2))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    rows = rows.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        doubled(F.col("fours"), 4).alias("windows"),
        F.concat("ones", "pairs").alias("grams"),
        ratios.scalar().alias("ratios"),
    )
    rows = rows.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
    by_hash, spots, n_repeated = repeated_words(F.col("windows"), F.col("ranked"), F.col("spots"))
    total = F.aggregate("grams", F.lit(0.0), lambda total, gram: total + F.get("ratios", bucket(gram)))
    rows = rows.withColumn("ratio", total / F.nullif(F.size("grams"), F.lit(0))).drop("ratios", "grams")
    rows = rows.withColumn("ranked", by_hash).withColumn("spots", spots).withColumn("n_repeat_words", n_repeated.cast("long"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio))
    return unpacked(rows, *COUNTS, "base_failed", "ratio", "kept")


def corpus_ratios(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bucket ratios of all of ``docs``, with the texts labelled good as the trusted ones."""
    return bucket_ratios(docs.select("doc_id", "text"), read_table(spark, folder, "labels").where("quality = 1"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return judge(docs, corpus_ratios(spark, docs, folder)).drop("text")


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the rules keep."""
    judged = judge(docs.withColumns({"__docs": F.struct("*")}), corpus_ratios(spark, docs, folder))
    # Exploded rather than filtered: Spark would move a filter below all the steps to the verdict and repeat them there.
    return judged.select("__docs", F.explode(F.when(F.col("kept"), F.array(F.lit(True))))).select("__docs.*")
