"""Mix document sources to target weights along a training run.

Each source has a weight that moves linearly from a start to an end value while
training runs from 0 to 1. The integral of the weight is the source's share of
the words; how the integral grows says how many of its words have been asked for
at any time. A source answers by replaying its documents in a fixed shuffled
order, so the words before a document decide when it is trained on: the inverse
of the cumulative demand at that word count is its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featgrid.llm.text import packed, read_table, unpacked, words

#: Start and end weight of the sources in code-point order, repeating; they average 5, 2 and 1.
RAMPS = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
MAX_REPEATS = 3
#: Hash ranges that each source is cut into, so that no task orders a whole source.
SLICES = 4096


def source_targets(sizes: DataFrame, ramps=RAMPS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source, from one row (source, source_size) per source.

    The sources share the words of all of them by mean weight. A source stops at
    ``max_repeats`` times its size, and the others share what it leaves, by weight.
    Adds target, and tilt, the slope of the weight against its mean.
    """
    ramp = F.array(*[F.struct(F.lit((a + b) / 2).alias("weight"), F.lit((b - a) / (a + b)).alias("tilt")) for a, b in ramps])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("ramp", F.element_at(ramp, ((F.row_number().over(by_name) - 1) % len(ramps) + 1).cast("int")))
    ranked = ranked.select("source", "source_size", "ramp.weight", "ramp.tilt", (F.col("source_size") * max_repeats).cast("double").alias("most"))
    # The sources that reach their limit are those with the least room for their weight.
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    onward = by_room.rowsBetween(0, Window.unboundedFollowing)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = ranked.withColumn("level", level)
    free = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), F.col("level").alias("level")))
    return levels.withColumn("level", F.min(free).over(everyone)["level"]).select(
        "source", "source_size", "tilt", F.coalesce(F.least(F.col("most"), F.col("level") * F.col("weight")), F.lit(0.0)).alias("target")
    )


def position(share: Column, tilt: Column) -> Column:
    """When in training a source whose weight rises by ``tilt`` has been asked for this share of its words."""
    level = 1 - tilt
    return 2 * share / (level + F.sqrt(level * level + 4 * tilt * share))


def mix_sources(docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id", ramps=RAMPS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Every document with what the mix takes of it, range-sorted by when it is first trained on.

    ``size`` is a document's length in words or tokens. Adds size, source_size,
    target (of the source), taken (words the mix takes, repeats counted) and
    positions (one for each time the document appears, from 0 to 1). A source's
    last document is taken up to the word where its target ends. Documents the mix
    leaves out come last, with taken 0 and no positions.

    Null sources are a source of their own, null sizes count as 0, and documents
    that repeat are taken as often as they occur. An empty table gives an empty one.
    Added columns replace input columns of the same name.
    """
    shuffled = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col("row").getField(key)), 1)
    rows = packed(docs.withColumn("__size", F.coalesce(size, F.lit(0)).cast("long")))
    rows = rows.select("row", F.col("row.__size").alias("size"), F.col("row").getField(source).alias("source"), shuffled.alias("place"))
    # Null sources need a value that joins; real names get a prefix, so none can equal it.
    rows = rows.withColumn("origin", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))).withColumn("slice", F.shiftright("place", 51))

    slices = rows.groupBy("origin", "slice").agg(F.sum("size").alias("slice_size"), F.first("source").alias("source"))
    sizes = slices.groupBy("origin").agg(F.sum("slice_size").alias("source_size"), F.first("source").alias("source"))
    targets = source_targets(sizes, ramps, max_repeats).withColumn("origin", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")))
    earlier = Window.partitionBy("origin").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("origin", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("slice_start"))
    starts = starts.join(targets.drop("source"), "origin")

    within = Window.partitionBy("origin", "slice").orderBy("place", F.col("row").getField(key), "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.join(starts, ["origin", "slice"]).withColumn("start", F.col("slice_start") + F.sum("size").over(within) - F.col("size"))
    quota = F.round("target").cast("long")
    starts_of_copies = F.transform(F.sequence(F.lit(0), F.lit(max_repeats)), lambda n: n * F.col("source_size") + F.col("start"))
    used = F.filter(starts_of_copies, lambda at: at < quota)
    mixed = placed.select(
        "row",
        "place",
        "size",
        "source_size",
        "target",
        F.aggregate(used, F.lit(0).cast("long"), lambda total, at: total + F.least(F.col("size"), quota - at)).alias("taken"),
        F.transform(used, lambda at: position(at / F.col("target"), F.col("tilt"))).alias("positions"),
    )
    # Documents left out have no position; their places keep them from being one range.
    mixed = mixed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "place")
    return unpacked(mixed, "size", "source_size", "target", "taken", "positions").drop("__size")


def training_order(mixed: DataFrame) -> DataFrame:
    """One row for each time a document of :func:`mix_sources` appears in training, range-sorted by position."""
    appearing = mixed.withColumn("position", F.explode("positions")).drop("positions")
    return appearing.orderBy("position")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: what it takes of each and when."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", F.size(words(F.col("text"))).alias("words"))
    return mix_sources(docs, F.col("words")).drop("words")


def mix_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in training order, each as often as the mix takes it and with all its columns, whatever their names."""
    boxed = packed(docs).select("row.doc_id", "row.source", F.size(words(F.col("row.text"))).alias("words"), F.col("row").alias("document"))
    return training_order(mix_sources(boxed, F.col("words"))).select("document.*")
