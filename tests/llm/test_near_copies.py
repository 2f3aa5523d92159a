"""Near copies around the limit of similarity, compared with all pairs of sets."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from featgrid.llm import jaccard_join


def test_outlines_never_differ_more_than_their_sets():
    some = np.random.default_rng(5)
    for size in (1, 40, 700, 9000):
        universe = np.unique(some.integers(0, 1 << 63, 2 * size).astype("uint64"))
        for share in (0.0, 0.5, 0.9, 1.0):
            a, b = (universe[some.random(len(universe)) < 0.2 + 0.8 * share] for _ in range(2))
            bits = np.bitwise_count(jaccard_join.outline(a) ^ jaccard_join.outline(b)).sum()
            assert bits <= len(np.setxor1d(a, b))


def test_texts_that_share_a_template(spark):
    """Texts made up from two templates by changing words: most pairs share many segments, and few are links."""
    some = random.Random(11)
    templates = [[f"w{some.randrange(10**6)}" for _ in range(160)] for _ in range(2)]
    texts = []
    for number in range(150):
        words = list(templates[number % 2])
        for _ in range(some.choice((1, 3, 5, 7, 9))):
            words[some.randrange(160)] = f"x{some.randrange(10**6)}"
        texts.append(words)
    sets = [{tuple(words[at : at + 5]) for at in range(156)} for words in texts]
    pairs = [(a, b) for a in range(150) for b in range(a) if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])]
    smallest = list(range(150))
    for _ in range(150):
        before = list(smallest)
        for a, b in pairs:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
        if smallest == before:
            break
    docs = spark.createDataFrame([(number, " ".join(words)) for number, words in enumerate(texts)], "doc_id long, text string")
    found = {row["doc_id"]: row["component_id"] for row in jaccard_join.similar_texts(docs).collect()}
    assert found == dict(enumerate(smallest)) and 2 < len(set(smallest)) < 150


def test_a_pair_that_meets_in_many_segments_is_taken_from_one(spark):
    keys = spark.range(300).select((F.xxhash64("id")).alias("key"))
    one, two = (keys.where(f"key % 5 <> {left_out}").withColumn("node", F.lit(left_out)) for left_out in (1, 2))
    members, asking = (rows.join(jaccard_join.first_keys(rows), "node") for rows in (one, two))
    met = members.join(asking.select("key", F.struct("node", "first").alias("other")), "key")
    assert met.count() > 100
    assert met.where(jaccard_join.met_first()).count() == 1
    # Texts that list no key in common are taken from every segment, so none is lost.
    apart = met.withColumn("first", F.array(F.lit(0).cast("long")))
    assert apart.where(jaccard_join.met_first()).count() == met.count()


def test_segments_take_few_bytes(spark):
    """A text is named once in a block, not for each of its segments: these rows are the largest that the join moves."""
    some = random.Random(3)
    texts = [(number, " ".join(f"w{some.randrange(10**9)}" for _ in range(400))) for number in range(40)]
    rows = jaccard_join.segment_rows(spark.createDataFrame(texts, "node long, text string").coalesce(1), 2, 5).collect()
    keys = sum(len(row["keys"]) for row in rows) // 6
    assert keys > 40 * 100
    assert sum(len(value) for row in rows for value in row if isinstance(value, (bytes, bytearray))) < 8 * keys


def test_a_copy_in_another_task_hides_no_shared_segment(spark):
    """Two similar texts are read by one task, and a copy of one of them by another, before or after."""
    words = [f"w{number}" for number in range(100)]
    one, two = (1, " ".join(words)), (2, " ".join([*words[:-1], "other"]))
    for parts in ([[one], [one, two]], [[one, two], [one]], [[two], [one, two]], [[one, two], [two]]):
        texts = spark.createDataFrame(spark.sparkContext.parallelize(parts, 2).flatMap(list), "node long, text string")
        blocks = jaccard_join.segment_rows(texts, 2, 5).toPandas()
        found = [jaccard_join.shared_segments(group) for _, group in blocks.groupby("group")]
        keys = [{key for rows in found for key in rows["key"][(rows["node"] == node) & rows["key"].notna()]} for node in (1, 2)]
        assert keys[0] == keys[1] and len(keys[0]) >= 95
