"""Exact Jaccard join of texts on word shingles.

The universe of shingles is partitioned into segments, in more of them the larger
the texts compared (a size band). Texts similar enough differ in so few shingles that
of any ``budget`` segments in which the larger one has shingles, at least one is equal
in both. So a text with that many segments found nowhere else has no partner of its
size or smaller, and the others look only at the cheapest segments that make up the
budget. Very small texts are one segment, looked up with each one shingle deleted.

Candidates are verified on the full sets. In a segment that many texts share, each is
first compared with one of them; only texts not yet connected are then paired. Each
set has an outline of 512 bits, the parities of its shingles in as many parts of the
universe. Two sets differ in at least as many shingles as their outlines do in bits, so
outlines rule out pairs while segments are joined, before any set is moved.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featgrid.llm.files import discard, stored
from featgrid.llm.shingles import mixed, shingle_set, word_hashes
from featgrid.llm.text import first_rows, read_table, row_tag

WIDTH = 5
#: Least Jaccard similarity, as a fraction.
LIKE, OF = 3, 4
#: Smallest set of each size band. The first has one segment, the second one for each shingle.
BANDS = (1, 7, 128, 280, 616, 1355, 2981, 6558, 14428, 31742, 69832, 153630, 337986, 743569, 1635852, 1 << 31)
#: Segment keys that a task holds before it passes them on.
FLUSH = 1_000_000
#: Characters of text for each task that compares segments.
TASK_CHARS = 8_000_000
#: The bits of a key that are compared, and two below them that mark keys of the text's own band and keys known to be shared.
KEY, OWN, SHARED = np.uint64((1 << 64) - (1 << 18)), np.uint64(1 << 17), np.uint64(1 << 16)
#: The columns of an outline, 64 bits each.
OUTLINE = [f"bits_{part}" for part in range(8)]
#: Keys that a text lists, so that a pair is taken from one of the segments in which it meets.
FIRST_KEYS = 16
#: Nodes that are sent to every task, at about 30 bytes each.
SENT_NODES = 4_000_000


def most_different(size: int) -> int:
    """Shingles in which a set and a similar one, not larger, can differ."""
    return 2 * size * (OF - LIKE) // (OF + LIKE)


@lru_cache(maxsize=None)
def segments(band: int) -> int:
    """Segments of a band, so many that the largest set has shingles in enough of them, by eight standard deviations."""
    size = BANDS[band + 1] - 1
    count = most_different(size) + 1
    while True:
        empty = np.exp(-size / count)
        spread = np.sqrt(count * empty * max(0.0, 1 - (1 + size / count) * empty))
        if count * (1 - empty) - 8 * spread > most_different(size) + 1:
            return count
        count += count // 100 + 1


def segment_keys(shingles: np.ndarray, band: int) -> np.ndarray:
    """A key for each segment of a sorted set that has shingles."""
    if band == 0:
        keys = mixed(shingles).sum(keepdims=True)
    elif band == 1:
        keys = shingles
    else:
        segment = (shingles >> np.uint64(32)) * np.uint64(segments(band)) >> np.uint64(32)
        keys = np.add.reduceat(mixed(shingles), np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1]))))
    return mixed(keys + np.uint64(band))


def keys_of(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Keys to look up, keys to be found by, and how many of the first must occur elsewhere if there is a partner."""
    size = len(shingles)
    band = int(np.searchsorted(BANDS, size, side="right")) - 1
    own = segment_keys(shingles, band)
    needed = len(own) - most_different(size)
    if band == 0 and size > 1:
        hashes = mixed(shingles)
        own, needed = np.unique(np.concatenate((own, mixed(hashes.sum() - hashes)))), 1
    larger = segment_keys(shingles, band + 1) if OF * size >= LIKE * BANDS[band + 1] else own[:0]
    return own, larger, needed


def short(keys: np.ndarray) -> bytes:
    """The upper 48 bits of keys, marks included. The few that coincide then only cost a comparison."""
    return keys.astype("<u8").view("uint8").reshape(-1, 8)[:, 2:].tobytes()


def long(data: bytes) -> np.ndarray:
    keys = np.zeros((len(data) // 6, 8), "uint8")
    keys[:, 2:] = np.frombuffer(data, "uint8").reshape(-1, 6)
    return keys.reshape(-1).view("<u8")


def segment_rows(texts: DataFrame, tasks: int, width: int) -> DataFrame:
    """The segments of all texts in blocks, dealt out by key."""

    def emit(batches):
        seen, keys, owner, nodes, needs, sizes, held = set(), [], [], [], [], [], 0

        def flush():
            all_keys, all_owners = np.concatenate(keys), np.repeat(np.arange(len(owner)), owner)
            order = np.argsort(all_keys)
            repeats = np.flatnonzero(all_keys[order[1:]] & KEY == all_keys[order[:-1]] & KEY)
            again = np.zeros(len(order), bool)
            again[order[repeats + 1]] = True
            # A key met again here is known to be shared: one row stands for it among the others, the rest go anywhere.
            all_keys[again] |= SHARED
            all_keys[order[repeats]] |= SHARED
            anywhere = tasks + nodes[0] % tasks
            part = np.where(again, anywhere, (all_keys >> np.uint64(32)).astype("int64") % tasks)
            node, need = np.array(nodes, "int64"), np.array(needs, "int32")
            order = np.argsort(part, kind="stable")
            for some in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                if len(some):
                    # The keys of a text follow each other, so their number tells whose they are.
                    used, counts = np.unique(all_owners[some], return_counts=True)
                    yield part[some[0]], short(all_keys[some]), counts.astype("uint32").tobytes(), node[used].tobytes(), need[used].tobytes()
            yield anywhere, b"", b"", node.tobytes(), np.array(sizes, "int32").tobytes()

        def table():
            return pd.DataFrame(flush(), columns=["group", "keys", "counts", "nodes", "needs"])

        for batch in batches:
            fresh = ~batch["node"].duplicated() & ~batch["node"].isin(seen)
            batch = batch[fresh]
            seen.update(batch["node"])
            for node, words in zip(batch["node"], word_hashes(list(batch["text"])), strict=True):
                shingles = shingle_set(words, width)
                own, larger, needed = keys_of(shingles) if len(shingles) else (shingles, shingles, 1)
                keys += [own & KEY | OWN, larger & KEY]
                owner.append(len(own) + len(larger))
                nodes.append(node)
                needs.append(needed)
                sizes.append(len(shingles))
                held += len(own) + len(larger)
                if held > FLUSH:
                    yield table()
                    keys, owner, nodes, needs, sizes, held = [], [], [], [], [], 0
        if nodes:
            yield table()

    return texts.mapInPandas(emit, "group long, keys binary, counts binary, nodes binary, needs binary")


def nullable_rows(columns: dict[str, np.ndarray]) -> pd.DataFrame:
    """Rows whose other columns are null. Integers stay integers, as doubles cannot hold all keys."""
    rows = len(columns["node"])
    kinds = {"node": "Int64", "size": "Int64", "key": "Int64", "own": "boolean", "needed": "Int64", "cost": "Int64"}
    return pd.DataFrame({name: pd.array(columns.get(name, [pd.NA] * rows), kind) for name, kind in kinds.items()})


def shared_segments(blocks: pd.DataFrame) -> pd.DataFrame:
    """Of one group of blocks, the segments that two texts or more have, and the sizes of sets."""
    keys, counts, nodes, needs, found = [], [], [], [], []
    for row in blocks.itertuples(index=False):
        node, need = np.frombuffer(row.nodes, "int64"), np.frombuffer(row.needs, "int32")
        if not row.keys:
            found.append(nullable_rows({"node": node, "size": need}))
            continue
        keys.append(long(row.keys))
        counts.append(np.frombuffer(row.counts, "uint32"))
        nodes.append(node)
        needs.append(need)
    if keys:
        key, count, node, need = map(np.concatenate, (keys, counts, nodes, needs))
        del keys
        # Most keys occur once, and nothing else is looked up for them.
        order = np.argsort(key)
        key = key[order]
        equal = key[1:] & KEY == key[:-1] & KEY
        several = np.concatenate(([False], equal)) | np.concatenate((equal, [False])) | (key & SHARED > 0)
        key, owner = key[several], np.searchsorted(np.cumsum(count), order[several], side="right")
        node, need, marks, key = node[owner], need[owner], key, key & KEY
        order = np.lexsort((node, key))
        key, marks, node, need = key[order], marks[order], node[order], need[order]
        starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))[: len(key)])
        counts = np.diff(np.append(starts, len(key)))
        # A text read by several tasks is there several times, and only some of them may know that the key is shared.
        known = np.logical_or.reduceat(marks & SHARED > 0, starts) if len(starts) else starts > 0
        several = np.repeat((node[starts] != node[starts + counts - 1]) | known, counts)
        several &= np.concatenate(([True], (key[1:] != key[:-1]) | (node[1:] != node[:-1]) | (marks[1:] & OWN != marks[:-1] & OWN)))[: len(key)]
        rows = {"node": node, "key": key.view("int64"), "own": marks & OWN > 0, "needed": need, "cost": np.repeat(counts, counts)}
        found.append(nullable_rows({name: column[several] for name, column in rows.items()}))
    return pd.concat(found)


def outline(shingles: np.ndarray) -> np.ndarray:
    """For each of 512 parts of the universe, whether the set has an odd number of shingles there."""
    bits = 64 * len(OUTLINE)
    return np.packbits(np.bincount((shingles % np.uint64(bits)).astype("int64"), minlength=bits) % 2 == 1).view("int64")


def may_be_similar() -> Column:
    """Whether sizes and outlines allow that the sets of a row (left) and of its column ``other`` are similar enough."""
    differing = reduce(add, [F.bit_count(F.col(part).bitwiseXOR(F.col(f"other.{part}"))) for part in OUTLINE])
    most = F.col("size") + F.col("other.size")
    return (OF * F.least("size", "other.size") >= LIKE * F.greatest("size", "other.size")) & ((OF + LIKE) * differing <= (OF - LIKE) * most)


def dealt_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on a key that may hold a large part of the left rows: both sides are dealt out anew, so Spark can split it."""
    again = F.xxhash64(key)
    return left.withColumn("again", again).join(right.withColumn("again", again), ["again", key], how).drop("again")


def components(links: DataFrame) -> DataFrame:
    """The smallest node (as component) that each node of the links (a, b) can reach, by alternating star contraction."""
    edges, before = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, old = state, edges
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = dealt_join(both, least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = dealt_join(large, least, "a").select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b")))).alias("edge"))
        edges = stored(small.select("edge.*").where("a > b").distinct(), "links")
        discard(old)


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of stored pairs (a, b), those whose sets are similar enough, stored.

    A quarter of the universe rules out most others: there alone they differ in more
    shingles than similar sets do in all of it. Full sets are moved for the rest only,
    once the quarters are off the disks.
    """

    def with_sets(pairs: DataFrame, column: str) -> DataFrame:
        # Sets that are in no pair stay where they are, while the list of the others is short.
        paired = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        moved = sets.join(F.broadcast(paired), "node", "left_semi") if paired.count() <= SENT_NODES else sets
        for side in ("b", "a"):
            own = moved.select(F.col("node").alias(side), F.col(column).alias(f"of_{side}"), F.col("size").alias(f"size_{side}"))
            pairs = dealt_join(pairs.select("a", "b", *[name for name in pairs.columns if "of_" in name or "size_" in name]), own, side)
        return pairs.withColumn("common", F.size(F.array_intersect("of_a", "of_b")))

    differing = F.size("of_a") + F.size("of_b") - 2 * F.col("common")
    possible = with_sets(pairs, "quarter").where((OF + LIKE) * differing <= (OF - LIKE) * (F.col("size_a") + F.col("size_b")))
    possible = stored(possible.select("a", "b"), "possible")
    alike = OF * F.col("common") >= LIKE * (F.col("size_a") + F.col("size_b") - F.col("common"))
    found = stored(with_sets(possible, "shingles").where(alike).select("a", "b"), "similar")
    discard(possible)
    return found


def node(text: Column) -> Column:
    """Equal texts are one node."""
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))


def similar_texts(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = WIDTH) -> DataFrame:
    """One row per input row: key, n_shingles, component_id and text_hash.

    Texts are linked when their sets of ``width``-word shingles have a Jaccard
    similarity of at least 3/4; a shorter text is one shingle. The component is
    named by its smallest key. Texts without words have no shingles and no links,
    also not to each other, and are components of their own. Null keys are kept and
    name no component. An empty table gives an empty one; other columns are ignored.
    """
    texts = docs.select(node(F.col(text)).alias("node"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    chars = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = int(chars // TASK_CHARS) + 1
    found = segment_rows(texts, tasks, width).groupBy("group").applyInPandas(shared_segments, "node long, size long, key long, own boolean, needed long, cost long")
    found = stored(found, "segments")
    sizes = stored(found.where("key is null").groupBy("node").agg(F.max("size").alias("size")), "sizes")
    shared = found.where("key is not null").groupBy("node", "key").agg(F.max("own").alias("own"), F.max("needed").alias("needed"), F.max("cost").alias("cost"))
    shared = stored(shared, "shared-segments")
    discard(found)

    asked = asked_segments(shared.where("own")).select("key").distinct()
    members = stored(dealt_join(shared.select("key", "node"), asked, "key"), "candidates")

    wanted = stored(members.select("node").distinct(), "candidate-texts")
    # Most texts have no candidates: while the list of the others is short, only they are moved.
    wanted = wanted.hint("broadcast" if wanted.count() <= SENT_NODES else "merge")
    sets = stored(shingle_sets(texts.join(wanted, "node", "left_semi").dropDuplicates(["node"]), width), "shingle-sets")

    outlines = sets.select("node", "size", *OUTLINE)
    leaders = members.groupBy("key").agg(F.min("node").alias("a"))
    stars = dealt_join(members, leaders, "key").where("a <> node").select("a", "node").distinct()
    stars = dealt_join(dealt_join(stars, outlines, "node"), outlines.select(F.col("node").alias("a"), F.struct("size", *OUTLINE).alias("other")), "a")
    stars = stored(stars.where(may_be_similar()).select("a", F.col("node").alias("b")), "stars")
    first = similar(stars, sets)
    pairs = unconnected(shared, members, outlines, components(first))
    second = similar(pairs, sets)
    discard(shared, members, sets, stars, pairs)
    linked = components(first.union(second))
    discard(first, second)

    rows = docs.select(F.col(key).alias("key"), node(F.col(text)).alias("node"))
    rows = dealt_join(dealt_join(rows, sizes, "node"), linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = rows.groupBy("component").agg(F.min("key").alias("component_id"))
    alone = F.when(F.col("size") == 0, F.col("key")).otherwise(F.col("component_id"))
    return dealt_join(rows, names, "component").select(F.col("key").alias(key), F.col("size").alias("n_shingles"), alone.alias("component_id"), F.col("node").alias("text_hash"))


def shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """node, its shingles, those in the first quarter of the universe, the size of the set and its outline."""

    def emit(batches):
        for batch in (held[at : at + 1000] for held in batches for at in range(0, len(held), 1000)):
            sets = [shingle_set(words, width) for words in word_hashes(list(batch["text"]))]
            quarters = [found[: np.searchsorted(found, np.uint64(1 << 62))].view("int64") for found in sets]
            rows = {"node": batch["node"].to_numpy(), "shingles": [found.view("int64") for found in sets], "quarter": quarters, "size": [len(found) for found in sets]}
            yield pd.DataFrame(rows | dict(zip(OUTLINE, np.array([outline(found) for found in sets]).T, strict=True)))

    return texts.select("node", "text").mapInPandas(emit, "node long, shingles array<long>, quarter array<long>, size long, " + ", ".join(f"{part} long" for part in OUTLINE))


def asked_segments(own: DataFrame) -> DataFrame:
    """The segments (node, key) in which a text must look for partners, from the segments it shares.

    Of its segments only so many can differ from a partner's; those it shares with
    nobody count first, and the cheapest of the others make up the rest.
    """
    found = own.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("cost", "key"))).alias("keys"), F.greatest(F.max("needed"), F.lit(1)).cast("int").alias("needed"))
    budget = F.slice("keys", 1, F.greatest(F.size("keys") - F.col("needed") + 1, F.lit(0)))
    return found.select("node", F.explode(budget).alias("found")).select("node", "found.key")


def unconnected(shared: DataFrame, members: DataFrame, outlines: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs that may be similar and are in different components (``known``: node, component), stored.

    A segment that only texts of one component share counts as one shared with nobody.
    """

    def labelled(rows: DataFrame) -> DataFrame:
        return dealt_join(rows, known, "node", "left").withColumn("component", F.coalesce("component", "node"))

    several = labelled(shared).groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")
    asking = stored(asked_segments(dealt_join(shared.where("own"), several, "key")), "asked-segments")
    members = stored(dealt_join(members, asking.select("key").distinct(), "key"), "asked-texts")
    texts = labelled(outlines)
    other = dealt_join(texts, first_keys(asking), "node").select("node", F.struct("node", "component", "size", "first", *OUTLINE).alias("other"))
    apart = (F.col("component") != F.col("other.component")) & (F.col("size") <= F.col("other.size"))
    other = dealt_join(asking, other, "node").select("key", "other")
    pairs = dealt_join(dealt_join(members, dealt_join(texts, first_keys(members), "node"), "node"), other, "key").where(apart & may_be_similar() & met_first())
    found = stored(pairs.select(F.least("other.node", "node").alias("a"), F.greatest("other.node", "node").alias("b")).distinct(), "unconnected")
    discard(asking, members)
    return found


def first_keys(rows: DataFrame) -> DataFrame:
    """The smallest keys of each node, in order. Keys are hashes, so texts that share many have some of these in common."""
    return rows.groupBy("node").agg(F.slice(F.sort_array(F.collect_list("key")), 1, FIRST_KEYS).alias("first"))


def met_first() -> Column:
    """Whether a pair that meets in many segments is to be taken from this one: the first that both list, or any if they list none."""
    both = F.array_intersect("first", "other.first")
    return F.coalesce(F.col("key") == F.array_min(both), F.lit(True))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_texts(read_table(spark, folder, "documents")).drop("text_hash")


def one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row of each component, the one with the smallest key, with all its columns.

    Texts without similar ones all stay. Rows without a key stay if their component
    has no key at all; of rows that repeat key and text one stays.
    """
    named = similar_texts(docs, text, key).where(F.col(key).eqNullSafe(F.col("component_id")))
    return first_rows(docs, named.select(row_tag(F.col(key), F.col("text_hash")).alias("tag")), lambda row: row_tag(row[key], node(row[text])))


def near_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return one_of_each(docs)
