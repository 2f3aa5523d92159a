"""Pack tokenized documents into sequences of a fixed length, in as few as possible.

What a packing needs to know of the documents is how many there are of each
length, so it is planned for whole lengths at once: however large the corpus, the
plan has a few intervals for each possible length. Sets of one or two pieces that
no other choice can beat are fixed first (the dominance rules of Martello and Toth);
the rest goes, longest first, to the sequence with the least room that suffices.
Each piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featgrid.llm.files import id_frame, stored
from featgrid.llm.text import read_table
from featgrid.llm.tokens import tokenizer_file, word_tokenizer

CAPACITY = 4096
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
#: So many ranks are sent to every task; to join more of them, the pieces are moved.
SENT_RANKS = 500_000


class Plan:
    """Places for pieces given by length and rank: intervals of ranks that fill a run of sequences alike."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.placed: dict[int, int] = {}
        self.intervals: list[tuple[int, int, int, int, int]] = []

    def place(self, length: int, count: int, first: int, each: int, used: int) -> None:
        """Put ``count`` pieces into sequences from ``first`` on, ``each`` in one, after ``used`` tokens."""
        rank = self.placed.get(length, 0)
        self.intervals.append((length, rank, first, each, used))
        self.placed[length] = rank + count

    def fix(self, count: int, *lengths: int) -> None:
        """Fill ``count`` new sequences with one piece of each length."""
        used = 0
        for length in lengths:
            each = lengths.count(length)
            if used == 0 or each == 1:
                self.place(length, count * each, self.sequences, each, used)
            used += length
        self.sequences += count

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces."""
        length, start, first, each, used = np.array(sorted(self.intervals), "int64").reshape(-1, 5).T
        at = np.searchsorted(length << 48 | start, lengths << 48 | ranks, side="right") - 1
        turn = ranks - start[at]
        return first[at] + turn // each[at], used[at] + turn % each[at] * lengths


def fix_dominating(plan: Plan, counts: dict[int, int]) -> None:
    """Fix sequences that some best packing has, and take their pieces from ``counts``."""
    lengths = sorted(counts)

    def least(n: int, but: int) -> int:
        """The total of the ``n`` shortest pieces beside one of length ``but``."""
        total = 0
        for length in lengths:
            there = min(n, counts[length] - (length == but))
            total, n = total + there * length, n - there
            if not n:
                return total
        return plan.capacity + 1

    for longest in sorted(counts, reverse=True):
        while counts.get(longest):
            room = plan.capacity - longest
            at = bisect_left(lengths, room + 1) - 1
            while at >= 0 and lengths[at] == longest and counts[longest] == 1:
                at -= 1
            partner = lengths[at] if at >= 0 else 0
            if not partner:
                made, own = counts[longest], (longest,)
            elif partner == room or least(2, longest) > room:
                made = counts[longest] // 2 if partner == longest else min(counts[longest], counts[partner])
                own = (longest, partner)
            else:
                break
            plan.fix(made, *own)
            for length in own:
                counts[length] -= made
                if not counts[length]:
                    del counts[length], lengths[bisect_left(lengths, length)]


def best_fit(plan: Plan, counts: dict[int, int]) -> None:
    """Put the longest pieces first, each into the started sequence with the least room that suffices."""
    started: list[tuple[int, int, int]] = []  # room, first sequence, how many
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(started, (length, -1, -1))
            if at < len(started):
                room, first, many = started.pop(at)
            else:
                room, first, many = plan.capacity, plan.sequences, -(-left // (plan.capacity // length))
                plan.sequences += many
            each = room // length
            full = min(many, left // each)
            for sequences, own in ((full, each), (int(full < many and left > full * each), left - full * each)):
                if sequences:
                    plan.place(length, sequences * own, first, own, plan.capacity - room)
                    insort(started, (room - own * length, first, sequences))
                    first, many, left = first + sequences, many - sequences, left - sequences * own
            if many:
                insort(started, (room, first, many))


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Places for so many pieces of each length, from 1 to ``capacity``."""
    plan, left = Plan(capacity), {length: count for length, count in counts.items() if count}
    fix_dominating(plan, left)
    best_fit(plan, left)
    return plan


def cut_documents(docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = END_ID, checksum: bool = False) -> DataFrame:
    """The token ids of each ``text`` and ``end_id``, cut into pieces only where they exceed the capacity.

    One row per piece: doc_id, piece, start, length, ids (little-endian unsigned
    32-bit integers) or with ``checksum`` ids_crc32, their CRC-32, and block and
    turn: how many pieces of the same length the same task had before. Null texts
    are empty and have the end id alone.
    """

    content = "ids_crc32 long" if checksum else "ids binary"
    columns = ["doc_id", "piece", "start", "length", content.split()[0], "block", "turn"]

    def cut(batches):
        tokenizer, seen, block = word_tokenizer(definition), np.zeros(capacity + 1, "int64"), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], tokenizer.encode(batch["text"]), strict=True):
                ids = np.append(ids, end_id).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append((doc_id, start // capacity, start, len(piece), crc32(piece) if checksum else piece.tobytes(), block, seen[len(piece)]))
                    seen[len(piece)] += 1
            yield id_frame(rows, columns)

    # Ids travel as text: pandas would round long ones beside a null.
    texts = docs.select(F.col("doc_id").cast("long").cast("string"), F.col("text").cast("string"))
    return texts.mapInPandas(lambda batches: cut(nullable(batches)), f"doc_id long, piece int, start long, length long, {content}, block long, turn long")


def nullable(batches):
    """Batches whose doc_id keeps nulls and all digits, as Python integers, and whose null texts are None."""
    for batch in batches:
        ids = [None if pd.isna(x) else int(x) for x in batch["doc_id"]]
        yield {"doc_id": ids, "text": [x if isinstance(x, str) else None for x in batch["text"]]}


def ranked(pieces: DataFrame) -> tuple[dict[int, int], DataFrame]:
    """How many pieces have each length, and the pieces with their ``rank`` among those of their length."""
    tally = pieces.groupBy("length", "block").agg(F.count("*").alias("count"))
    counts = {row["length"]: row["count"] for row in tally.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = stored(tally.select("length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")), "packing-ranks")
    sent = earlier.hint("broadcast" if earlier.count() <= SENT_RANKS else "merge")
    return counts, pieces.join(sent, ["length", "block"]).withColumn("rank", F.col("earlier") + F.col("turn"))


def pack(docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = END_ID, checksum: bool = False) -> DataFrame:
    """Every piece of every document with its sequence_id and its offset there; sequences have no gaps.

    ``checksum`` is as for :func:`cut_documents`. Rows that repeat are packed as often as
    they occur. An empty table gives an empty one.
    """
    counts, pieces = ranked(stored(cut_documents(docs, definition, capacity, end_id, checksum), "packing-pieces"))
    plan = plan_packing(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.find(length.to_numpy("int64"), rank.to_numpy("int64"))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = pieces.withColumn("place", place("length", "rank"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32" if checksum else "ids", "place.sequence_id", "place.offset")


def packed_pieces(docs: DataFrame, definition: str) -> DataFrame:
    """The packing with a checksum in place of each piece's ids."""
    return pack(docs, definition, checksum=True)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packed_pieces(read_table(spark, folder, "documents"), tokenizer_file(VOCABULARY))


def packing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents packed into training sequences, with the token ids of each piece."""
    return pack(docs, tokenizer_file(VOCABULARY))
