"""Fill training sequences of one length from tokenized documents, without padding.

A document is cut into whole sequences and what is left of it. These remainders are
packed by minimum bin slack: for the longest one left, the bits of an integer hold
every total that other remainders can reach, the highest total that fits is taken,
and stepping back through the bits tells how many of each length make it up. The
choice is repeated while there are enough remainders of those lengths, so the plan
depends on the possible lengths alone, however large the corpus. Remainders that no
choice completes are laid end to end and cut where a sequence is full. The last
tokens of all go to sequences whose lengths are powers of two.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featgrid.llm.byte_tokens import byte_tokenizer, rank_file
from featgrid.llm.files import stored
from featgrid.llm.packing import Plan, ranked
from featgrid.llm.text import read_table

CAPACITY = 2048
END_ID = 1
VOCABULARY = "byte_bpe_50k.tiktoken"
PIECES = "doc_id long, start long, length int, doc_tokens long, ids binary, block int, turn long"
PACKED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def bundles(room: int, counts: Mapping[int, int], longest: int) -> Iterator[tuple[int, int]]:
    """Lengths up to ``longest``, each as often as it can be used, in steps of 1, 2, 4 ... and the rest."""
    for length in range(min(room, longest), 0, -1):
        left, many = min(counts[length], room // length), 1
        while left:
            many = min(many, left)
            yield length, many
            left, many = left - many, 2 * many


def closest(room: int, counts: Mapping[int, int], longest: int) -> Counter[int]:
    """How many pieces of each length have the highest total that fits into ``room``."""
    reached, steps = 1, []  # bit n: some of the pieces have a total of n
    for length, many in bundles(room, counts, longest):
        steps.append((length, many, reached))
        reached |= reached << length * many & (2 << room) - 1
        if reached >> room:
            break
    total, taken = reached.bit_length() - 1, Counter()
    for length, many, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += many
            total -= length * many
    return taken


class WindowPlan(Plan):
    """Places for pieces given by length and rank: first in chosen sequences, then in a stream that is cut."""

    def __init__(self, counts: Mapping[int, int], capacity: int, slack: int = 0):
        super().__init__(capacity)
        left = Counter(counts)
        for longest in sorted(counts, reverse=True):
            while left[longest]:
                left[longest] -= 1
                taken = closest(capacity - longest, left, longest)
                left[longest] += 1
                taken[longest] += 1
                if capacity - sum(length * many for length, many in taken.items()) > slack:
                    break
                self.repeat(min(left[length] // many for length, many in taken.items()), taken, left)
        self.lay_out(left)

    def repeat(self, times: int, taken: Counter[int], left: Counter[int]) -> None:
        """Fill so many new sequences alike, and take their pieces from ``left``."""
        used = 0
        for length, many in taken.items():
            self.place(length, times * many, self.sequences, many, used)
            used += length * many
            left[length] -= times * many
        self.sequences += times

    def lay_out(self, left: Counter[int]) -> None:
        """Lay the other pieces end to end: whole sequences, then one for each power of two in what remains."""
        self.chosen, self.stream = np.zeros((2, self.capacity + 1), "int64")
        total = 0
        for length, count in sorted(left.items()):
            self.chosen[length], self.stream[length] = self.placed.get(length, 0), total
            total += length * count
        self.whole, rest = divmod(total, self.capacity)
        powers = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
        self.short = self.whole * self.capacity + np.cumsum([0, *powers])[:-1].astype("int64")

    def cut(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pieces as they lie in sequences: index of the piece, start in it, length, sequence and offset."""
        free = ranks >= self.chosen[lengths]
        fixed, loose = np.flatnonzero(~free), np.flatnonzero(free)
        sequence, offset = self.find(lengths[fixed], ranks[fixed]) if len(fixed) else (fixed, fixed)
        whole = fixed, np.zeros_like(fixed), lengths[fixed], sequence, offset

        first = self.stream[lengths[loose]] + (ranks - self.chosen[lengths])[loose] * lengths[loose]
        end = first + lengths[loose]
        after = (first // self.capacity + 1) * self.capacity
        starts = np.column_stack([first, after, np.broadcast_to(self.short[1:], (len(first), max(len(self.short) - 1, 0)))])
        inside = (starts > first[:, None]) & (starts < end[:, None])
        inside[:, 0] = True
        row, column = np.nonzero(inside)
        start = starts[row, column]
        stop = np.where(np.append(row[1:] == row[:-1], False)[: len(row)], np.append(start[1:], 0)[: len(row)], end[row])
        sequence, offset = np.divmod(start, self.capacity)
        last = start >= self.whole * self.capacity
        turn = np.searchsorted(self.short, start[last], side="right") - 1
        sequence[last], offset[last] = self.whole + turn, start[last] - self.short[turn]
        parts = loose[row], start - first[row], stop - start, self.sequences + sequence, offset
        return tuple(np.concatenate(both) for both in zip(whole, parts, strict=True))


def tokenized_pieces(docs: DataFrame, ranks: str, capacity: int, end_id: int) -> DataFrame:
    """The ids of each text and ``end_id``, cut into whole sequences and a remainder.

    ``turn`` counts the pieces of the same length that the same task, ``block``, had before.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, seen, block = byte_tokenizer(ranks), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for at, ids in enumerate(tokenizer.encode(batch["text"].to_pylist())):
                ids = np.append(ids, end_id).astype("<u2")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append((at, start, len(piece), len(ids), piece.tobytes(), block, seen[len(piece)]))
                    seen[len(piece)] += 1
            if rows:
                at, *columns = zip(*rows, strict=True)
                yield record_batch(PIECES, batch["doc_id"].take(pa.array(at)), *columns)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def record_batch(schema: str, *columns) -> pa.RecordBatch:
    """Columns in the order of a schema of longs, ints and binaries."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    names, types = zip(*[field.split() for field in schema.split(", ")], strict=True)
    arrays = [column if isinstance(column, pa.Array) else pa.array(column, kinds[kind]) for column, kind in zip(columns, types, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names)


def pack_windows(docs: DataFrame, ranks: str, capacity: int = CAPACITY, end_id: int = END_ID, slack: int = 0) -> DataFrame:
    """Every piece of every document with its ids, its sequence_id and its offset there.

    Columns: doc_id, start and length of the piece in the document, ids (little-endian
    unsigned 32-bit integers), doc_tokens, sequence_id, offset. With ``slack``, sequences
    may stay so many tokens short where that saves a cut. Null texts are empty and have the
    end id alone; rows that repeat are packed as often as they occur, also those without a
    doc_id; an empty table gives an empty one; other columns are not read.
    """
    counts, pieces = ranked(stored(tokenized_pieces(docs, ranks, capacity, end_id), "window-pieces"))
    plan = WindowPlan(counts, capacity, slack)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, cut, length, sequence, offset = plan.cut(batch["length"].to_numpy().astype("int64"), batch["rank"].to_numpy())
            ids = batch["ids"].to_pylist()
            parts = [np.frombuffer(ids[i], "<u2")[start : start + many].astype("<u4").tobytes() for i, start, many in zip(at, cut, length, strict=True)]
            start = batch["start"].to_numpy()[at] + cut
            yield record_batch(PACKED, batch["doc_id"].take(pa.array(at)), start, length, parts, batch["doc_tokens"].take(pa.array(at)), sequence, offset)

    return pieces.select("doc_id", "start", "length", "ids", "doc_tokens", "rank").mapInArrow(place, PACKED)


def pack_document_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the sequences, with a checksum in place of its ids."""
    found = pack_windows(read_table(spark, folder, "documents"), rank_file(VOCABULARY))
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
