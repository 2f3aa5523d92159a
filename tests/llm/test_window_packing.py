"""Sequences filled from tokenized documents: no gap, no padding, no token lost."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from featgrid.llm import window_packing
from featgrid.llm.byte_tokens import ByteTokenizer, rank_file
from featgrid.llm.tokens import tokenizer_file

RANKS = rank_file(window_packing.VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))


def test_ids_equal_those_of_the_tokenizer_file(tokenizer):
    draw = random.Random(4)
    parts = ["a", "b", " ", " ", "\n", "\t", "\r", "'s", "é", "1", "!", "\x1c", "\x85", "\xa0", "　", "word", "<|endoftext|>", "<|", "日本", "😀", "​", "\x00"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 14))) for _ in range(5_000)] + [None, "x" * 50_000]
    for text, ids in zip(texts, ByteTokenizer(RANKS).encode(texts), strict=True):
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_closest_total():
    draw = random.Random(1)
    for _ in range(300):
        pieces = [draw.randint(1, 30) for _ in range(draw.randint(0, 9))]
        room = draw.randint(0, 60)
        best = max(sum(some) for n in range(len(pieces) + 1) for some in combinations(pieces, n) if sum(some) <= room)
        taken = window_packing.closest(room, Counter(pieces), 30)
        assert sum(length * many for length, many in taken.items()) == best
        assert not taken - Counter(pieces)


@pytest.mark.parametrize("slack", [0, 3])
def test_sequences_are_full(slack):
    draw = random.Random(2)
    for capacity in (5, 16, 100):
        for _ in range(100):
            counts = Counter(draw.randint(1, capacity) for _ in range(draw.randint(0, 60)))
            lengths = np.array([length for length in counts for _ in range(counts[length])], "int64")
            ranks = np.array([rank for length in counts for rank in range(counts[length])], "int64")
            at, cut, length, sequence, offset = window_packing.WindowPlan(counts, capacity, slack).cut(lengths, ranks)
            covered, used = defaultdict(list), defaultdict(list)
            for piece in zip(at.tolist(), cut.tolist(), length.tolist(), sequence.tolist(), offset.tolist(), strict=True):
                covered[piece[0]].append((piece[1], piece[2]))
                used[piece[3]].append((piece[4], piece[2]))
            assert {i: gapless(parts) for i, parts in covered.items()} == dict(enumerate(lengths.tolist()))
            ends = [gapless(parts) for parts in used.values()]
            assert all(capacity - slack <= end <= capacity or end & (end - 1) == 0 for end in ends)
            assert sum(end < capacity - slack for end in ends) <= capacity.bit_length()


def gapless(parts):
    end = 0
    for start, length in sorted(parts):
        assert start == end and length > 0
        end += length
    return end


def test_pieces_hold_every_id(spark, tokenizer):
    """Made-up texts: null, empty, very long, repeated rows, ids beyond 2^53 beside a missing one."""
    draw = random.Random(3)
    texts = [" ".join(draw.choice(["one", "two", "three,", "four\n\n"]) for _ in range(draw.choice([1, 50, 900, 9_000]))) for _ in range(40)]
    rows = [(2**60 + i, text, "x") for i, text in enumerate([*texts, None, "", "  "])]
    docs = spark.createDataFrame([*rows, (None, "no id", "x"), (None, "no id", "x")], "doc_id long, text string, length string").repartition(3)
    found = window_packing.pack_windows(docs, RANKS).collect()
    assert gapless_sequences(found) <= 11
    pieces = defaultdict(list)
    for row in found:
        pieces[row["doc_id"]].append((row["start"], bytes(row["ids"]), row["doc_tokens"]))
        assert len(row["ids"]) == 4 * row["length"]
    assert len(pieces.pop(None)) >= 2
    assert len(pieces) == len(rows)
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert b"".join(part for _, part, _ in sorted(pieces[doc_id])) == np.array(ids, "<u4").tobytes()
        assert {total for _, _, total in pieces[doc_id]} == {len(ids)}


def gapless_sequences(found):
    """How many sequences are not full; each of those has a power of two as its length."""
    used = defaultdict(list)
    for row in found:
        used[row["sequence_id"]].append((row["offset"], row["length"]))
    ends = [gapless(parts) for parts in used.values()]
    assert all(end <= 2048 and end & (end - 1) == 0 for end in ends)
    return sum(end < 2048 for end in ends)


def test_empty_table(spark):
    assert window_packing.pack_windows(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0
