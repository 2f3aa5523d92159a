"""Removal of repeated passages against a plain search on small made-up texts."""

from __future__ import annotations

import random

import pytest

from featgrid.llm import repeats
from featgrid.llm.suffix_merge import decoded, front_coded, merge


def test_merge_keeps_order_and_finds_equal_strings():
    draw = random.Random(3)
    runs = [sorted({bytes(draw.choice(b"\0ab") for _ in range(draw.randrange(1, 9))) for _ in range(count)}) for count in (40, 0, 1, 90, 60)]
    assert [[string for string, _ in decoded(front_coded(run))] for run in runs] == runs
    taken, last = [iter(run) for run in runs], None
    found = []
    for run, repeated in merge([decoded(front_coded(run)) for run in runs]):
        string = next(taken[run])
        assert repeated == (string == last)
        found.append((string, run))
        last = string
    assert found == sorted((string, run) for run, strings in enumerate(runs) for string in strings)


def expected(rows):
    """The removed places of each text, by looking up every string of 100 bytes in turn."""
    seen, found = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(data[at : at + 100])
        found.append((doc_id, len(data), len(gone), bytes(byte for at, byte in enumerate(data) if at not in gone)))
    return found


@pytest.mark.parametrize("run_bytes", [3_000, 1 << 24])
def test_repeated_passages(spark, run_bytes):
    draw = random.Random(8)
    words = ["".join(draw.choice("abcdéf") for _ in range(4)) for _ in range(300)]

    def text(count):
        return " ".join(draw.choice(words) for _ in range(count))

    common, line = text(60), text(9)
    rows = [text(draw.choice([3, 40, 200])) for _ in range(20)]
    rows += [f"{text(5)} {common[draw.randrange(90) :]} {text(20)}" for _ in range(15)]
    rows += [f"{text(20)}\n{line}\n{text(20)}" for _ in range(15)]
    rows += [rows[2], rows[2], rows[3][:-1] + "X", None, "", "a" * 99, "a" * 100, "a" * 450, "ab" * 300, common * 3, "é" * 120]
    rows = [*enumerate(rows), (None, common), (None, common)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, kept string").repartition(3)
    found = repeats.repeated_passages(docs, run_bytes).collect()
    assert all(a["end"] < b["start"] for row in found for a, b in zip(row["spans"], row["spans"][1:], strict=False))
    result = [(row["doc_id"], row["n_bytes"], sum(span["end"] - span["start"] for span in row["spans"]), bytes(row["kept"])) for row in found]
    assert sorted(result, key=str) == sorted(expected(rows), key=str)


def test_no_documents(spark):
    assert repeats.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
