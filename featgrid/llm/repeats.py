"""Remove passages that occur earlier in the corpus, wherever they start.

Every string of ``WIDTH`` bytes is a prefix of some suffix, and it repeats where that
suffix has an equal prefix elsewhere. Suffixes are not sorted one by one:

1. A string's anchor is its ``GRAM``-byte part with the smallest hash, so equal
   strings have equal anchors. Neighbouring strings with the same anchor form a
   stretch. Stretches whose anchor occurs nowhere else are done.
2. The others are sorted as byte strings: each run of documents sorts its own, sends
   them front-coded, and loser trees merge the runs (:mod:`featgrid.llm.suffix_merge`).
   A stretch that an earlier run has too is repeated as a whole.
3. Where an anchor stands in different stretches, the strings of each stretch's first
   occurrence are compared one by one: those whose hash occurs again are sorted and
   merged in the same way.

A run sends a string once, however often it has it, so that no passage is too common
for one task. Only strings move between tasks, and answers of a byte for each.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from featgrid.llm.files import id_frame, opened, shared_url, stored, write_file
from featgrid.llm.suffix_merge import decoded, front_coded, merge
from featgrid.llm.text import read_table
from featgrid.session import fresh_dir

WIDTH = 100
GRAM = 32
#: Documents are sorted in runs of about so many bytes. Runs exchange blocks pairwise, so larger corpora want larger runs.
RUN_BYTES = 1 << 24
#: Bytes hashed together, few enough for a processor's cache.
PIECE = 1 << 16
ASKED = "part long, run long, data binary"
ANSWERED = "run long, part long, data binary"
SPANS = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def save(path: str, **arrays: np.ndarray) -> None:
    held = io.BytesIO()
    np.savez(held, **arrays)
    write_file(path, [zstandard.compress(held.getbuffer(), 1)])


def load(path: str) -> dict[str, np.ndarray]:
    system, name = opened(path)
    with system.open_input_file(name) as file:
        return dict(np.load(io.BytesIO(zstandard.decompress(file.read()))))


def gram_hashes(data: np.ndarray, widths: tuple[int, ...]) -> list[np.ndarray]:
    """Hashes of the parts of each width, a power of two, that start at each byte."""
    mixed, factor, width, found = (data.astype("u8") + 1) * np.uint64(0x9E3779B97F4A7C15), 0xBF58476D1CE4E5B9, 1, {}
    mixed ^= mixed >> np.uint64(29)
    while width < max(widths):
        mixed = mixed[:-width] * np.uint64(factor) + mixed[width:]
        mixed ^= mixed >> np.uint64(31)
        width, factor = 2 * width, factor * 0x94D049BB133111EB % (1 << 64) | 1
        found[width] = mixed
    return [found[width] for width in widths]


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and last start of each stretch of strings with the same anchor, the anchor's hash, and a hash of the stretch."""
    found = []
    # A string that starts less than its width before the end of a text would leave it.
    crossing = np.bincount(np.maximum(ends - WIDTH + 1, 0), minlength=len(data) + 1).astype("i4")
    crossing = np.cumsum(crossing - np.bincount(ends, minlength=len(data) + 1).astype("i4"), dtype="i4")
    for at in range(0, max(0, len(data) - WIDTH + 1), PIECE):
        piece = data[at : at + PIECE + WIDTH - 1]
        grams, halves = gram_hashes(piece, (GRAM, 64))
        # Of equal hashes the first one counts, which the low half, the place, sees to.
        least, span, width = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype="u8"), WIDTH - GRAM + 1, 1
        while 2 * width <= span:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :]) if span > width else least
        anchor = (least & np.uint64(0xFFFFFFFF)).astype("i8")
        start = np.flatnonzero(crossing[at : at + len(anchor)] == 0)
        anchor = anchor[start]
        if len(start):
            new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
            low, high, anchor = start[new], start[np.append(new[1:], len(start)) - 1], anchor[new]
            whole = (high - low).astype("u8")
            for part in (halves[low], halves[(low + high + WIDTH - 64) // 2], halves[high + WIDTH - 64]):
                whole = (whole ^ part) * np.uint64(0xD6E8FEB86659FD93)
                whole ^= whole >> np.uint64(32)
            found.append((low + at, high + at, grams[anchor], whole))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True)) if found else (*np.zeros((2, 0), "i8"), *np.zeros((2, 0), "u8"))


def string_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the string at each of the ascending places."""
    found = [np.zeros(0, "u8")]
    for at in range(0, len(data), PIECE):
        some = starts[slice(*np.searchsorted(starts, (at, at + PIECE)))] - at
        if len(some):
            (halves,) = gram_hashes(data[at : at + PIECE + WIDTH - 1], (64,))
            mixed = (halves[some] ^ halves[some + WIDTH - 64] >> np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
            found.append(mixed ^ mixed >> np.uint64(32))
    return np.concatenate(found)


@F.pandas_udf(BinaryType())
def compressed(text: pd.Series) -> pd.Series:
    """Texts as they move to their runs: Spark's own compression of shuffled rows hardly shrinks them."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    return text.map(lambda one: squeeze(one.encode()))


def write_runs(docs: DataFrame, folder: str, run_bytes: int) -> DataFrame:
    """Write the texts in order of their ids, in runs numbered in that order; returns the numbers."""

    def write(batches) -> Iterator[pd.DataFrame]:
        run, ids, texts, size = TaskContext.get().partitionId() << 24, [], [], 0

        def finish() -> pd.DataFrame:
            known = np.array([doc_id is not None for doc_id in ids], bool)
            ends = np.cumsum([len(text) for text in texts], dtype="i8")
            save(f"{folder}/{run}", data=np.frombuffer(b"".join(texts), "u1"), ends=ends, known=known, ids=np.array([doc_id or 0 for doc_id in ids], "i8"))
            return pd.DataFrame({"run": [run]})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(zstandard.decompress(text))
                size += len(texts[-1])
                if size >= run_bytes:
                    yield finish()
                    run, ids, texts, size = run + 1, [], [], 0
        if ids:
            yield finish()

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("hash"), compressed(text).alias("text"))
    order = [F.col("doc_id").asc_nulls_last(), "hash"]
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order, "text").select(F.col("doc_id").cast("string"), "text")
    return stored(ordered.mapInPandas(write, "run long"), "repeat-runs")


def blocks(run: int, parts: list[tuple[int, bytes]]) -> pd.DataFrame:
    """Rows to send; a run that has nothing to ask sends an empty block, to be called again."""
    return pd.DataFrame([(part, run, data) for part, data in parts or [(run, b"")]], columns=["part", "run", "data"])


def answers(rows: pd.DataFrame) -> np.ndarray:
    """One byte for each string or anchor that a run sent, in the order sent."""
    return np.frombuffer(b"".join(rows.sort_values("part")["data"]), "u1")


def sorted_blocks(strings: list[bytes], n_parts: int) -> tuple[np.ndarray, list[tuple[int, bytes]]]:
    """Deal distinct strings out by their content and sort each part: their order, and the blocks."""
    dealt: dict[int, list[tuple[bytes, int]]] = {}
    for at, string in enumerate(strings):
        dealt.setdefault(crc32(string) % n_parts, []).append((string, at))
    order, sent = [], []
    for part in sorted(dealt):
        dealt[part].sort()
        order += [at for _, at in dealt[part]]
        sent.append((part, front_coded([string for string, _ in dealt[part]])))
    return np.array(order, "i8"), sent


def hash_blocks(hashes: np.ndarray, values: np.ndarray, n_parts: int) -> tuple[np.ndarray, np.ndarray, list[tuple[int, bytes]]]:
    """Send each hash once, with its least and greatest value: the order of the hashes, how often each occurs, and the blocks."""
    part = (hashes >> np.uint64(32)) % np.uint64(n_parts)
    order = np.lexsort((hashes, part))
    hashes, values, part = hashes[order], values[order], part[order].astype("i8")
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
    size = np.diff(np.append(first, len(hashes)))
    if not len(first):
        return order, size, []
    least, most, hashes, part = np.minimum.reduceat(values, first), np.maximum.reduceat(values, first), hashes[first], part[first]
    cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
    sent = [(int(part[a]), hashes[a:b].astype("<u4").tobytes() + least[a:b].tobytes() + (least ^ most)[a:b].tobytes()) for a, b in zip(cuts, cuts[1:], strict=False)]
    return order, size, [(number, zstandard.compress(data, 1)) for number, data in sent]


def occurrences(rows: pd.DataFrame, size: np.ndarray) -> np.ndarray:
    """For each hash in the order of :func:`hash_blocks`: 1 if it occurs again, plus 2 if with another value."""
    return np.repeat(answers(rows) | (size > 1), size)


def compare_hashes(rows: pd.DataFrame) -> pd.DataFrame:
    """For each hash: 1 if other runs have it, plus 2 if it has different values."""
    held = [np.frombuffer(zstandard.decompress(data), "u1") if data else np.zeros(0, "u1") for data in rows["data"]]
    counts = [len(data) // 20 for data in held]
    anchor = np.concatenate([data[: 4 * n].view("<u4") for data, n in zip(held, counts, strict=True)])
    low = np.concatenate([np.frombuffer(data[4 * n : 12 * n].tobytes(), "<u8") for data, n in zip(held, counts, strict=True)])
    high = low ^ np.concatenate([np.frombuffer(data[12 * n :].tobytes(), "<u8") for data, n in zip(held, counts, strict=True)])
    found = np.zeros(len(anchor), "u1")
    if len(anchor):
        order = np.argsort(anchor, kind="stable")
        first = np.flatnonzero(np.diff(anchor[order].astype("i8"), prepend=-1))
        size = np.diff(np.append(first, len(anchor)))
        mixed = np.minimum.reduceat(low[order], first) != np.maximum.reduceat(high[order], first)
        found[order] = np.repeat((size > 1) + 2 * mixed, size)
    return pd.DataFrame({"run": rows["run"], "part": rows["part"], "data": [part.tobytes() for part in np.split(found, np.cumsum(counts)[:-1])]})


def compare_strings(rows: pd.DataFrame) -> pd.DataFrame:
    """For each string: 1 if an earlier run has it."""
    rows = rows.sort_values("run")
    found = [bytearray() for _ in range(len(rows))]
    for run, repeated in merge([decoded(data) if data else iter(()) for data in rows["data"]]):
        found[run].append(repeated)
    return pd.DataFrame({"run": rows["run"], "part": rows["part"], "data": [bytes(part) for part in found]})


def repeated_passages(docs: DataFrame, run_bytes: int = RUN_BYTES) -> DataFrame:
    """Each document without the bytes of every ``WIDTH``-byte string that also starts earlier.

    Returns doc_id, n_bytes, spans (the removed runs of bytes) and kept (what remains,
    in UTF-8 but for characters that were cut). Earlier is in a document with a smaller
    id, or further to the front of the same one; null ids come last, and rows with
    equal ids are ordered by a hash of their text. Null texts are empty. Other columns are ignored. An
    empty table gives an empty one.
    """
    folder = shared_url(docs.sparkSession, fresh_dir(docs.sparkSession, "repeats"))
    runs = write_runs(docs, folder, run_bytes)
    n_parts = max(1, runs.count())

    def ask_anchors(run: int, _: pd.DataFrame) -> pd.DataFrame:
        text = load(f"{folder}/{run}")
        low, high, anchor, whole = stretches(text["data"], text["ends"])
        order, size, sent = hash_blocks(anchor, whole, n_parts)
        save(f"{folder}/{run}-stretches", low=low[order].astype("u4"), more=(high - low)[order].astype("u1"), size=size.astype("u4"))
        return blocks(run, sent)

    def ask_stretches(run: int, rows: pd.DataFrame) -> pd.DataFrame:
        data, known = load(f"{folder}/{run}")["data"].tobytes(), load(f"{folder}/{run}-stretches")
        code = occurrences(rows, known["size"])
        low, more, code = (part[code > 0] for part in (known["low"].astype("i8"), known["more"], code))
        order = np.argsort(low)
        low, high, mixed = low[order], low[order] + more[order], code[order] > 1
        first: dict[bytes, int] = {}
        again = np.array([first.setdefault(data[a : b + WIDTH], at) != at for at, (a, b) in enumerate(zip(low.tolist(), high.tolist(), strict=True))], bool)
        sent, parts = sorted_blocks(list(first), n_parts)
        own = np.flatnonzero(~again)[sent]
        save(f"{folder}/{run}-repeated", low=low[again], high=high[again], own_low=low[own], own_high=high[own], mixed=mixed[own])
        return blocks(run, parts)

    def ask_hashes(run: int, rows: pd.DataFrame) -> pd.DataFrame:
        data, known = load(f"{folder}/{run}")["data"], load(f"{folder}/{run}-repeated")
        earlier = answers(rows) > 0
        low, high = (known[side][known["mixed"] & ~earlier] for side in ("own_low", "own_high"))
        count = high - low + 1
        starts = np.sort(np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum()))
        order, size, sent = hash_blocks(string_hashes(data, starts), np.zeros(len(starts), "u8"), n_parts)
        low, high = (np.append(known[side], known[f"own_{side}"][earlier]) for side in ("low", "high"))
        save(f"{folder}/{run}-hashes", low=low, high=high, starts=starts[order].astype("u4"), size=size.astype("u4"))
        return blocks(run, sent)

    def ask_strings(run: int, rows: pd.DataFrame) -> pd.DataFrame:
        data, known = load(f"{folder}/{run}")["data"].tobytes(), load(f"{folder}/{run}-hashes")
        starts = np.sort(known["starts"][occurrences(rows, known["size"]) > 0]).astype("i8")
        first: dict[bytes, int] = {}
        again = np.array([first.setdefault(data[at : at + WIDTH], at) != at for at in starts.tolist()], bool)
        sent, parts = sorted_blocks(list(first), n_parts)
        low, high = (np.append(known[side], starts[again]) for side in ("low", "high"))
        save(f"{folder}/{run}-strings", low=low, high=high, own=starts[~again][sent])
        return blocks(run, parts)

    def remove(run: int, rows: pd.DataFrame) -> pd.DataFrame:
        text, known = load(f"{folder}/{run}"), load(f"{folder}/{run}-strings")
        own = known["own"][answers(rows) > 0]
        change = np.bincount(np.append(known["low"], own), minlength=len(text["data"]) + 1).astype("i4")
        change -= np.bincount(np.append(known["high"], own) + WIDTH, minlength=len(change)).astype("i4")
        covered, found, start = np.cumsum(change[:-1]) > 0, [], 0
        for doc_id, there, end in zip(text["ids"].tolist(), text["known"], text["ends"].tolist(), strict=True):
            edges = np.flatnonzero(np.diff(covered[start:end].astype("i1"), prepend=0, append=0)).reshape(-1, 2).tolist()
            found.append((doc_id if there else None, end - start, [{"start": a, "end": b} for a, b in edges], text["data"][start:end][~covered[start:end]].tobytes()))
            start = end
        return id_frame(found, ["doc_id", "n_bytes", "spans", "kept"])

    def each_run(rows: DataFrame, step: Callable, schema: str) -> DataFrame:
        return rows.repartition(n_parts, "run").groupBy("run").applyInPandas(lambda key, group: step(int(key[0]), group), schema)

    def each_part(rows: DataFrame, compare: Callable) -> DataFrame:
        return rows.repartition(n_parts, "part").groupBy("part").applyInPandas(compare, ANSWERED)

    # Answers are small. Written down, they free what was moved for them.
    shared = stored(each_part(each_run(runs, ask_anchors, ASKED), compare_hashes), "repeat-anchors")
    repeated = stored(each_part(each_run(shared, ask_stretches, ASKED), compare_strings), "repeat-stretches")
    hashed = stored(each_part(each_run(repeated, ask_hashes, ASKED), compare_hashes), "repeat-hashes")
    return each_run(each_part(each_run(hashed, ask_strings, ASKED), compare_strings), remove, SPANS)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier passages, and a digest of what remains."""
    found = repeated_passages(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
