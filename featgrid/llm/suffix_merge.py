"""Merge sorted runs of byte strings without comparing known prefixes again.

A run is front-coded: each string is stored as the length of the prefix it shares
with the one before, and the rest. The loser tree keeps, for each run's next string,
how much it shares with the last string put out. Of two candidates the one that
shares more comes first, and only candidates that share equally much are compared,
from there on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import zstandard


def front_coded(strings: list[bytes]) -> bytes:
    """Sorted strings of at most 255 bytes each, in a compressed block."""
    width = max(map(len, strings), default=1)
    lengths = np.fromiter(map(len, strings), "u1", len(strings))
    shared = np.zeros(len(strings), "u1")
    for at in range(0, len(strings) - 1, 50_000):
        some = strings[at : at + 50_001]
        table = np.frombuffer(b"".join([string.ljust(width, b"\0") for string in some]), "u1").reshape(-1, width)
        differ = table[1:] != table[:-1]
        first = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
        shared[at + 1 : at + len(some)] = np.minimum(first, np.minimum(lengths[at : at + len(some) - 1], lengths[at + 1 : at + len(some)]))
    rest = b"".join([string[same:] for string, same in zip(strings, shared.tolist(), strict=True)])
    return zstandard.compress(np.uint32(len(strings)).tobytes() + shared.tobytes() + lengths.tobytes() + rest, 1)


def decoded(block: bytes) -> Iterator[tuple[bytes, int]]:
    """The strings of a block in order, each with the length it shares with the one before."""
    block = zstandard.decompress(block)
    count = int(np.frombuffer(block, "<u4", 1)[0])
    at, last = 4 + 2 * count, b""
    for same, length in zip(block[4 : 4 + count], block[4 + count : at], strict=True):
        end = at + length - same
        last = last[:same] + block[at:end]
        at = end
        yield last, same


def shared_length(a: bytes, b: bytes, known: int) -> int:
    """The length of the common prefix of two different strings that share ``known`` bytes at least."""
    while (x := a[known : known + 16]) == (y := b[known : known + 16]) and x:
        known += 16
    for p, q in zip(x, y, strict=False):
        if p != q:
            break
        known += 1
    return known


def merge(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[int, bool]]:
    """Take the strings of all runs in order: the run each comes from, and whether it equals the one before.

    Equal strings come in the order of their runs. Within a run strings are distinct.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[bytes | None] = [None] * size
    same = [0] * size  # shared with the last string put out; -1 when the run has ended

    def advance(run: int) -> None:
        heads[run], same[run] = next(runs[run], (None, -1)) if run < len(runs) else (None, -1)

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's shared length is then that with the winner."""
        if same[a] != same[b]:
            return (a, b) if same[a] > same[b] else (b, a)
        if same[a] < 0:
            return a, b
        x, y = heads[a], heads[b]
        if x == y:
            winner, loser = (a, b) if a < b else (b, a)
            same[loser] = len(x)
            return winner, loser
        winner, loser = (a, b) if x < y else (b, a)
        same[loser] = shared_length(x, y, same[a])
        return winner, loser

    losers, winners = [0] * size, [0] * size + list(range(size))
    for run in range(size):
        advance(run)
        same[run] = min(same[run], 0)
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    top, last = winners[1], None
    while same[top] >= 0:
        string = heads[top]
        yield top, same[top] == len(string) and string == last
        last = string
        advance(top)
        node = (top + size) >> 1
        while node:
            rival = losers[node]
            if same[top] > same[rival]:
                pass
            elif same[top] < same[rival]:
                top, losers[node] = rival, top
            else:
                top, losers[node] = play(top, rival)
            node >>= 1
