"""Hashes of words and of word shingles, for many texts at once in NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Texts are hashed together up to about so many bytes.
BLOCK_BYTES = 1 << 21
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWERED = np.arange(256, dtype="uint8")
LOWERED[65:91] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def powers(base: int, count: int) -> np.ndarray:
    found = np.full(count, base, "uint64")
    found[:1] = 1
    return np.multiply.accumulate(found)


def blocks(texts: list[str | None]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(data) > BLOCK_BYTES:
            yield held
            held, size = [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield held


def word_hashes(texts: list[str | None], breaks: np.ndarray = SPACES) -> Iterator[np.ndarray]:
    """The hash of each word of each text, in order; A-Z count as lower case, and ``breaks`` are the bytes between words."""
    for held in blocks(texts):
        data = LOWERED[np.frombuffer(b"\n".join(held) + b"\n", "uint8")]
        inside = ~breaks[data]
        inside[np.cumsum([len(text) + 1 for text in held]) - 1] = False
        starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        if len(starts):
            terms = np.where(inside, data.astype("uint64") + np.uint64(1), np.uint64(0)) * powers(BASE, len(data))
            hashes = mixed(np.add.reduceat(terms, starts) * powers(INVERSE, len(data))[starts])
        else:
            hashes = np.zeros(0, "uint64")
        yield from np.split(hashes, np.searchsorted(starts, np.cumsum([len(text) + 1 for text in held])[:-1]))


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """The distinct shingles of so many words, sorted; a shorter text is one shingle, and no words have none."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, "uint64")
    for at in range(width):
        total = mixed(total + words[at : at + len(total)])
    return np.unique(total)
