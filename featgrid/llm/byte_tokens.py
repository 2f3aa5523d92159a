"""Token ids of whole texts from a byte-level vocabulary, where white space belongs to the word after it."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken

#: How texts are split before pairs of bytes are joined.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text that stands for the end of a text, and has an id of its own.
END_TEXT = "<|endoftext|>"
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Texts are split into words together up to about so many characters.
BLOCK_CHARS = 1 << 21


def rank_file(name: str, folder: str | None = None) -> str:
    """The content of a file of ranks, to send to the tasks; the folder defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="ascii")


class ByteTokenizer:
    """Encodes each word once, together with the space or line break before it.

    That is exact where white space is single; other texts are encoded whole. Null texts are empty.
    """

    def __init__(self, ranks: str):
        pairs = [line.split() for line in ranks.splitlines()]
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in pairs}
        if len(vocabulary) >= 1 << 16:
            raise ValueError("the vocabulary has ids beyond 16 bits")
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={END_TEXT: len(vocabulary)})
        self.sizes = np.zeros(len(vocabulary), "int64")
        self.sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 16-bit integers."""
        found, held, size = [], [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size > BLOCK_CHARS:
                found += self.encode_block(held)
                held, size = [], 0
        return found + self.encode_block(held)

    def encode_block(self, texts: list[str]) -> list[np.ndarray]:
        split = [self.words(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        self.learn(list(set().union(*filter(None, split)).difference(self.known)))
        return [
            self.encode_whole(text) if words is None else np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u2")[1:]
            for text, words in zip(texts, split, strict=True)
        ]

    def encode_whole(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u2")

    @staticmethod
    def words(text: str) -> list[str] | None:
        """The words of a text that begins after a line break, which is one id more; none if white space is not single."""
        if len(" ".join(text.split())) != len(text) or END_TEXT in text:
            return None
        return f"\n{text}".replace("\n", " \n")[1:].split(" ")

    def learn(self, words: list[str]) -> None:
        """Encode new words as one text, and cut its ids where words end."""
        if "\n" in words:
            words.remove("\n")
            self.known["\n"] = self.encode_whole("\n").tobytes()
        if words:
            after = [word if word[0] == "\n" else f" {word}" for word in words]
            ids = self.encoding.encode_to_numpy("".join(after), disallowed_special=()).astype("<u2")
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(word.encode()) for word in after])) + 1
            content, starts = ids.tobytes(), [0, *(2 * ends).tolist()]
            self.known.update((word, content[start:end]) for word, start, end in zip(words, starts, starts[1:], strict=False))


@lru_cache(maxsize=2)
def byte_tokenizer(ranks: str) -> ByteTokenizer:
    """One tokenizer for each worker, which keeps the words it has learned from task to task."""
    return ByteTokenizer(ranks)
