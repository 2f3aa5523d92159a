"""Token ids of whole texts, from a tokenizer whose words do not depend on their neighbours."""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Texts are split into words together up to about so many characters.
BLOCK_CHARS = 1 << 21


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer's JSON file, to send to the tasks; the folder defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class WordTokenizer:
    """Encodes texts word by word and each word once.

    Only for tokenizers that drop white space and never join what stands on both
    sides of it; ids must fit 16 bits. Null texts are empty.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the tokenizer has ids beyond 16 bits")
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
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        fresh = list(set().union(*split).difference(self.known))
        for at in range(0, len(fresh), 50_000):
            some = fresh[at : at + 50_000]
            found = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.known.update((word, np.array(word_ids.ids, "<u2").tobytes()) for word, word_ids in zip(some, found, strict=True))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u2") for words in split]


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each worker, which keeps the words it has learned from task to task."""
    return WordTokenizer(definition)
