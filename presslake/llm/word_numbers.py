"""Exact words of whole texts as numbers, for many texts at once.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; two words are the same only if all their bytes are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np

# Words after which a block ends; a longer text is a block of its own.
BLOCK_WORDS = 1 << 19


@dataclass
class WordBlock:
    """Texts ``rows[0]`` to ``rows[-1]``, their words and a number for each word."""

    rows: range
    words: list[list[bytes]]
    numbers: np.ndarray
    offsets: np.ndarray  # text i of the block holds numbers[offsets[i]:offsets[i + 1]]

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.words)), np.diff(self.offsets))


def word_blocks(texts: list[bytes | None], block_words: int = BLOCK_WORDS) -> Iterator[WordBlock]:
    """The words of all texts, in blocks of whole texts; a null text has none."""
    waiting, held, first = [], 0, 0
    for row, text in enumerate(texts):
        waiting.append((text or b"").split())  # splits at the six bytes named above
        held += len(waiting[-1])
        if held >= block_words or row == len(texts) - 1:
            numbers = defaultdict(count().__next__)
            ids = np.fromiter(map(numbers.__getitem__, chain.from_iterable(waiting)), np.int64, held)
            offsets = np.cumsum([0, *map(len, waiting)])
            yield WordBlock(range(first, row + 1), waiting, ids, offsets)
            waiting, held, first = [], 0, row + 1
