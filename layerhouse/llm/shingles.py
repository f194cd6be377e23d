"""Word shingles of whole texts as sorted 64-bit hashes, computed for many
documents at once.  Words are compared with A-Z in lower case."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

# Workers that can't import this package get the functions themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACES = np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """A permutation of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


LETTERS = np.random.default_rng(11).integers(0, 2**63, (256, 256), np.uint64)


def hash_words(data: np.ndarray, outside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of ``data`` start, and their hashes; ``outside`` marks the
    bytes between words, which the first and the last word may lack.  A hash sums
    one random number for each letter and place."""
    starts = np.flatnonzero(~outside & np.concatenate(([True], outside[:-1])))
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    inside = np.flatnonzero(~outside)
    lengths = np.diff(np.append(np.searchsorted(inside, starts), len(inside)))
    place = inside - np.repeat(starts, lengths)
    letters = LETTERS[place & 255, data[inside]] * (2 * (place >> 8) + 1).astype(np.uint64)
    return starts, mix(np.add.reduceat(letters, np.concatenate(([0], np.cumsum(lengths)[:-1]))))


class Shingler:
    """Makes shingles of ``words`` words."""

    def __init__(self, words: int):
        self.words = words
        self.factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)

    def word_hashes(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words in order, and for each text the number of
        words up to its end."""
        data = [(t or "").encode().lower() for t in texts]
        joined = np.frombuffer(b" ".join(data) + b" ", np.uint8)
        starts, hashes = hash_words(joined, np.isin(joined, SPACES))
        return hashes, np.searchsorted(starts, np.cumsum([len(d) + 1 for d in data]))

    def sets(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """For each text the sorted distinct hashes of its shingles: runs of
        ``self.words`` words, or the whole text if it has fewer words."""
        hashes, ends = self.word_hashes(texts)
        runs = np.zeros(max(0, len(hashes) - self.words + 1), np.uint64)
        for i, f in enumerate(self.factors):
            runs += hashes[i:i + len(runs)] * f
        runs = mix(runs)
        start = 0
        for end in ends:
            if end - start >= self.words:
                yield np.unique(runs[start:end - self.words + 1])
            elif end > start:
                few = hashes[start:end] * self.factors[:end - start]
                yield mix(few.sum(keepdims=True, dtype=np.uint64) + np.uint64(end - start))
            else:
                yield runs[:0]
            start = end
