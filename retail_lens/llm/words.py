"""Split texts into words and hash words and word sequences, many texts at a time.

All work is on the UTF-8 bytes of a run of texts: byte classes mark the words, and a word's hash is
a polynomial over its bytes, read off running sums.  Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from .batches import offsets_of

#: A to Z become a to z; all other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words made of digits, letters a-z and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

#: Bytes of words separated only by ASCII white space.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[9, 10, 11, 12, 13, 32]] = False

_STEP = 0x9E3779B97F4A7C15  # odd, so powers of it have inverses modulo 2**64
_NEXT = np.uint64(0xD1342543DE82EF95)


@dataclass
class Words:
    """Words of a run of texts: the words of text i are ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over all bits (a bijection on uint64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One random-looking 64-bit value per byte.
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the step and of its inverse."""
    up = np.full(size, _STEP, np.uint64)
    down = np.full(size, pow(_STEP, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Lower-case A-Z and take the maximal runs of ``word_bytes`` in each text as words."""
    ends = offsets_of(texts)
    size = int(ends[-1] - ends[0])
    if size == 0:
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = LOWER[np.frombuffer(texts.buffers()[2], np.uint8, size, int(ends[0]))]
    ends = ends - ends[0]
    inside = word_bytes[data]
    edges = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < size)]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    stops[:-1] &= ~inside[1:]
    stops[edges - 1] = inside[edges - 1]
    start, stop = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    up, down = _powers(1 << max(18, size.bit_length()))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[:size], out=sums[1:])
    return Words(mix((sums[stop] - sums[start]) * down[start]), np.searchsorted(start, ends))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` consecutive words from each position on, in their order."""
    size = len(hashes) - length + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:size].copy()
    for i in range(1, length):
        total *= _NEXT
        total += hashes[i:size + i]
    return mix(total)


def hash_words(phrase: str, word_bytes: np.ndarray) -> np.ndarray:
    """Hashes of the words of one phrase."""
    return split_words(pa.array([phrase], pa.large_string()), word_bytes).hashes


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``length``-word shingles of each text, sorted, and how many each text has.

    A text with fewer words has its whole word sequence as its one shingle; a text without words
    has none.
    """
    counts, owner = words.counts, words.owners()
    found = sequence_hashes(words.hashes, length)
    inside = owner[:len(found)] == owner[length - 1:] if len(found) else np.empty(0, bool)
    values, owners = [found[inside]], [owner[:len(found)][inside]]
    for n in range(1, length):
        short = np.flatnonzero(counts == n)
        whole = sequence_hashes(words.hashes, n)
        values.append(whole[words.first[short]])
        owners.append(short)
    values, owners = np.concatenate(values), np.concatenate(owners)
    order = np.lexsort((values, owners))
    values, owners = values[order], owners[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    return values[new], np.bincount(owners[new], minlength=len(counts))


class WordIndex:
    """Finds the words of a fixed list in long runs of words."""

    def __init__(self, hashes: np.ndarray):
        self.sorted = np.unique(hashes)
        self._maybe = np.zeros(1 << 16, bool)
        self._maybe[(self.sorted & np.uint64(0xFFFF)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of listed words, and the index of each in ``sorted``."""
        if not len(self.sorted):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at = np.flatnonzero(self._maybe[(hashes & np.uint64(0xFFFF)).astype(np.uint16)])
        index = np.minimum(np.searchsorted(self.sorted, hashes[at]), len(self.sorted) - 1)
        same = self.sorted[index] == hashes[at]
        return at[same], index[same]


class RangeHashes:
    """Hashes of any ranges of a run of words, each read off running sums."""

    def __init__(self, hashes: np.ndarray):
        self.up, self.down = _powers(1 << max(18, (len(hashes) + 1).bit_length()))
        self.sums = np.append(np.uint64(0), np.cumsum(hashes * self.up[:len(hashes)], dtype=np.uint64))

    def _plain(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * self.down[start]

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hash of the words from ``start`` up to ``stop``."""
        return mix(self._plain(start, stop))

    def without(self, start: np.ndarray, stop: np.ndarray, left_out: np.ndarray) -> np.ndarray:
        """Hash of the words from ``start`` up to ``stop`` but for the one at ``left_out``."""
        return mix(self._plain(start, left_out) + self._plain(left_out + 1, stop) * self.up[left_out - start])
