"""Word and shingle hashes of many texts at once, with numpy on their UTF-8 bytes.

A word is a run of bytes other than space and the control characters 9 to 13.
Hashes depend only on the bytes of a word, never on the process or the batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from leavewise.llm.arrow import text_bytes

BASE = np.uint64(0x9E3779B97F4A7C15)
#: The inverse of BASE among 64-bit integers.
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: One odd factor for each place of a shingle.
PLACES = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, size: int) -> np.ndarray:
    """1, base, base squared and so on, kept for the next call."""
    known = _powers.get(int(base))
    if known is None or len(known) < size:
        _powers[int(base)] = known = np.cumprod(np.append(np.uint64(1), np.full(max(size, 1 << 16), base, np.uint64)))
    return known[:size]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes between each start and end."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    own = (sums[ends] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts]
    return mixed(own + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of consecutive texts. ``first`` has where each text's words start, and their total."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def shingles(self, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each text's runs of ``size`` words, and where each text's runs start.

        A text with fewer words has one run of all its words; one without words has none.
        """
        counts = self.counts
        runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
        first = np.append(0, np.cumsum(runs))
        at = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], runs)
        lengths = np.repeat(np.minimum(counts, size), runs)
        short = lengths < size
        total = lengths.astype(np.uint64)
        for k in range(size):
            step = self.hashes[np.minimum(at + k, len(self.hashes) - 1)] * PLACES[k % 5] if len(at) else total
            total = total + np.where(short & (k >= lengths), np.uint64(0), mixed(step + np.uint64(k)))
        return mixed(total), first


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of each text."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    solid = ~SPACES[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    # A text's first byte may open a word and its last byte may close one, whatever lies next to it.
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    opens[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, offsets, starts, ends, run_hashes(data, starts, ends), np.searchsorted(starts, offsets))
