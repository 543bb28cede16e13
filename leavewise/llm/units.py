"""Token ids of whole texts from the ids of their units, each distinct unit encoded once.

A unit is a stretch of text that a tokenizer never merges across, such as a word
with the space before it. Words repeat, so a lookup replaces most of the encoding.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np

#: Distinct units that one Python worker remembers, about 200 bytes each.
REMEMBERED_UNITS = 2_000_000


def as_codes(found: Iterable[Sequence[int]]) -> list[bytes]:
    """Lists of ids as the bytes of 32-bit integers."""
    return [array("i", ids).tobytes() for ids in found]


class UnitIds:
    """Looks up the ids of units, and encodes those it has not seen, as the bytes of 32-bit integers."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], limit: int = REMEMBERED_UNITS):
        self.encode, self.limit = encode, limit
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The ids of each text, given as the list of its units."""
        # Looked up once for each distinct unit: the table of these texts is small enough to stay near the processor.
        units = set().union(*texts)
        codes = dict(zip(units, map(self.known.get, units), strict=True))
        new = [unit for unit, found in codes.items() if found is None]
        if new:
            found = dict(zip(new, self.encode(new), strict=True))
            codes.update(found)
            # What comes first is most often what comes often.
            if len(self.known) + len(found) <= self.limit:
                self.known.update(found)
        return [np.frombuffer(b"".join(map(codes.__getitem__, text)), np.int32) for text in texts]
