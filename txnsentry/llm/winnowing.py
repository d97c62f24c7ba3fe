"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed by a rolling hash.  Of each
``window`` neighbouring hashes the smallest is kept, the rightmost of equal
ones, together with its position.  Two texts that share a passage of at least
``gram + window - 1`` characters therefore share a fingerprint, and no match
shorter than ``gram`` characters is ever reported.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from txnsentry.llm.rolling import RunHasher

GRAM = 12
WINDOW = 32

_PIECE = 1 << 16                           # windows handled at once: bounds memory for very long texts
_LOW = np.uint64(0xFFFFFFFF)


class Winnower:
    """Picks the fingerprints of one text after another."""

    def __init__(self, gram: int = GRAM, window: int = WINDOW):
        if gram < 1 or window < 1:
            raise ValueError("gram and window must be positive")
        self.gram, self.window = gram, window
        self.hasher = RunHasher()

    def pick(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Hashes (signed 32 bits) and positions, in text order.

        A text shorter than ``gram`` is one gram, and one with fewer than
        ``window`` grams is one window.  Null and empty texts have none.
        """
        codes = np.frombuffer((text or "").encode("utf-32-le"), dtype=np.uint32)
        if not len(codes):
            return np.empty(0, np.int32), np.empty(0, np.int32)
        gram = min(self.gram, len(codes))
        window = min(self.window, len(codes) - gram + 1)
        picked = []
        for start in range(0, len(codes) - gram - window + 2, _PIECE):
            hashes = self.hasher.every(self.hasher.sums(codes[start:start + _PIECE + window + gram - 2]), gram)
            # The hash above, the distance from the right below: the smallest key is the rightmost of equal hashes.
            places = np.arange(start, start + len(hashes), dtype=np.uint64)
            least, width = (hashes & ~_LOW) | (_LOW - places), 1
            while width < window:
                step = min(width, window - width)
                least, width = np.minimum(least[:-step], least[step:]), width + step
            picked.append(least[np.flatnonzero(np.diff(least, prepend=~least[:1]))])
        keys = np.concatenate(picked)
        keys = keys[np.flatnonzero(np.diff(keys, prepend=~keys[:1]))]
        return (keys >> np.uint64(32)).astype(np.uint32).view(np.int32), (_LOW - (keys & _LOW)).astype(np.int32)


def fingerprints(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """``struct<hashes: array<int>, positions: array<int>>`` of a text column; both empty for null and empty texts."""

    @F.pandas_udf("hashes array<int>, positions array<int>")
    def pick(texts: pd.Series) -> pd.DataFrame:
        winnower = Winnower(gram, window)
        return pd.DataFrame([winnower.pick(text) for text in texts], columns=["hashes", "positions"])

    return pick(text)


def likeness(one: Column, other: Column) -> Column:
    """Share of distinct hashes that two hash arrays have in common, from 0 to 1; two empty ones are alike."""
    union = F.size(F.array_union(one, other))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(one, other)) / union)
