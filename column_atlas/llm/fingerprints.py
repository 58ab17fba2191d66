"""Short document fingerprints by one-permutation MinHash, and their likeness."""

from __future__ import annotations

import base64
import functools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from column_atlas.llm.hash_index import mix
from column_atlas.llm.shingles import shingle_set


class Fingerprinter:
    """Fingerprints of ``bins`` values of ``bits`` bits each, and their likeness.

    Every word shingle is hashed once; the top of the hash chooses a bin and
    each bin keeps its least hash.  An empty bin takes the value of a filled
    one, chosen by a random order of all bins of its own, so that equal sets
    agree and different bins borrow independently.  Only the low-order bits of
    a value are stored: two values agree by chance with probability
    2 ** -bits, which ``likeness`` corrects for.
    """

    def __init__(self, bins: int = 512, bits: int = 4):
        if bins & (bins - 1) or not 1 <= bits <= 8:
            raise ValueError("bins must be a power of two and bits from 1 to 8")
        self.bins, self.bits = bins, bits
        self.shift = np.uint64(65 - bins.bit_length())
        self.rank = mix(np.arange(bins * bins, dtype=np.uint64), 3).reshape(bins, bins)
        self.tries = np.ascontiguousarray(np.argsort(self.rank, axis=1).T)  # row k: where each bin looks at its k-th try

    def values(self, text: str | None) -> np.ndarray:
        """The low-order bits of every bin; nothing for a text without words."""
        hashes = shingle_set(text)
        if not len(hashes):
            return np.zeros(0, np.uint8)
        at = (hashes >> self.shift).astype(np.int64) if self.bins > 1 else np.zeros(len(hashes), np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))  # hashes ascend, so a bin's first is its least
        filled = at[first]
        low = np.zeros(self.bins, np.uint8)
        low[filled] = hashes[first] & np.uint64((1 << self.bits) - 1)
        held = np.zeros(self.bins, bool)
        held[filled] = True
        open_ = np.flatnonzero(~held)
        if len(filled) < 32:  # few to choose from: take the one that would be met first
            low[open_] = low[filled[np.argmin(self.rank[:, filled][open_], axis=1)]]
            return low
        for tries in self.tries:
            if not len(open_):
                break
            at = tries[open_]
            met = held[at]
            low[open_[met]] = low[at[met]]
            open_ = open_[~met]
        return low

    def pack(self, values: np.ndarray) -> str:
        """The stored form: all bins' bits one after another, in base 64."""
        planes = (values[:, None] >> np.arange(self.bits, dtype=np.uint8)) & 1
        return base64.b64encode(np.packbits(planes).tobytes()).decode()

    def unpack(self, fingerprint: str) -> np.ndarray:
        if not fingerprint:
            return np.zeros(0, np.uint8)
        planes = np.unpackbits(np.frombuffer(base64.b64decode(fingerprint), np.uint8), count=self.bins * self.bits)
        return (planes.reshape(-1, self.bits) << np.arange(self.bits, dtype=np.uint8)).sum(axis=1, dtype=np.uint8)

    def likeness(self, one: np.ndarray, other: np.ndarray) -> float:
        """Estimated share of shingles in common, from 0 to 1; texts without words are alike only each other."""
        if not len(one) or not len(other):
            return float(len(one) == len(other))
        chance = 2.0**-self.bits
        return max(0.0, (float(np.mean(one == other)) - chance) / (1 - chance))


@functools.lru_cache(maxsize=2)
def fingerprinter(bins: int = 512, bits: int = 4) -> Fingerprinter:
    """The worker's tables for one shape of fingerprint, kept between tasks."""
    return Fingerprinter(bins, bits)


def fingerprint(rows: DataFrame, column: str, name: str = "fingerprint", bins: int = 512, bits: int = 4) -> DataFrame:
    """Add ``name``: the fingerprint of the whole text in ``column``, in base 64.

    Equal texts have equal fingerprints.  Words are parted by white space and
    shingles are five words, A-Z in lower case; a null, empty or blank text has
    an empty fingerprint.  Every row has one, repeated or not, and a column
    called ``name`` is replaced.
    """

    @F.pandas_udf("string")
    def packed(texts: pd.Series) -> pd.Series:
        prints = fingerprinter(bins, bits)
        return pd.Series([prints.pack(prints.values(text)) for text in texts], dtype=object)

    return rows.withColumn(name, packed(column))


def likeness(one: str, other: str, bins: int = 512, bits: int = 4) -> Column:
    """Estimated Jaccard similarity, from 0 to 1, of the shingles behind two columns of fingerprints."""

    @F.pandas_udf("double")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        prints = fingerprinter(bins, bits)
        return pd.Series([prints.likeness(prints.unpack(a), prints.unpack(b)) for a, b in zip(left, right)], dtype=float)

    return alike(one, other)
