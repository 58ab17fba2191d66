"""Sets of word shingles and the exact search for overlapping ones."""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MERGING = 0.1  # weight of merging a list against looking sets up in it; above 0 fewer lists are set aside


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Ascending 64-bit hashes of the distinct runs of ``size`` words, A-Z in lower case.

    Words are parted by ASCII white space.  Fewer words are one shingle
    together; no words give an empty set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(one))
    runs = np.full(len(one) - size + 1, size, np.uint64)
    for i in range(size):
        runs = (runs ^ (runs >> np.uint64(29))) * _STEP + one[i : i + len(runs)]
    return np.unique((runs ^ (runs >> np.uint64(32))) * _STEP)


def set_marks(shingles: np.ndarray) -> tuple[int, int]:
    """Two signed 64-bit halves of the hash of a whole set."""
    return tuple(np.frombuffer(xxhash.xxh3_128_digest(shingles.tobytes()), "<i8").tolist())


def overlap_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the least position in its group; groups join sets with Jaccard >= ``percent`` / 100.

    A set of n shingles shares at least T = n * percent / 100 with a partner.
    Of its inverted lists the L longest are set aside; what stands T - L times
    or more in the merged rest is looked up in the long ones by binary search
    (DivideSkip).  Sets already in one group are not compared again.
    """
    n = len(sets)
    size = np.array([len(x) for x in sets])
    group = np.arange(n)
    shingles, token = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(n), size)
    postings = np.sort(token * n + owner)  # lists one after another, each by set
    begin = np.searchsorted(postings, np.arange(len(shingles) + 1) * n)
    length = np.diff(begin)
    ends = np.cumsum(size)
    for q in range(n):
        own = token[ends[q] - size[q] : ends[q]]
        own = own[length[own] > 1]
        need = -(-int(size[q]) * percent // 100)
        if len(own) < need or need == 0:
            continue
        own = own[np.argsort(length[own], kind="stable")]
        aside = min(need - 1, int(need / (_MERGING * np.log2(length[own[-1]]) + 1)))
        short, long = own[: len(own) - aside], own[len(own) - aside :]
        many = length[short]
        at = np.arange(many.sum()) + np.repeat(begin[short] - np.cumsum(many) + many, many)
        seen = np.bincount(postings[at] % n, minlength=n)
        found = np.flatnonzero(seen >= need - aside)
        least = -(-percent * (size[q] + size[found]) // (100 + percent))  # shared shingles that make a link
        found = found[(group[found] != group[q]) & (seen[found] + aside >= least) & (np.minimum(size[q], size[found]) >= least)]
        found = found[np.argsort(-seen[found], kind="stable")]
        at_once = 1  # the best candidate often settles the others
        while len(found):
            others, found = found[:at_once], found[at_once:]
            keys = (long * n)[:, None] + others
            place = np.minimum(np.searchsorted(postings, keys), len(postings) - 1)
            shared = seen[others] + (postings[place] == keys).sum(axis=0)
            linked = others[100 * shared >= percent * (size[q] + size[others] - shared)]
            if len(linked):
                joined = np.append(group[linked], group[q])
                group[np.isin(group, joined)] = joined.min()
                found = found[group[found] != group[q]]
            at_once = 256
    return group
