"""Toxicity scores from averaged subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from column_atlas.llm.sampling import labelled_sample

_BUCKETS = 1 << 18
_SIZES = (3, 4, 5)
_SPAN = 32  # bytes of text whose subwords make one bag

# Letters, digits and all bytes of non-ASCII signs stay; everything else parts words.
_FOLD = np.full(256, 32, np.uint8)
for _kept in b"abcdefghijklmnopqrstuvwxyz0123456789", range(128, 256):
    _FOLD[list(_kept)] = list(_kept)


def subwords(text: str | None) -> np.ndarray:
    """Buckets of the 3, 4 and 5 byte pieces of every word, edges included.

    One row for each size and one column for each byte where a piece can
    start; bucket 0 stands for no piece there.
    """
    raw = np.frombuffer(f" {text or ''} ".encode("utf-8", "surrogatepass").lower(), np.uint8)
    signs = np.concatenate([_FOLD[raw], np.full(_SIZES[-1], 32, np.uint8)]).astype(np.uint32)
    n = len(raw)
    found, code, whole = np.zeros((len(_SIZES), n), np.int32), np.zeros(n, np.uint32), np.ones(n, bool)
    for size in range(1, _SIZES[-1] + 1):
        code = code * np.uint32(0x01000193) + signs[size - 1 : size - 1 + n]
        if size > 2:
            # No gap strictly inside: a piece belongs to one word.
            whole &= signs[size - 2 : size - 2 + n] != 32
            bucket = ((code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(14)
            found[size - _SIZES[0]] = np.maximum(bucket, 1) * whole
    return found


def span_means(per_byte: np.ndarray, pieces: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Mean over the pieces of each span, 0 for spans without pieces."""
    total = np.concatenate([[0.0], np.cumsum(per_byte, dtype=np.float64)])
    count = np.concatenate([[0], np.cumsum(pieces)])
    return (total[end] - total[begin]) / np.maximum(count[end] - count[begin], 1)


@dataclass
class ToxicityModel:
    """``logits`` is the softmax's log-odds of each subword bucket's embedding."""

    logits: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that the text's most toxic span is toxic."""
        ids = subwords(text)
        begin = np.arange(0, ids.shape[1], _SPAN // 2)
        end = np.minimum(begin + _SPAN, ids.shape[1])
        best = span_means(self.logits[ids].sum(axis=0), (ids > 0).sum(axis=0), begin, end).max()
        return float(1 / (1 + np.exp(-np.clip(best + self.bias, -30, 30))))


def fit(
    texts: list[str | None], labels: np.ndarray, toxic_share: float, dim: int = 16, steps: int = 40, seed: int = 7
) -> ToxicityModel:
    """Train embeddings and softmax together by full gradient steps.

    A text's label says that some part of it is toxic, not which.  The first
    steps average each whole text; then each text is represented by the span
    that now scores highest, so both true hits and false alarms are learnt
    from where they are.  Both labels weigh the same while training;
    ``toxic_share`` then sets the odds to those of all texts.
    """
    labels = np.asarray(labels, float)
    share = float(np.clip(toxic_share, 0.001, 0.999))
    odds = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(_BUCKETS, np.float32), odds)
    parts = [subwords(text) for text in texts]
    size = np.array([x.shape[1] for x in parts])
    stop = np.cumsum(size)
    begin = np.concatenate([np.arange(a - n, a, _SPAN // 2) for a, n in zip(stop, size)])
    owner = np.repeat(np.arange(len(texts)), -(-size // (_SPAN // 2)))
    end = np.minimum(begin + _SPAN, stop[owner])
    ids = np.concatenate(parts, axis=1)
    pieces = (ids > 0).sum(axis=0)
    weight = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (len(labels) - labels.sum()))

    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (_BUCKETS, dim)).astype(np.float32)
    softmax = rng.normal(0, 1.0, (dim, 2)).astype(np.float32)
    bias, moved, moved_softmax = 0.0, np.full(_BUCKETS, 1e-8), np.full((dim, 2), 1e-8)
    vectors[0] = 0
    for step in range(steps):
        logits = vectors @ (softmax[:, 1] - softmax[:, 0])
        per_byte = logits[ids].sum(axis=0)
        first, last, rows = stop - size, stop, np.arange(len(texts))
        if step >= steps // 4:
            mean = span_means(per_byte, pieces, begin, end)
            order = np.lexsort((mean, owner))
            top = order[np.append(owner[order][1:] != owner[order][:-1], True)]
            first, last, rows = begin[top], end[top], owner[top]
        miss = span_means(per_byte, pieces, first, last) + bias
        miss = (1 / (1 + np.exp(-np.clip(miss, -30, 30))) - labels[rows]) * weight[rows]
        long = last - first
        at = np.arange(long.sum()) + np.repeat(first - np.cumsum(long) + long, long)
        held = np.add.reduceat(pieces[at], np.cumsum(long) - long)
        each = np.repeat(miss / np.maximum(held, 1), long)
        pull = sum(np.bincount(row[at], weights=each, minlength=_BUCKETS) for row in ids)
        pull[0] = 0
        touched = np.flatnonzero(pull)
        moved[touched] += pull[touched] ** 2
        for_softmax = np.outer(pull[touched] @ vectors[touched], [-1.0, 1.0])
        rate = (pull[touched] / np.sqrt(moved[touched]))[:, None]
        vectors[touched] -= (0.6 * rate * (softmax[:, 1] - softmax[:, 0])).astype(np.float32)
        moved_softmax += for_softmax**2
        softmax -= (0.05 * for_softmax / np.sqrt(moved_softmax)).astype(np.float32)
        bias -= miss.sum()
    return ToxicityModel((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), bias + odds)


def train(docs: DataFrame, labels: DataFrame, rows_per_label: int = 500) -> ToxicityModel:
    """Fit on about ``rows_per_label`` whole texts of each ``label`` (0 or 1) in ``labels (doc_id, label)``."""
    sample = labelled_sample(docs, labels, rows_per_label)
    sizes = sample.groupby("label")["label_rows"].first()
    share = sizes.get(1, 0) / max(sizes.sum(), 1)
    return fit(sample["text"].tolist(), sample["label"].to_numpy(float), share)


def score(docs: DataFrame, model: ToxicityModel, out: str = "score") -> DataFrame:
    """Add ``out`` to ``docs``: 0 to 1, higher for likelier toxic texts; null and empty texts get the score of no words."""

    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([model.score(text) for text in batch], dtype=float)

    return docs.withColumn(out, F.pandas_udf(scores, "double")("text"))
