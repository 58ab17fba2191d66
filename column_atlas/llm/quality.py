"""Quality scores from Naive Bayes support vectors over byte n-gram indicators."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from column_atlas.llm.sampling import labelled_rows, labelled_sample

_BUCKETS = 1 << 16


def indicators(text: str | None) -> np.ndarray:
    """Buckets of the text's distinct byte n-grams of one to three signs, in ascending order."""
    signs = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    seen = np.zeros(_BUCKETS, bool)
    seen[signs] = True
    for size in (2, 3):
        if len(signs) >= size:
            code = np.full(len(signs) - size + 1, size, np.uint32)
            for i in range(size):
                code = code * np.uint32(0x01000193) + signs[i : len(signs) - size + 1 + i]
            code ^= code >> np.uint32(15)
            seen[(code * np.uint32(0x85EBCA6B)) >> np.uint32(16)] = True
    return np.flatnonzero(seen).astype(np.int32)


@dataclass
class QualityModel:
    """``weights`` holds the classifier's weight times the log-count ratio of each bucket."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, text: str | None) -> float:
        found = indicators(text)
        norm = np.sqrt((self.ratios[found] ** 2).sum()) or 1.0
        return float(self.weights[found].sum() / norm + self.weights[-1])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(text) + self.shift, -30, 30))))


def log_count_ratios(rows: DataFrame) -> np.ndarray:
    """Smoothed log ratio of each bucket's share among texts labelled 1 and 0, over all of ``rows``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros((2, _BUCKETS), np.int64)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                held[int(label), indicators(text)] += 1
        used = np.flatnonzero(held.any(axis=0))
        yield pd.DataFrame({"bucket": used, "n0": held[0, used], "n1": held[1, used]})

    sums = (
        rows.mapInPandas(count, "bucket long, n0 long, n1 long")
        .groupBy("bucket")
        .agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
        .toPandas()  # at most one row for each bucket
    )
    held = np.ones((2, _BUCKETS))
    held[0, sums["bucket"]] += sums["n0"]
    held[1, sums["bucket"]] += sums["n1"]
    share = held / held.sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0])


def fit(texts: list[str | None], labels: np.ndarray, ratios: np.ndarray, cost: float = 1.0, rounds: int = 20, seed: int = 7) -> QualityModel:
    """Hinge-loss weights by dual coordinate descent, then a logistic curve over the margins.

    Each text is its indicators times the log-count ratios, at unit length.
    Every fifth text is left out of the descent and used for the curve.
    """
    sign = np.where(np.asarray(labels) == 1, 1.0, -1.0)
    weights = np.zeros(_BUCKETS + 1)
    if len(set(sign.tolist())) < 2:
        return QualityModel(ratios, weights, 1.0, 3.0 * float(sign[0]) if len(sign) else 0.0)
    rows = [indicators(text) for text in texts]
    values = [ratios[x] / (np.sqrt((ratios[x] ** 2).sum()) or 1.0) for x in rows]
    fitted = np.flatnonzero(np.arange(len(rows)) % 5 != 0)
    balance = np.where(sign > 0, 1 / max((sign > 0).mean(), 1e-9), 1 / max((sign < 0).mean(), 1e-9)) / 2
    dual, rng = np.zeros(len(rows)), np.random.default_rng(seed)
    for _ in range(rounds):
        for i in rng.permutation(fitted):
            slack = sign[i] * (weights[rows[i]] @ values[i] + weights[-1]) - 1
            new = min(max(dual[i] - slack / (values[i] @ values[i] + 1), 0.0), cost * balance[i])
            step, dual[i] = (new - dual[i]) * sign[i], new
            if step:
                weights[rows[i]] += step * values[i]
                weights[-1] += step
    scaled = np.append(weights[:-1] * ratios, weights[-1])
    model = QualityModel(ratios, scaled)
    held = np.flatnonzero(np.arange(len(rows)) % 5 == 0)
    margins = np.array([model.margin(texts[i]) for i in held])
    model.slope, model.shift = _logistic(margins, (sign[held] > 0).astype(float))
    return model


def _logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through labels, pulled in from 0 and 1 against overconfidence."""
    ones, zeros = labels.sum(), len(labels) - labels.sum()
    goal = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    x, at = np.stack([margins, np.ones(len(margins))], axis=1), np.array([2.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        at = at - np.clip(np.linalg.solve(curve, x.T @ (p - goal) + 1e-3 * (at - [2.0, 0.0])), -2, 2)
    return max(float(at[0]), 0.1), float(at[1])


def train(docs: DataFrame, labels: DataFrame, rows_per_label: int = 2000) -> QualityModel:
    """Count n-grams over all labelled texts; fit the weights on about ``rows_per_label`` of each label.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1).
    """
    ratios = log_count_ratios(labelled_rows(docs, labels))
    sample = labelled_sample(docs, labels, rows_per_label)
    return fit(sample["text"].tolist(), sample["label"].to_numpy(), ratios)


def score(docs: DataFrame, model: QualityModel, out: str = "score") -> DataFrame:
    """Add ``out`` to ``docs``: 0 to 1, higher for likelier good texts; null texts count as empty ones."""

    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([model.score(text) for text in batch], dtype=float)

    return docs.withColumn(out, F.pandas_udf(scores, "double")("text"))
