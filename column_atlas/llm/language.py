"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from column_atlas.llm.sampling import thin

_BUCKETS = 4096
UNDETERMINED = "und"


def ngram_counts(text: str | None) -> np.ndarray:
    """Counts of the byte trigrams of the lower-cased text by bucket."""
    signs = np.frombuffer(f" {text or ''} ".lower().encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    if len(signs) < 3:
        return np.zeros(_BUCKETS, np.float32)
    code = (signs[:-2] << np.uint32(16)) | (signs[1:-1] << np.uint32(8)) | signs[2:]
    code = ((code * np.uint32(0x9E3779B1)) >> np.uint32(20)).astype(np.int64)
    return np.bincount(code, minlength=_BUCKETS).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(rows, axis=-1, keepdims=True)
    return rows / np.where(size == 0, 1, size)


@dataclass
class LanguageModel:
    """Unit centroids with their languages, and the least cosine that each accepts."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    least: np.ndarray

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """``lang_pred, score, rejected`` of each text."""
        if not len(self.languages):
            return pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "rejected": True}, index=range(len(texts)))
        rows = unit(np.log1p(np.stack([ngram_counts(text) for text in texts])) * self.idf)
        near = rows @ self.centroids.T
        best = near.argmax(axis=1)
        score = np.clip(near[np.arange(len(best)), best].astype(float), 0, 1)
        letters = np.array([any(map(str.isalpha, text or "")) for text in texts], bool)
        return pd.DataFrame(
            {
                "lang_pred": np.where(letters, self.languages[best], UNDETERMINED),
                "score": np.where(letters, score, 0.0),
                "rejected": ~letters | (score < self.least[best]),
            }
        )


def clusters(rows: np.ndarray, count: int, rounds: int = 10, seed: int = 7) -> np.ndarray:
    """Unit centres of a spherical k-means over unit rows."""
    centres = rows[np.random.default_rng(seed).permutation(len(rows))[:count]]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = unit(np.stack([rows[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)]))
    return centres


def train(
    rows: DataFrame, rows_per_language: int = 800, centroids_per_language: int = 4, margin: float = 0.3
) -> LanguageModel:
    """Fit centroids on about ``rows_per_language`` different whole texts of each ``label`` in ``rows (text, label)``.

    Each language is fitted in its own task; the driver gets only document
    frequencies and centroids.  A language accepts texts down to ``margin``
    times the cosine that nine tenths of its texts reach with centroids fitted
    on others, so that short and unusual texts of a known language pass, but
    single odd texts do not lower the limit.  Null labels, null texts and texts
    without a letter are left out.
    """
    known = rows.where(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    marked = known.select("text", "label", F.xxhash64("text").alias("mark"))
    chosen = thin(marked.select("label", "mark").distinct(), rows_per_language, "mark").select("label", "mark")
    sample = marked.join(F.broadcast(chosen), ["label", "mark"]).select("text", "label").distinct()

    def spread(key: tuple, texts: pd.DataFrame) -> pd.DataFrame:
        held = sum((ngram_counts(text) > 0).astype(np.int64) for text in texts["text"])
        return pd.DataFrame({"texts": [len(texts)], "held": [held]})

    found = sample.groupBy("label").applyInPandas(spread, "texts long, held array<long>").toPandas()
    if found.empty:
        none = np.zeros((0, _BUCKETS), np.float32)
        return LanguageModel(np.ones(_BUCKETS, np.float32), none, np.array([], object), np.zeros(0))
    idf = np.log((1 + found["texts"].sum()) / (1 + np.sum(found["held"].tolist(), axis=0))).astype(np.float32) + 0.1

    def centre(key: tuple, texts: pd.DataFrame) -> pd.DataFrame:
        texts = texts.sort_values("text")
        vectors = unit(np.log1p(np.stack([ngram_counts(text) for text in texts["text"]])) * idf)
        centres = clusters(vectors, centroids_per_language)
        mixed = vectors[np.random.default_rng(7).permutation(len(vectors))]
        fitted, others = mixed[: (len(mixed) + 1) // 2], mixed[len(mixed) // 2 :]  # one text alone is on both sides
        reached = (others @ clusters(fitted, centroids_per_language).T).max(axis=1)
        return pd.DataFrame({"label": key[0], "centre": list(centres), "least": float(np.quantile(reached, 0.1))})

    fitted = sample.groupBy("label").applyInPandas(centre, "label string, centre array<float>, least double").toPandas()
    fitted = fitted.sort_values("label", kind="stable", ignore_index=True)
    return LanguageModel(
        idf,
        np.stack(fitted["centre"]).astype(np.float32),
        fitted["label"].to_numpy(object),
        margin * fitted["least"].to_numpy(float),
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred, score, rejected`` to ``docs``, replacing columns of these names.

    ``lang_pred`` is the nearest centroid's language; null texts and texts
    without a letter are ``und`` with score 0 and rejected.  ``rejected`` also
    marks texts farther from every centroid than the nearest one's language accepts.
    """

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            blocks = [model.predict(texts.iloc[at : at + 512].tolist()) for at in range(0, len(texts), 512)]
            yield pd.concat(blocks, ignore_index=True) if blocks else model.predict([""]).iloc[:0]

    found = F.pandas_udf(predict, "lang_pred string, score double, rejected boolean")
    return (
        docs.withColumn("__found", found("text"))
        .withColumns({c: F.col(f"__found.{c}") for c in ("lang_pred", "score", "rejected")})
        .drop("__found")
    )
