"""Bounded samples of labelled documents for fitting a model."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from column_atlas.llm.storage import likely_owners


def agreed_labels(labels: DataFrame) -> DataFrame:
    """``doc_id, label`` of documents with one label; null or contradicting labels are left out."""
    return (
        labels.where(F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("_other"))
        .where(F.col("label") == F.col("_other"))
        .drop("_other")
    )


def labelled_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, label`` of all documents that ``agreed_labels`` holds.

    Labels grow with the documents, so they are never broadcast; only texts
    that are likely to have a label are shuffled.
    """
    known = agreed_labels(labels)
    texts = likely_owners(docs, known.select(F.col("doc_id").alias("owner")))
    return texts.join(known.hint("shuffle_hash"), "doc_id").select("text", "label")


def thin(rows: DataFrame, per_label: int, key: str) -> DataFrame:
    """About ``per_label`` rows of each label, all where there are fewer, and ``label_rows``, the number before.

    Rows are chosen by a hash of ``key``, so the choice does not depend on
    partitions or on the order of rows.
    """
    sizes = rows.groupBy("label").agg(F.count("*").alias("label_rows"))  # one row for each class
    draw = F.pmod(F.xxhash64(key, F.lit(11)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.lit(float(per_label)) / F.col("label_rows")
    return rows.join(F.broadcast(sizes), "label").where(draw < share)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> pd.DataFrame:
    """Whole texts of about ``per_label`` documents of each label, on the driver in a fixed order."""
    chosen = thin(agreed_labels(labels), per_label, "doc_id")
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", "label_rows")
    return found.toPandas().sort_values(["text", "label"], na_position="first", ignore_index=True)
