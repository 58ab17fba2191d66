"""Joins that no frequent key can slow down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SHARE = 1000  # a key of more than one in so many rows is frequent, so there are always fewer frequent keys than this
_FEW = 100  # rows of a key that one task takes in any case


def look_up(rows: DataFrame, table: DataFrame, key: str, total: int) -> DataFrame:
    """Inner join of ``rows``, of which there are about ``total``, with ``table``, which holds a ``key`` at most once.

    Rows with a frequent key stay where they are, and the few rows of ``table``
    that they need are sent to them; all other rows are shuffled.  Both inputs are
    read more than once, so they should be stored.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("_rows"))
    frequent = F.broadcast(counts.where(F.col("_rows") > max(_FEW, total // _SHARE)).select(key))
    usual = rows.join(frequent, key, "left_anti").join(table, key)
    return usual.unionByName(rows.join(F.broadcast(table.join(frequent, key)), key))
