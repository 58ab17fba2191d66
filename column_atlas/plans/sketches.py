"""Approximate profiling jobs for columns too large to count exactly."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from column_atlas.operators.sketches import approx_distinct, heavy_hitters, sketch_jaccard
from column_atlas.plans.common import CITY_TABLES, collection


def approx_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-NULL values of every string column, exact up to 16384 values.

    One scan of each table; the relative error of larger columns is about 0.8%.
    """
    atlas = collection(spark, folder, CITY_TABLES)
    found = reduce(DataFrame.unionByName, (approx_distinct(atlas.frame(name), name, 14) for name in atlas.tables))
    return found.withColumn("approx_distinct", F.col("approx_distinct").cast("double"))


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values holding at least 1% of the ticket rows per string column, counts within 0.1%."""
    atlas = collection(spark, folder, ["parking_tickets"])
    return heavy_hitters(atlas.frame("parking_tickets"), "parking_tickets", 0.01, 2000)


def approx_joinable_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Column pairs of the collection whose value sets are likely similar (Jaccard about 0.5 or more).

    Bottom-k sketches with k = 4096 give a standard error below 0.008, so
    pairs are kept from an estimate of 0.45, halfway between the similarity
    that must be found (0.5) and the one that must not (0.4).
    """
    atlas = collection(spark, folder, CITY_TABLES)
    return sketch_jaccard(atlas.value_counts(), 4096, 0.45)
