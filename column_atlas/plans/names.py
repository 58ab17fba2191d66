"""Column-name discovery jobs over the collection's column names and a lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from column_atlas.operators.ranges import bounded
from column_atlas.functions import interval_iou, interval_overlap
from column_atlas.operators.values import value_sets
from column_atlas.plans.common import CITY_TABLES, collection, lexicon
from column_atlas.schema import STRING


def match_names(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the open-violation and ticket tables whose names share a word sense."""
    atlas = collection(spark, folder, ["open_violations", "parking_tickets"])
    return atlas.match_names("open_violations", "parking_tickets", lexicon(spark, folder))


def graded_name_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Open-violation and ticket column names scored by path similarity above one half.

    Senses and any hypernym edges come from the lexicon; a path must have
    no edge to score above one half, so the pairs are those sharing a sense.
    """
    atlas = collection(spark, folder, ["open_violations", "parking_tickets"])
    return atlas.graded_match_names("open_violations", "parking_tickets", lexicon(spark, folder), threshold=0.5)


def search_names(spark: SparkSession, folder: str) -> DataFrame:
    """Columns whose names hold a word with the sense of 'province'."""
    atlas = collection(spark, folder, CITY_TABLES)
    return atlas.search_names("province", lexicon(spark, folder))


def column_name_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every column name's tokens with their first word sense."""
    atlas = collection(spark, folder, CITY_TABLES)
    return atlas.column_name_index(lexicon(spark, folder))


def same_name_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of different tables whose names are equal apart from case."""
    return collection(spark, folder, CITY_TABLES).same_name_columns()


def soundex_name_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Column names of different tables that sound alike or differ by at most two edits."""
    return collection(spark, folder, CITY_TABLES).soundex_name_pairs(max_edits=2)


def schema_correspondences(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate column correspondences of two tables from senses, shared values and ranges."""
    left, right = "open_violations", "parking_tickets"
    atlas = collection(spark, folder, [left, right])
    names = atlas.match_names(left, right, lexicon(spark, folder)).select(
        "left_col", "right_col", F.lit(True).alias("name_match")
    )
    lvals = value_sets(atlas.value_counts(tables=[left])).select(
        F.col("col_name").alias("left_col"), "col_value"
    )
    rvals = value_sets(atlas.value_counts(tables=[right])).select(
        F.col("col_name").alias("right_col"), "col_value"
    )
    shared = lvals.join(rvals, "col_value").groupBy("left_col", "right_col").agg(
        F.count(F.lit(1)).alias("shared_values")
    )
    stats = bounded(atlas._stats_all(kinds=["numeric", "boolean"]))
    ls = stats.where(F.col("table_name") == left).select(
        F.col("col_name").alias("left_col"), F.col("num_min").alias("a"), F.col("num_max").alias("b")
    )
    rs = stats.where(F.col("table_name") == right).select(
        F.col("col_name").alias("right_col"), F.col("num_min").alias("c"), F.col("num_max").alias("d")
    )
    a, b, c, d = F.col("a"), F.col("b"), F.col("c"), F.col("d")
    ranges = (
        ls.join(F.broadcast(rs), interval_overlap(a, b, c, d) > 0)
        .select("left_col", "right_col", interval_iou(a, b, c, d).alias("iou"))
    )
    lcols = atlas.columns([left]).select(F.col("col_name").alias("left_col"), F.col("kind").alias("lk"))
    rcols = atlas.columns([right]).select(F.col("col_name").alias("right_col"), F.col("kind").alias("rk"))
    keys = (
        names.select("left_col", "right_col")
        .unionByName(shared.select("left_col", "right_col"))
        .unionByName(ranges.select("left_col", "right_col"))
        .distinct()
    )
    out = (
        keys.join(names, ["left_col", "right_col"], "left")
        .join(shared, ["left_col", "right_col"], "left")
        .join(ranges, ["left_col", "right_col"], "left")
        .join(lcols, "left_col")
        .join(rcols, "right_col")
    )
    both_strings = (F.col("lk") == STRING) & (F.col("rk") == STRING)
    return out.select(
        "left_col",
        "right_col",
        F.coalesce("name_match", F.lit(False)).alias("name_match"),
        F.when(both_strings, F.coalesce("shared_values", F.lit(0))).cast("long").alias("shared_values"),
        "iou",
    ).where(F.col("name_match") | (F.col("shared_values") > 0) | F.col("iou").isNotNull())
