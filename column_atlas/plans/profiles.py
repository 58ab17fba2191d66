"""Profiling jobs: statistics, value counts and kinds of the collection's columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from column_atlas.plans.common import CITY_TABLES, collection, saved_collection
from column_atlas.schema import BOOLEAN, NUMERIC, STATS_COLUMNS, TIME, clean_columns, clean_name
from column_atlas.sources.files import read_table


def register_table(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the ticket table into a fresh store and return its saved statistics."""
    atlas = saved_collection(spark, folder, ["parking_tickets"], "register-table")
    return atlas.column_stats()


def wide_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the wide enrolment table (one column per year) into a fresh store."""
    atlas = saved_collection(spark, folder, ["school_enrollment"], "wide-table")
    return atlas.column_stats()


def column_stats_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every column of the eight city tables."""
    return collection(spark, folder, CITY_TABLES).column_stats()


def value_counts_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Exact value counts of every string column of the eight city tables."""
    return collection(spark, folder, CITY_TABLES).value_counts()


def string_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact histogram of every string column of the complaint table."""
    return collection(spark, folder, ["service_requests"]).value_counts()


def _profile_of(spark, folder, tables, kinds, columns) -> DataFrame:
    atlas = collection(spark, folder, tables)
    return atlas._stats_all(kinds=kinds).select(*columns)


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, NULL count and bounds of the numeric columns of two tables."""
    return _profile_of(
        spark, folder, ["open_violations", "school_enrollment"], [NUMERIC],
        ["table_name", "col_name", "row_count", "null_count", "num_min", "num_max"],
    )


def boolean_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, NULL count and whether false (0.0) and true (1.0) occur, per boolean column."""
    return _profile_of(
        spark, folder, ["parking_tickets", "open_violations", "school_enrollment"], [BOOLEAN],
        ["table_name", "col_name", "row_count", "null_count", "num_min", "num_max"],
    )


def time_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, NULL count, earliest and latest value of every time column of four tables."""
    return _profile_of(
        spark, folder,
        ["parking_tickets", "service_requests", "restaurant_inspections", "dataset_catalog"],
        [TIME],
        ["table_name", "col_name", "row_count", "null_count", "time_min", "time_max"],
    )


def classify_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the collection with its ordinal, Spark type and kind."""
    return collection(spark, folder, CITY_TABLES).columns()


def columns_of_kind(spark: SparkSession, folder: str) -> DataFrame:
    """The collection's columns of the requested kind 'Timestamp' (the time kind)."""
    return collection(spark, folder, CITY_TABLES).columns_of_kind("Timestamp")


def clean_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """How raw header names of two tables become the collection's column names."""
    rows = []
    for name in ["restaurant_inspections", "school_enrollment"]:
        df = read_table(spark, folder, name)
        clean_columns(df)
        rows += [(name, i + 1, raw, clean_name(raw)) for i, raw in enumerate(df.columns)]
    return spark.createDataFrame(rows, "table_name string, ordinal int, raw_name string, clean_name string")


def collection_kind_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: row count and number of columns of each kind."""
    return collection(spark, folder, CITY_TABLES).kind_summary()


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count of every column of two tables, whatever its type."""
    return collection(spark, folder, ["open_violations", "service_requests"]).null_counts()


def null_heavy_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns where at least half the rows are NULL."""
    return collection(spark, folder, CITY_TABLES).null_heavy_columns(0.5)


def constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Scalar columns that are all NULL or hold one distinct non-NULL value."""
    return collection(spark, folder, CITY_TABLES).constant_columns()


def column_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct counts of every scalar column and whether it could be a key."""
    return collection(spark, folder, CITY_TABLES).column_uniqueness()


def collection_report(spark: SparkSession, folder: str) -> DataFrame:
    """One overview row per column: kind, NULLs, distinct strings and bounds."""
    return collection(spark, folder, CITY_TABLES).collection_report()


