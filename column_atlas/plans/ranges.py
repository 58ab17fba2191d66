"""Range discovery jobs: columns whose value ranges lie in or resemble a range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from column_atlas.atlas import Atlas
from column_atlas.plans.common import CITY_TABLES, ORDER_TABLES, collection, saved_collection


def acctbal_similar_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric columns of the order tables whose range resembles customer account balances."""
    atlas = collection(spark, folder, ORDER_TABLES)
    return atlas.similar_numeric_columns("customer^c_acctbal", 0.1)


def similar_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the city collection ranked by range overlap with complaint latitudes."""
    atlas = collection(spark, folder, CITY_TABLES)
    return atlas.similar_numeric_columns("service_requests^latitude", 0.01)


def latitude_lookalike_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Columns whose range resembles the inspections' latitude, with their bounds."""
    atlas = collection(spark, folder, CITY_TABLES)
    hits = atlas.similar_numeric_columns("restaurant_inspections^latitude", 0.001)
    bounds = atlas.numeric_ranges_all()
    return hits.join(bounds, ["table_name", "col_name"]).select(
        "table_name", "col_name", "iou", "num_min", "num_max"
    )


def columns_overlapping(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric columns scoring IoU above 0.1 against the interval [1, 50]."""
    return collection(spark, folder, CITY_TABLES).columns_overlapping(1, 50, 0.1)


def numeric_columns_within(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric and boolean columns whose whole range lies strictly inside (0, 100000)."""
    return collection(spark, folder, CITY_TABLES).numeric_columns_within(0, 100000)


def longitude_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns that could hold the city's longitudes: every value strictly inside (-76, -70)."""
    return collection(spark, folder, CITY_TABLES).numeric_columns_within(-76, -70)


def time_columns_within(spark: SparkSession, folder: str) -> DataFrame:
    """Time columns whose values lie strictly inside 1994-01-01 .. 2018-05-01."""
    return collection(spark, folder, CITY_TABLES).time_columns_within(
        dt.datetime(1994, 1, 1), dt.datetime(2018, 5, 1)
    )


def numeric_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bounds of a few named columns; non-numeric and unknown names are skipped."""
    atlas = collection(spark, folder, ["parking_tickets", "open_violations", "school_enrollment"])
    return atlas.numeric_ranges(
        [
            "parking_tickets^violation_location",
            "parking_tickets^violation_precinct",
            "open_violations^reduction_amount",
            "open_violations^amount_due",
            "open_violations^interest_amount",
            "school_enrollment^y2020",
            "parking_tickets^plate_id",
            "parking_tickets^no_such_column",
            "open_violations^amount_due",
        ]
    )


def time_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest values of named time columns; text dates are skipped."""
    atlas = collection(spark, folder, ["parking_tickets", "service_requests", "restaurant_inspections"])
    return atlas.time_ranges(
        [
            "parking_tickets^issue_date",
            "service_requests^created_date",
            "service_requests^closed_date",
            "restaurant_inspections^inspection_date",
            "restaurant_inspections^record_date",
            "open_violations^issue_date",
        ]
    )


def similar_numeric_all_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of numeric columns in the collection whose ranges score IoU above 0.5."""
    return collection(spark, folder, CITY_TABLES).similar_numeric_pairs(0.5)


def query_saved_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """A range search answered in a new collection from saved profiles alone.

    The eight tables are profiled into a fresh store; a second Atlas over
    the same store attaches them by name and searches without reading any
    table data.
    """
    first = saved_collection(spark, folder, CITY_TABLES, "saved-profiles")
    fresh = Atlas(spark, first.store.root)
    fresh.attach(CITY_TABLES)
    return fresh.numeric_columns_within(-1000000, 10000000)


__all__ = [
    "acctbal_similar_columns",
    "columns_overlapping",
    "latitude_lookalike_ranges",
    "longitude_columns",
    "numeric_columns_within",
    "numeric_ranges",
    "query_saved_profiles",
    "similar_numeric_all_pairs",
    "similar_numeric_columns",
    "time_columns_within",
    "time_ranges",
]
