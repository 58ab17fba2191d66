"""Overviews compare values as stored, and saved versions do not depend on clocks."""

import datetime as dt
from itertools import combinations
from types import SimpleNamespace

import pytest

from column_atlas import Atlas
from column_atlas.operators import sketches
from column_atlas.operators.values import duplicate_columns
from column_atlas.sources import store as stores


def test_neighbouring_large_numbers_are_not_constant(spark):
    rows = spark.sql(
        "SELECT * FROM VALUES (9007199254740992L, 0.1234567890123456789BD, 7), "
        "(9007199254740993L, 0.1234567890123456788BD, 7) AS t(large, exact, same)"
    )
    found = Atlas(spark).register(rows, "numbers").constant_columns().collect()
    assert [r["col_name"] for r in found] == ["same"]


def test_instants_an_hour_apart_stay_distinct_when_summer_time_ends(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.sql("SELECT timestamp_seconds(s) AS at FROM VALUES (1730611800L), (1730615400L) AS t(s)")
        found = Atlas(spark).register(rows, "clock").column_uniqueness().collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r["distinct_count"], r["is_key"]) for r in found] == [(2, True)]


@pytest.mark.parametrize("k", [1, 50, 3000])
def test_sketches_hold_the_least_hashes_of_large_and_small_columns(spark, k):
    counts = spark.range(5000).selectExpr(
        "'t' AS table_name", "if(id < 4990, 'large', 'small') AS col_name", "string(id) AS col_value", "1L AS cnt"
    )
    hashes = counts.selectExpr("col_name", "xxhash64(col_value) AS h").collect()
    found = [(r["col_name"], r["h"]) for r in sketches.bottom_k_sketches(counts.repartition(7), k).collect()]
    wanted = [(c, h) for c in ("large", "small") for h in sorted(r["h"] for r in hashes if r["col_name"] == c)[:k]]
    assert sorted(found) == sorted(wanted)


def test_only_columns_with_equal_values_are_duplicates(spark):
    columns = {"a": "xyz", "b": "zyx", "c": "xy", "d": "xyzw", "e": "yxz", "f": "", "g": "", "h": "yx"}
    rows = [("t", name, value, 1) for name, values in columns.items() for value in [*values, None]]
    counts = spark.createDataFrame(rows, "table_name string, col_name string, col_value string, cnt long")
    found = {(r["left_col"], r["right_col"], r["n_values"]) for r in duplicate_columns(counts).collect()}
    same = {(a, b, len(columns[a])) for a, b in combinations(columns, 2) if columns[a] and set(columns[a]) == set(columns[b])}
    assert found == same


def test_a_refresh_by_a_slow_clock_still_counts(spark, scratch, monkeypatch):
    class Slow:
        @staticmethod
        def now(tz):
            return dt.datetime(2001, 1, 1, tzinfo=tz)

    atlas = Atlas(spark, scratch + "/store").register(spark.range(3), "numbers")
    monkeypatch.setattr(stores, "dt", SimpleNamespace(datetime=Slow, timezone=dt.timezone))
    atlas.register(spark.range(8), "numbers", refresh=True)
    fresh = Atlas(spark, scratch + "/store")
    fresh.attach(["numbers"])
    assert [r["row_count"] for r in fresh.column_stats().collect()] == [8]
