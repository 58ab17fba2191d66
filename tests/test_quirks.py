"""Edge cases of typing, cleaning, NULLs, NaN and re-registration."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from column_atlas import Atlas
from column_atlas.schema import clean_name


def test_kinds_of_every_type(spark):
    df = spark.sql(
        "SELECT DATE'2016-03-01' AS d, TIMESTAMP_NTZ'2016-03-01 01:02:03' AS ntz, "
        "TIMESTAMP'2016-03-01 01:02:03' AS ts, CAST(1.5 AS DECIMAL(10,2)) AS dec, "
        "array(1, 2) AS arr, map('a', 1) AS m, named_struct('x', 1) AS st, X'00' AS bin, "
        "true AS flag, 'x' AS s, CAST(1 AS TINYINT) AS b, 1.5F AS f"
    )
    atlas = Atlas(spark).register(df, "t")
    kinds = {r["col_name"]: r["kind"] for r in atlas.columns().collect()}
    assert kinds == {
        "d": "time", "ntz": "time", "ts": "time", "dec": "numeric", "arr": "other", "m": "other",
        "st": "other", "bin": "other", "flag": "boolean", "s": "string", "b": "numeric", "f": "numeric",
    }
    stats = {r["col_name"]: r for r in atlas.column_stats().collect()}
    assert stats["d"]["time_min"] == dt.datetime(2016, 3, 1)
    assert stats["ts"]["time_min"] == dt.datetime(2016, 3, 1, 1, 2, 3)
    assert stats["dec"]["num_min"] == 1.5
    assert stats["arr"]["num_min"] is None and stats["arr"]["null_count"] == 0


def test_all_null_columns_and_empty_tables(spark):
    df = spark.createDataFrame([(None, None, None), (None, None, None)], "x double, b boolean, t timestamp_ntz")
    atlas = Atlas(spark).register(df, "nulls").register(df.limit(0), "empty")
    stats = {(r["table_name"], r["col_name"]): r for r in atlas.column_stats().collect()}
    assert stats[("nulls", "x")]["null_count"] == 2
    assert stats[("nulls", "x")]["num_min"] is None
    assert stats[("empty", "t")]["row_count"] == 0
    assert atlas.similar_numeric_columns("nulls^x", 0).count() == 0
    assert atlas.columns_overlapping(-1e9, 1e9).count() == 0
    assert atlas.numeric_columns_within(-1e9, 1e9).count() == 0


def test_microseconds_and_zoned_times_in_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP'2016-03-01 00:00:00.123456 UTC' AS ts")
        (row,) = Atlas(spark).register(df, "t").column_stats().collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["time_min"] == dt.datetime(2016, 3, 1, 0, 0, 0, 123456)


def test_strings_are_kept_exactly(spark):
    values = [" a ", "a", "", None, "null", "007", "p^q", "two\nlines", "a"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    atlas = Atlas(spark).register(df, "t")
    got = {r["col_value"]: r["cnt"] for r in atlas.value_counts().collect()}
    assert got == {" a ": 1, "a": 2, "": 1, None: 1, "null": 1, "007": 1, "p^q": 1, "two\nlines": 1}
    dic = spark.createDataFrame([("a",), ("null",)], "v string")
    atlas.register(dic, "d")
    (row,) = atlas.match_category(["t^s"], "d^v").collect()
    assert (row["matched_values"], row["distinct_values"]) == (1, 6)


def test_same_named_columns_of_two_tables_are_counted_apart(spark):
    a = spark.createDataFrame([("BRONX",), ("QUEENS",)], "Borough string")
    b = spark.createDataFrame([("BRONX",)], "Borough string")
    atlas = Atlas(spark).register(a, "a").register(b, "b")
    got = {r["table_name"]: r["cardinality"] for r in atlas.cardinality(["a^Borough", "b^Borough"]).collect()}
    assert got == {"a": 2, "b": 1}


def test_name_cleaning(spark):
    assert clean_name("  Record.Date ") == "RecordDate"
    assert clean_name("`a b`") == "a b"
    assert clean_name("2008") == "2008"
    df = spark.createDataFrame([(1, 2, 3)], "` x.y ` int, `p^q` int, `2008` int")
    atlas = Atlas(spark).register(df, "t")
    assert [r["col_name"] for r in atlas.columns().orderBy("ordinal").collect()] == ["xy", "p^q", "2008"]
    assert {r["col_name"] for r in atlas.numeric_ranges(["t^p^q", "t^2008"]).collect()} == {"p^q", "2008"}
    clash = spark.createDataFrame([(1, 2)], "`a.b` int, ab int")
    with pytest.raises(ValueError, match="a.b"):
        Atlas(spark).register(clash, "t")
    with pytest.raises(ValueError):
        Atlas(spark).register(clash, "bad-name")


def test_nan_infinity_and_large_integers(spark):
    df = spark.createDataFrame(
        [(float("nan"), 2**53 + 1), (1.0, 0), (float("inf"), None)], "x double, n bigint"
    )
    atlas = Atlas(spark).register(df, "t")
    stats = {r["col_name"]: r for r in atlas._stats_all().collect()}
    assert stats["x"]["num_min"] == 1.0 and stats["x"]["num_max"] == float("inf")
    assert stats["x"]["nan_count"] == 1 and stats["x"]["null_count"] == 0
    assert stats["n"]["num_max"] == float(2**53)
    assert atlas.similar_numeric_columns("t^x", 0).count() == 0
    only_nan = spark.createDataFrame([(float("nan"),), (None,)], "x double")
    const = Atlas(spark).register(only_nan, "u").constant_columns().collect()
    assert [(r["col_name"], r["all_null"]) for r in const] == [("x", False)]


def test_tables_with_only_strings_or_no_strings(spark):
    atlas = Atlas(spark)
    atlas.register(spark.createDataFrame([("a",)], "s string"), "strings")
    atlas.register(spark.createDataFrame([(1,)], "n int"), "numbers")
    assert atlas.value_counts(tables=["numbers"]).count() == 0
    assert atlas.numeric_ranges(["strings^s"]).count() == 0
    assert atlas.cardinality(["numbers^n"]).count() == 0
    assert atlas.column_stats().count() == 2


def test_registering_twice_and_refreshing_with_no_rows(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "s string, n int")
    atlas = Atlas(spark, scratch)
    atlas.register(df, "t").register(df, "t")
    assert atlas.numeric_columns_within(0, 10).count() == 1
    assert atlas.value_counts().count() == 2
    atlas.register(df.limit(0), "t")
    assert atlas.column_stats().where("row_count = 2").count() == 2
    atlas.register(df.limit(0), "t", refresh=True)
    assert atlas.column_stats().where("row_count = 0").count() == 2
    assert atlas.value_counts().count() == 0
    again = Atlas(spark, scratch)
    assert [tuple(r) for r in again.attach(["t"]).collect()] == [("t", True, 2)]
    assert again.value_counts().count() == 0


def test_attach_reads_no_table_data(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "s string, n int")
    Atlas(spark, scratch).register(df, "t")
    fresh = Atlas(spark, scratch)
    rows = {r["table_name"]: (r["attached"], r["n_columns"]) for r in fresh.attach(["t", "t", "nope"]).collect()}
    assert rows == {"t": (True, 2), "nope": (False, None)}
    files = fresh.numeric_columns_within(0, 10).inputFiles()
    assert files and all("/column_stats/table_name=t/" in f for f in files)
    assert fresh.tables == ["t"]
    with pytest.raises(LookupError):
        fresh.frame("t")


def test_half_written_profile_is_redone(spark, scratch):
    from column_atlas.operators.profile import column_stats_plan, value_counts_plan
    from column_atlas.schema import describe_columns

    df = spark.createDataFrame([("a", 1)], "s string, n int")
    vc = value_counts_plan(df, "t").withColumn("profile_id", F.lit("broken"))
    vc.write.partitionBy("table_name", "profile_id").parquet(f"{scratch}/value_counts")
    atlas = Atlas(spark, scratch)
    assert atlas.store.lookup(["t"]) == {}
    atlas.register(df, "t")
    assert atlas.value_counts().count() == 1
    assert column_stats_plan(df, "t").count() == len(describe_columns(df.schema))


def test_decimal_bounds(spark):
    df = spark.createDataFrame([(decimal.Decimal("1.25"),), (decimal.Decimal("-3"),)], "d decimal(10,2)")
    (row,) = Atlas(spark).register(df, "t").numeric_ranges(["t^d"]).collect()
    assert (row["num_min"], row["num_max"]) == (-3.0, 1.25)
