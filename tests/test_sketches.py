"""Approximate jobs held to their stated error bounds against exact answers."""

import pytest
from pyspark.sql import functions as F

from column_atlas.plans import sketches
from column_atlas.plans.common import CITY_TABLES, collection


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_approx_cardinality_bounds(spark, folder):
    exact = {}
    nulls = {}
    for r in collection(spark, folder, CITY_TABLES).value_counts().groupBy("table_name", "col_name").agg(
        F.count("col_value").alias("n"), F.max(F.col("col_value").isNull().cast("int")).alias("has_null")
    ).collect():
        exact[(r["table_name"], r["col_name"])] = r["n"]
        nulls[(r["table_name"], r["col_name"])] = bool(r["has_null"])
    got = {(r["table_name"], r["col_name"]): r for r in sketches.approx_cardinality(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        est = got[key]["approx_distinct"]
        if n <= 100:
            assert est == n, key
        else:
            assert abs(est - n) <= 0.05 * n, key
        assert got[key]["has_null"] == nulls[key], key


def test_approx_frequent_values_bounds(spark, folder):
    atlas = collection(spark, folder, ["parking_tickets"])
    n = atlas.frame("parking_tickets").count()
    truth = {(r["col_name"], r["col_value"]): r["cnt"] for r in atlas.value_counts().collect()}
    got = {(r["col_name"], r["col_value"]): r["est_cnt"] for r in sketches.approx_frequent_values(spark, folder).collect()}
    for key, cnt in truth.items():
        if cnt >= 0.01 * n:
            assert key in got, key
        if cnt < 0.009 * n:
            assert key not in got, key
    for key, est in got.items():
        assert abs(est - truth[key]) <= 0.001 * n, key


def test_approx_joinable_bounds(spark, folder):
    atlas = collection(spark, folder, CITY_TABLES)
    exact = {}
    for r in atlas.joinable_columns().collect():
        union = r["left_distinct"] + r["right_distinct"] - r["n_shared"]
        exact[(r["left_table"], r["left_col"], r["right_table"], r["right_col"])] = r["n_shared"] / union
    got = {
        (r["left_table"], r["left_col"], r["right_table"], r["right_col"]): r["est_jaccard"]
        for r in sketches.approx_joinable_columns(spark, folder).collect()
    }
    for key, j in exact.items():
        if j >= 0.5:
            assert key in got, key
    for key, est in got.items():
        j = exact.get(key, 0.0)
        assert j >= 0.4, key
        assert abs(est - j) <= 0.05, key


def test_heavy_hitters_fold_small_batches(spark):
    from collections import Counter

    from column_atlas.operators.sketches import heavy_hitters

    # Skewed values with NULLs, spread over several partitions and many small Arrow batches.
    rows = []
    for i in range(3000):
        a = "hot" if i % 3 == 0 else ("warm" if i % 7 == 0 else (None if i % 11 == 0 else f"a{i % 97}"))
        b = "x" if i % 2 == 0 else f"b{i}"
        rows.append((a, b))
    df = spark.createDataFrame(rows, "a string, b string").repartition(5)
    k, share = 4, 0.1
    n = len(rows)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "37")
    try:
        got = {(r["col_name"], r["col_value"]): r["est_cnt"] for r in heavy_hitters(df, "t", share, k).collect()}
    finally:
        spark.conf.set(key, old)
    for col, idx in (("a", 0), ("b", 1)):
        truth = Counter(r[idx] for r in rows)
        for value, cnt in truth.items():
            if cnt >= share * n:
                assert (col, value) in got, (col, value)
        for (c, value), est in got.items():
            if c == col:
                assert est <= truth[value]
                assert truth[value] - est <= n / (k + 1)
                assert est >= (share - 1 / (k + 1)) * n
