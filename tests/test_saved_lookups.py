"""Saved profiles answer references without attaching, once per name, and keep the data at hand."""

import pytest

from column_atlas import Atlas
from column_atlas.operators.names import path_edge_bound


@pytest.fixture()
def towns(spark):
    return spark.createDataFrame([("Ayton", 1), ("Beford", 5), ("Ayton", 9)], "City string, size int")


def test_references_reach_tables_that_are_saved_but_not_attached(spark, scratch, towns):
    Atlas(spark, scratch + "/store").register(towns, "towns")
    fresh = Atlas(spark, scratch + "/store")
    assert [r["cardinality"] for r in fresh.cardinality(["towns^City"]).collect()] == [2]
    assert fresh.numeric_ranges(["towns^size"]).count() == 1
    assert fresh.numeric_columns_within(0, 100).count() == 0 and fresh.tables == []


def test_a_name_given_twice_is_saved_once_and_its_frame_stays(spark, scratch, towns):
    atlas = Atlas(spark, scratch + "/store")
    assert atlas.register_many([("towns", towns.limit(1)), ("towns", towns)]) == ["towns"]
    assert atlas.column_stats().count() == 2
    assert atlas.frame("towns").count() == spark.sql("SELECT * FROM towns").count() == 3


def test_dictionaries_with_one_column_name_stay_apart(spark, towns):
    atlas = Atlas(spark).register(towns, "t").register(towns, "d1").register(towns.limit(1), "d2")
    rows = atlas.match_categories(["t^City"], ["d1^City", "d2^City"]).collect()
    assert len(rows) == len({tuple(r) for r in rows}) and "d1^City" in str(rows)


def test_a_threshold_of_zero_is_refused():
    with pytest.raises(ValueError):
        path_edge_bound(0)
