"""Groups and pairs of columns, compared with plain Python over the tables' values."""

import pytest

from column_atlas.plans import names, values
from column_atlas.plans.common import CITY_TABLES
from column_atlas.schema import clean_name

from helpers import assert_same_rows, duckdb_over


def columns_of(con, table):
    """Raw name and type of each column."""
    return [(row[0], row[1]) for row in con.sql(f"DESCRIBE {table}").fetchall()]


def text_values(con, table):
    """The set of values, NULL left out, of each text column."""
    return {
        clean_name(raw): {x for (x,) in con.sql(f'SELECT DISTINCT "{raw}" FROM {table} WHERE "{raw}" IS NOT NULL').fetchall()}
        for raw, kind in columns_of(con, table)
        if kind == "VARCHAR"
    }


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_columns_are_clustered_by_shared_values(spark, data_root, size):
    con = duckdb_over(f"{data_root}/{size}")
    held = {f"{t}^{c}": v for t in CITY_TABLES for c, v in text_values(con, t).items()}
    cluster = {name: name for name in held}
    for a in held:
        for b in held:
            shared = len(held[a] & held[b])
            if a < b and shared and 2 * shared >= min(len(held[a]), len(held[b])):
                old, new = max(cluster[a], cluster[b]), min(cluster[a], cluster[b])
                cluster = {name: new if c == old else c for name, c in cluster.items()}
    sizes = list(cluster.values())
    want = [(*name.split("^", 1), c, sizes.count(c)) for name, c in cluster.items()]
    assert_same_rows(values.column_value_clusters(spark, f"{data_root}/{size}"), want)
