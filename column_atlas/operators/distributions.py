"""How the numbers of a column are distributed: moments and mergeable quantile sketches.

One aggregate per table builds a KLL sketch of each numeric column next to
its count, mean and sum of squared deviations.  Sketches of parts of a table
merge into that of the whole, and one scan serves every later question about
percentiles or about how alike two columns are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from column_atlas.operators.pairs import pairs_sharing
from column_atlas.operators.profile import sql_string
from column_atlas.schema import KEY, NUMERIC, kind_of, quote
from column_atlas.session import checkpoint_root

LABEL = "distributions"

SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("col_name", T.StringType()),
        T.StructField("n_values", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("squares", T.DoubleType()),
        T.StructField("sketch", T.BinaryType()),
    ]
)

# Ranks are then off by less than 0.0025 in 99 of 100 cases; a sketch takes some 50 kB.
SKETCH_SIZE = 2000

# Columns are compared by so many steps of their distributions.
STEPS = 500

PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def finite_double(column: str) -> str:
    """SQL of a numeric column as double, NULL where it is NaN or infinite."""
    value = f"CAST({quote(column)} AS DOUBLE)"
    return f"CASE WHEN abs({value}) < CAST('Infinity' AS DOUBLE) THEN {value} END"


def number_sketches(df: DataFrame, table_name: str, size: int = SKETCH_SIZE) -> DataFrame:
    """One row per numeric column: count, mean, squared deviations and quantile sketch of its finite values."""
    columns = [f.name for f in df.schema.fields if kind_of(f.dataType) == NUMERIC]
    if not columns:
        return df.sparkSession.createDataFrame([], SCHEMA)
    narrow = df.selectExpr(*[f"{finite_double(c)} AS v{i}" for i, c in enumerate(columns)])
    aggs, rows = [], []
    for i, c in enumerate(columns):
        aggs += [
            f"count(v{i}) AS n{i}",
            f"avg(v{i}) AS m{i}",
            f"var_pop(v{i}) * count(v{i}) AS s{i}",
            f"kll_sketch_agg_double(v{i}, {int(size)}) AS k{i}",
        ]
        rows.append(
            f"named_struct('table_name', {sql_string(table_name)}, 'col_name', {sql_string(c)}, "
            f"'n_values', n{i}, 'mean', m{i}, 'squares', s{i}, 'sketch', k{i})"
        )
    return narrow.selectExpr(*aggs).selectExpr(f"inline(array({', '.join(rows)}))")


def merge_sketches(parts: DataFrame) -> DataFrame:
    """Sketches of whole columns from those of their parts, such as one delivery after another."""
    held = parts.where("n_values > 0")
    total = F.sum("n_values")
    mean = F.sum(F.col("mean") * F.col("n_values")) / total
    # Squared deviations from the common mean: those within the parts and those between them.
    between = F.sum(F.col("mean") * F.col("mean") * F.col("n_values")) - mean * mean * total
    merged = held.groupBy(*KEY).agg(
        total.alias("n_values"),
        mean.alias("mean"),
        (F.sum("squares") + F.greatest(between, F.lit(0.0))).alias("squares"),
        F.kll_merge_agg_double("sketch").alias("sketch"),
    )
    empty = parts.groupBy(*KEY).agg(F.max("n_values").alias("n_values")).where("n_values = 0")
    return merged.unionByName(empty, allowMissingColumns=True)


def describe(sketches: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation and percentiles; all but the count NULL without values."""
    held = F.col("n_values") > 0
    return sketches.select(
        *KEY,
        "n_values",
        "mean",
        F.when(F.col("n_values") > 1, F.sqrt(F.col("squares") / (F.col("n_values") - 1))).alias("stddev"),
        *[
            F.when(held, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(name)
            for name, q in PERCENTILES.items()
        ],
    )


def _largest_gap(left: pd.Series, right: pd.Series) -> pd.Series:
    """The largest difference between two distributions, each given by its values at equal steps."""

    def gap(a: np.ndarray, b: np.ndarray) -> float:
        at = np.concatenate([a, b])
        return np.abs(np.searchsorted(a, at, "right") - np.searchsorted(b, at, "right")).max() / STEPS

    return pd.Series([gap(a, b) for a, b in zip(left, right)], dtype=float)


def similar_distributions(sketches: DataFrame, distance: float = 0.11) -> DataFrame:
    """Pairs of columns whose shares of values at or below any number differ by at most ``distance``.

    The differences come from quantile sketches and are off by less than 0.01.
    The middle of one column's values lies close to that of a similar one, so
    only columns whose middle parts overlap meet, in cells of the number line that hold
    about equally many medians.  Columns without values match nothing.
    """
    steps = F.array(*[F.lit((i + 1) / STEPS) for i in range(STEPS)])
    checkpoint_root(sketches.sparkSession)
    held = F.col("n_values") > 0
    curve = F.when(held, F.kll_sketch_get_quantile_double("sketch", steps))  # fails on sketches without values
    curves = sketches.select(*KEY, curve.alias("curve")).checkpoint().where("curve IS NOT NULL")
    # Half the distance to either side of the median reaches the same part of a similar column; the rest allows for errors.
    reach = int(STEPS * (distance / 2 + 0.01)) + 1
    middle = STEPS // 2
    placed = curves.select(
        *KEY,
        "curve",
        F.col("curve")[max(0, middle - reach)].alias("low"),
        F.col("curve")[middle].alias("median"),
        F.col("curve")[min(STEPS - 1, middle + reach)].alias("high"),
    )
    cuts = placed.agg(F.array_distinct(F.percentile_approx("median", [i / 64 for i in range(1, 64)], 1000)).alias("cuts"))

    def cell(name: str):
        return F.size(F.filter("cuts", lambda cut: cut <= F.col(name)))

    in_cells = placed.crossJoin(F.broadcast(cuts)).select(
        *KEY, "curve", "low", "high", cell("low").alias("first"), F.explode(F.sequence(cell("low"), cell("high"))).alias("cell")
    )
    met = pairs_sharing(in_cells, ["cell"], [*KEY, "first", "low", "high", "curve"]).where(
        (F.col("cell") == F.greatest("left_first", "right_first"))
        & (F.col("left_low") <= F.col("right_high"))
        & (F.col("right_low") <= F.col("left_high"))
    )
    return (
        met.select(
            F.col("left_table_name").alias("left_table"),
            F.col("left_col_name").alias("left_col"),
            F.col("right_table_name").alias("right_table"),
            F.col("right_col_name").alias("right_col"),
            F.pandas_udf(_largest_gap, "double")("left_curve", "right_curve").alias("distance"),
        )
        .where(F.col("distance") <= F.lit(float(distance)))
    )
