"""Collection overviews built from the column statistics and value counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from column_atlas.operators.profile import exact_text
from column_atlas.schema import BOOLEAN, KEY, KINDS, NUMERIC, OTHER, SCALAR_KINDS, STRING, TIME, kind_of, quote


def kind_summary(columns: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Per table: row count, number of columns and number of columns of each kind."""
    per_kind = columns.groupBy("table_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_columns"),
        *[F.count_if(F.col("kind") == k).cast("int").alias(f"n_{k}") for k in KINDS],
    )
    return row_counts.join(per_kind, "table_name", "left").select(
        "table_name",
        "row_count",
        F.coalesce("n_columns", F.lit(0)).cast("int").alias("n_columns"),
        *[F.coalesce(f"n_{k}", F.lit(0)).cast("int").alias(f"n_{k}") for k in KINDS],
    )


def null_heavy_columns(stats: DataFrame, fraction: float = 0.5) -> DataFrame:
    """Columns where NULL rows make up at least ``fraction`` of all rows."""
    share = F.try_divide(F.col("null_count").cast("double"), F.col("row_count").cast("double"))
    return (
        stats.select(*KEY, "null_count", "row_count", share.alias("null_fraction"))
        .where(F.col("null_fraction") >= F.lit(float(fraction)))
    )


def string_cardinality(vc: DataFrame) -> DataFrame:
    """Distinct values (NULL counted as one) and distinct non-NULL values per column."""
    return vc.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("cardinality"),
        F.count("col_value").alias("non_null_distinct"),
    )


def constant_columns(stats: DataFrame, vc: DataFrame) -> DataFrame:
    """Scalar columns whose non-NULL values are all equal or absent.

    Strings use their exact distinct values.  Numbers compare in their own type;
    NaN is a value of its own, so a column holding a number and NaN is not
    constant, while one holding only NaN is.  Times compare to the microsecond.
    """
    card = string_cardinality(vc)
    s = stats.join(card, KEY, "left")
    kind = F.col("kind")
    string_const = (kind == STRING) & (F.coalesce("non_null_distinct", F.lit(0)) <= 1)
    num_const = kind.isin(NUMERIC, BOOLEAN) & (
        F.col("num_min").isNull()
        | (
            ((kind == BOOLEAN) & (F.col("num_min") == F.col("num_max")) | F.col("only_number").isNotNull())
            & (F.col("nan_count") == 0)
        )
    )
    time_const = (kind == TIME) & (
        F.col("time_min").isNull() | (F.col("time_min") == F.col("time_max"))
    )
    return s.where(string_const | num_const | time_const).select(
        *KEY, "kind", (F.col("null_count") == F.col("row_count")).alias("all_null")
    )


def collection_report(stats: DataFrame, vc: DataFrame) -> DataFrame:
    """One row per column: kind, row and NULL counts, string cardinality and bounds."""
    card = string_cardinality(vc).select(*KEY, "cardinality")
    return stats.join(card, KEY, "left").select(
        *KEY,
        "kind",
        "row_count",
        "null_count",
        F.when(
            F.col("kind") == STRING, F.coalesce("cardinality", F.lit(0))
        ).cast("long").alias("cardinality"),
        "num_min",
        "num_max",
        "time_min",
        "time_max",
    )


def distinct_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Exact distinct non-NULL values of every scalar column of one table.

    Values are compared through their exact text; NaN is one value.  One scan, one unpivot and two grouped counts with
    partial aggregation.
    """
    fields = [f for f in df.schema.fields if kind_of(f.dataType) in SCALAR_KINDS]
    cols = [f.name for f in fields]
    if not cols:
        return df.sparkSession.createDataFrame([], "table_name string, col_name string, distinct_count bigint")

    narrow = df.selectExpr(*[f"{exact_text(f)} AS {quote(f.name)}" for f in fields])
    long = narrow.unpivot([], cols, "col_name", "v").where(F.col("v").isNotNull())
    per = long.groupBy("col_name", "v").agg(F.count(F.lit(1)).alias("_c"))
    counted = per.groupBy("col_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "col_name string")
    return names.join(counted, "col_name", "left").select(
        F.lit(table_name).alias("table_name"),
        "col_name",
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
    )


def uniqueness(stats: DataFrame, counts: DataFrame) -> DataFrame:
    """distinct_count, row_count and whether the column could serve as a key."""
    scalar = stats.where(F.col("kind").isin(SCALAR_KINDS))
    return scalar.join(counts, KEY).select(
        *KEY,
        "distinct_count",
        "row_count",
        ((F.col("null_count") == 0) & (F.col("distinct_count") == F.col("row_count"))).alias("is_key"),
    )


__all__ = [
    "OTHER",
    "collection_report",
    "constant_columns",
    "distinct_counts",
    "kind_summary",
    "null_heavy_columns",
    "uniqueness",
]
