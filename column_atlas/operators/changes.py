"""What changed between two deliveries of a dataset, told from their profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from column_atlas.schema import NUMERIC, STRING, TIME


def compare_profiles(old_stats: DataFrame, old_counts: DataFrame, new_stats: DataFrame, new_counts: DataFrame) -> DataFrame:
    """One row per column of either delivery of one table.

    change is 'added', 'removed' or 'kept'; the NULL shares are those of each
    delivery (NULL where it lacks the column or has no rows).  Columns that are
    text in both have new_values and lost_values: distinct non-NULL values found
    in one delivery only.  For numbers and times in both, outgrown tells whether
    the later one has a value outside the earlier one's bounds; NaN is left out.
    """

    def side(stats: DataFrame, name: str) -> DataFrame:
        share = F.try_divide(F.col("null_count").cast("double"), F.col("row_count").cast("double"))
        return stats.select("col_name", F.struct("kind", "num_min", "num_max", "time_min", "time_max", share.alias("nulls")).alias(name))

    held = F.col("col_value").isNotNull()
    sides = old_counts.where(held).select("col_name", "col_value", F.lit(1).alias("side")).unionByName(
        new_counts.where(held).select("col_name", "col_value", F.lit(2).alias("side"))
    )
    differing = (
        sides.groupBy("col_name", "col_value")
        .agg(F.sum("side").alias("sides"))
        .groupBy("col_name")
        .agg(F.count_if(F.col("sides") == 2).alias("new_values"), F.count_if(F.col("sides") == 1).alias("lost_values"))
    )
    old, new = F.col("old.kind"), F.col("new.kind")
    both_text = (old == STRING) & (new == STRING)

    def outside(low: str, high: str):
        return (F.col(f"new.{low}") < F.col(f"old.{low}")) | (F.col(f"new.{high}") > F.col(f"old.{high}"))

    return (
        side(old_stats, "old")
        .join(side(new_stats, "new"), "col_name", "full")
        .join(differing, "col_name", "left")
        .select(
            "col_name",
            F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("kept").alias("change"),
            F.col("old.nulls").alias("old_null_share"),
            F.col("new.nulls").alias("new_null_share"),
            *[F.when(both_text, F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in ("new_values", "lost_values")],
            F.when((old == NUMERIC) & (new == NUMERIC), outside("num_min", "num_max"))
            .when((old == TIME) & (new == TIME), outside("time_min", "time_max"))
            .alias("outgrown"),
        )
    )
