"""Exact ranks and running totals within groups without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from column_atlas.session import checkpoint_root


def rank_within(df: DataFrame, group: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based row number of each row within its group, in ``order``.

    Ties in ``order`` are numbered in an arbitrary but fixed order, as
    row_number does.
    """
    return running_total(df, group, order, F.lit(1), name)


def running_total(df: DataFrame, group: list[str], order: list[Column], weight: Column, name: str) -> DataFrame:
    """Add the sum of ``weight`` over each row and those before it within its group, in ``order``.

    The rows are range-partitioned on (group, order), so a large group is
    spread over several contiguous partitions.  Each partition adds up its
    rows locally; a small table of per-(partition, group) totals gives each
    piece its offset.

    The range bounds come from a sample, and the numbered rows are read
    twice (for the totals and for the join), so they are checkpointed to the
    session's checkpoint folder first: both reads then see the same pieces,
    also when a task or executor is lost and rerun.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(g) for g in group], *order).withColumn("_pid", F.spark_partition_id())
    so_far = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum(weight).over(so_far)).checkpoint()
    pieces = local.groupBy("_pid", *group).agg(F.max("_local").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (
        local.join(F.broadcast(offsets), ["_pid", *group])
        .withColumn(name, F.col("_off") + F.col("_local"))
        .drop("_pid", "_local", "_off")
    )
