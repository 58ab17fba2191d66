"""Range discovery over column statistics.

Every operator is a filter or a join on ``column_stats`` (one row per
column), so it costs one pruned scan of the saved statistics whatever the
number of tables.
"""

from __future__ import annotations

import datetime as dt
import math
import numbers

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from column_atlas.functions import finite, interval_iou, interval_overlap, ntz_literal
from column_atlas.operators.pairs import pairs_sharing
from column_atlas.schema import BOOLEAN, KEY, NUMERIC, TIME
from column_atlas.session import checkpoint_root

RANGE_KINDS = [NUMERIC, BOOLEAN]


def _number(value, what: str) -> float:
    if isinstance(value, (str, bytes, dt.date, dt.datetime)) or not isinstance(value, numbers.Real):
        raise TypeError(f"{what} must be a number, not {type(value).__name__}")
    return float(value)


def numeric_columns_within(stats: DataFrame, lo, hi) -> DataFrame:
    """Numeric and boolean columns with ``num_min > lo`` and ``num_max < hi``.

    Containment is strict on both sides; columns without bounds never match.
    """
    lo, hi = _number(lo, "lo"), _number(hi, "hi")
    return stats.where(
        F.col("kind").isin(RANGE_KINDS)
        & (F.col("num_min") > F.lit(lo))
        & (F.col("num_max") < F.lit(hi))
    ).select("table_name", "col_name", "num_min", "num_max")


def time_columns_within(stats: DataFrame, lo, hi) -> DataFrame:
    """Time columns whose earliest value is after ``lo`` and latest before ``hi``."""
    lo_c, hi_c = ntz_literal(lo), ntz_literal(hi)
    return stats.where(
        (F.col("kind") == TIME) & (F.col("time_min") > lo_c) & (F.col("time_max") < hi_c)
    ).select("table_name", "col_name", "time_min", "time_max")


def numeric_ranges(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("kind").isin(RANGE_KINDS)).select(
        "table_name", "col_name", "num_min", "num_max"
    )


def time_ranges(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("kind") == TIME).select(
        "table_name", "col_name", "time_min", "time_max"
    )


def bounded(stats: DataFrame) -> DataFrame:
    """Numeric and boolean columns with finite bounds, the inputs of every IoU score."""
    return stats.where(
        F.col("kind").isin(RANGE_KINDS) & finite(F.col("num_min")) & finite(F.col("num_max"))
    )


def columns_overlapping(stats: DataFrame, lo, hi, threshold: float = 0.0) -> DataFrame:
    """Columns whose range [c, d] scores IoU above ``threshold`` against [lo, hi].

    overlap = min(hi, d) - max(lo, c) must be positive, so touching ranges
    and constant columns never match.
    """
    lo, hi = _number(lo, "lo"), _number(hi, "hi")
    a, b = F.lit(lo), F.lit(hi)
    c, d = F.col("num_min"), F.col("num_max")
    return (
        bounded(stats)
        .where(interval_overlap(a, b, c, d) > 0)
        .select("table_name", "col_name", interval_iou(a, b, c, d).alias("iou"))
        .where(F.col("iou") > F.lit(float(threshold)))
    )


def similar_to_probe(stats: DataFrame, probe: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Columns whose range scores IoU above ``threshold`` against the probe's range.

    ``probe`` holds the one statistics row of the probe column.  It is
    broadcast into a join whose condition is the positive overlap, so
    disjoint ranges are skipped before scoring.  The probe matches itself
    at 1.0 unless it is constant.
    """
    p = bounded(probe).select(F.col("num_min").alias("_pa"), F.col("num_max").alias("_pb"))
    a, b = F.col("_pa"), F.col("_pb")
    c, d = F.col("num_min"), F.col("num_max")
    joined = bounded(stats).join(F.broadcast(p), interval_overlap(a, b, c, d) > 0, "inner")
    return joined.select(
        "table_name", "col_name", interval_iou(a, b, c, d).alias("iou")
    ).where(F.col("iou") > F.lit(float(threshold)))


def similar_pairs(stats: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Every unordered pair of columns whose ranges score IoU above ``threshold``.

    An exact interval join without comparing all pairs.  IoU above t needs
    widths within a factor 1/t of each other and starts closer than
    min(width) * (1 - t) / t.  Each column gets a width class
    k = floor(log2(width)); a pair is looked for at the larger class K of
    the two, in grid cells of size 2^(K+1) * max(1, (1-t)/t) over the
    start, among neighbouring cells only.  Candidate keys are equi-join
    keys, so Spark hashes them like any join.  Only distinct ranges are
    looked up; columns of one range, such as all booleans, are paired in
    blocks (see pairs_sharing).  The ranges, one row per column, are read
    several times and therefore checkpointed.
    """
    checkpoint_root(stats.sparkSession)
    t = float(threshold)
    if t >= 1.0:
        t = 1.0
    if t <= 0.0:
        raise ValueError("similar_pairs needs a threshold above 0")
    spread = max(1, math.ceil(math.log2(1.0 / t) - 1e-12)) if t < 1.0 else 1
    scale = max(1.0, (1.0 - t) / t)
    named = (
        bounded(stats)
        .select(
            "table_name",
            "col_name",
            F.col("num_min").alias("lo"),
            F.col("num_max").alias("hi"),
            (F.col("num_max") - F.col("num_min")).alias("w"),
        )
        .where((F.col("w") > 0) & finite(F.col("w")))
        .checkpoint()
    )
    base = (
        named.select("lo", "hi", "w")
        .distinct()
        .withColumn("width_class", F.floor(F.log2(F.col("w"))))
        .withColumn(
            "scale_class",
            F.explode(F.sequence(F.col("width_class"), F.col("width_class") + F.lit(spread))),
        )
        .withColumn(
            "cell", F.floor(F.col("lo") / (F.pow(F.lit(2.0), F.col("scale_class") + 1) * F.lit(scale)))
        )
    )
    left = base.select(
        F.col("lo").alias("a"), F.col("hi").alias("b"), F.col("width_class").alias("lk"), "scale_class", "cell"
    )
    right = base.select(
        F.col("lo").alias("c"),
        F.col("hi").alias("d"),
        F.col("width_class").alias("rk"),
        "scale_class",
        F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1)).alias("cell"),
    )
    a, b, c, d = F.col("a"), F.col("b"), F.col("c"), F.col("d")
    near = (
        left.join(right, ["scale_class", "cell"])
        .where(F.col("scale_class") == F.greatest(F.col("lk"), F.col("rk")))
        .where((a < c) | ((a == c) & (b < d)))
        .where(interval_overlap(a, b, c, d) > 0)
        .select("a", "b", "c", "d", interval_iou(a, b, c, d).alias("iou"))
        .where(F.col("iou") > F.lit(float(threshold)))
    )
    one = named.select(F.col("lo").alias("a"), F.col("hi").alias("b"), F.struct(*KEY).alias("one"))
    other = named.select(F.col("lo").alias("c"), F.col("hi").alias("d"), F.struct(*KEY).alias("other"))
    unequal = (
        near.join(one, ["a", "b"])
        .join(other, ["c", "d"])
        .select(F.least("one", "other").alias("l"), F.greatest("one", "other").alias("r"), "iou")
        .select(
            F.col("l.table_name").alias("left_table"),
            F.col("l.col_name").alias("left_col"),
            F.col("r.table_name").alias("right_table"),
            F.col("r.col_name").alias("right_col"),
            "iou",
        )
    )
    equal = pairs_sharing(named, ["lo", "hi"], KEY).select(
        F.col("left_table_name").alias("left_table"),
        F.col("left_col_name").alias("left_col"),
        F.col("right_table_name").alias("right_table"),
        F.col("right_col_name").alias("right_col"),
        F.lit(1.0).alias("iou"),
    )
    return unequal.unionByName(equal.where(F.col("iou") > F.lit(float(threshold))))
