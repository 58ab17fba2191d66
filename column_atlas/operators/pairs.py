"""Pairs of items that share a group key, without one task per hot group.

Several discovery queries pair columns that share something: a value, a
name, a sound code.  A plain self-join on the key sends every row of a key
to one task and emits all its pairs there, so one value held by thousands
of columns would stall a single task.  Here each key is split into blocks
of at most ``block`` items; items are replicated once per partner block and
the self-join runs on (key, left block, right block), so each join task
pairs at most block x block items however large the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ordered(left: list[str], right: list[str]):
    """(left items) < (right items), compared lexicographically."""
    cond = None
    eq = None
    for lc, rc in zip(left, right):
        lt = F.col(lc) < F.col(rc)
        step = lt if eq is None else (eq & lt)
        cond = step if cond is None else (cond | step)
        same = F.col(lc) == F.col(rc)
        eq = same if eq is None else (eq & same)
    return cond


def pairs_sharing(
    df: DataFrame,
    key: list[str],
    items: list[str],
    block: int = 128,
    left_prefix: str = "left_",
    right_prefix: str = "right_",
    size: str | None = None,
) -> DataFrame:
    """Distinct unordered pairs of items that share a key, left < right.

    ``df`` holds one row per (key, item); duplicates are removed first.  The
    output has the key columns and the item columns twice, prefixed.

    A caller whose rows are already distinct per (key, item) and which knows
    each key's number of items passes that column as ``size``; the
    de-duplication and the count per key, a shuffle and a join, are then
    skipped.
    """
    if size is None:
        rows = df.select(*key, *items).distinct()
        sizes = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_m"))
        counted = rows.join(sizes, key)
    else:
        counted = df.select(*key, *items, F.col(size).alias("_m"))
    blocked = (
        counted
        .withColumn("_s", F.greatest(F.lit(1), F.ceil(F.col("_m") / F.lit(block))).cast("int"))
        .withColumn("_b", F.pmod(F.xxhash64(*items), F.col("_s").cast("long")).cast("int"))
    )
    lnames = [left_prefix + c for c in items]
    rnames = [right_prefix + c for c in items]
    left = blocked.select(
        *key,
        *[F.col(c).alias(n) for c, n in zip(items, lnames)],
        F.col("_b").alias("_lb"),
        F.explode(F.sequence(F.lit(0), F.col("_s") - 1)).alias("_rb"),
    )
    right = blocked.select(
        *key,
        *[F.col(c).alias(n) for c, n in zip(items, rnames)],
        F.col("_b").alias("_rb"),
        F.explode(F.sequence(F.lit(0), F.col("_s") - 1)).alias("_lb"),
    )
    return (
        left.join(right, [*key, "_lb", "_rb"])
        .where(_ordered(lnames, rnames))
        .select(*key, *lnames, *rnames)
    )
