"""Approximate profiles for very large columns, with stated error bounds.

* Distinct counts: theta sketches (``theta_sketch_agg``) in one scan, exact
  until a column has more distinct values than the sketch keeps.
* Heavy hitters: Misra-Gries summaries of ``k`` counters, folded batch by
  batch in each task with pandas and summed per value; every estimate is at most
  n/(k+1) below the true count.
* Value-set similarity: bottom-k sketches (the k least 64-bit hashes of a
  column's distinct values); the Jaccard estimate of a pair is the share of
  the k least hashes of both sketches together that lie in both.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from column_atlas.operators.pairs import pairs_sharing
from column_atlas.operators.profile import sql_string, string_columns
from column_atlas.schema import KEY, quote


def approx_distinct(df: DataFrame, table_name: str, lg_k: int = 14) -> DataFrame:
    """Distinct estimate and NULL presence of each string column.

    A theta sketch keeps the 2^lg_k least hashes: below that many distinct
    values it counts exactly, above it the relative standard error is about
    1 / 2^(lg_k/2), 0.8% at 14.  One scan of the table; sketches are
    mergeable, so partial results combine before the single shuffle.
    """
    cols = string_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "table_name string, col_name string, approx_distinct bigint, has_null boolean"
        )
    aggs = ["count(1) AS __rows"]
    for i, c in enumerate(cols):
        aggs += [
            f"theta_sketch_estimate(theta_sketch_agg(if({quote(c)} IS NULL, NULL, xxhash64({quote(c)})), {int(lg_k)})) AS __d{i}",
            f"count({quote(c)}) AS __n{i}",
        ]
    rows = ", ".join(
        f"named_struct('table_name', {sql_string(table_name)}, 'col_name', {sql_string(c)}, "
        f"'approx_distinct', __d{i}, 'has_null', __n{i} < __rows)"
        for i, c in enumerate(cols)
    )
    return df.selectExpr(*aggs).selectExpr(f"inline(array({rows}))")


MG_SCHEMA = T.StructType(
    [
        T.StructField("col_name", T.StringType()),
        T.StructField("col_value", T.StringType()),
        T.StructField("c", T.LongType()),
    ]
)


def _shrink(counts: pd.DataFrame, k: int) -> pd.DataFrame:
    """Keep at most ``k`` counters per column: subtract each column's (k+1)-th largest count."""
    out = []
    for _, g in counts.groupby("col_name", sort=False):
        if len(g) > k:
            cut = int(g["c"].nlargest(k + 1).iloc[-1])
            g = g[g["c"] > cut].assign(c=lambda x: x["c"] - cut)
        out.append(g)
    return pd.concat(out, ignore_index=True)


def _misra_gries(k: int):
    """Fold a partition's Arrow batches into one Misra-Gries summary of ``k`` counters per column.

    Each batch is counted exactly, added to the running summary and shrunk
    again, so a task holds one batch and k counters per column however large
    its partition; merged summaries keep the n/(k+1) error bound.
    """

    def reduce_partition(batches):
        summary = None
        for batch in batches:
            if batch.empty:
                continue
            counts = batch.groupby(["col_name", "col_value"], dropna=False).size().rename("c").reset_index()
            if summary is not None:
                both = pd.concat([summary, counts], ignore_index=True)
                counts = both.groupby(["col_name", "col_value"], dropna=False)["c"].sum().reset_index()
            summary = _shrink(counts, k)
        if summary is not None and not summary.empty:
            summary["col_value"] = summary["col_value"].astype(object).where(summary["col_value"].notna(), None)
            yield summary[["col_name", "col_value", "c"]].astype({"c": "int64"})

    return reduce_partition


def heavy_hitters(df: DataFrame, table_name: str, share: float, k: int) -> DataFrame:
    """Values of each string column whose estimated count reaches (share - 1/(k+1)) * rows.

    Each task reduces its values to a Misra-Gries summary of ``k`` counters
    per column, which falls short of a true count by at most the task's rows
    / (k+1).  Summing the summaries per value therefore never exceeds the true
    count and falls short by at most rows/(k+1), without ever bringing a
    column's counters together: every value holding ``share`` of the rows is
    reported and none below share - 1/(k+1).
    """
    cols = string_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "table_name string, col_name string, col_value string, est_cnt bigint"
        )
    rows = df.agg(F.count(F.lit(1)).alias("n"))
    long = df.select([F.col(quote(c)).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "col_name", "col_value"
    )
    local = long.mapInPandas(_misra_gries(k), MG_SCHEMA)
    merged = local.groupBy("col_name", "col_value").agg(F.sum("c").alias("est_cnt"))
    floor = F.col("n") * F.lit(float(share) - 1.0 / (k + 1))
    return (
        merged.join(F.broadcast(rows), F.col("est_cnt") >= floor)  # one row
        .select(F.lit(table_name).alias("table_name"), "col_name", "col_value", F.col("est_cnt").cast("long"))
    )


def bottom_k_sketches(vc: DataFrame, k: int) -> DataFrame:
    """Per column: the k least xxhash64 values of its distinct non-NULL values, and its size.

    Hashes are spread evenly, so the k least lie in the first few of 65536
    equal slices of their range.  Slices are counted first, and only hashes up
    to the slice that completes k are ranked: about k of them, and one in
    65536 of the others, whatever the column's size.
    """
    hashed = vc.where(F.col("col_value").isNotNull()).select(*KEY, F.xxhash64("col_value").alias("h")).distinct()
    hashed = hashed.withColumn("slice", F.shiftright("h", 48))
    earlier = Window.partitionBy(*KEY).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counted = hashed.groupBy(*KEY, "slice").count().withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    last = counted.where(F.col("before") < k).groupBy(*KEY).agg(F.max("slice").alias("last"))
    w = Window.partitionBy(*KEY).orderBy("h")
    least = hashed.join(last, KEY).where(F.col("slice") <= F.col("last"))
    least = least.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return least.select(*KEY, "h")


def sketch_jaccard(vc: DataFrame, k: int, min_estimate: float) -> DataFrame:
    """Estimated Jaccard similarity of value sets for column pairs sharing sketch hashes.

    Pairs are found by a salted self-join on the hash; each pair's estimate
    is |U & S_A & S_B| / |U| where U holds the k least hashes of both
    sketches.  Sets whose union has at most k values are scored exactly.
    """
    sk = bottom_k_sketches(vc, k)
    arrays = sk.groupBy(*KEY).agg(F.array_sort(F.collect_list("h")).alias("s"))
    pairs = pairs_sharing(sk, ["h"], KEY).select(
        F.col("left_table_name").alias("left_table"),
        F.col("left_col_name").alias("left_col"),
        F.col("right_table_name").alias("right_table"),
        F.col("right_col_name").alias("right_col"),
    ).distinct()
    la = arrays.select(F.col("table_name").alias("left_table"), F.col("col_name").alias("left_col"), F.col("s").alias("sa"))
    ra = arrays.select(F.col("table_name").alias("right_table"), F.col("col_name").alias("right_col"), F.col("s").alias("sb"))
    joined = pairs.join(la, ["left_table", "left_col"]).join(ra, ["right_table", "right_col"])
    union = F.slice(F.array_sort(F.array_union("sa", "sb")), 1, k)
    top = F.element_at(union, -1)
    both = F.size(F.filter(F.array_intersect("sa", "sb"), lambda h: h <= top))
    est = both / F.size(union)
    return joined.select(
        "left_table", "left_col", "right_table", "right_col", est.cast("double").alias("est_jaccard")
    ).where(F.col("est_jaccard") >= F.lit(float(min_estimate)))
