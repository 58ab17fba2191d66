"""Value discovery over ``value_counts`` (one row per column and distinct value).

Each operator is one pruned scan of the value counts plus one aggregate,
window or join.  Value counts may be as large as the data, so nothing here
collects them or sends one column's values to a single task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from column_atlas.functions import in_values, rare_budget
from column_atlas.operators.pairs import pairs_sharing
from column_atlas.operators.ranking import rank_within
from column_atlas.schema import KEY


def _dedupe(values: Iterable) -> list:
    out = []
    for v in values or []:
        if v not in out:
            out.append(v)
    return out


def cardinality(vc: DataFrame, targets: DataFrame) -> DataFrame:
    """Distinct values per target column, NULL counted as one value.

    ``targets`` lists the (table_name, col_name) string columns asked for; a
    column without rows (an empty table) reports 0.
    """
    counts = vc.groupBy(*KEY).agg(F.count(F.lit(1)).alias("cardinality"))
    return targets.join(counts, KEY, "left").select(
        *KEY, F.coalesce("cardinality", F.lit(0)).cast("long").alias("cardinality")
    )


def columns_containing(vc: DataFrame, targets: DataFrame, required=(), forbidden=()) -> DataFrame:
    """Target columns holding every required value and none of the forbidden ones.

    Values match whole and case-sensitively; an empty list imposes nothing.
    """
    req, forb = _dedupe(required), _dedupe(forbidden)
    hits = (
        vc.where(in_values(F.col("col_value"), req + forb))
        .groupBy(*KEY)
        .agg(
            F.count_if(in_values(F.col("col_value"), req)).alias("n_req"),
            F.count_if(in_values(F.col("col_value"), forb)).alias("n_forb"),
        )
    )
    return (
        targets.join(hits, KEY, "left")
        .where(
            (F.coalesce("n_req", F.lit(0)) == F.lit(len(req)))
            & (F.coalesce("n_forb", F.lit(0)) == F.lit(0))
        )
        .select(*KEY)
    )


def rare_values(vc: DataFrame, rows: DataFrame, fraction: float) -> DataFrame:
    """Per column, the rarest values whose running row count stays below a budget.

    budget = round_half_even(row_count * fraction).  Values are ordered by
    ascending count, then by value with NULL first; a value is kept while the
    inclusive running sum of counts is strictly below the budget.

    Instead of one window over each column's whole histogram, values are
    grouped by (column, count): the number of distinct counts of a column is
    small (at most about sqrt(2 * rows)).  A running sum over those groups
    tells how many values m of each group fit.  One broadcast row per column
    holds where its rare values end; only the group of values at that end is
    ranked by value, with a distributed rank.
    """
    budgets = rows.select(*KEY, rare_budget(F.col("row_count"), fraction).alias("budget"))
    groups = vc.groupBy(*KEY, "cnt").agg(F.count(F.lit(1)).alias("k"))
    before = Window.partitionBy(*KEY).orderBy("cnt").rowsBetween(Window.unboundedPreceding, -1)
    fit = (
        groups.join(budgets, KEY)
        .withColumn("prior", F.coalesce(F.sum(F.col("cnt") * F.col("k")).over(before), F.lit(0)))
        .withColumn(
            "m",
            F.least(
                F.col("k"),
                F.greatest(F.lit(0), F.floor((F.col("budget") - 1 - F.col("prior")) / F.col("cnt"))),
            ).cast("long"),
        )
        .where(F.col("m") > 0)
    )
    # Counts fit in ascending order, so one row per column tells where its rare values end.
    ends = fit.groupBy(*KEY).agg(F.max("cnt").alias("last"), F.max_by("m", "cnt").alias("m"), F.max_by("k", "cnt").alias("k"))
    tagged = vc.join(F.broadcast(ends), KEY).where(F.col("cnt") <= F.col("last"))
    edge = (F.col("cnt") == F.col("last")) & (F.col("m") < F.col("k"))
    whole = tagged.where(~edge).select(*KEY, "col_value", "cnt")
    ranked = rank_within(tagged.where(edge), KEY, [F.col("col_value").asc_nulls_first()], "_r")
    cut = ranked.where(F.col("_r") <= F.col("m")).select(*KEY, "col_value", "cnt")
    return whole.unionByName(cut)


def frequent_values(vc: DataFrame, n: int) -> DataFrame:
    """The ``n`` most frequent (column, value) pairs; counts are not summed across columns.

    Ties go by table, column, then value with NULL first.  Spark plans the
    sort and limit as a per-partition top-n followed by a merge.
    """
    return vc.orderBy(
        F.desc("cnt"), "table_name", "col_name", F.col("col_value").asc_nulls_first()
    ).limit(int(n)).select(*KEY, "col_value", "cnt")


def top_values_per_column(vc: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent values of each column, ranked 1..k.

    A row_number filter lets Spark keep only the top k per column in each
    partition before the shuffle, so a column with many values does not move
    its whole histogram.
    """
    w = Window.partitionBy(*KEY).orderBy(F.desc("cnt"), F.col("col_value").asc_nulls_first())
    return (
        vc.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= int(k))
        .select(*KEY, F.col("rank").cast("int").alias("rank"), "col_value", "cnt")
    )


def values_in_columns(vc: DataFrame) -> DataFrame:
    """Each distinct value with the number of columns holding it."""
    return vc.groupBy("col_value").agg(F.count(F.lit(1)).alias("n_columns"))


def common_values(vc: DataFrame, n_refs: int) -> DataFrame:
    """Values present in every one of ``n_refs`` columns (NULL is a value)."""
    return values_in_columns(vc).where(F.col("n_columns") == F.lit(int(n_refs)))


def all_values(vc: DataFrame) -> DataFrame:
    """Values present in any of the columns, with the number of columns holding each."""
    return values_in_columns(vc)


def _plain_values(vc: DataFrame) -> DataFrame:
    """Distinct values without NULL and the text 'null'."""
    return vc.where(F.col("col_value").isNotNull() & (F.col("col_value") != F.lit("null")))


def match_categories(
    vc: DataFrame, targets: DataFrame, dictionary: DataFrame, categories: list[str]
) -> DataFrame:
    """Each target column against each dictionary column.

    ``dictionary`` has (category, col_value) rows for the named
    ``categories``.  Values are taken exactly, leaving out NULL and the text
    'null'; matched_values counts the column's values present in the
    dictionary column, distinct_values all of them, and has_overlap is
    matched_values > 0.  Every target and category gets a row, also a column
    without values.  The join on col_value is an equi-join; a value shared by
    many columns meets at most one row per dictionary column.
    """
    vals = _plain_values(vc).select(*KEY, "col_value")
    dic = _plain_values(dictionary).select("category", "col_value").distinct()
    distinct = vals.groupBy(*KEY).agg(F.count(F.lit(1)).alias("distinct_values"))
    matched = vals.join(dic, "col_value").groupBy(*KEY, "category").agg(
        F.count(F.lit(1)).alias("matched_values")
    )
    grid = targets.select(*KEY, F.explode(F.array(*[F.lit(c) for c in categories])).alias("category"))
    return (
        grid.join(distinct, KEY, "left")
        .join(matched, [*KEY, "category"], "left")
        .select(
            *KEY,
            "category",
            (F.coalesce("matched_values", F.lit(0)) > 0).alias("has_overlap"),
            F.coalesce("matched_values", F.lit(0)).cast("long").alias("matched_values"),
            F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        )
    )


def value_sets(vc: DataFrame) -> DataFrame:
    """Distinct non-NULL values of each column, as (table_name, col_name, col_value)."""
    return vc.where(F.col("col_value").isNotNull()).select(*KEY, "col_value")


def set_sizes(vc: DataFrame) -> DataFrame:
    return value_sets(vc).groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_distinct"))


def value_column_sets(vc: DataFrame) -> DataFrame:
    """Each distinct set of columns that hold a common value, with how many values they share.

    One row per set: ``_set`` (a SHA-256 digest naming the set), ``_w``
    (the number of non-NULL values held by exactly those columns) and
    ``_cols`` (the sorted (table_name, col_name) structs).  Values held by
    one column only are dropped.  A value's columns are at most the
    collection's columns, so no group grows with the data.
    """
    by_value = (
        value_sets(vc)
        .groupBy("col_value")
        .agg(F.array_sort(F.collect_list(F.struct(*KEY))).alias("_cols"))
        .where(F.size("_cols") >= 2)
    )
    by_set = by_value.groupBy("_cols").agg(F.count(F.lit(1)).alias("_w"))
    return by_set.select(F.sha2(F.to_json("_cols"), 256).alias("_set"), "_w", "_cols")


def shared_value_pairs(vc: DataFrame, block: int = 128) -> DataFrame:
    """Unordered pairs of columns sharing at least one non-NULL value.

    Returns left_table, left_col, right_table, right_col, n_shared,
    left_distinct, right_distinct.  Values are first grouped by the exact
    set of columns holding them (see value_column_sets), so pairs are made
    once per distinct set, weighted by its number of values, not once per
    value.  Pairs within a set come from a salted self-join (see
    pairs_sharing) and are summed per pair.
    """
    # Each set lists distinct columns, so its members are distinct and their number is its size.
    members = value_column_sets(vc).select(
        "_set", "_w", F.size("_cols").alias("_m"), F.explode("_cols").alias("_c")
    ).select(
        "_set",
        "_w",
        "_m",
        F.col("_c.table_name").alias("table_name"),
        F.col("_c.col_name").alias("col_name"),
    )
    pairs = pairs_sharing(members, ["_set", "_w"], KEY, block=block, size="_m")
    shared = pairs.groupBy("left_table_name", "left_col_name", "right_table_name", "right_col_name").agg(
        F.sum("_w").alias("n_shared")
    )
    sizes = set_sizes(vc)
    lsz = sizes.select(
        F.col("table_name").alias("left_table_name"),
        F.col("col_name").alias("left_col_name"),
        F.col("n_distinct").alias("left_distinct"),
    )
    rsz = sizes.select(
        F.col("table_name").alias("right_table_name"),
        F.col("col_name").alias("right_col_name"),
        F.col("n_distinct").alias("right_distinct"),
    )
    return (
        shared.join(lsz, ["left_table_name", "left_col_name"])
        .join(rsz, ["right_table_name", "right_col_name"])
        .select(
            F.col("left_table_name").alias("left_table"),
            F.col("left_col_name").alias("left_col"),
            F.col("right_table_name").alias("right_table"),
            F.col("right_col_name").alias("right_col"),
            "n_shared",
            "left_distinct",
            "right_distinct",
        )
    )


def joinable_columns(vc: DataFrame) -> DataFrame:
    """Pairs of columns sharing values, with containment = shared / smaller set size."""
    return shared_value_pairs(vc).withColumn(
        "containment",
        F.col("n_shared") / F.least("left_distinct", "right_distinct"),
    )


def duplicate_columns(vc: DataFrame) -> DataFrame:
    """Pairs of columns whose non-empty distinct value sets are equal.

    Columns are first grouped by a signature of their value set, so columns
    that merely overlap are never paired.  Within a group each column's values
    are then compared with those of the group's first column, and only columns
    that hold exactly the same values are paired.
    """
    hashes = [F.xxhash64("col_value"), F.xxhash64(F.lit(1), "col_value")]
    signs = value_sets(vc).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_values"), *[F.bit_xor(h).alias(f"_x{i}") for i, h in enumerate(hashes)]
    )
    firsts = signs.groupBy("n_values", "_x0", "_x1").agg(
        F.min(F.struct(*KEY)).alias("_first"), F.count(F.lit(1)).alias("_columns")
    )
    # One row per column: their number does not depend on the tables' rows.
    alike = signs.join(firsts.where("_columns > 1"), ["n_values", "_x0", "_x1"]).select(*KEY, "n_values", "_first")
    held = value_sets(vc).join(alike, KEY)
    wanted = held.where(F.struct(*KEY) == F.col("_first")).select("_first", "col_value")
    equal = (
        held.join(wanted, ["_first", "col_value"])
        .groupBy(*KEY, "_first", "n_values")
        .agg(F.count(F.lit(1)).alias("_same"))
        .where(F.col("_same") == F.col("n_values"))
    )
    return pairs_sharing(equal, ["_first", "n_values"], KEY).select(
        F.col("left_table_name").alias("left_table"),
        F.col("left_col_name").alias("left_col"),
        F.col("right_table_name").alias("right_table"),
        F.col("right_col_name").alias("right_col"),
        "n_values",
    )
