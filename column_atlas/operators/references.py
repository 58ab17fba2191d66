"""Columns that refer to a key column of another table: inclusion search over text and whole numbers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from column_atlas.operators.profile import sql_string
from column_atlas.operators.values import shared_value_pairs
from column_atlas.schema import KEY, STRING, kind_of, quote
from column_atlas.session import checkpoint_root

_WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def row_values(df: DataFrame, table_name: str) -> DataFrame | None:
    """Distinct values of the text and whole-number columns, and whether all rows holding one are copies.

    Numbers and text share one column, marked by a first letter, so that each
    meets only its own kind whatever its width.  A row is known by two hashes
    of all its columns.
    """
    fields = [f for f in df.schema.fields if kind_of(f.dataType) == STRING or isinstance(f.dataType, _WHOLE)]
    if not fields:
        return None
    # Maps can't be hashed; as text they can.
    row = ", ".join(
        f"CAST({quote(f.name)} AS STRING)" if "map<" in f.dataType.simpleString() else quote(f.name) for f in df.schema.fields
    )
    marked = [f"concat('{'t' if kind_of(f.dataType) == STRING else 'n'}', {quote(f.name)}) AS {quote(f.name)}" for f in fields]
    hashed = df.selectExpr(f"xxhash64({row}) AS _h1", f"xxhash64(1, {row}) AS _h2", *marked)
    return (
        hashed.unpivot(["_h1", "_h2"], [f.name for f in fields], "col_name", "col_value")
        .groupBy("col_name", "col_value")
        .agg(*[f(h).alias(f"{n}{h}") for h in ("_h1", "_h2") for n, f in (("lo", F.min), ("hi", F.max))])
        .selectExpr(
            f"{sql_string(table_name)} AS table_name",
            "col_name",
            "col_value",
            "lo_h1 = hi_h1 AND lo_h2 = hi_h2 AS one_row",
        )
    )


def key_references(frames: dict[str, DataFrame], share: float = 0.5, key_share: float = 0.1) -> DataFrame:
    """Columns of which ``share`` of the distinct values occur in a key column of another table.

    A key column has no NULL and no value on two rows that differ; exact copies
    of a row count once.  The values found must be at least ``key_share`` of the
    key's.  Returns one row per referring column and key column.
    """
    parts = [v for v in (row_values(df, name) for name, df in frames.items()) if v is not None]
    if not parts:
        raise ValueError("none of the tables has a text or whole-number column")
    checkpoint_root(parts[0].sparkSession)
    values = reduce(DataFrame.unionByName, parts).checkpoint()
    keys = (
        values.groupBy(*KEY)
        .agg(F.bool_and(F.col("one_row") & F.col("col_value").isNotNull()).alias("is_key"))
        .where("is_key")
        .select(F.col("table_name").alias("key_table"), F.col("col_name").alias("key_col"))
    )
    pairs = shared_value_pairs(values)
    sides = ("left", "right")
    both = reduce(
        DataFrame.unionByName,
        [
            pairs.select(
                F.col(f"{a}_table").alias("table_name"),
                F.col(f"{a}_col").alias("col_name"),
                F.col(f"{b}_table").alias("key_table"),
                F.col(f"{b}_col").alias("key_col"),
                F.col(f"{a}_distinct").alias("n_values"),
                F.col("n_shared").alias("n_matched"),
                (F.col("n_shared") / F.col(f"{a}_distinct")).alias("match_share"),
                (F.col("n_shared") / F.col(f"{b}_distinct")).alias("key_share"),
            )
            for a, b in (sides, sides[::-1])
        ],
    )
    return (
        both.where((F.col("table_name") != F.col("key_table")) & (F.col("match_share") >= share) & (F.col("key_share") >= key_share))
        .join(keys, ["key_table", "key_col"])
        .select(*KEY, "key_table", "key_col", "n_values", "n_matched", "match_share", "key_share")
    )
