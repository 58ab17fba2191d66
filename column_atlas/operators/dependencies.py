"""Columns whose value follows from another column of the same table, up to a few dirty rows.

A column B follows from A as far as rows can be kept so that equal A always
goes with equal B: for each value of A those with its commonest B.  Counting
every pair of columns over all rows would repeat the table once per pair.
Most pairs are far from dependent, so a sample of rows rules those out first:
on a sample the share can only come out too high, up to chance, and a pair is
dropped only if it stays so far below the threshold that a dependent pair would
do so once in a billion times.  Rows drawn from a large table seldom share a
value of a column with many of them, so nothing speaks against it there; its
pairs are looked at again in rows drawn by value.  All rows decide about the
pairs that are left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from column_atlas.operators.profile import exact_text, sql_string
from column_atlas.schema import SCALAR_KINDS, kind_of

SCHEMA = "table_name string, determinant string, dependent string, n_values bigint, share double"

# About as many rows of a table are looked at to rule out pairs, whatever its size.
SAMPLE_ROWS = 10_000
# About as many values of a column are then looked at, each in about as many of its rows.
SAMPLE_VALUES = 20_000
ROWS_PER_VALUE = 8
_DOUBT = math.log(1e9) / 2
_HASHES = 1 << 40
_DISTINCT_ERROR = 0.02  # somewhat more than the standard error of a sketch of 2 ** 12 registers


def _pair_shares(codes: np.ndarray, a: int, b: int) -> tuple[int, int, int, float, float]:
    """``a, b, rows, share, top`` in a sample: the part of its rows that fits, and that of b's commonest value."""
    both = (codes[:, a] >= 0) & (codes[:, b] >= 0)
    x, y = codes[both, a], codes[both, b]
    if not len(x):
        return a, b, 0, 1.0, 0.0
    met, n = np.unique(x * len(codes) + y, return_counts=True)
    starts = np.flatnonzero(np.diff(met // len(codes), prepend=-1))
    return a, b, len(x), float(np.maximum.reduceat(n, starts).sum() / len(x)), float(np.bincount(y).max() / len(x))


def _likely_pairs(df: DataFrame, share: float) -> list[tuple[int, int]]:
    """Pairs of columns that a count over all rows may show to be dependent."""
    n = len(df.columns)
    sizes = df.selectExpr(
        "count(1) AS rows",
        *[f"count(v{i}) AS n{i}" for i in range(n)],
        *[f"hll_sketch_estimate(hll_sketch_agg(v{i}, 12)) AS d{i}" for i in range(n)],
    ).first()
    rows = sizes["rows"]
    if not rows:
        return []

    def may_determine(a: int, b: int) -> bool:
        if not min(sizes[f"n{a}"], sizes[f"n{b}"]):
            return False
        # Of a's distinct values at most as many are lost as b has NULLs; five standard errors are allowed for.
        left = sizes[f"d{a}"] / (1 + 5 * _DISTINCT_ERROR) - (rows - sizes[f"n{b}"])
        return left * 2 <= min(sizes[f"n{a}"], sizes[f"n{b}"])

    pairs = [(a, b) for a in range(n) for b in range(n) if a != b and may_determine(a, b)]
    if not pairs:
        return []
    sample = df.sample(min(1.0, SAMPLE_ROWS / rows), seed=1).selectExpr(
        *[f"if(v{i} IS NULL, NULL, xxhash64(v{i})) AS v{i}" for i in range(n)]
    )
    seen = sample.toPandas()
    codes = np.column_stack([pd.factorize(seen[c])[0] for c in seen.columns]).astype(np.int64)

    def shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_pair_shares(codes, a, b) for a, b in batch.itertuples(index=False)]
            yield pd.DataFrame(found, columns=["a", "b", "rows", "share", "top"])

    asked = df.sparkSession.createDataFrame(pairs, "a int, b int")
    seen = asked.mapInPandas(shares, "a int, b int, rows long, share double, top double").collect()

    def likely(found) -> bool:
        chance = math.sqrt(_DOUBT / found["rows"]) if found["rows"] else 1.0
        return found["share"] + chance >= share and found["top"] - chance < share

    return _likely_by_value(df, [(r["a"], r["b"]) for r in seen if likely(r)], sizes, share)


def _likely_by_value(df: DataFrame, pairs: list[tuple[int, int]], sizes: Row, share: float) -> list[tuple[int, int]]:
    """The pairs that rows drawn by the determinant's value don't rule out.

    A part of its values is drawn, and of their rows again a part.  The rows
    that don't fit are counted up to a limit for each value, so that no single
    one weighs much.  In a dependent pair their expected number is at most the
    drawn part of all rows that may be lost; Bernstein's inequality tells how
    far chance can lift it above that.
    """
    drawn, chosen = {}, {}
    for a in {a for a, _ in pairs}:
        rows, values = sizes[f"n{a}"], max(1.0, sizes[f"d{a}"])
        of_values, of_rows = min(1.0, SAMPLE_VALUES / values), min(1.0, ROWS_PER_VALUE * values / rows)
        if of_values * of_rows < 0.5:  # else a count over all rows is as cheap
            drawn[a] = of_values * of_rows, math.ceil(4 * of_rows * rows / values)
            chosen[a] = f"u < {of_rows}D AND (xxhash64(v{a}) & {_HASHES - 1}) < {math.ceil(of_values * _HASHES)}"
    asked = [(a, b) for a, b in pairs if a in drawn]
    if not asked:
        return pairs
    limits = F.create_map(*[F.lit(x) for a, (_, limit) in drawn.items() for x in (a, limit)])
    unfit = F.least(F.sum("n") - F.max("n"), limits[F.col("a")])
    seen = (
        _value_counts(df.withColumn("u", F.rand(1)), asked, chosen)
        .groupBy("a", "b", "x")
        .agg(unfit.alias("unfit"))
        .groupBy("a", "b")
        .agg(F.sum("unfit").alias("unfit"))
        .collect()
    )

    def ruled_out(found: Row) -> bool:
        a, b = found["a"], found["b"]
        part, limit = drawn[a]
        expected = part * (1 - share) * min(sizes[f"n{a}"], sizes[f"n{b}"])
        doubt = 2 * _DOUBT * limit
        return found["unfit"] > expected + math.sqrt(2 * doubt * expected) + doubt

    gone = {(r["a"], r["b"]) for r in seen if ruled_out(r)}
    return [p for p in pairs if p not in gone]


def _value_counts(df: DataFrame, pairs: list[tuple[int, int]], chosen: dict[int, str] | None = None) -> DataFrame:
    """``a, b, x, y, n``: how often values of pairs of columns meet, in all rows or those ``chosen`` for each determinant."""
    by_determinant = []
    for a in sorted({a for a, _ in pairs}):
        asked = ", ".join(f"named_struct('a', {a}, 'b', {b}, 'x', v{a}, 'y', v{b})" for d, b in pairs if d == a)
        by_determinant.append(f"if({chosen[a]}, array({asked}), array())" if chosen else f"array({asked})")
    if chosen:
        df = df.where(" OR ".join(f"({c})" for c in chosen.values()))
    return (
        df.selectExpr(f"inline(concat({', '.join(by_determinant)}))")
        .where("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("a", "b", "x", "y")
        .agg(F.count("*").alias("n"))
    )


def _shares(df: DataFrame, pairs: list[tuple[int, int]]) -> DataFrame:
    """``a, b, rows, n_values, share, top`` of pairs of columns over all rows in which neither is NULL."""
    counts = _value_counts(df, pairs)
    fitting = (
        counts.groupBy("a", "b", "x")
        .agg(F.max("n").alias("kept"), F.sum("n").alias("rows"))
        .groupBy("a", "b")
        .agg(F.sum("rows").alias("rows"), F.count("*").alias("n_values"), F.sum("kept").alias("kept"))
    )
    common = counts.groupBy("a", "b", "y").agg(F.sum("n").alias("n")).groupBy("a", "b").agg(F.max("n").alias("most"))
    return fitting.join(common, ["a", "b"]).select(
        "a", "b", "rows", "n_values", (F.col("kept") / F.col("rows")).alias("share"), (F.col("most") / F.col("rows")).alias("top")
    )


def dependencies(df: DataFrame, table_name: str, share: float = 0.95) -> DataFrame:
    """Ordered pairs of scalar columns of which the second follows from the first in ``share`` of the rows.

    Only rows in which neither is NULL count, repeated ones each time.  Pairs
    are left out if the determinant has more distinct values than half of these
    rows, or if one value of the dependent column alone fills ``share`` of them.
    n_values counts the determinant's distinct values.
    """
    fields = [f for f in df.schema.fields if kind_of(f.dataType) in SCALAR_KINDS]
    values = df.selectExpr(*[f"{exact_text(f, short=True)} AS v{i}" for i, f in enumerate(fields)]) if fields else df
    pairs = _likely_pairs(values, share) if len(fields) > 1 else []
    if not pairs:
        return df.sparkSession.createDataFrame([], SCHEMA)
    names = "array(" + ", ".join(sql_string(f.name) for f in fields) + ")"
    return (
        _shares(values, pairs)
        .where((F.col("share") >= share) & (F.col("n_values") * 2 <= F.col("rows")) & (F.col("top") < share))
        .selectExpr(
            f"{sql_string(table_name)} AS table_name",
            f"{names}[a] AS determinant",
            f"{names}[b] AS dependent",
            "n_values",
            "share",
        )
    )
