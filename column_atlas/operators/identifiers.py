"""The smallest sets of columns that tell a table's rows apart.

Counting the distinct combinations of every set of columns over all rows is
out of reach for a wide table.  A sample rules most sets out: of the rows of an
identifying set all but a few have a combination of their own, and so have
those in a sample, up to chance.  A set is dropped only if it stays so far
below that an identifying one would do so once in a billion times.  All rows
decide about the sets that are left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from column_atlas.functions.expressions import value_hash
from column_atlas.operators.profile import sql_string
from column_atlas.schema import SCALAR_KINDS, kind_of

SCHEMA = "table_name string, key_cols string, n_cols int, n_rows bigint, share double"

# About as many different rows of a table are looked at to rule out sets, whatever its size.
SAMPLE_ROWS = 20_000
_SETS_PER_TASK = 500
_DOUBT = math.log(1e9) / 2


def _codes(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].astype(np.int64)


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One code for each combination of two codes."""
    return _codes(a * (b.max() + 1) + b)


class SetSearch:
    """Sets of columns, grown one column at a time, that may tell all rows apart by a sample of them.

    Columns are taken in the order of their distinct values, most first, and a
    set only grows by later ones.  It is given up as soon as even all later
    columns together would not make it identify the rows.
    """

    def __init__(self, sample: pd.DataFrame, least: float):
        columns = [_codes(sample[c].to_numpy()) for c in sample.columns]
        self.order = sorted(range(len(columns)), key=lambda i: -columns[i].max())
        self.columns = [columns[i] for i in self.order]
        self.least = least * len(sample)
        self.rest = [np.zeros(len(sample), np.int64)]  # rest[-1 - i]: all columns from i on, taken together
        for column in reversed(self.columns):
            self.rest.append(_joined(column, self.rest[-1]))
        self.rest.reverse()

    def grow(self, chosen: list[int]) -> Iterator[tuple[list[int], bool]]:
        """The sets with one more column that may lead to an identifying one, and whether they may be one."""
        held = np.zeros(len(self.rest[0]), np.int64)
        for i in chosen:
            held = _joined(held, self.columns[i])
        for i in range(chosen[-1] + 1 if chosen else 0, len(self.columns)):
            if _joined(held, self.rest[i]).max() + 1 < self.least:
                break  # later columns hold less still
            own = _joined(held, self.columns[i])
            if _joined(own, self.rest[i + 1]).max() + 1 >= self.least:
                yield [*chosen, i], bool(own.max() + 1 >= self.least)


def _combinations(hashed: DataFrame, sets: list[list[int]]) -> list[int]:
    """How many different combinations of values each set of columns has over all rows."""
    marks = ", ".join(
        f"named_struct('s', {s}, 'a', xxhash64({cols}), 'b', xxhash64(1, {cols}))"
        for s, cols in enumerate(", ".join(f"v{i}" for i in chosen) for chosen in sets)
    )
    found = hashed.selectExpr(f"inline(array({marks}))").distinct().groupBy("s").count().collect()
    counts = {r["s"]: r["count"] for r in found}
    return [counts.get(s, 0) for s in range(len(sets))]


def row_identifiers(df: DataFrame, table_name: str, share: float = 0.95) -> DataFrame:
    """All sets of the fewest columns whose combinations number at least ``share`` of the different rows.

    Only scalar columns count, and rows equal in all of them count once.  NULL
    is a value, NaN equals itself and 0.0 equals -0.0.  A table without rows
    or scalar columns has no result.
    """
    spark = df.sparkSession
    fields = [f for f in df.schema.fields if kind_of(f.dataType) in SCALAR_KINDS]
    none = spark.createDataFrame([], SCHEMA)
    if not fields:
        return none
    names = [f"v{i}" for i in range(len(fields))]
    hashed = df.selectExpr(*[f"{value_hash(f)} AS {v}" for f, v in zip(fields, names)])
    (n_rows,) = _combinations(hashed, [list(range(len(fields)))])
    if not n_rows:
        return none
    drawn = min(1.0, SAMPLE_ROWS / n_rows)
    sample = hashed
    if drawn < 1:
        # Drawn by their values, so that repeated rows change nothing.
        sample = hashed.where(F.pmod(F.xxhash64(F.lit(2), *names), F.lit(1 << 30)) < F.lit(int(drawn * (1 << 30))))
    seen = sample.distinct().toPandas()
    search = SetSearch(seen, share - (math.sqrt(_DOUBT / max(len(seen), 1)) if drawn < 1 else 0.0))

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [row for chosen in batch["chosen"] for row in search.grow(chosen.tolist())]
            yield pd.DataFrame(found, columns=["chosen", "may_identify"])

    growing = [[]]
    while growing:
        if len(growing) <= _SETS_PER_TASK:
            found = [row for chosen in growing for row in search.grow(chosen)]
        else:
            asked = spark.createDataFrame([(c,) for c in growing], "chosen array<int>")
            asked = asked.repartition(-(-len(growing) // _SETS_PER_TASK))
            found = asked.mapInPandas(grow, "chosen array<int>, may_identify boolean").collect()
        growing = [list(chosen) for chosen, _ in found]
        likely = [sorted(search.order[i] for i in chosen) for chosen, may_identify in found if may_identify]
        counts = _combinations(hashed, likely) if likely else []
        rows = [
            (table_name, ", ".join(fields[i].name for i in chosen), len(chosen), n_rows, count / n_rows)
            for chosen, count in zip(likely, counts)
            if count / n_rows >= share
        ]
        if rows:
            return spark.createDataFrame(rows, SCHEMA)
    return none
