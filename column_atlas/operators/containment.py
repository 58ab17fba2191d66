"""Tables whose rows are found in another table: copies, extracts and filtered views.

Two tables are compared over the columns they share.  Each table is read once
and gives one pair of hashes per row and set of shared columns; counting which
tables hold the same hashes answers for all pairs of tables together, without a
join for each pair.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from column_atlas.functions.expressions import value_hash

SCHEMA = "dataset string, contained_in string, n_rows bigint, share double"


def shared_columns(frames: dict[str, DataFrame], least: float) -> dict[tuple[str, str], tuple[str, ...]]:
    """For ordered pairs of tables their common columns, if these are ``least`` of the first one's."""
    types = {name: {f.name: f.dataType for f in df.schema.fields} for name, df in frames.items()}
    found = {}
    for a, b in permutations(frames, 2):
        common = tuple(sorted(c for c, kind in types[a].items() if types[b].get(c) == kind))
        if common and len(common) >= least * len(types[a]):
            found[a, b] = common
    return found


def contained_tables(frames: dict[str, DataFrame], share: float = 0.9, columns: float = 0.5) -> DataFrame:
    """Ordered pairs of tables of which the second holds at least ``share`` of the first one's different rows.

    Columns with equal name and type are compared, if they are at least
    ``columns`` of the first table's.  NULL equals NULL, NaN equals NaN and 0.0
    equals -0.0.  A table without rows is contained in none.
    """
    spark = next(iter(frames.values())).sparkSession if frames else None
    if spark is None:
        raise ValueError("no tables to compare")
    pairs = shared_columns(frames, columns)
    if not pairs:
        return spark.createDataFrame([], SCHEMA)
    sets = {common: i for i, common in enumerate(sorted(set(pairs.values())))}
    tables = list(frames)
    parts = []
    for t, name in enumerate(tables):
        own = sorted({common for pair, common in pairs.items() if name in pair}, key=sets.get)
        if not own:
            continue
        fields = {f.name: f for f in frames[name].schema.fields}
        used = {c: f"v{i}" for i, c in enumerate(sorted({c for common in own for c in common}))}
        hashed = frames[name].selectExpr(*[f"{value_hash(fields[c])} AS {v}" for c, v in used.items()])
        marks = [
            f"named_struct('s', {sets[common]}, 'a', xxhash64({cols}), 'b', xxhash64(1, {cols}))"
            for common, cols in ((common, ", ".join(used[c] for c in common)) for common in own)
        ]
        parts.append(hashed.selectExpr(f"inline(array({', '.join(marks)}))").withColumn("t", F.lit(t)))
    # Few combinations of tables hold the same rows, so pairs are made from combinations and not from rows.
    together = (
        reduce(DataFrame.unionByName, parts)
        .groupBy("s", "a", "b")
        .agg(F.sort_array(F.collect_set("t")).alias("held_by"))
        .groupBy("s", "held_by")
        .agg(F.count("*").alias("n"))
    )
    met = (
        together.select("s", "n", "held_by", F.explode("held_by").alias("first"))
        .select("s", "n", "first", F.explode("held_by").alias("second"))
        .groupBy("s", "first", "second")
        .agg(F.sum("n").alias("n"))
    )
    asked = spark.createDataFrame(
        [(sets[common], tables.index(a), tables.index(b), a, b) for (a, b), common in pairs.items()],
        "s int, first int, second int, dataset string, contained_in string",
    )
    sizes = met.where("first = second").select("s", "first", F.col("n").alias("n_rows"))
    return (
        met.join(asked, ["s", "first", "second"])
        .join(sizes, ["s", "first"])
        .select("dataset", "contained_in", "n_rows", (F.col("n") / F.col("n_rows")).alias("share"))
        .where(F.col("share") >= F.lit(float(share)))
    )
