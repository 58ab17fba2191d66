"""What columns hold, by the share of their rows that fits an interval or a dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from column_atlas.operators.profile import sql_string
from column_atlas.schema import KEY, NUMERIC, kind_of, quote

SCHEMA = "table_name string, col_name string, label string, n_values bigint, share double"


def interval_shares(df: DataFrame, table_name: str, intervals: dict[str, tuple[float, float]]) -> DataFrame:
    """Share of each numeric column's values strictly inside each labelled interval.

    NULL and NaN aren't values, and columns without values are left out.  One
    global aggregate for all columns and intervals.
    """
    columns = [f.name for f in df.schema.fields if kind_of(f.dataType) == NUMERIC]
    if not columns or not intervals:
        return df.sparkSession.createDataFrame([], SCHEMA)
    narrow = df.selectExpr(*[f"nanvl(CAST({quote(c)} AS DOUBLE), NULL) AS v{i}" for i, c in enumerate(columns)])
    aggs, rows = [], []
    for i, c in enumerate(columns):
        aggs.append(f"count(v{i}) AS n{i}")
        for k, (label, (low, high)) in enumerate(intervals.items()):
            aggs.append(f"count_if(v{i} > {float(low)!r}D AND v{i} < {float(high)!r}D) AS f{i}_{k}")
            rows.append(
                f"named_struct('table_name', {sql_string(table_name)}, 'col_name', {sql_string(c)}, "
                f"'label', {sql_string(label)}, 'n_values', n{i}, 'share', try_divide(f{i}_{k}, n{i}))"
            )
    return narrow.selectExpr(*aggs).selectExpr(f"inline(array({', '.join(rows)}))").where("n_values > 0")


def dictionary_shares(vc: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Share of each text column's rows whose value occurs in each dictionary column.

    ``dictionary`` has (label, col_value).  Values match whole and exactly;
    NULL and the text 'null' aren't values on either side.
    """
    plain = F.col("col_value") != "null"
    values = vc.where(plain)
    totals = values.groupBy(*KEY).agg(F.sum("cnt").alias("n_values"))
    fitting = (
        values.join(dictionary.where(plain).distinct(), "col_value")
        .groupBy(*KEY, "label")
        .agg(F.sum("cnt").alias("fitting"))
    )
    return fitting.join(totals, KEY).select(*KEY, "label", "n_values", (F.col("fitting") / F.col("n_values")).alias("share"))
