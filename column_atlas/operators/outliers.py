"""Values unlike the rest of their column: broken formats, and numbers and times far away."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from column_atlas.operators.distributions import finite_double
from column_atlas.operators.profile import sql_string
from column_atlas.operators.ranking import running_total
from column_atlas.schema import KEY, NUMERIC, TIME, kind_of, quote

SCHEMA = "table_name string, col_name string, num_value double, micros bigint, cnt bigint"


def format_breaks(vc: DataFrame, share: float = 0.95) -> DataFrame:
    """Distinct values of another format than the one that ``share`` of their column's rows have.

    A format is the value with ASCII letters as 'A' and ASCII digits as '9';
    everything else stays.  NULL isn't a value; columns without a usual format
    have no rows.
    """
    if not 0.5 < share <= 1:
        raise ValueError("a usual format covers more than half of the values")
    shape = F.regexp_replace(F.regexp_replace("col_value", "[A-Za-z]", "A"), "[0-9]", "9")
    shaped = vc.where(F.col("col_value").isNotNull()).select(*KEY, "col_value", "cnt", shape.alias("_format"))
    usual = (
        shaped.groupBy(*KEY, "_format")
        .agg(F.sum("cnt").alias("n"))
        .groupBy(*KEY)
        .agg(F.max_by("_format", "n").alias("usual_format"), (F.max("n") >= F.lit(float(share)) * F.sum("n")).alias("usual"))
        .where("usual")
        .drop("usual")
    )
    # One row per column.
    return (
        shaped.join(F.broadcast(usual), KEY)
        .where(F.col("_format") != F.col("usual_format"))
        .select(*KEY, "col_value", "usual_format", "cnt")
    )


def _micros(field: T.StructField) -> str:
    """SQL of a time column as microseconds; clock times and dates count as UTC, whatever the session's zone."""
    c = quote(field.name)
    if isinstance(field.dataType, T.TimestampType):
        return f"unix_micros({c})"
    day = f"unix_date(CAST({c} AS DATE)) * 86400000000L"
    if isinstance(field.dataType, T.DateType):
        return day
    return f"{day} + CAST((hour({c}) * 3600 + minute({c}) * 60 + extract(SECOND FROM {c})) * 1000000 AS BIGINT)"


def measured_values(df: DataFrame, table_name: str) -> DataFrame:
    """Each distinct finite number, or time in microseconds, of the table's columns, with its row count."""
    numbers = {f.name: f for f in df.schema.fields if kind_of(f.dataType) == NUMERIC}
    times = {f.name: f for f in df.schema.fields if kind_of(f.dataType) == TIME}
    if not numbers and not times:
        return df.sparkSession.createDataFrame([], SCHEMA)
    rows = [f"named_struct('c', {sql_string(c)}, 'num', {finite_double(c)} + 0D, 'micros', CAST(NULL AS BIGINT))" for c in numbers]
    for c, field in times.items():
        rows.append(f"named_struct('c', {sql_string(c)}, 'num', CAST(NULL AS DOUBLE), 'micros', {_micros(field)})")
    return (
        df.selectExpr(f"inline(array({', '.join(rows)}))")
        .where("num IS NOT NULL OR micros IS NOT NULL")
        .groupBy("c", "num", "micros")
        .agg(F.count("*").alias("cnt"))
        .selectExpr(f"{sql_string(table_name)} AS table_name", "c AS col_name", "num AS num_value", "micros", "cnt")
    )


def outlying_values(values: DataFrame, reach: float = 3.0) -> DataFrame:
    """Values more than ``reach`` times the quartiles' distance below the first or above the third.

    ``values`` comes from ``measured_values``.  Quartiles are exact, from a
    running total over each column's distinct values that no single task does
    alone.  Columns whose quartiles are equal have no outlying values.
    """
    counted = running_total(values, KEY, [F.col("num_value"), F.col("micros")], F.col("cnt"), "upto")
    totals = counted.groupBy(*KEY).agg(F.max("upto").alias("n"))
    value = F.struct("num_value", "micros")
    quartiles = (
        counted.join(F.broadcast(totals), KEY)
        .groupBy(*KEY)
        .agg(*[F.min(F.when(F.col("upto") * 4 >= F.col("n") * k, value)).alias(f"q{k}") for k in (1, 3)])
    )

    def beyond(c: str):
        low, high, v = F.col(f"q1.{c}"), F.col(f"q3.{c}"), F.col(c)
        room = F.lit(reach) * (high - low)
        return F.when(high > low, F.when(v < low - room, "low").when(v > high + room, "high"))

    # One row of quartiles per column.
    return (
        counted.join(F.broadcast(quartiles), KEY)
        .withColumn("side", F.coalesce(beyond("num_value"), beyond("micros")))
        .where(F.col("side").isNotNull())
        .select(
            *KEY,
            "num_value",
            F.expr("timestampadd(MICROSECOND, micros, TIMESTAMP_NTZ'1970-01-01 00:00:00')").alias("time_value"),
            "side",
            "cnt",
        )
    )
