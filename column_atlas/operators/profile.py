"""Profile builders: column statistics and string value counts of one table.

Statistics of every column come from one global aggregate, so a table of any
width is scanned once; value counts of its string columns come from one
unpivot and one grouped count, a second scan.  Both are lazy plans.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from column_atlas.schema import (
    BOOLEAN,
    NUMERIC,
    STATS_SCHEMA,
    STRING,
    TIME,
    VALUE_COUNTS_SCHEMA,
    kind_of,
    quote,
)


def _empty(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.sparkSession.createDataFrame([], schema)


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _utc_ntz_sql(expr: str, data_type: T.DataType) -> str:
    if isinstance(data_type, T.TimestampType):
        return f"timestampadd(MICROSECOND, unix_micros({expr}), TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    return f"CAST({expr} AS TIMESTAMP_NTZ)"


def exact_text(field: T.StructField, short: bool = False) -> str:
    """SQL of a scalar column as text that is equal exactly where the values are.

    -0.0 is read as 0.0 (they are equal numbers) and instants as microseconds
    (clock times repeat when summer time ends).  With ``short``, text of 32
    characters and more is replaced by its digest, as long as that.
    """
    c = quote(field.name)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return f"CAST(CASE WHEN {c} = 0 THEN 0.0D ELSE CAST({c} AS DOUBLE) END AS STRING)"
    if isinstance(field.dataType, T.TimestampType):
        return f"CAST(unix_micros({c}) AS STRING)"
    if short and kind_of(field.dataType) == STRING:
        return f"if(length({c}) < 32, {c}, md5({c}))"
    return f"CAST({c} AS STRING)"


def stats_parts(
    df: DataFrame, table_name: str, columns: Iterable[str] | None = None
) -> tuple[list[str], str | None]:
    """SQL aggregate expressions of the statistics, and the expression reshaping them.

    ``df.selectExpr(*aggs)`` is one global aggregate giving one wide row;
    ``selectExpr(reshape)`` turns it into one row per column.  The plan is
    written as SQL text so that building it costs a few calls into the JVM
    whatever the number of columns; a streaming aggregation keeps the wide
    row as its state and reshapes each batch's result.
    """
    wanted = None if columns is None else set(columns)
    fields = [
        (i, f) for i, f in enumerate(df.schema.fields) if wanted is None or f.name in wanted
    ]
    if not fields:
        return [], None
    aggs = ["count(1) AS __rows"]
    rows = []
    table = sql_string(table_name)
    for i, field in fields:
        c = quote(field.name)
        kind = kind_of(field.dataType)
        aggs.append(f"count({c}) AS __n{i}")
        nan = "CAST(0 AS BIGINT)"
        num_min = num_max = "CAST(NULL AS DOUBLE)"
        time_min = time_max = "CAST(NULL AS TIMESTAMP_NTZ)"
        only_number = "NULL"
        if kind == NUMERIC:
            value = c
            if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
                aggs.append(f"count_if(isnan({c})) AS __nan{i}")
                nan = f"__nan{i}"
                value = f"CASE WHEN NOT isnan({c}) THEN {c} END"
            aggs += [f"min({value}) AS __lo{i}", f"max({value}) AS __hi{i}"]
            num_min, num_max = f"__lo{i}", f"__hi{i}"
            # Compared in the column's own type: neighbouring large integers can be one double.
            only_number = f"CASE WHEN __lo{i} = __hi{i} THEN CAST(if(__lo{i} = 0, 0, __lo{i}) AS STRING) END"
        elif kind == BOOLEAN:
            value = f"CAST({c} AS DOUBLE)"
            aggs += [f"min({value}) AS __lo{i}", f"max({value}) AS __hi{i}"]
            num_min, num_max = f"__lo{i}", f"__hi{i}"
        elif kind == TIME:
            aggs += [f"min({c}) AS __lo{i}", f"max({c}) AS __hi{i}"]
            time_min = _utc_ntz_sql(f"__lo{i}", field.dataType)
            time_max = _utc_ntz_sql(f"__hi{i}", field.dataType)
        rows.append(
            "named_struct("
            f"'table_name', {table}, "
            f"'col_name', {sql_string(field.name)}, "
            f"'ordinal', {i + 1}, "
            f"'data_type', {sql_string(field.dataType.simpleString())}, "
            f"'kind', '{kind}', "
            "'row_count', __rows, "
            f"'null_count', __rows - __n{i}, "
            f"'nan_count', CAST({nan} AS BIGINT), "
            f"'num_min', CAST({num_min} AS DOUBLE), "
            f"'num_max', CAST({num_max} AS DOUBLE), "
            f"'time_min', CAST({time_min} AS TIMESTAMP_NTZ), "
            f"'time_max', CAST({time_max} AS TIMESTAMP_NTZ), "
            f"'only_number', CAST({only_number} AS STRING))"
        )
    return aggs, "inline(array(" + ", ".join(rows) + "))"


def column_stats_plan(
    df: DataFrame, table_name: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """One row per column: kind, row and NULL counts, NaN count and bounds.

    Numeric bounds skip NaN and are doubles (booleans 0.0 and 1.0); time
    bounds are timestamp_ntz in UTC wall time.  A column without such
    values has NULL bounds.  ``df`` must already carry cleaned names.
    With ``columns`` only those columns are aggregated (ordinals stay those
    of the table), so the scan reads only them.
    """
    aggs, reshape = stats_parts(df, table_name, columns)
    if reshape is None:
        return _empty(df, STATS_SCHEMA)
    return df.selectExpr(*aggs).selectExpr(reshape)


def string_columns(df: DataFrame, only: Iterable[str] | None = None) -> list[str]:
    wanted = None if only is None else set(only)
    return [
        f.name
        for f in df.schema.fields
        if kind_of(f.dataType) == STRING and (wanted is None or f.name in wanted)
    ]


def value_counts_plan(
    df: DataFrame, table_name: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """One row per string column and distinct value (NULL included) with its row count.

    The grouped count aggregates partially before the shuffle, so a value
    held by a large share of the rows costs one row per map task.
    """
    cols = string_columns(df, columns)
    if not cols:
        return _empty(df, VALUE_COUNTS_SCHEMA)
    narrow = df.selectExpr(*[f"CAST({quote(c)} AS STRING) AS {quote(c)}" for c in cols])
    long = narrow.unpivot([], cols, "col_name", "col_value")
    return long.groupBy("col_name", "col_value").count().selectExpr(
        f"{sql_string(table_name)} AS table_name", "col_name", "col_value", "`count` AS cnt"
    )


def merge_stats(parts: DataFrame) -> DataFrame:
    """Statistics of a table's columns from those of its parts."""
    one_each = F.count("only_number") == F.count(F.when(F.col("kind") == NUMERIC, F.col("num_min")))
    same = F.min("only_number") == F.max("only_number")
    return (
        parts.groupBy("table_name", "col_name", "ordinal", "data_type", "kind")
        .agg(
            *[F.sum(c).alias(c) for c in ("row_count", "null_count", "nan_count")],
            *[f(c).alias(c) for c, f in (("num_min", F.min), ("num_max", F.max), ("time_min", F.min), ("time_max", F.max))],
            F.when(one_each & same, F.min("only_number")).alias("only_number"),
        )
        .select(*STATS_SCHEMA.names)
    )


def merge_value_counts(parts: DataFrame) -> DataFrame:
    """Value counts of a table's columns from those of its parts."""
    return parts.groupBy("table_name", "col_name", "col_value").agg(F.sum("cnt").alias("cnt"))
