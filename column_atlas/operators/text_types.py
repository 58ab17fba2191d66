"""Text columns that really hold dates or numbers, found from their value counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from column_atlas.schema import KEY, NUMERIC, TIME

LABEL = "text_types"

SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("col_name", T.StringType()),
        T.StructField("holds", T.StringType()),
        T.StructField("n_values", T.LongType()),
        T.StructField("n_fitting", T.LongType()),
        T.StructField("num_min", T.DoubleType()),
        T.StructField("num_max", T.DoubleType()),
        T.StructField("time_min", T.TimestampNTZType()),
        T.StructField("time_max", T.TimestampNTZType()),
    ]
)

# Without needless leading zeros: codes such as 00501 aren't numbers.
_NUMBER = r"^[+-]?(0|[1-9][0-9]*)(\.[0-9]+)?$"
_US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_BLANKS = " \t\r\n"

# The share of a text column's values that must be dates or numbers for searches to find it.
SEARCHED_SHARE = 0.95


def text_types(vc: DataFrame) -> DataFrame:
    """How many values of each text column are dates, or numbers, and their bounds.

    Values are taken without outer white space; NULL and blank ones don't
    count.  Dates are real days written MM/DD/YYYY or YYYY-MM-DD.  One row per
    column more than half of whose values, weighted by their rows, are of one
    of the two sorts.
    """
    text = F.btrim(F.col("col_value"), F.lit(_BLANKS))
    day = F.when(F.col("v").rlike(_ISO_DATE), F.col("v")).when(
        F.col("v").rlike(_US_DATE),
        F.concat_ws("-", F.substring("v", 7, 4), F.substring("v", 1, 2), F.substring("v", 4, 2)),
    )
    values = (
        vc.select(*KEY, text.alias("v"), "cnt")
        .where("v <> ''")
        .select(
            *KEY,
            "cnt",
            F.when(F.col("v").rlike(_NUMBER), F.col("v").try_cast("double")).alias("number"),
            F.when(day >= F.lit("0001"), day.try_cast("date")).cast("timestamp_ntz").alias("time"),
        )
    )
    sums = values.groupBy(*KEY).agg(
        F.sum("cnt").alias("n_values"),
        F.sum(F.when(F.col("number").isNotNull(), F.col("cnt")).otherwise(0)).alias("n_numbers"),
        F.sum(F.when(F.col("time").isNotNull(), F.col("cnt")).otherwise(0)).alias("n_times"),
        *[f(c).alias(f"{c}_{e}") for c in ("number", "time") for e, f in (("min", F.min), ("max", F.max))],
    )
    numbers = F.col("n_numbers") > F.col("n_times")
    found = sums.select(
        *KEY,
        F.when(numbers, "number").otherwise("date").alias("holds"),
        "n_values",
        F.greatest("n_numbers", "n_times").alias("n_fitting"),
        *[F.when(numbers, F.col(f"number_{e}")).alias(f"num_{e}") for e in ("min", "max")],
        *[F.when(~numbers, F.col(f"time_{e}")).alias(f"time_{e}") for e in ("min", "max")],
    )
    return found.where(F.col("n_fitting") * 2 > F.col("n_values"))


def mostly(types: DataFrame, share: float = SEARCHED_SHARE) -> DataFrame:
    """Columns at least ``share`` of whose values are of the sort they hold."""
    if not 0.5 < share <= 1:
        raise ValueError("the share must lie above one half")
    return types.where(F.col("n_fitting") >= F.lit(float(share)) * F.col("n_values"))


def as_kinds(types: DataFrame) -> DataFrame:
    """The columns as numeric or time columns with bounds, for range and time searches."""
    return mostly(types).withColumn("kind", F.when(F.col("holds") == "number", NUMERIC).otherwise(TIME))
