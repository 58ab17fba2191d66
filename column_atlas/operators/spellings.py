"""Values that are a spelling of a commoner value of the same column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from column_atlas.schema import KEY

_BLANKS = " \t\r\n"


def spelling_variants(vc: DataFrame) -> DataFrame:
    """Each value that differs from a preferred one by case or white space only.

    Two non-NULL values are spellings of one value when they are equal in lower
    case, without outer white space (spaces, tabs, line breaks) and with inner
    runs of it as one space.  The spelling on the most rows is preferred, the
    first in code-point order among equals.  Returns table_name, col_name,
    col_value, preferred and cnt, the rows holding col_value.

    The preferred spelling is an aggregate per value, combined before the
    shuffle, so a column's values are spread over all tasks.
    """
    value = F.btrim(F.col("col_value"), F.lit(_BLANKS))
    forms = vc.where(F.col("col_value").isNotNull()).select(
        *KEY, "col_value", "cnt", F.lower(F.regexp_replace(value, f"[{_BLANKS}]+", " ")).alias("_form")
    )
    best = (
        forms.groupBy(*KEY, "_form")
        .agg(F.min(F.struct((-F.col("cnt")).alias("_rows"), F.col("col_value"))).alias("_best"), F.count("*").alias("_n"))
        .where("_n > 1")
        .select(*KEY, "_form", F.col("_best.col_value").alias("preferred"))
    )
    return (
        forms.join(best, [*KEY, "_form"])
        .where(F.col("col_value") != F.col("preferred"))
        .select(*KEY, "col_value", "preferred", "cnt")
    )
