"""Expressions used across operators.  Everything stays inside Spark's codegen."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from column_atlas.schema import quote


def ntz_literal(value) -> Column:
    """A timestamp_ntz literal from a datetime or date (aware datetimes in UTC)."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        raise TypeError(f"time bounds must be datetime or date values, not {type(value).__name__}")
    return F.lit(text).cast(T.TimestampNTZType())


def finite(col: Column) -> Column:
    """True for a non-NULL, non-NaN, non-infinite double."""
    return (
        col.isNotNull()
        & ~F.isnan(col)
        & (col != F.lit(float("inf")))
        & (col != F.lit(float("-inf")))
    )


def interval_overlap(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Length of the intersection of [a, b] and [c, d]; negative when disjoint."""
    return F.least(b, d) - F.greatest(a, c)


def interval_iou(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Intersection over union of [a, b] and [c, d].

    try_divide keeps a zero-width union (two equal constants) from raising
    under ANSI mode; callers keep only rows with a positive overlap anyway.
    """
    union = F.greatest(b, d) - F.least(a, c)
    return F.try_divide(interval_overlap(a, b, c, d), union)


def rare_budget(row_count: Column, fraction: float) -> Column:
    """Row budget of the rare-value search: rows x fraction, rounded half to even."""
    return F.bround(row_count.cast("double") * F.lit(float(fraction)), 0).cast("long")


def in_values(col: Column, values: Iterable) -> Column:
    """Whole-value membership that also matches NULL when None is listed."""
    values = list(values)
    present = [v for v in values if v is not None]
    cond = col.isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | col.isNull()
    return cond


def value_hash(field: T.StructField) -> str:
    """SQL of a column's 64-bit hash, never NULL: NULL has one too, NaN equals itself and 0.0 equals -0.0."""
    # Maps can't be hashed; as text they can.
    name = quote(field.name)
    return f"xxhash64(CAST({name} AS STRING))" if "map<" in field.dataType.simpleString() else f"xxhash64({name})"
