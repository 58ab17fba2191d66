"""Profile schemas, column references, name cleaning and column kinds.

A collection is described by two profile tables:

* ``column_stats``: one row per column of every table, with its kind, row and
  NULL counts and its numeric or time bounds.
* ``value_counts``: one row per distinct value of every string column, with the
  number of rows holding it.  It can be as large as the data and is never
  collected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

STRING, BOOLEAN, NUMERIC, TIME, OTHER = "string", "boolean", "numeric", "time", "other"
KINDS = (STRING, BOOLEAN, NUMERIC, TIME, OTHER)
SCALAR_KINDS = [STRING, BOOLEAN, NUMERIC, TIME]

# Requested kinds accepted by columns_of_kind, lower-cased, with their meaning.
KIND_ALIASES = {
    "string": STRING,
    "boolean": BOOLEAN,
    "numeric": NUMERIC,
    "int": NUMERIC,
    "integer": NUMERIC,
    "time": TIME,
    "timestamp": TIME,
    "other": OTHER,
}

COLUMNS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("col_name", T.StringType(), False),
        T.StructField("ordinal", T.IntegerType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
    ]
)

STATS_SCHEMA = T.StructType(
    COLUMNS_SCHEMA.fields
    + [
        T.StructField("row_count", T.LongType(), False),
        T.StructField("null_count", T.LongType(), False),
        T.StructField("nan_count", T.LongType(), False),
        T.StructField("num_min", T.DoubleType(), True),
        T.StructField("num_max", T.DoubleType(), True),
        T.StructField("time_min", T.TimestampNTZType(), True),
        T.StructField("time_max", T.TimestampNTZType(), True),
        T.StructField("only_number", T.StringType(), True),
    ]
)

# The statistics a caller sees; nan_count and only_number (the text of a column's single number) are kept for the constant-column test.
STATS_COLUMNS = [
    "table_name", "col_name", "ordinal", "data_type", "kind", "row_count",
    "null_count", "num_min", "num_max", "time_min", "time_max",
]

VALUE_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("col_name", T.StringType(), False),
        T.StructField("col_value", T.StringType(), True),
        T.StructField("cnt", T.LongType(), False),
    ]
)

KEY = ["table_name", "col_name"]

_TABLE_NAME = re.compile(r"^[A-Za-z0-9_]+$")


def kind_of(data_type: T.DataType) -> str:
    """The kind of a Spark type: string, boolean, numeric, time or other."""
    if isinstance(data_type, (T.StringType, T.VarcharType, T.CharType)):
        return STRING
    if isinstance(data_type, T.BooleanType):
        return BOOLEAN
    if isinstance(data_type, T.NumericType):
        return NUMERIC
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return TIME
    return OTHER


def normalize_kind(requested: str) -> str | None:
    """Map a requested kind (any case, with aliases) to a kind, 'all', or None."""
    key = str(requested).strip().lower()
    if key == "all":
        return "all"
    return KIND_ALIASES.get(key)


def clean_name(name: str) -> str:
    """Strip outer white space, then delete every '.' and '`'."""
    return name.strip().replace(".", "").replace("`", "")


def check_table_name(name: str) -> str:
    """Table names become partition values, so only letters, digits and '_' are allowed."""
    if not isinstance(name, str) or not _TABLE_NAME.match(name):
        raise ValueError(f"table name {name!r} must use only letters, digits and '_'")
    return name


def clean_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its cleaned name in one projection.

    Raises ValueError naming both originals when two names clean alike.
    """
    seen: dict[str, str] = {}
    cleaned = []
    for raw in df.columns:
        new = clean_name(raw)
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {raw!r} both clean to {new!r}"
            )
        seen[new] = raw
        cleaned.append(new)
    if cleaned == list(df.columns):
        return df
    return df.toDF(*cleaned)


@dataclass(frozen=True)
class ColumnInfo:
    col_name: str
    ordinal: int
    data_type: str
    kind: str


def describe_columns(schema: T.StructType) -> list[ColumnInfo]:
    """Column metadata of a schema, ordinals from 1."""
    return [
        ColumnInfo(f.name, i + 1, f.dataType.simpleString(), kind_of(f.dataType))
        for i, f in enumerate(schema.fields)
    ]


def quote(name: str) -> str:
    """Back-quote a cleaned column name for use in F.col."""
    return f"`{name}`"


def parse_ref(ref) -> tuple[str, str]:
    """A column reference: 'table^column' (split at the first '^') or a pair."""
    if isinstance(ref, str):
        if "^" not in ref:
            raise ValueError(f"column reference {ref!r} needs the form 'table^column'")
        table, col = ref.split("^", 1)
        return table, col
    if isinstance(ref, Sequence) and len(ref) == 2:
        return str(ref[0]), str(ref[1])
    raise ValueError(f"cannot read {ref!r} as a column reference")


def parse_refs(refs: Iterable) -> list[tuple[str, str]]:
    """Parse and deduplicate references, keeping their first order."""
    out: list[tuple[str, str]] = []
    seen = set()
    for ref in refs:
        key = parse_ref(ref)
        if key not in seen:
            seen.add(key)
            out.append(key)
    return out
