"""Reading tables: Parquet tables of a folder and headered CSV extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet`` with its own schema."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """A headered CSV file or folder, with inferred column types.

    Other reader options pass through; by default fields are UTF-8 and an
    empty field reads as NULL.  Large files are read by several tasks.  Where
    quoted fields span lines pass ``multiLine=True``; each file is then one task.
    """
    opts = {
        "header": "true",
        "inferSchema": "true",
        "encoding": "UTF-8",
        "escape": '"',
    }
    opts.update({k: str(v).lower() if isinstance(v, bool) else str(v) for k, v in options.items()})
    return spark.read.options(**opts).csv(path)
