"""Registration jobs: profiling collections, attaching and refreshing saved profiles."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from column_atlas.atlas import Atlas
from column_atlas.plans.common import CITY_TABLES
from column_atlas.session import fresh_folder
from column_atlas.sources.catalog import (
    catalog_entries,
    list_files,
    non_empty,
    registered_name,
    table_exists,
)
from column_atlas.sources.files import read_csv, read_table


def attach_profiles(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Save two tables' profiles, then attach names to a new collection from the store alone.

    Reports, per distinct requested name, whether a saved profile exists and
    how many columns it has.
    """
    root = root or fresh_folder(spark, "attach")
    first = Atlas(spark, root)
    first.register_many([(n, read_table(spark, folder, n)) for n in ["open_violations", "place_names"]])
    fresh = Atlas(spark, root)
    return fresh.attach(["open_violations", "place_names", "open_violations", "no_such_table"])


def refresh_table(atlas: Atlas, name: str, df: DataFrame) -> DataFrame:
    """Re-profile a changed table under its name and return the collection's statistics."""
    atlas.register(df, name, refresh=True)
    return atlas.column_stats()


def register_catalog(
    spark: SparkSession, catalog: DataFrame, folder: str, root: str, batch_size: int = 50
) -> DataFrame:
    """Register every catalog dataset whose table exists in ``folder`` and holds rows.

    Each dataset is registered as 'nyc_<id>' (with '-' as '_') and profiled
    into the store at ``root``; a rerun over the same store resumes, since
    finished profiles are reused and half-written ones are redone.  Returns
    dataset_id, registered_name, source_table, n_columns, row_count.
    """
    entries = [
        (r["dataset_id"], r["table_name"])
        for r in catalog_entries(catalog).where(F.col("table_name").isNotNull()).collect()
    ]
    present = {t for t in {t for _, t in entries} if table_exists(spark, folder, t)}
    frames = {t: read_table(spark, folder, t) for t in present}
    filled = non_empty(list(frames.items()), batch_size)
    chosen = sorted((d, t) for d, t in entries if t in filled)
    atlas = Atlas(spark, root)
    atlas.register_many([(registered_name(d), frames[t]) for d, t in chosen], batch_size=batch_size)
    return _registered(spark, atlas, [(d, registered_name(d), t) for d, t in chosen])


def _registered(spark: SparkSession, atlas: Atlas, rows: list[tuple]) -> DataFrame:
    meta = spark.createDataFrame(
        [(d, n, t, len(atlas._tables[n].columns)) for d, n, t in rows],
        "dataset_id string, registered_name string, source_table string, n_columns int",
    )
    counts = atlas.row_counts([n for _, n, _ in rows]).withColumnRenamed("table_name", "registered_name")
    return meta.join(counts, "registered_name").select(
        "dataset_id", "registered_name", "source_table", "n_columns", "row_count"
    )


def register_collection(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Register every dataset listed in the folder's catalog that has non-empty data."""
    catalog = read_table(spark, folder, "dataset_catalog")
    return register_catalog(spark, catalog, folder, root or fresh_folder(spark, "collection"))


def register_csv_folder(
    spark: SparkSession, csv_folder: str, root: str, batch_size: int = 50, **options
) -> DataFrame:
    """Register each '<dataset_id>.csv' extract of a folder, skipping files without data rows.

    Files are read with a header and inferred types and registered as
    'nyc_<id>'; rerunning over the same store skips finished files.  Other
    options go to the CSV reader.
    Returns dataset_id, registered_name, n_columns, row_count.
    """
    paths = list_files(spark, csv_folder, "*.csv")
    frames = []
    for path in paths:
        dataset_id = posixpath.basename(path)[: -len(".csv")]
        frames.append((dataset_id, read_csv(spark, path, **options)))
    filled = non_empty([(d, df) for d, df in frames], batch_size)
    chosen = [(d, df) for d, df in frames if d in filled]
    atlas = Atlas(spark, root)
    atlas.register_many([(registered_name(d), df) for d, df in chosen], batch_size=batch_size)
    out = _registered(spark, atlas, [(d, registered_name(d), None) for d, _ in chosen])
    return out.drop("source_table")


def csv_table(spark: SparkSession, path: str, name: str, **options) -> DataFrame:
    """Read a headered CSV extract into a collection and return the registered table."""
    atlas = Atlas(spark)
    atlas.register(read_csv(spark, path, **options), name)
    return atlas.frame(name)


def catalog_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog datasets whose data is absent, and collection tables the catalog does not list."""
    catalog = catalog_entries(read_table(spark, folder, "dataset_catalog"))
    tables = spark.createDataFrame([(t,) for t in CITY_TABLES], "table_name string")
    missing = catalog.join(tables, "table_name", "left_anti").select(
        "dataset_id", "table_name", F.lit("missing_data").alias("gap")
    )
    listed = catalog.where(F.col("table_name").isNotNull()).select("table_name").distinct()
    unlisted = (
        tables.where(F.col("table_name") != "dataset_catalog")
        .join(listed, "table_name", "left_anti")
        .select(F.lit(None).cast("string").alias("dataset_id"), "table_name", F.lit("not_listed").alias("gap"))
    )
    return missing.unionByName(unlisted)
