"""Table groups and collection builders shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from column_atlas.atlas import Atlas
from column_atlas.session import fresh_folder
from column_atlas.sources.files import read_table

# The city open-data extracts of a collection, in catalog order.
CITY_TABLES = [
    "parking_tickets",
    "open_violations",
    "service_requests",
    "restaurant_inspections",
    "school_enrollment",
    "place_names",
    "name_lexicon",
    "dataset_catalog",
]

# The five data tables whose string columns are tested against place dictionaries.
DATA_TABLES = [
    "parking_tickets",
    "open_violations",
    "service_requests",
    "restaurant_inspections",
    "school_enrollment",
]

# Five tables of an order-processing schema.
ORDER_TABLES = ["customer", "supplier", "part", "orders", "lineitem"]

# The four columns of the place dictionary.
PLACE_COLUMNS = ["City", "State_short", "State_full", "County"]


def collection(spark: SparkSession, folder: str, names, root: str | None = None) -> Atlas:
    """An Atlas with each named table of ``folder`` registered under its own name."""
    atlas = Atlas(spark, root)
    atlas.register_many([(n, read_table(spark, folder, n)) for n in names])
    return atlas


def saved_collection(spark: SparkSession, folder: str, names, label: str) -> Atlas:
    """As ``collection``, with profiles saved in a fresh store under the checkpoint folder."""
    return collection(spark, folder, names, fresh_folder(spark, label))


def lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "name_lexicon")
