"""Jobs that tell what the columns of unfamiliar tables hold and how they depend on each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from column_atlas.atlas import Atlas
from column_atlas.plans.common import CITY_TABLES, DATA_TABLES, ORDER_TABLES, PLACE_COLUMNS, collection, saved_collection
from column_atlas.sources.files import read_table

KEYED_TABLES = ["parking_tickets", "open_violations", *ORDER_TABLES, "nation", "region"]

# Where the city's coordinates lie, with some room.
COORDINATES = {"longitude": (-76, -70), "latitude": (39, 43)}


def numeric_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, spread and percentiles of every numeric column, which a few placeholders can't hide."""
    return collection(spark, folder, CITY_TABLES).distributions()


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Columns whose value follows from another one in at least 95 % of the rows."""
    return collection(spark, folder, CITY_TABLES).column_dependencies(0.95)


def foreign_key_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Text and number columns that refer to a key column of another table, to learn how tables join."""
    return collection(spark, folder, KEYED_TABLES).key_references(0.5, 0.1)


def retype_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Text columns that really hold dates or numbers, with their bounds."""
    return collection(spark, folder, CITY_TABLES).retype_text_columns(0.95)


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Corrections of spellings that differ from a commoner one by case or white space only."""
    return collection(spark, folder, CITY_TABLES).spelling_variants()


def label_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns hold latitudes, longitudes, cities, states or counties in at least 80 % of their values."""
    atlas = collection(spark, folder, [*DATA_TABLES, "place_names"])
    return atlas.label_columns(COORDINATES, [("place_names", c) for c in PLACE_COLUMNS], 0.8, DATA_TABLES)


def format_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Values that break the format of their text column, such as a short ZIP code."""
    return collection(spark, folder, CITY_TABLES).format_breaks(0.95)


def outlying_values(spark: SparkSession, folder: str) -> DataFrame:
    """Placeholders and typos that stretch the range of a number or time column."""
    return collection(spark, folder, CITY_TABLES).outlying_values(3)


def row_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest sets of columns that tell rows apart, to learn what one row of a table stands for."""
    return collection(spark, folder, CITY_TABLES).row_identifiers(0.95)


def similar_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric columns whose values are distributed alike even where placeholders stretch their ranges."""
    return collection(spark, folder, CITY_TABLES).similar_distributions(0.11)


def lookup_saved_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Named columns of saved tables, most of them not attached, and whether a search would list them."""
    names = ["parking_tickets", "open_violations", "service_requests", "restaurant_inspections"]
    atlas = Atlas(spark, saved_collection(spark, folder, names, "lookup").store.root)
    atlas.attach(["open_violations"])
    refs = [
        "open_violations^amount_due",
        "open_violations^plate",
        "parking_tickets^plate_id",
        "parking_tickets^plate_id",
        "parking_tickets^violation_location",
        "parking_tickets^unregistered_vehicle",
        "service_requests^created_date",
        "service_requests^city",
        "restaurant_inspections^latitude",
        "restaurant_inspections^inspection_date",
        "restaurant_inspections^no_such_column",
        "no_such_table^plate",
    ]
    key = ["table_name", "col_name"]
    listed = atlas.numeric_columns_within(-1000000, 10000000).select(*key, F.lit(True).alias("in_search"))
    return (
        atlas.column_stats(refs=refs)
        .join(atlas.cardinality(refs), key, "left")
        .join(listed, key, "left")
        .select(
            *key,
            "null_count",
            "cardinality",
            "num_min",
            "num_max",
            "time_min",
            "time_max",
            F.coalesce("in_search", F.lit(False)).alias("in_search"),
        )
    )


OPEN_TICKETS_BY_STATE = """
SELECT registration_state,
       count(*) AS tickets,
       count(listed.summons_number) AS open_tickets
FROM (SELECT DISTINCT registration_state, summons_number FROM parking) AS ticket
LEFT JOIN (SELECT DISTINCT summons_number FROM open) AS listed
  ON ticket.summons_number = listed.summons_number
GROUP BY registration_state
"""


def sql_over_registered_tables(spark: SparkSession, folder: str) -> DataFrame:
    """How many tickets of each state are still listed as open, asked in SQL of the registered names."""
    atlas = Atlas(spark)
    for name, table in (("parking", "parking_tickets"), ("open", "open_violations")):
        atlas.register(read_table(spark, folder, table), name)
    return spark.sql(OPEN_TICKETS_BY_STATE)
