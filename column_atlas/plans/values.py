"""Value discovery jobs over the string value counts of the collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from column_atlas.operators.graph import connected_components
from column_atlas.plans.common import CITY_TABLES, DATA_TABLES, PLACE_COLUMNS, collection

PLATES = ["parking_tickets^plate_id", "open_violations^plate"]


def cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct plates per plate column; a non-string and an unknown reference are skipped."""
    atlas = collection(spark, folder, ["parking_tickets", "open_violations"])
    return atlas.cardinality(
        [
            "parking_tickets^plate_id",
            "open_violations^plate",
            "parking_tickets^plate_id",
            "parking_tickets^violation_code",
            "open_violations^nothing",
        ]
    )


def violation_type_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct kinds of violation and complaint each source reports."""
    atlas = collection(
        spark, folder, ["parking_tickets", "open_violations", "service_requests", "restaurant_inspections"]
    )
    return atlas.cardinality(
        [
            "parking_tickets^violation_description",
            "open_violations^violation",
            "service_requests^complaint_type",
            "restaurant_inspections^violation_code",
        ]
    )


def columns_containing(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle columns holding 'KESTR' but neither 'GY' nor 'GREEN'."""
    atlas = collection(spark, folder, ["parking_tickets"])
    return atlas.columns_containing(
        ["parking_tickets^vehicle_color", "parking_tickets^vehicle_make"], ["KESTR"], ["GY", "GREEN"]
    )


def borough_in_city_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Place columns holding the title-case borough name but never its upper-case spelling."""
    atlas = collection(spark, folder, ["service_requests", "place_names", "restaurant_inspections"])
    return atlas.columns_containing(
        [
            "service_requests^city",
            "service_requests^borough",
            "place_names^City",
            "place_names^County",
            "restaurant_inspections^boro",
        ],
        ["Bramleigh"],
        ["BRAMLEIGH"],
    )


def rare_values(spark: SparkSession, folder: str) -> DataFrame:
    """Rarest vehicle colours, makes and body types within 2% of the ticket rows."""
    atlas = collection(spark, folder, ["parking_tickets"])
    return atlas.rare_values(
        [
            "parking_tickets^vehicle_color",
            "parking_tickets^vehicle_make",
            "parking_tickets^vehicle_body_type",
        ],
        0.02,
    )


def rare_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Plates that occur rarely in either violation table, within 2% of that table's rows."""
    atlas = collection(spark, folder, ["parking_tickets", "open_violations"])
    return atlas.rare_values(PLATES, 0.02)


def rare_values_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Rare values of every string column of the complaint table, within 1% of its rows."""
    atlas = collection(spark, folder, ["service_requests"])
    return atlas.rare_values(atlas.string_columns(), 0.01)


def frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent (plate column, plate) pairs of the two violation tables."""
    atlas = collection(spark, folder, ["parking_tickets", "open_violations"])
    return atlas.frequent_values(PLATES, 10)


def frequent_premise_types(spark: SparkSession, folder: str) -> DataFrame:
    """The five most common premise types of complaints and inspections."""
    atlas = collection(spark, folder, ["service_requests", "restaurant_inspections"])
    return atlas.frequent_values(
        ["service_requests^location_type", "restaurant_inspections^cuisine_description"], 5
    )


def frequent_values_collection(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent (column, value) pairs over every string column."""
    atlas = collection(spark, folder, CITY_TABLES)
    return atlas.frequent_values(atlas.string_columns(), 20)


def top_values_per_column(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent values of each string column of the ticket table."""
    return collection(spark, folder, ["parking_tickets"]).top_values_per_column(3)


def common_values(spark: SparkSession, folder: str) -> DataFrame:
    """Plates present in both violation tables."""
    atlas = collection(spark, folder, ["parking_tickets", "open_violations"])
    return atlas.common_values(PLATES)


def all_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every plate or state value of the violation tables with the number of columns holding it."""
    atlas = collection(spark, folder, ["parking_tickets", "open_violations"])
    return atlas.all_values(PLATES + ["parking_tickets^registration_state"])


def common_state_codes(spark: SparkSession, folder: str) -> DataFrame:
    """State codes used by both violation tables that the place dictionary also lists."""
    atlas = collection(spark, folder, ["parking_tickets", "open_violations", "place_names"])
    return atlas.common_values(
        ["parking_tickets^registration_state", "open_violations^state", "place_names^State_short"]
    )


def shared_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Plates in both violation tables with their row counts on each side (NULL matches NULL)."""
    atlas = collection(spark, folder, ["parking_tickets", "open_violations"])
    tickets = atlas.value_counts(["parking_tickets^plate_id"]).select(
        F.col("col_value").alias("plate"), F.col("cnt").alias("ticket_rows")
    )
    opened = atlas.value_counts(["open_violations^plate"]).select(
        F.col("col_value").alias("o_plate"), F.col("cnt").alias("open_rows")
    )
    return tickets.join(opened, tickets["plate"].eqNullSafe(opened["o_plate"])).select(
        "plate", "ticket_rows", "open_rows"
    )


def value_search(spark: SparkSession, folder: str) -> DataFrame:
    """Which string columns of the collection hold any of a few given values, and how often."""
    atlas = collection(spark, folder, CITY_TABLES)
    wanted = ["NOPLATE", "Bramleigh", "99", "N/A"]
    return atlas.value_counts().where(F.col("col_value").isin(wanted))


def match_category(spark: SparkSession, folder: str) -> DataFrame:
    """State and borough columns tested against the dictionary of state codes."""
    atlas = collection(spark, folder, ["parking_tickets", "open_violations", "service_requests", "place_names"])
    return atlas.match_category(
        [
            "parking_tickets^registration_state",
            "open_violations^state",
            "service_requests^borough",
            "service_requests^city",
        ],
        "place_names^State_short",
    )


def _place_matches(spark: SparkSession, folder: str) -> DataFrame:
    atlas = collection(spark, folder, DATA_TABLES + ["place_names"])
    columns = atlas.string_columns(DATA_TABLES)
    return atlas.match_categories(columns, [f"place_names^{c}" for c in PLACE_COLUMNS])


def category_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every string column of the data tables against each of the four place columns."""
    return _place_matches(spark, folder)


def dictionary_subset_columns(spark: SparkSession, folder: str) -> DataFrame:
    """String columns all of whose values belong to one place dictionary column."""
    found = _place_matches(spark, folder)
    return found.where(
        (F.col("distinct_values") > 0) & (F.col("matched_values") == F.col("distinct_values"))
    ).select("table_name", "col_name", "category", F.col("distinct_values").alias("n_values"))


def joinable_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of string columns sharing values, with overlap sizes, as join key suggestions."""
    return collection(spark, folder, CITY_TABLES).joinable_columns()


def duplicate_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of string columns holding exactly the same set of distinct values."""
    return collection(spark, folder, CITY_TABLES).duplicate_columns()


def column_value_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """String columns grouped into clusters linked by containment of at least 0.5."""
    atlas = collection(spark, folder, CITY_TABLES)
    links = atlas.joinable_columns().where(F.col("containment") >= 0.5)
    nodes = atlas.targets(atlas.string_columns())
    label = F.concat_ws("^", "table_name", "col_name")
    node_ids = nodes.select(label.alias("id"))
    edges = links.select(
        F.concat_ws("^", "left_table", "left_col").alias("src"),
        F.concat_ws("^", "right_table", "right_col").alias("dst"),
    )
    comp = connected_components(node_ids, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    named = nodes.withColumn("id", label)
    return (
        named.join(comp, "id")
        .join(sizes, "component")
        .select("table_name", "col_name", F.col("component").alias("cluster_id"), "cluster_size")
    )
