"""Connected components of a graph held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from column_atlas.operators.joins import look_up
from column_atlas.session import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the least node id of its connected component.

    ``nodes`` has an ``id`` column and ``edges`` ``src`` and ``dst``.  In each
    round a node takes the least label among its own, those of its neighbours
    and that of the node it is labelled with, and passes it on to the node that it
    was labelled with before, so long chains settle in few rounds.  A node
    with very many neighbours, or the label of a very large component, is
    looked up without gathering all who ask for it.  Each round's labels are checkpointed into the session's checkpoint
    folder, which keeps lineage short and lets a lost executor be replaced
    without recomputing earlier rounds.  Rounds run until no label changes.
    """
    checkpoint_root(nodes.sparkSession)
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = nodes.select("id", F.col("id").alias("component"), F.col("id").alias("before")).distinct().checkpoint()
    total = both.count() + labels.count()
    while True:
        jumps = labels.where("id != component").select(F.col("component").alias("src"), F.col("id").alias("dst"))
        told = (
            look_up(both.unionByName(jumps), labels.select(F.col("id").alias("src"), "component"), "src", total)
            .select(F.col("dst").alias("id"), "component")
            .unionByName(labels.where("component < before").select(F.col("before").alias("id"), "component"))
            .groupBy("id")
            .agg(F.min("component").alias("told"))
        )
        labels = labels.join(told, "id", "left").select(
            "id", F.least("component", F.coalesce("told", "component")).alias("component"), F.col("component").alias("before")
        ).checkpoint()
        if labels.where("component < before").isEmpty():
            return labels.select("id", "component")
