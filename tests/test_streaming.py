"""Streaming profiles survive a restart without losing or double counting rows."""

import os

from pyspark.sql import functions as F

from column_atlas import Atlas
from column_atlas.sources.store import MOST_PARTS, ProfileStore


def _split(spark, data_root, scratch, parts):
    """Write the ticket table as ``parts`` Parquet files, with repeated rows in the last one."""
    src = spark.read.parquet(f"{data_root}/odd/parking_tickets.parquet")
    tagged = src.withColumn("_part", F.abs(F.xxhash64("summons_number")) % parts)
    folders = []
    for p in range(parts):
        piece = tagged.where(F.col("_part") == p).drop("_part")
        if p == parts - 1:
            piece = piece.unionByName(piece.limit(25))
        out = f"{scratch}/part{p}"
        piece.coalesce(1).write.parquet(out)
        folders.append(out)
    return src, folders


def _stream(spark, schema, inbox):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)


def _move_parts(folder, inbox, index):
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            os.link(os.path.join(folder, name), os.path.join(inbox, f"p{index}-{name}"))


def test_batches_sent_again_count_once_and_many_parts_become_one(spark, scratch):
    store = ProfileStore(spark, f"{scratch}/store")
    atlas = Atlas(spark)
    rows = MOST_PARTS + 3
    for batch in range(rows):
        for _ in range(2 if batch % 7 == 0 else 1):
            atlas.register(spark.createDataFrame([("a", batch)], "word string, n bigint"), "t")
            cols = atlas._tables["t"].columns
            store.add_rows("t", list(cols), atlas._stats_all(), atlas.value_counts(), "stream", batch)
    later = Atlas(spark, f"{scratch}/store")
    later.attach(["t"])
    assert len(store.lookup(["t"])["t"].parts) < MOST_PARTS
    assert [r["cnt"] for r in later.value_counts().collect()] == [rows]
    assert later.numeric_ranges(["t^n"]).first()["num_max"] == rows - 1
