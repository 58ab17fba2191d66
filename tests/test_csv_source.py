"""Headered CSV files: split between tasks, and quoted line breaks on request."""

import os

from pyspark.sql import functions as F

from column_atlas.sources import read_csv


def test_one_large_file_is_read_by_several_tasks(spark, scratch):
    path = os.path.join(scratch, "large.csv")
    with open(path, "w") as out:
        out.write("id,name\n" + "".join(f"{i},name {i}\n" for i in range(20_000)))
    key = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(key)
    spark.conf.set(key, "64k")
    try:
        df = read_csv(spark, path)
        assert df.count() == 20_000
        assert df.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set(key, old)


def test_quoted_line_breaks_on_request(spark, scratch):
    path = os.path.join(scratch, "notes.csv")
    with open(path, "w") as out:
        out.write('id,note\n1,"first\nsecond"\n2,\n')
    assert [tuple(r) for r in read_csv(spark, path, multiLine=True).collect()] == [(1, "first\nsecond"), (2, None)]
