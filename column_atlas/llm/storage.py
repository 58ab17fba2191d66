"""Intermediate tables and running totals shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from column_atlas.session import fresh_folder

_FILTER_BITS = 1 << 25  # of the map, 4 MB whatever the input, that keeps most other texts from being shuffled


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Later steps then start from the files: nothing is computed twice, and a
    lost executor costs only its own tasks.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_running_total(df: DataFrame, order: list[str], amount: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over all rows before this one in ``order``.

    ``order`` must name each row uniquely.  Rows are dealt out by ranges of
    ``order`` and summed within each range; only one total per range is summed
    up in a single task.
    """
    placed = saved(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges"
    )
    ahead = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        placed.groupBy("_range")
        .agg(F.sum(amount).alias("_sum"))
        .select("_range", F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.withColumn("_within", F.coalesce(F.sum(amount).over(within), F.lit(0)))
        .join(F.broadcast(before), "_range")  # one row for each range
        .withColumn(out, F.col("_before") + F.col("_within"))
        .drop("_range", "_before", "_within")
    )


def likely_owners(texts: DataFrame, owners: DataFrame) -> DataFrame:
    """``doc_id, text`` of the rows whose doc_id is an ``owner``, and of a few others that share a bit with one."""

    def slots(name: str) -> list:
        slot = F.pmod(F.xxhash64(F.col(name).cast("string")), F.lit(_FILTER_BITS))
        return [F.shiftright(slot, 15).alias("part"), F.pmod(slot, F.lit(1 << 15)).alias("bit")]

    held = owners.select(*slots("owner")).groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    own_byte = F.expr("int(conv(hex(substring(bits, int(bit div 8) + 1, 1)), 16, 10))")
    marked = texts.select("doc_id", "text", *slots("doc_id")).join(F.broadcast(held), "part")
    return marked.where(F.expr("shiftleft(1, int(bit % 8))").bitwiseAND(own_byte) != 0).select("doc_id", "text")
