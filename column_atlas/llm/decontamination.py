"""Benchmark items found in documents by SimHash windows, in Spark's own functions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from column_atlas.llm.storage import saved

_WORDS = 5  # in a shingle
_RADIUS = 15  # differing bits of 64 up to which fingerprints are compared
_BLOCKS = 4  # of 16 bits: within the radius, one of them differs in 3 bits at most
_SHINGLES_AT_ONCE = 500_000  # of the benchmark, held by every task


def hashed_words(text: Column) -> Column:
    """Hashes of a text's words, parted by ASCII white space, in lower case."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda word: word != "")
    return F.transform(words, lambda word: F.xxhash64(word))


def shingles(words: Column) -> Column:
    """Hashes of all runs of five words; fewer words are one run, none give no run."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (_WORDS - 1), F.lit(1)))
    runs = F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, _WORDS)))
    return F.when(F.size(words) > 0, runs).otherwise(F.array().cast("array<bigint>"))


def simhash(words: Column) -> Column:
    """64 bits, each set where more of the words' hashes have it set than not."""

    def bit(at: Column) -> Column:
        votes = F.aggregate(
            words, F.lit(0), lambda sum_, word: sum_ + F.getbit(word, at).cast("int") * 2 - 1
        )
        return F.when(votes > 0, F.call_function("shiftleft", F.lit(1).cast("long"), at)).otherwise(F.lit(0).cast("long"))

    bits = F.transform(F.sequence(F.lit(0), F.lit(63)), bit)
    return F.aggregate(bits, F.lit(0).cast("long"), lambda all_, one: all_.bitwiseOR(one))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of shingles, each weighted by how often it stands there."""

    def times(runs: Column, run: Column) -> Column:
        return F.size(F.filter(runs, lambda other: other == run))

    shared = F.aggregate(
        F.array_intersect(a, b), F.lit(0), lambda sum_, run: sum_ + F.least(times(a, run), times(b, run))
    )
    return shared / (F.size(a) + F.size(b) - shared)


def fingerprint_blocks(fingerprint: Column) -> Column:
    """The fingerprint's four blocks of 16 bits as ``(block, value)``."""
    parts = [
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, 16 * i).bitwiseAND(F.lit(0xFFFF)).alias("value"))
        for i in range(_BLOCKS)
    ]
    return F.explode(F.array(*parts))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Benchmark items that stand in documents, word for word or nearly so.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are left out.  Windows as long as an item are laid
    over a document wherever they can match one: where a shingle of the
    benchmark stands as far from the window's start as in the item.  Windows
    whose fingerprints are within the radius of an item's are compared with it
    exactly.

    Returns one row per document and item at or above ``similarity``:
    ``doc_id, item_id, start_word, similarity``, the best window each.  Null
    and empty texts on either side match nothing; repeated rows count once; no
    rows on either side give no rows.  Items under five words are too short for
    a shingle and match only documents that are as short.
    """
    items = saved(
        benchmark.select(F.col("item_id").cast("long").alias("item_id"), hashed_words(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .distinct()
        .withColumn("runs", shingles(F.col("words")))
        .withColumn("fingerprint", simhash(F.col("words"))),
        "benchmark-items",
    )
    anchors = saved(
        items.select(F.size("words").alias("long"), F.posexplode("runs").alias("ahead", "run")).distinct(),
        "benchmark-shingles",
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), hashed_words(F.col("text")).alias("words"))
    runs = texts.select("doc_id", F.size("words").alias("held"), F.posexplode(shingles(F.col("words"))).alias("at", "run"))
    parts = anchors.count() // _SHINGLES_AT_ONCE + 1
    hits = [
        runs.join(F.broadcast(anchors.where(F.pmod("run", F.lit(parts)) == part)), "run") for part in range(parts)
    ]
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("ahead"), F.col("held") - F.col("long")))
    places = (
        reduce(DataFrame.unionByName, hits)
        .select("doc_id", start.alias("start_word"), "long")
        .distinct()
        .groupBy(F.col("doc_id").alias("owner"))
        .agg(F.collect_list(F.struct("start_word", "long")).alias("places"))
    )
    windows = saved(
        texts.join(places, F.col("doc_id").eqNullSafe(F.col("owner")))
        .select("doc_id", "words", F.explode("places").alias("place"))
        .select(
            "doc_id",
            "place.start_word",
            F.slice("words", F.col("place.start_word") + 1, F.col("place.long")).alias("words"),
        )
        .where(F.size("words") > 0)
        .withColumn("fingerprint", simhash(F.col("words"))),
        "document-windows",
    )
    flips = docs.sparkSession.range(1 << 16).where(F.bit_count("id") <= _RADIUS // _BLOCKS)
    near = (
        items.select("item_id", "runs", F.col("fingerprint").alias("wanted"), fingerprint_blocks(F.col("fingerprint")).alias("part"))
        .crossJoin(F.broadcast(flips))  # 697 rows
        .select("item_id", "runs", "wanted", "part.block", F.col("part.value").bitwiseXOR(F.col("id")).alias("value"))
    )
    return (
        windows.withColumn("part", fingerprint_blocks(F.col("fingerprint")))
        .select("doc_id", "start_word", "words", "fingerprint", "part.*")
        .join(near, ["block", "value"])
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("wanted"))) <= _RADIUS)
        .withColumn("similarity", weighted_similarity(shingles(F.col("words")), F.col("runs")))
        .where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(
            F.max_by("start_word", F.struct("similarity", -F.col("start_word"))).alias("start_word"),
            F.max("similarity").alias("similarity"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = find_benchmark_items(docs, benchmark, similarity).select(F.col("doc_id").alias("__found")).distinct()
    return docs.join(found, F.col("doc_id").cast("long").eqNullSafe(F.col("__found")), "left_anti")
