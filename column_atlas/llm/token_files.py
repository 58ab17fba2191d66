"""Token-id files: ORC with run-length encoded ids, row indexes and Bloom filters."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from column_atlas.llm.tokens import piece_ids

_ROWS = "part int, doc_id long, start_in_part long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, rows_per_batch: int = 256) -> None:
    """Encode every document and write its ids to ORC files under ``path``.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out.  Files
    follow ascending ``doc_id`` (nulls first; rows with equal ids by text), and
    each document ends with ``end_id``.  A null or empty text is that id alone;
    an empty table gives files without rows.  Integer columns are run-length
    encoded; row-group indexes and a Bloom filter on ``doc_id`` let a reader
    skip stripes that cannot hold the ids it looks for.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, start = piece_ids(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            encoded = encoder.encode_all(batch["text"].tolist())
            for at in range(0, len(batch), rows_per_batch):
                rows = batch.iloc[at : at + rows_per_batch]
                ids = [
                    np.append(np.frombuffer(x, encoder.dtype).astype(np.int32), np.int32(end_id))
                    for x in encoded[at : at + rows_per_batch]
                ]
                n = np.array([len(x) for x in ids], np.int64)
                starts = start + np.cumsum(n) - n
                start += int(n.sum())
                yield pd.DataFrame(
                    {"part": part, "doc_id": rows["doc_id"].array, "start_in_part": starts, "n_tokens": n, "ids": ids}
                )

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInPandas(encode, _ROWS)
        .write.option("compression", "zstd")
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", "1000")
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before this one.  Filters on
    ``doc_id`` reach the files' indexes, and stripes are read in parallel.
    """
    rows = spark.read.schema(_ROWS).orc(path)
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        rows.groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("before"))
    )
    return rows.join(F.broadcast(before), "part").select(  # one row for each file
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"
    )


@F.pandas_udf(LongType())
def ids_crc32(ids: pd.Series) -> pd.Series:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return pd.Series([zlib.crc32(np.asarray(x).astype("<u4").tobytes()) for x in ids], dtype="int64")
