"""Removing lines that repeat across documents, by a sharded perfect-hash index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from column_atlas.llm.hash_index import PerfectHash
from column_atlas.llm.storage import saved

_SPACE = " \t\n\x0b\x0c\r"
_LINES_PER_SHARD = 100_000
_PROBES_PER_TASK = 500_000
_MOST = 2**32 - 1  # documents that a slot can count


def line_key(line: str, min_chars: int) -> tuple[int, int] | None:
    """Two signed 64-bit halves of the hash of a line's trimmed, lower-cased text; None if too short."""
    bare = line.strip(_SPACE)
    if len(bare) < min_chars:
        return None
    digest = np.frombuffer(xxhash.xxh3_128_digest(bare.encode("utf-8", "surrogatepass").lower()), "<i8")
    return int(digest[0]), int(digest[1])


def line_index(lines: DataFrame, shards: int) -> DataFrame:
    """Index every distinct line: one row of arrays per shard.

    ``lines`` has ``place`` and ``mark`` (a line's two hash halves) and
    ``doc_id``, once per document.  ``place`` chooses the shard and the slot,
    ``mark`` is the fingerprint kept in the slot beside the number of
    documents and the largest doc_id.
    """

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        # Two lines may share a place; the first of them has the slot and the rest are listed after the slots.
        rows = rows.sort_values(["place", "mark"])
        extra = rows["place"].duplicated().to_numpy()
        places = rows["place"].to_numpy(np.int64).view(np.uint64)
        index = PerfectHash.build(places[~extra])
        order = np.empty(len(rows), np.int64)
        order[index.find(places[~extra])] = np.flatnonzero(~extra)
        order[len(rows) - extra.sum() :] = np.flatnonzero(extra)
        put = rows.iloc[order]
        keepers = put["keeper"].astype("Int64")
        return pd.DataFrame(
            {
                "shard": [key[0]],
                "slots": [index.to_bytes()],
                "marks": [put["mark"].to_numpy("<i8").tobytes()],
                "counts": [put["docs"].clip(upper=_MOST).to_numpy("<u4").tobytes()],
                "keepers": [keepers.fillna(np.iinfo(np.int64).min).to_numpy("<i8").tobytes()],
            }
        )

    # Counted before they go to their shards, so a line that all documents hold arrives as one row of each task.
    counted = lines.groupBy("place", "mark").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
    return saved(
        counted.withColumn("shard", F.pmod("place", F.lit(shards)))
        .groupBy("shard")
        .applyInPandas(build, "shard long, slots binary, marks binary, counts binary, keepers binary"),
        "line-index",
    )


def repeated(lines: pd.DataFrame, index: pd.DataFrame, min_docs: int) -> pd.DataFrame:
    """The lines of one block of documents that they must lose, by one shard's arrays."""
    if lines.empty or index.empty:
        return lines.iloc[:0][["doc_id", "place", "mark"]]
    shard = index.iloc[0]
    slots = PerfectHash.from_bytes(shard["slots"])
    marks, counts, keepers = (np.frombuffer(shard[c], t) for c, t in (("marks", "<i8"), ("counts", "<u4"), ("keepers", "<i8")))
    settled = sum(int(bits.sum()) for bits in slots.levels)
    mark = lines["mark"].to_numpy(np.int64)
    slot = slots.find(lines["place"].to_numpy(np.int64).view(np.uint64))
    known = (slot >= 0) & (marks[slot] == mark)
    for extra in range(settled, len(marks)):
        hit = ~known & (marks[extra] == mark)
        slot[hit], known = extra, known | hit
    owner = lines["doc_id"].astype("Int64").fillna(np.iinfo(np.int64).min).to_numpy(np.int64)
    return lines[known & (counts[slot] >= min_docs) & (keepers[slot] != owner)][["doc_id", "place", "mark"]]


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop every line found in ``min_docs`` documents or more, except from the largest doc_id.

    Lines end at a line feed and are compared trimmed of ASCII white space and
    with A-Z in lower case; lines under ``min_chars`` characters always stay.
    All different lines are indexed in shards of arrays, and blocks of documents
    look up in them how many documents hold their lines: a line that a third of
    all documents hold is spread over as many blocks as its shard's lookups need.

    Returns ``docs`` with ``text`` rewritten and ``n_lines`` and ``n_dropped``
    added (replaced if present).  A null or empty text is one empty line; its
    text stays as it is.  Each row counts as a document; rows sharing the
    largest doc_id all keep the line, and a null doc_id counts as the
    smallest.  No rows give no rows.
    """

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            owner, place, mark = [], [], []
            for at, text in enumerate(batch["text"]):
                found = {line_key(line, min_chars) for line in (text or "").split("\n")} - {None}
                owner += [at] * len(found)
                place += [a for a, _ in found]
                mark += [b for _, b in found]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64").array[owner],
                    "place": np.array(place, np.int64),
                    "mark": np.array(mark, np.int64),
                }
            )

    own = F.col("doc_id").cast("long").alias("doc_id")
    lines = saved(docs.select(own, "text").mapInPandas(keys, "doc_id long, place long, mark long"), "lines")
    shards = max(1, lines.count() // _LINES_PER_SHARD)
    placed = lines.withColumn("shard", F.pmod("place", F.lit(shards)))
    # Shards with lines that very many documents hold: at most one for every half million lines.
    busy = (
        placed.groupBy("shard")
        .agg(F.ceil(F.count("*") / _PROBES_PER_TASK).cast("int").alias("blocks"))
        .where("blocks > 1")
    )
    probes = placed.join(F.broadcast(busy), "shard", "left").select(
        *lines.columns, "shard", F.pmod(F.hash("doc_id", "mark"), F.coalesce("blocks", F.lit(1))).alias("block")
    )
    copies = F.broadcast(busy.select(F.col("shard").alias("of"), F.col("blocks").alias("copies")))
    index = line_index(lines, shards)
    shelves = index.join(copies, F.col("shard") == F.col("of"), "left").select(
        *index.columns, F.explode(F.sequence(F.lit(0), F.coalesce("copies", F.lit(1)) - 1)).alias("block")
    )

    def probe(key: tuple, lines: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        return repeated(lines, index, min_docs)

    lost = (
        probes.groupBy("shard", "block")
        .cogroup(shelves.groupBy("shard", "block"))
        .applyInPandas(probe, "doc_id long, place long, mark long")
        .groupBy(F.col("doc_id").alias("__lost_by"))
        .agg(F.collect_set(F.struct("place", "mark")).alias("__lost"))
    )

    def rewrite(texts: pd.Series, lost: pd.Series) -> pd.DataFrame:
        out = []
        for text, gone in zip(texts, lost):
            lines = (text or "").split("\n")
            kept = lines
            if gone is not None and len(gone):
                gone = {(x["place"], x["mark"]) for x in gone}
                kept = [line for line in lines if line_key(line, min_chars) not in gone]
            out.append((text if len(kept) == len(lines) else "\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    new = F.pandas_udf(rewrite, "text string, n_lines long, n_dropped long")
    return (
        docs.join(lost, F.col("doc_id").cast("long").eqNullSafe(F.col("__lost_by")), "left")
        .withColumn("__new", new("text", "__lost"))
        .withColumns({c: F.col(f"__new.{c}") for c in ("text", "n_lines", "n_dropped")})
        .drop("__lost_by", "__lost", "__new")
    )
