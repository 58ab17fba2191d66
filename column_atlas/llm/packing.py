"""Packing documents into fixed-length training sequences with a controlled mixture."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from column_atlas.llm.storage import saved
from column_atlas.llm.tokens import piece_ids

_PIECES = (
    "doc_id long, source string, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, padded_length long"
)

_ROWS_AT_ONCE = 500


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 1,
    length: int = 2048,
    weights: dict[str, float] | None = None,
    least: int = 32,
) -> DataFrame:
    """Lay all documents' tokens out in sequences of ``length``, each with every source's share.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are left
    out.  Every source is a queue of documents.  Each sequence takes its share
    of tokens from every queue, to the token: documents are cut there, and what
    a queue is still owed, a part of a token, is carried on to the next
    sequence (deficit round-robin).  See ``Rounds`` for how all sequences are
    filled at once.  Only the last sequence can need padding.

    ``weights`` gives sources a weight instead of their own number of tokens;
    sources left out keep theirs.  A queue that runs dry leaves its place to
    the rest.  Sources whose share of a sequence is under ``least`` tokens
    share one queue, in which they take turns in stretches of the input, so
    that no document is cut into crumbs.  Null sources form one source; null
    and empty texts are the end id alone; repeated rows are documents of their
    own; no rows, no pieces.

    Returns one row per piece: ``doc_id, source, start, length, ids,
    doc_tokens, sequence_id, offset, padded_length``.  ``ids`` holds unsigned
    little-endian 32-bit ids.
    """
    width = piece_ids(tokenizer).dtype.itemsize

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, task = piece_ids(tokenizer), TaskContext.get().partitionId()
        end = np.array([end_id], encoder.dtype).tobytes()
        served: dict[str | None, int] = {}
        for batch in batches:
            ids = [x + end for x in encoder.encode_all(batch["text"].tolist())]
            tokens, before = [len(x) // width for x in ids], []
            for source, n in zip(batch["source"], tokens):
                before.append(served.get(source, 0))
                served[source] = before[-1] + n
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].array,
                    "source": batch["source"].array,
                    "task": task,
                    "before": before,
                    "doc_tokens": tokens,
                    "ids": ids,
                }
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
    tokens = saved(
        texts.mapInPandas(encode, "doc_id long, source string, task int, before long, doc_tokens long, ids binary"), "tokens"
    )
    queued, rounds = line_up(tokens, length, weights, least)

    dtype = piece_ids(tokenizer).dtype

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), _ROWS_AT_ONCE):
                rows = batch.iloc[first : first + _ROWS_AT_ONCE]
                at, pieces = rounds.pieces(*(rows[c].to_numpy() for c in ("queue", "ahead", "doc_tokens")))
                ids = [np.frombuffer(x, dtype).astype("<u4").tobytes() for x in rows["ids"]]
                starts, ends = pieces["start"] * 4, (pieces["start"] + pieces["length"]) * 4
                parts = [ids[i][a:b] for i, a, b in zip(at.tolist(), starts.tolist(), ends.tolist())]
                yield rows[["doc_id", "source", "doc_tokens"]].iloc[at].reset_index(drop=True).assign(ids=parts, **pieces)

    return queued.mapInPandas(cut, _PIECES)


def line_up(
    tokens: DataFrame, length: int, weights: dict[str, float] | None = None, least: int = 32
) -> tuple[DataFrame, Rounds]:
    """Add ``queue`` and ``ahead``, the tokens before each document in its queue; and the rounds that serve them.

    ``tokens`` has ``source``, ``doc_tokens``, ``task`` and ``before``: where a
    document was encoded, and the tokens of its source before it there.
    """
    if any(value <= 0 for value in (weights or {}).values()):
        raise ValueError("weights must be above 0")
    if least < 2:
        raise ValueError("the least share of a sequence is 2 tokens")
    parts = saved(tokens.groupBy("source", "task").agg(F.sum("doc_tokens").alias("tokens")), "sources")
    weight = F.col("tokens").cast("double")
    for source, value in (weights or {}).items():
        weight = F.when(F.col("source") == source, F.lit(float(value))).otherwise(weight)
    sources = parts.groupBy("source").agg(F.sum("tokens").alias("tokens")).withColumn("weight", weight)
    all_tokens, all_weight = sources.agg(F.sum("tokens"), F.sum("weight")).first()
    # A sequence has room for length / least such sources, so these are few.
    large = sources.where(F.col("weight") * length >= F.lit((all_weight or 0.0) * least)).orderBy("source").collect()
    small = ((all_tokens or 0) - sum(r["tokens"] for r in large), (all_weight or 0.0) - sum(r["weight"] for r in large))
    rounds = Rounds.plan([small, *((r["tokens"], r["weight"]) for r in large)], length)

    queue = F.lit(0)
    for i, r in enumerate(large, 1):
        queue = F.when(F.col("source").eqNullSafe(F.lit(r["source"])), i).otherwise(queue)
    earlier = Window.partitionBy("queue").orderBy("task", "source").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("queue", queue).select(
        F.col("source").alias("of"), "task", "queue", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("earlier")
    )
    # One source's documents of one task are never more than a task's.
    joined = tokens.join(starts.hint("merge"), (tokens["task"] == starts["task"]) & tokens["source"].eqNullSafe(starts["of"]))
    return joined.select(tokens["*"], "queue", (F.col("earlier") + F.col("before")).alias("ahead")), rounds


@dataclass
class Rounds:
    """How many tokens each queue has given by any place in the stream of sequences.

    Between the places at which a queue runs dry the queues' shares don't
    change.  There the first i queues together have given, by place t, the
    whole part of t times their share, and each queue the difference of two
    such numbers.  That is what deficit round-robin arrives at step by step,
    but it tells every sequence's content without the ones before it.

    ``ends`` are those places, from 0 on; ``given[m, i]`` are the tokens that
    the first i queues have given by the m-th of them.
    """

    length: int
    ends: np.ndarray
    given: np.ndarray

    @classmethod
    def plan(cls, queues: list[tuple[int, float]], length: int) -> Rounds:
        """Rounds for queues of (tokens, weight)."""
        dry = {i: tokens / weight for i, (tokens, weight) in enumerate(queues) if tokens > 0}
        given, levels = [[0] * len(queues)], sorted(set(dry.values()))
        for level in levels:
            given.append(
                [tokens if dry.get(i, 0) <= level else min(tokens, int(level * weight)) for i, (tokens, weight) in enumerate(queues)]
            )
        sums = np.cumsum(np.array(given, np.int64), axis=1)
        sums = np.column_stack([np.zeros(len(sums), np.int64), sums])
        kept = np.append(True, np.diff(sums[:, -1]) > 0)
        return cls(length, sums[kept, -1], sums[kept])

    def first(self, i: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Tokens given by the first ``i`` queues by ``place``, exactly."""
        place = np.minimum(place, self.ends[-1])
        m = np.clip(np.searchsorted(self.ends, place, side="right") - 1, 0, len(self.ends) - 2)
        t, d = place - self.ends[m], self.ends[m + 1] - self.ends[m]
        share = self.given[m + 1, i] - self.given[m, i]
        # t * share may not fit 64 bits, but what is left after division does: the estimate is off by little.
        whole = (t.astype(float) * share / d).astype(np.int64)
        with np.errstate(over="ignore"):
            left = t * share - whole * d
        return self.given[m, i] + whole + left // d

    def place(self, queue: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """About where in the stream a queue has given so many tokens."""
        out = np.zeros(len(queue))
        for q in np.unique(queue):
            own = self.given[:, q + 1] - self.given[:, q]
            rising = np.append(True, np.diff(own) > 0)
            out[queue == q] = np.interp(tokens[queue == q], own[rising], self.ends[rising])
        return out

    def pieces(self, queue: np.ndarray, ahead: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Where documents are cut: for each piece its document's row, and its columns.

        ``ahead`` are the tokens before each document in its queue.
        """
        if not len(queue):
            none = np.zeros(0, np.int64)
            return none, dict.fromkeys(("start", "length", "sequence_id", "offset", "padded_length"), none)
        queue = queue.astype(np.int64)
        # A queue is never more than a token off its share, which is less than one sequence.
        low = np.maximum(self.place(queue, ahead) // self.length - 1, 0).astype(np.int64)
        high = (self.place(queue, ahead + tokens) // self.length + 1).astype(np.int64)
        n = high - low + 1
        at = np.repeat(np.arange(len(queue)), n)
        sequence = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[at]
        q, opens = queue[at], sequence * self.length
        before, after = self.first(q, opens), self.first(q, opens + self.length)
        own, own_end = self.first(q + 1, opens) - before, self.first(q + 1, opens + self.length) - after
        start = np.maximum(own - ahead[at], 0)
        end = np.minimum(own_end - ahead[at], tokens[at])
        held = end > start
        at, start, end, sequence = at[held], start[held], end[held], sequence[held]
        used = np.minimum(self.length, self.ends[-1] - sequence * self.length)
        return at, {
            "start": start,
            "length": end - start,
            "sequence_id": sequence,
            "offset": (after - before)[held] + ahead[at] + start - own[held],
            "padded_length": np.where(used & (used - 1) == 0, used, self.length),
        }


def sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Whole sequences of ``pack``'s pieces: ``sequence_id, ids array<int>``, padded with ``pad_id``."""

    def unpack(ids: pd.Series, padded: pd.Series) -> pd.Series:
        rows = (np.frombuffer(x, "<u4").astype(np.int32) for x in ids)
        return pd.Series([np.pad(x, (0, n - len(x)), constant_values=pad_id) for x, n in zip(rows, padded)])

    joined = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"), F.max("padded_length").alias("padded")
    )
    whole = F.expr("aggregate(parts.ids, X'', (a, b) -> concat(a, b))")
    return joined.select("sequence_id", F.pandas_udf(unpack, "array<int>")(whole, "padded").alias("ids"))
