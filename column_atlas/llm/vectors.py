"""Near-duplicate vectors by a forest of random-projection trees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from column_atlas.llm.storage import saved
from column_atlas.operators.graph import connected_components
from column_atlas.operators.joins import look_up

_PAIRS_AT_ONCE = 1_000_000
_BLOCK = 10_000  # vectors of a leaf above which it is compared in pairs of blocks, each by a task of its own
_ROWS_AT_ONCE = 50_000  # handed on by a task that places vectors
_OVERLAP = 0.18  # of a node's vectors usually go to both sides
_JUDGED = 30  # rows of the sample from which a node gets a split of its own


@dataclass
class Forest:
    """Trees whose level l splits every node by the same random direction.

    ``splits[tree]`` has one row ``low, middle, high`` per node in heap order.
    Vectors between ``low`` and ``high`` go to both sides, so that neighbours
    parted by a split still meet.
    """

    depth: int
    splits: np.ndarray
    seed: int

    def directions(self, tree: int, dim: int) -> np.ndarray:
        return np.random.default_rng([self.seed, tree, dim]).normal(size=(dim, max(self.depth, 1)))

    def leaves(self, unit: np.ndarray, tree: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and the leaf of each, a row once for every leaf that it reaches."""
        rows, nodes = np.arange(len(unit)), np.zeros(len(unit), np.int64)
        along = unit @ self.directions(tree, unit.shape[1])
        for level in range(self.depth):
            low, middle, high = self.splits[tree][nodes].T
            value = along[rows, level]
            left, right = (value < middle) | (value < high), (value >= middle) | (value >= low)
            rows = np.concatenate([rows[left], rows[right]])
            nodes = np.concatenate([2 * nodes[left] + 1, 2 * nodes[right] + 2])
        return rows, nodes


def grow(sample: np.ndarray, depth: int, trees: int, near: float, shared: float = 1 / 3, seed: int = 7) -> Forest:
    """Split the sample near its medians, with a band around each split wide enough for pairs at ``near``.

    Where the band would hold more than ``shared`` of a node at every place
    between its first and last tenth, the vectors lie too close together to
    be parted along this direction, and the level leaves the node whole.
    Nodes with too few rows of the sample are split where the whole sample would be.
    """
    band = 0.6 * np.sqrt(2 * (1 - near))  # directions have length sqrt(dim): a pair's usual distance along them

    def split(values: np.ndarray) -> tuple[float, float, float]:
        if len(values):
            middles = np.quantile(values, [0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8, 0.1, 0.9])
            held = np.searchsorted(values, middles + band) - np.searchsorted(values, middles - band)
            fit = middles[held <= shared * len(values)]
            if len(fit):
                return fit[0] - band, fit[0], fit[0] + band
        return np.inf, np.inf, np.inf  # an infinite split sends all to the left

    forest = Forest(depth, np.full((trees, 2**depth - 1, 3), np.inf), seed)
    for tree in range(trees):
        along = sample @ forest.directions(tree, sample.shape[1])
        nodes = np.zeros(len(sample), np.int64)
        for level in range(depth):
            first, last = 2**level - 1, 2 ** (level + 1) - 1
            forest.splits[tree, first:last] = split(np.sort(along[:, level]))
            order = np.lexsort((along[:, level], nodes))
            ends = np.searchsorted(nodes[order], np.arange(first, last + 1))
            for node in np.flatnonzero(np.diff(ends) >= _JUDGED):
                forest.splits[tree, first + node] = split(along[order[ends[node] : ends[node + 1]], level])
            nodes = 2 * nodes + 1 + (along[:, level] >= forest.splits[tree][nodes, 1])
    return forest


def compare_leaf(rows: pd.DataFrame, near: float) -> pd.DataFrame:
    """Links within one leaf, or between two blocks of it: per vector its number of partners and one edge towards its group.

    A pair that meets in several leaves is counted in the first of them only.
    """
    rows = rows.sort_values("node", ignore_index=True)
    here, n = int(rows["leaf"].iloc[0]), len(rows)
    unit = np.stack([np.frombuffer(x, "<f8") for x in rows["unit"]])
    homes = rows["homes"].map(lambda x: x[x < here])
    earlier, column = np.unique(np.concatenate(homes.tolist()), return_inverse=True)
    met = np.zeros((n, len(earlier)), np.float32)  # which earlier leaves a vector is in, too
    met[np.repeat(np.arange(n), homes.map(len)), column] = 1
    block = rows["block"].to_numpy()
    between = (block != block[0]).any()  # pairs within a block are compared where it stands alone
    copies, links, group = rows["copies"].to_numpy(float), np.zeros(n), np.arange(n)
    step = max(1, _PAIRS_AT_ONCE // n)
    for at in range(0, n, step):
        close = unit[at : at + step] @ unit.T >= near
        close &= np.arange(n) > np.arange(at, min(at + step, n))[:, None]
        if between:
            close &= block[at : at + step, None] != block
        for i in np.flatnonzero(close.any(axis=1)):
            joined = np.append(group[close[i]], group[at + i])
            if (joined != joined[0]).any():
                group[np.isin(group, joined)] = joined.min()
        close &= met[at : at + step] @ met.T == 0
        links[at : at + step] += close @ copies
        links += copies[at : at + step] @ close
    node = rows["node"].to_numpy()
    return pd.DataFrame({"node": node, "links": links.astype(np.int64), "towards": node[group]})


def link_vectors(
    vectors: DataFrame,
    near: float = 0.93,
    trees: int = 4,
    leaf_rows: int = 2000,
    sample_rows: int = 50_000,
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``near`` and group them.

    ``vectors`` has ``vec_id``, ``embedding`` (numbers) and ``label``; other
    columns are left out.  Equal vectors count as one while searching.  The
    forest's splits are fitted on about ``sample_rows`` vectors, and its depth
    brings the largest label down to about ``leaf_rows`` a leaf, vectors on both
    sides of a split included; every vector
    is placed in all trees and compared, in double precision, with all of its
    label in its leaves.  Groups too tight to be split without parting similar
    pairs stay in one leaf, and large leaves are compared in pairs of blocks.
    No pair below ``near`` is linked; a pair above it is missed only if every
    tree parts it.

    Returns one row per row of ``vectors``: ``vec_id, n_links`` (other vectors
    linked directly), ``component_id`` (least vec_id reachable by links) and
    ``kept`` (whether that is the vector itself).  Rows whose label or vector
    is null, whose vector is empty, zero or holds a null or non-finite number
    link with nothing.  No rows give no rows.
    """
    value = F.col("embedding").cast("array<double>")
    sound = (
        F.col("label").isNotNull()
        & F.exists(value, lambda x: x != 0)
        & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    rows = saved(
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), value.alias("embedding"))
        .withColumn("sound", F.coalesce(sound, F.lit(False)))
        .withColumns({"mark": F.xxhash64("embedding"), "mark2": F.xxhash64(F.lit(1), F.size("embedding"), "embedding")}),
        "vectors",
    )
    usable = rows.where("sound")
    distinct = saved(
        usable.groupBy("label", "mark", "mark2")
        .agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
        .withColumn("node", F.monotonically_increasing_id())
        .withColumn("dim", F.size("embedding")),
        "distinct-vectors",
    )
    largest, total = distinct.groupBy("label", "dim").count().agg(F.max("count"), F.sum("count")).first()
    depth = max(0, int(np.ceil(np.log(max(largest or 1, 1) / leaf_rows) / np.log(2 / (1 + _OVERLAP)))))
    forests = {}
    if depth:
        draw = F.pmod(F.col("mark"), F.lit(1 << 30)) < F.lit(int(sample_rows / total * (1 << 30)))
        sample = distinct.where(draw).select("dim", "embedding").toPandas()
        for dim, part in sample.groupby("dim"):
            forests[int(dim)] = grow(unit_rows(part["embedding"]), depth, trees, near)

    def homes_of(unit: np.ndarray, dim: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers in ascending order and the leaves of all trees that each row reaches."""
        forest = forests.get(dim)
        if forest is None:
            return np.arange(len(unit)), np.zeros(len(unit), np.int64)
        found = [forest.leaves(unit, tree) for tree in range(trees)]
        owner = np.concatenate([x for x, _ in found])
        leaf = np.concatenate([x + tree * 2 ** (depth + 1) for tree, (_, x) in enumerate(found)])
        order = np.argsort(owner, kind="stable")
        return owner[order], leaf[order]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, part in batch.groupby("dim"):
                owner, leaf = homes_of(unit_rows(part["embedding"]), int(dim))
                held = pd.DataFrame({"label": part["label"].array[owner], "dim": dim, "leaf": leaf})
                yield held.groupby(["label", "dim", "leaf"]).size().reset_index(name="held")

    blocks = {}
    if depth:
        sizes = distinct.select("label", "dim", "embedding").mapInPandas(measure, "label string, dim int, leaf long, held long")
        large = sizes.groupBy("label", "dim", "leaf").agg(F.sum("held").alias("held")).where(F.col("held") > _BLOCK)
        blocks = {(row["label"], row["dim"], row["leaf"]): -(-row["held"] // _BLOCK) for row in large.collect()}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, part in batch.groupby("dim"):
                unit = unit_rows(part["embedding"])
                owner, leaf = homes_of(unit, int(dim))
                homes = np.split(leaf, np.searchsorted(owner, np.arange(1, len(part))))
                label, node = part["label"].array[owner], part["node"].to_numpy()[owner]
                count = np.array([blocks.get((x, dim, y), 1) for x, y in zip(label, leaf)], np.int64)
                block = node % count
                at = np.repeat(np.arange(len(owner)), count)  # a row for each block that a vector's own one is paired with
                other = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
                for cut in range(0, len(at), _ROWS_AT_ONCE):
                    some, against = at[cut : cut + _ROWS_AT_ONCE], other[cut : cut + _ROWS_AT_ONCE]
                    yield pd.DataFrame(
                        {
                            "label": label[some],
                            "dim": dim,
                            "leaf": leaf[some],
                            "low": np.minimum(block[some], against),
                            "high": np.maximum(block[some], against),
                            "block": block[some],
                            "node": node[some],
                            "copies": part["copies"].to_numpy()[owner[some]],
                            "unit": [unit[i].tobytes() for i in owner[some]],
                            "homes": [homes[i] for i in owner[some]],
                        }
                    )

    placed = distinct.select("label", "dim", "node", "copies", "embedding").mapInPandas(
        place,
        "label string, dim int, leaf long, low long, high long, block long, node long, copies long, unit binary, homes array<long>",
    )
    found = saved(
        placed.groupBy("label", "dim", "leaf", "low", "high").applyInPandas(
            lambda leaf: compare_leaf(leaf, near), "node long, links long, towards long"
        ),
        "vector-links",
    )
    edges = found.where("node != towards").select(F.col("node").alias("src"), F.col("towards").alias("dst")).distinct()
    ends = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id")))
    groups = connected_components(ends, edges).withColumnRenamed("id", "node")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = saved(
        distinct.drop("embedding")
        .join(links, "node")
        .join(groups, "node", "left")
        .withColumn("group", F.coalesce("component", "node")),
        "vector-groups",
    )
    least = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    classes = look_up(grouped, least, "group", total or 0).select(
        "label", "mark", "mark2", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return (
        rows.join(classes.withColumn("sound", F.lit(True)), ["label", "mark", "mark2", "sound"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def unit_rows(embeddings: pd.Series) -> np.ndarray:
    """Vectors as rows of length 1."""
    rows = np.stack([np.asarray(x, float) for x in embeddings])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # else squares of extreme numbers overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
