"""Groups of documents whose word shingles overlap: a Jaccard similarity join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from column_atlas.llm.shingles import overlap_groups, set_marks, shingle_set
from column_atlas.llm.storage import likely_owners, saved
from column_atlas.operators.graph import connected_components
from column_atlas.operators.joins import look_up

# A pair with Jaccard j shares each of the least hashes of its union with chance j.  With these
# figures a pair at 0.8 is overlooked with a chance below one in a billion.
_SKETCH = 96  # least shingle hashes kept of each set
_SHARED = 40  # of which a similar pair has at least so many in common
_MEETING = 48  # least hashes by which sets can meet
_ROUTES = 20  # of these, the least that are used
_LONG = 256  # lists above this many sets are only used for sets a third of whose hashes have such lists

_BLOCK = 1000  # documents compared with each other at once
_SETS_PER_TASK = 5000  # of which many short lists or small families make up one task's share


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """Group documents linked by a shingle Jaccard similarity of at least ``percent`` / 100.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out.  Returns
    one row per row of ``docs``: ``doc_id, n_shingles, component_id``, the
    last being the least doc_id reachable by links.  Null and blank texts have
    no shingles and link with nothing; a null doc_id is never a component's
    id unless its whole group has none.  No rows give no rows.

    Equal sets become one.  Sets that meet in a shingle list and share enough
    of their least hashes form families; within families whole texts are
    compared exactly.  A family above the size of a block is first compared
    with one block of its own, and only documents left outside the family's
    main group are then compared with all the others.  The sketches overlook
    less similar sets, so ``percent`` must be at least 80.
    """
    if percent < 80:
        raise ValueError("the sketches only find similarities of 80 % and more")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingle_set(text, words)
                rows.append((len(found), *set_marks(found), found[:_SKETCH].view(np.int64)))
            out = pd.DataFrame(rows, columns=["n_shingles", "mark", "mark2", "sketch"])
            yield out.assign(doc_id=batch["doc_id"].array)[["doc_id", "n_shingles", "mark", "mark2", "sketch"]]

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = saved(
        texts.mapInPandas(describe, "doc_id long, n_shingles long, mark long, mark2 long, sketch array<long>"),
        "shingle-sets",
    )
    distinct = saved(
        rows.where("n_shingles > 0")
        .groupBy("mark", "mark2")
        .agg(F.min("doc_id").alias("least"), F.first("sketch").alias("sketch"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-sets",
    )
    near = families(distinct)
    members = saved(
        distinct.join(near, "node").select("node", "least", "mark", "mark2", "family"), "family-members"
    )
    links = compare_families(texts, members, percent, words)
    groups = components(links)
    grouped = saved(
        distinct.drop("sketch").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")),
        "document-groups",
    )
    least = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    classes = look_up(grouped, least, "group", distinct.count()).select("mark", "mark2", "component_id")
    return rows.join(classes, ["mark", "mark2"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` of every node of ``edges (src, dst)``."""
    ends = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id")))
    return connected_components(ends, edges).withColumnRenamed("id", "node")


def sketch_groups(sketches: list[np.ndarray]) -> np.ndarray:
    """For each sketch the least position in its group; groups join sketches with enough hashes in common."""
    size = np.array([len(x) for x in sketches])
    need = -(-size * _SHARED // _SKETCH)
    if len(sketches) == 2:
        alike = len(np.intersect1d(*sketches)) >= need.min()
        return np.array([0, 0 if alike else 1])
    _, token = np.unique(np.concatenate(sketches), return_inverse=True)
    held = np.zeros((len(sketches), token.max() + 1), np.float32)
    held[np.repeat(np.arange(len(sketches)), size), token] = 1
    close = held @ held.T >= np.minimum(need, need[:, None])
    group = np.arange(len(sketches))
    for row in close:
        joined = group[row]
        if (joined != joined[0]).any():
            group[np.isin(group, joined)] = joined.min()
    return group


def families(distinct: DataFrame) -> DataFrame:
    """``node, family`` of sets that may have a partner; similar sets are always in one family."""
    held = F.slice("sketch", 1, _MEETING)
    postings = distinct.select("node", F.size(held).alias("held"), F.explode(held).alias("token"))
    lists = postings.groupBy("token").agg(F.count("*").alias("sets"), F.min("node").alias("first")).where("sets > 1")
    met = (
        postings.join(lists, "token")
        .groupBy("node")
        .agg(F.first("held").alias("held"), F.sort_array(F.collect_list(F.struct("token", "sets", "first"))).alias("lists"))
    )
    # Sets with enough short lists leave the long ones aside: a similar pair then still meets in a short one.
    routed = saved(
        met.select(
            "node",
            F.expr(f"slice(filter(lists, l -> l.sets <= {_LONG}), 1, {_ROUTES}).token").alias("tokens"),
            F.expr(f"filter(lists, l -> l.sets > {_LONG})").alias("long"),
            "held",
        ).select(
            "node",
            "tokens",
            F.expr(f"if(size(long) * 3 >= held, array_distinct(slice(long, 1, {_ROUTES}).first), array())").alias("firsts"),
        ),
        "routes",
    )
    by_long = routed.select(F.col("node").alias("src"), F.explode("firsts").alias("dst"))
    high_halves = F.transform("sketch", lambda token: F.shiftright(token, 32).cast("int"))
    shares = routed.agg(F.sum(F.size("tokens"))).first()[0] or 0
    placed = (
        routed.join(distinct.select("node", high_halves.alias("sketch")), "node")
        .select("node", "sketch", F.explode("tokens").alias("token"))
        .withColumn("share", F.pmod(F.hash("token"), F.lit(shares // _SETS_PER_TASK + 1)))
    )

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["token", "node"], ignore_index=True)
        node, token, sketch = rows["node"].to_numpy(), rows["token"].to_numpy(), rows["sketch"].to_numpy()
        towards = node.copy()
        cuts = [0, *(np.flatnonzero(token[1:] != token[:-1]) + 1), len(token)]
        for begin, end in zip(cuts, cuts[1:]):
            if end - begin > 1:
                towards[begin:end] = node[begin:end][sketch_groups(list(sketch[begin:end]))]
        moved = towards != node
        return pd.DataFrame({"src": node[moved], "dst": towards[moved]}).drop_duplicates()

    by_short = placed.groupBy("share").applyInPandas(meet, "src long, dst long")
    # One edge for each set, and one between the ends that its edges would have had: these repeat and fall together.
    ends = by_short.union(by_long).where("src != dst").groupBy("src").agg(
        F.min("dst").alias("least"), F.collect_set("dst").alias("ends")
    )
    edges = saved(
        ends.select(F.explode(F.array_union("ends", F.array("src"))).alias("src"), F.col("least").alias("dst"))
        .where("src != dst")
        .distinct(),
        "family-edges",
    )
    return components(edges).withColumnRenamed("component", "family")


def compare_families(texts: DataFrame, members: DataFrame, percent: int, words: int) -> DataFrame:
    """Edges ``src, dst`` that join exactly the similar sets of each family."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["family", "block", "against", "node"])
        found = []
        for _, together in rows.groupby(["family", "block", "against"], sort=False):
            sets, nodes = [], []
            for row in together.itertuples():
                own = shingle_set(row.text, words)
                # Texts that share a doc_id are told apart by their sets; repeated rows count once.
                if (not nodes or nodes[-1] != row.node) and set_marks(own) == (row.mark, row.mark2):
                    sets.append(own)
                    nodes.append(row.node)
            if len(sets) > 1:
                group = overlap_groups(sets, percent)
                found += [(nodes[i], nodes[g]) for i, g in enumerate(group) if g != i]
        return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")

    owners = members.select(F.col("least").alias("owner"), F.col("node").alias("of"))
    near = likely_owners(texts, owners)
    held = saved(near.join(owners, F.col("doc_id").eqNullSafe(F.col("owner"))).select("of", "text"), "family-texts")

    def links(placed: DataFrame, label: str) -> DataFrame:
        found = placed.join(held, F.col("node") == F.col("of")).drop("of", "least")
        found = found.groupBy("share", "block", "against").applyInPandas(compare, "src long, dst long")
        return saved(found.distinct(), label)

    sizes = members.groupBy("family").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
    shares = members.count() // _BLOCK + 1
    # Small families share a task; a large one has tasks of its own.
    share = F.when(F.col("blocks") > 1, -F.col("family") - 1).otherwise(F.pmod(F.hash("family"), F.lit(shares)))
    dealt = saved(
        members.join(sizes, "family").withColumns(
            {"share": share, "block": F.pmod(F.hash("mark"), F.col("blocks"))}
        ),
        "family-blocks",
    )
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    own_block = F.array("block")
    first = dealt.withColumn("block", F.explode(F.when(F.col("block") == 0, everywhere).otherwise(own_block)))
    found = links(first.withColumn("against", F.lit(0)), "first-links")

    large = dealt.where("blocks > 1")
    grouped = large.join(components(found), "node", "left").withColumn("group", F.coalesce("component", "node"))
    counts = grouped.groupBy("family", "group").count()
    main = counts.groupBy("family").agg(F.max_by("group", F.struct("count", "group")).alias("main"))
    outside = saved(grouped.join(main, "family").where("group != main").select("node", "family"), "outside-main-group")
    chunks = outside.groupBy("family").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("chunks"))
    chunk = F.pmod(F.hash("mark2"), F.col("chunks"))
    every_chunk = F.sequence(F.lit(0), F.col("chunks") - 1)
    with_chunks = large.join(chunks, "family")
    left = with_chunks.join(outside.select("node"), "node", "left_semi").withColumn("against", chunk)
    left = left.withColumn("block", F.explode(everywhere))
    right = with_chunks.withColumn("against", F.explode(every_chunk))
    more = links(left.unionByName(right).drop("chunks").distinct(), "more-links")
    return found.union(more)


def keep_one(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the least doc_id.

    Repeated rows count as one document, and texts without words all stay.
    Different texts under one doc_id, or under none, stay or go together.
    """
    found = near_duplicates(docs, percent, words)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("__kept")).distinct()
    return docs.join(kept, F.col("doc_id").cast("long").eqNullSafe(F.col("__kept")), "left_semi").dropDuplicates(["doc_id", "text"])
