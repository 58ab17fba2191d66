"""How document filters interact: what each removes, alone and after others, in every order."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from column_atlas.llm.storage import saved

_WEIGHTS = ("docs", "good", "toxic")
_STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


class Node:
    """One test of a diagram: where passing and failing documents go on, and the weights of both together."""

    __slots__ = ("failing", "passing", "weights")

    def __init__(self, passing, failing, weights: tuple[int, ...]):
        self.passing, self.failing, self.weights = passing, failing, weights


class FailureDiagram:
    """A decision diagram of failure masks, weighted by the documents that have them.

    Each level tests one filter; equal parts of the diagram are one node.  The
    path on which every test is passed tells what each filter removes when the
    filters run in the order of the levels.
    """

    def __init__(self, n_filters: int, masks: dict[int, tuple[int, ...]]):
        self.order = list(range(n_filters))
        self._nodes: dict[tuple, Node] = {}
        none = (0,) * len(_WEIGHTS)
        level = [self._leaf(masks.get(mask, none)) for mask in range(1 << n_filters)]
        while len(level) > 1:  # the highest bit is tested first once the lower ones are folded
            level = [self._node(level[i], level[i + 1]) for i in range(0, len(level), 2)]
        self.order.reverse()
        self.root = level[0]

    def _leaf(self, weights: tuple[int, ...]) -> Node:
        return self._nodes.setdefault(weights, Node(None, None, weights))

    def _node(self, passing: Node, failing: Node) -> Node:
        key = (id(passing), id(failing))
        if key not in self._nodes:
            both = tuple(a + b for a, b in zip(passing.weights, failing.weights))
            self._nodes[key] = Node(passing, failing, both)
        return self._nodes[key]

    def swap(self, level: int) -> None:
        """Exchange the filters tested at ``level`` and the one after it; other levels stay as they are."""
        done: dict[int, Node] = {}

        def turned(node: Node, depth: int) -> Node:
            if id(node) not in done:
                a, b = node.passing, node.failing
                if depth == 0:
                    new = self._node(self._node(a.passing, b.passing), self._node(a.failing, b.failing))
                else:
                    new = self._node(turned(a, depth - 1), turned(b, depth - 1))
                done[id(node)] = new
            return done[id(node)]

        self.root = turned(self.root, level)
        self.order[level : level + 2] = reversed(self.order[level : level + 2])

    def steps(self) -> list[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """Filter, weights kept and weights removed at each step of the path on which all tests are passed."""
        found, node = [], self.root
        for name in self.order:
            found.append((name, node.passing.weights, node.failing.weights))
            node = node.passing
        return found


def adjacent_swaps(n: int) -> Iterator[int]:
    """Positions whose exchange with the next, one after another, runs through all orders of ``n`` things."""
    if n < 2:
        return
    down, inner = True, adjacent_swaps(n - 1)
    while True:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        step = next(inner, None)
        if step is None:
            return
        yield step + 1 if down else step  # the last thing now stands first, or last
        down = not down


def order_steps(part: str, masks: dict[int, tuple[int, ...]], names: str) -> pd.DataFrame:
    """Every step of every filter order for one part's failure masks."""
    diagram = FailureDiagram(len(names), masks)
    orders = [(tuple(diagram.order), diagram.steps())]
    for level in adjacent_swaps(len(names)):
        diagram.swap(level)
        orders.append((tuple(diagram.order), diagram.steps()))
    fails, only, total = {}, {}, dict.fromkeys(range(len(names)), 0)
    for _, steps in orders:
        fails[steps[0][0]] = steps[0][2][0]  # first in line, a filter removes all that fail it
        only[steps[-1][0]] = steps[-1][2][0]  # last in line, those that fail no other
        for name, _, removed in steps:
            total[name] += removed[0]
    return pd.DataFrame(
        [
            (part, "".join(names[i] for i in order), step, kept[0], lost[0], fails[i] - lost[0], only[i], lost[1], lost[2], total[i])
            for order, steps in orders
            for step, (i, kept, lost) in enumerate(steps, 1)
        ],
        columns=[field.split()[0] for field in _STEPS.split(", ")],
    )


def audit_filters(rows: DataFrame, names: str) -> DataFrame:
    """What each filter keeps and removes at each step of every order, for every part.

    ``rows`` has one row per document: ``part``, ``good`` and ``toxic``
    (boolean) and ``fails``, an integer whose bit i is set when the document
    fails the filter called by letter i of ``names``.  Documents are counted by
    part and mask before anything is gathered, so one part is at most
    2 ** len(names) rows however many documents it holds.
    """
    counts = rows.groupBy("part", "fails").agg(
        F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("fails", *_WEIGHTS)).alias("masks"))

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, masks in zip(batch["part"], batch["masks"]):
                yield order_steps(part, {m["fails"]: tuple(m[w] for w in _WEIGHTS) for m in masks}, names)

    return parts.mapInPandas(steps, _STEPS)


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, part, fails`` of every document for five common filters, as bits from the lowest.

    A: under 200 words; B: fewer distinct words than half of all; C: more than
    2 % capitals A-Z; D: holds one of ``#$%&*|``; E: an earlier ``doc_id`` has
    the same text.  Null texts are empty and null sources an empty ``part``; a
    row without ``doc_id`` neither is nor has an earlier copy, and rows with
    one ``doc_id`` aren't copies of each other.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    tests = [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    marked = saved(
        docs.select(
            "doc_id",
            F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
            _bits(tests).alias("fails"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        ),
        "failed-filters",
    )
    # Joined on the document and its text, so that a text with many copies is no hot key.
    firsts = marked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return marked.join(firsts.hint("merge"), ["doc_id", "digest"], "left").select(
        "doc_id", "part", F.col("fails").bitwiseOR(_bits([copy], len(tests))).alias("fails")
    )


def _bits(tests: list[Column], first: int = 0) -> Column:
    bits = [F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests, first)]
    out = bits[0]
    for bit in bits[1:]:
        out = out.bitwiseOR(bit)
    return out


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Interaction of the filters of ``failed_filters``, per source and for all 120 orders.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; a document is good or
    toxic if any of its rows there says 1, and neither without a row.  Returns,
    per ``part``, ``filter_order`` and ``step``: ``kept``, ``removed``,
    ``redundant`` (failing the step's filter, removed earlier),
    ``unique_fails`` (failing no other filter), ``good_lost``, ``toxic_lost``
    and ``shapley`` (removed by the filter, summed over all orders).  Very long
    texts are tested whole; an empty table gives no row.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    )
    rows = failed_filters(docs).join(known.hint("merge"), "doc_id", "left")
    return audit_filters(rows, "ABCDE")
