"""Grouping spelling variants of words: exact neighbours at one edit, by a dictionary of trie nodes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from column_atlas.llm.storage import saved, with_running_total

_LETTERS = r"[a-zÀ-ÿ]"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SHARED = 3  # letters that words of one task have in common; nodes above them are named by their letters


def word_runs(docs: DataFrame, min_chars: int = 7) -> DataFrame:
    """``doc_id, word``: every run of Latin letters of at least ``min_chars`` in whole texts, A-Z in lower case.

    Null and empty texts have none; every occurrence is a row, also in repeated rows.
    """
    lower = F.translate("text", _CAPITALS, _CAPITALS.lower())
    runs = F.regexp_extract_all(lower, F.lit(f"{_LETTERS}{{{min_chars},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def number_nodes(words: DataFrame, spelling: Column) -> DataFrame:
    """``place, nodes, fresh``: the trie node at every depth of each word, from the root on.

    ``words`` has ``place``, a number that leaves as many free after it as the
    word has letters.  A node is numbered by the first word, in sorted order,
    that passes it, plus its depth, so equal beginnings have equal numbers and
    no others do.  Words that begin with the same letters are sorted in one
    task, which only remembers the word before.  ``fresh`` tells for each
    letter whether it differs from the one before it.
    """

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, path = "", []
        for batch in batches:
            nodes, fresh = [], []
            for word, place in zip(batch["spelling"], batch["place"]):
                common, most = 0, min(len(word), len(last))
                while common < most and word[common] == last[common]:
                    common += 1
                if common < _SHARED:
                    path = [-1]
                    for letter in word[: _SHARED - 1]:
                        path.append((path[-1] << 21) - ord(letter))
                    common = len(path) - 1
                path = path[: common + 1] + list(range(place + common + 1, place + len(word) + 1))
                last = word
                nodes.append(path)
                fresh.append([i == 0 or word[i] != word[i - 1] for i in range(len(word))])
            yield pd.DataFrame({"place": batch["place"], "nodes": nodes, "fresh": fresh})

    return (
        words.select("place", spelling.alias("spelling"))
        .repartition(F.substring("spelling", 1, _SHARED))
        .sortWithinPartitions("spelling")
        .mapInPandas(number, "place long, nodes array<long>, fresh array<boolean>")
    )


def near_words(words: DataFrame) -> DataFrame:
    """``place, n_near, best`` of all words with a neighbour at exactly one edit.

    ``words`` has ``word``, ``n`` and ``place`` (see ``number_nodes``).  A word
    is entered under the pair (node of its beginning, node of its ending, read
    backwards) once for every place at which it can be cut in two, and once for
    every letter left out between the two.  Under one pair stand the words that
    differ in that one letter, at most one for each letter of the alphabet, and
    the one word without it.  In a run of equal letters only the first is left
    out to meet shorter words, so every two neighbours meet once.  ``best`` is
    the neighbour of largest ``n``, the first in code-point order among equals,
    as a struct of its ``n`` and its negative ``place``.
    """
    heads = number_nodes(words, F.col("word"))
    tails = number_nodes(words, F.reverse("word")).select("place", F.col("nodes").alias("tails"))
    # kind 0: cut in two; 1: a letter left out; 2: the same, and it may be compared with shorter words.
    entries = F.expr(
        """flatten(array(
            transform(nodes, (node, i) -> named_struct('head', node, 'tail', tails[size(fresh) - i], 'kind', 0)),
            transform(fresh, (new, i) -> named_struct('head', nodes[i], 'tail', tails[size(fresh) - i - 1], 'kind', if(new, 2, 1)))))"""
    )
    entered = (
        heads.join(tails.hint("merge"), "place")
        .join(words.select("place", "n").hint("merge"), "place")
        .select("place", "n", F.explode(entries).alias("entry"))
        .select("entry.*", "place", "n")
    )
    met = entered.groupBy("head", "tail").agg(F.collect_list(F.struct("place", "n", "kind")).alias("all")).where(F.size("all") > 1)
    near = F.expr(
        """filter(all, x -> x.place != one.place
            and (least(x.kind, one.kind) > 0 or greatest(x.kind, one.kind) = 2))"""
    )
    return (
        met.select("all", F.explode("all").alias("one"))
        .select("one.place", near.alias("near"))
        .where(F.size("near") > 0)
        .select(
            "place",
            F.size("near").alias("n_near"),
            F.expr("array_max(transform(near, x -> named_struct('n', x.n, 'back', -x.place)))").alias("best"),
        )
        .groupBy("place")
        .agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))
    )


def group_spellings(words: DataFrame, min_chars: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Lead each word to the far commoner word that it is one edit away from.

    ``words`` has one row per occurrence in ``word``; null words are left out,
    as are those under ``min_chars`` letters or ``min_count`` occurrences.  A
    word's ``form`` is its commonest neighbour at one inserted, deleted or
    replaced letter (the first in code-point order among equals) if that is at
    least ``times`` as frequent; ``root`` follows the forms to the last one.
    Returns ``word, form, root, n, n_near, form_n``, one row per word; words
    without a form are their own root.  Very long words cost no more than their
    length, and no rows give none.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent")
    counts = (
        words.where(F.length("word") >= min_chars)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
        .withColumn("room", F.length("word") + 1)
    )
    placed = saved(with_running_total(counts, ["word"], "room", "place").select("word", "n", "place"), "words")
    found = saved(placed.select("place", "n").join(near_words(placed).hint("merge"), "place"), "near-words")
    formed = found.where(F.col("best.n") >= times * F.col("n")).select("place", (-F.col("best.back")).alias("root"))

    # Forms grow at least ``times``-fold, which bounds their chains; each round doubles the steps taken.
    most = placed.agg(F.max("n")).first()[0] or 1
    links = saved(formed, "forms")
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, times))))):
        further = links.select(F.col("place").alias("root"), F.col("root").alias("next"))
        links = saved(links.join(further, "root", "left").select("place", F.coalesce("next", "root").alias("root")), "roots")

    forms = placed.select((-F.col("place")).alias("back"), F.col("word").alias("form"))
    roots = placed.select(F.col("place").alias("root"), F.col("word").alias("root_word"))
    named = (
        found.where(F.col("best.n") >= times * F.col("n"))
        .select("place", "best.back", F.col("best.n").alias("form_n"))
        .join(forms, "back")
        .join(links, "place")
        .join(roots, "root")
        .select("place", "form", "form_n", "root_word")
    )
    return (
        placed.join(found.select("place", "n_near"), "place", "left")
        .join(named, "place", "left")
        .select(
            "word",
            "form",
            F.coalesce("root_word", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            "form_n",
        )
    )
