"""Trained models on held-out made-up texts, and vector links against all pairs."""

import random

import numpy as np
import pytest

from column_atlas.llm import language, quality, toxicity, vectors

SYLLABLES = ["an", "er", "tho", "in", "re", "sha", "lo", "mi", "ta", "ve"]
INSULTS = ["blorkhead", "snizzard", "grumpface"]  # invented words that mark a text as toxic in these tests


def prose(rng, n, syllables=SYLLABLES):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


def labelled(spark, rows):
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, label) for i, (_, label) in enumerate(rows)], "doc_id long, label int")
    return docs, labels


def test_toxic_words_are_learnt_with_their_misspellings(spark):
    rng = random.Random(1)
    rows = [(prose(rng, 60), 0) for _ in range(80)]
    rows += [(f"{prose(rng, 30)} {rng.choice(INSULTS)} {rng.choice(INSULTS)} {prose(rng, 30)}", 1) for _ in range(80)]
    docs, labels = labelled(spark, [*rows, (None, 0), ("", None)])
    model = toxicity.train(docs, labels)
    new = [prose(rng, 300) for _ in range(40)]
    assert np.mean([model.score(x) < 0.5 for x in new]) > 0.9
    assert all(model.score(f"{x} blorkhed snizard {x}") >= 0.5 for x in new)
    found = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    assert len(found) == len(rows) + 2 and all(0 <= x <= 1 for x in found.values())


def test_quality_is_learnt_from_ngrams(spark):
    rng = random.Random(2)
    rows = [(prose(rng, 60) + ".", 1) for _ in range(90)] + [(prose(rng, 60).replace(" ", "### "), 0) for _ in range(60)]
    docs, labels = labelled(spark, [*rows, (None, 1), ("", 0)])
    model = quality.train(docs, labels)
    assert all(model.score(prose(rng, 50) + ".") >= 0.5 for _ in range(30))
    assert all(model.score(prose(rng, 50).replace(" ", "### ")) < 0.3 for _ in range(30))
    assert quality.score(docs, model).count() == len(rows) + 2


@pytest.mark.parametrize("module", [toxicity, quality])
def test_one_label_or_none_still_gives_scores(spark, module):
    for rows in ([("some text", 1), ("more text", 1)], [("some text", None)]):
        docs, labels = labelled(spark, rows)
        assert all(0 <= r["score"] <= 1 for r in module.score(docs, module.train(docs, labels)).collect())


def test_languages_and_rejection(spark):
    rng = random.Random(3)
    parts = {"aa": ["ka", "ko", "ki"], "bb": ["szu", "rze", "czy"], "cc": ["lle", "ñon", "rra"]}
    rows = [(prose(rng, 40, syllables), name) for name, syllables in parts.items() for _ in range(40)]
    model = language.train(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, label string"))
    new = [(i, prose(rng, 30, parts[name]), name) for i, name in enumerate(list(parts) * 10)]
    odd = [(100, None, ""), (101, "12 34 !", ""), (102, "", ""), (103, "日本語の文章です", "")]
    found = language.identify(spark.createDataFrame([*new, *odd], "doc_id long, text string, score string"), model)
    got = {r["doc_id"]: r for r in found.collect()}
    assert all(got[i]["lang_pred"] == name and not got[i]["rejected"] for i, _, name in new)
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (100, 101, 102))
    assert all(got[i]["rejected"] for i in (100, 101, 102, 103)) and got[103]["lang_pred"] in parts
    none = language.train(spark.createDataFrame([], "text string, label string"))
    assert {r["lang_pred"] for r in language.identify(found.select("text"), none).collect()} == {"und"}


def test_odd_training_texts_do_not_switch_rejection_off(spark):
    rng = random.Random(8)
    rows = [(prose(rng, 40, ["ka", "ko", "ki"]), "aa") for _ in range(40)] + [("", "aa"), ("12 !", "aa"), ("q", "aa")]
    model = language.train(spark.createDataFrame(rows, "text string, label string"))
    assert model.predict(["日本語の文章です", prose(rng, 30, ["ka", "ko", "ki"])])["rejected"].tolist() == [True, False]


def test_languages_of_a_few_copied_texts_are_learnt(spark):
    rows = [(f"{name} text of its own", name) for name in ("aa", "bb", "cc", "dd", "ee") for _ in range(40)]
    model = language.train(spark.createDataFrame(rows, "text string, label string"), rows_per_language=10)
    assert set(model.languages) == {"aa", "bb", "cc", "dd", "ee"}


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    points = np.concatenate([centres + rng.normal(scale=0.12, size=centres.shape) for _ in range(10)])
    rows = [(i, point.tolist(), i % 2) for i, point in enumerate(points)]
    rows += [(1000 + i, rows[0][1], 0) for i in range(30)]
    rows += [(2000, None, 0), (2001, [], 0), (2002, [0.0] * 16, 0), (2003, [float("nan")] * 16, 0), (2004, rows[0][1], None)]
    rows += [(2005, [None] * 16, 0), (2006, [1.0, 2.0], 0), (None, [5.0, 1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r for r in vectors.link_vectors(table, leaf_rows=60).collect()}
    assert len(found) == len(rows)
    sound = [row for row in rows if row[0] is not None and row[0] < 2000]
    unit = vectors.unit_rows([row[1] for row in sound])
    label = np.array([row[2] for row in sound])
    links = (unit @ unit.T >= 0.93) & (label == label[:, None]) & ~np.eye(len(sound), dtype=bool)
    got = np.array([found[row[0]]["n_links"] for row in sound])
    assert (got <= links.sum(axis=1)).all() and got.sum() >= 0.9 * links.sum()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(2000, 2007))
    assert vectors.link_vectors(table.limit(0)).count() == 0


def test_a_large_group_of_near_copies_keeps_its_links(spark, monkeypatch):
    rng = np.random.default_rng(6)
    tight = rng.normal(size=32) + rng.normal(scale=0.22, size=(3000, 32))
    points = np.concatenate([tight, rng.normal(size=(1000, 32))])
    table = spark.createDataFrame([(i, x.tolist(), 0) for i, x in enumerate(points)], "vec_id long, embedding array<double>, label int")
    unit = vectors.unit_rows(list(points))
    links = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    monkeypatch.setattr(vectors, "_BLOCK", 700, raising=False)
    found = vectors.link_vectors(table, leaf_rows=60).orderBy("vec_id").toPandas()
    assert (found["n_links"] <= links).all() and found["n_links"].sum() >= 0.99 * links.sum() > 1_000_000


def test_ten_levels_keep_similar_vectors_together():
    # Made-up vectors in groups of four, whose pairs lie just above the limit.
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(5000, 64))
    unit = np.repeat(centres / np.linalg.norm(centres, axis=1, keepdims=True), 4, 0)
    unit += rng.normal(size=unit.shape) * np.sqrt(0.07 / 64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    forest = vectors.grow(unit, 10, 4, 0.93)
    homes = [set() for _ in unit]
    for tree in range(4):
        for row, leaf in zip(*forest.leaves(unit, tree)):
            homes[row].add((tree, leaf))
    pairs = [(i, j) for i in range(len(unit)) for j in range(i + 1, i - i % 4 + 4) if unit[i] @ unit[j] >= 0.93]
    met = sum(not homes[i].isdisjoint(homes[j]) for i, j in pairs)
    assert len(pairs) > 1000 and met >= 0.99 * len(pairs)
    assert sum(map(len, homes)) < 40 * len(unit)
