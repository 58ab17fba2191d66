"""Filter audit, fingerprints and spelling groups, compared with plain Python on small made-up texts."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from column_atlas.llm import filter_audit, fingerprints, spellings
from column_atlas.llm.shingles import shingle_set

SCHEMA = "doc_id long, text string, source string, part string, fails int, word string, place long"


def texts() -> list[tuple]:
    """Invented texts: copies, capitals, signs, nulls, blanks, one long text and repeated rows."""
    rng = random.Random(3)
    words = [f"{a}{b}{c}" for a in ("ba", "de", "ki") for b in ("mo", "nu", "rat") for c in ("s", "na", "lod")]

    def prose(n, pool=words):
        return " ".join(rng.choices(pool, k=n))

    many = [f"{w}{i}" for i, w in enumerate(words * 15)]
    long = prose(250, many)
    found = [None, "", " \t\n", "one two", long, long, long.upper(), prose(300), "# " + prose(210, many), prose(210, many) + " |"]
    found += [prose(30_000), None, "one two", "Größe 日本 \U0001f600 naïve"]
    rows = [(i, text, f"s{i % 2}" if i % 3 else None) for i, text in enumerate(found)]
    rows += [rows[4], rows[4], rows[7], (None, long, "s1"), (None, None, None), (30, long, "s1")]
    return [(*row, "x", 1, "y", 2) for row in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


LABELS = [(4, 1, 0), (5, 0, 1), (7, 1, None), (8, None, 1), (8, 1, 0), (None, 1, 1), (99, 1, 1), (2, 0, 0)]


def failures(rows):
    """Per row: part, letters of the filters it fails, good, toxic."""
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, text, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = set()
        fails |= {"A"} if len(words) < 200 else set()
        fails |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        fails |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text) else set()
        fails |= {"D"} if re.search("[#$%&*|]", text) else set()
        fails |= {"E"} if doc_id is not None and doc_id > first[text] else set()
        own = [label for label in LABELS if doc_id is not None and label[0] == doc_id]
        yield source or "", fails, any(x[1] == 1 for x in own), any(x[2] == 1 for x in own)


def test_filter_steps_equal_running_the_filters(spark, docs, empty):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    rows, want = list(failures(texts())), {}
    removed_in_all = Counter()
    for part in {row[0] for row in rows}:
        for order in itertools.permutations("ABCDE"):
            left = [row for row in rows if row[0] == part]
            whole = list(left)
            for step, name in enumerate(order, 1):
                out = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                removed_in_all[part, name] += len(out)
                want[part, "".join(order), step] = (
                    len(left),
                    len(out),
                    sum(name in row[1] for row in whole) - len(out),
                    sum(row[1] == {name} for row in whole),
                    sum(row[2] for row in out),
                    sum(row[3] for row in out),
                )
    got = filter_audit.audit_documents(docs, labels).collect()
    assert len(got) == len(want) == 3 * 120 * 5
    for r in got:
        key = (r["part"], r["filter_order"], r["step"])
        assert tuple(r)[3:9] == want[key], key
        assert r["shapley"] == removed_in_all[r["part"], r["filter_order"][r["step"] - 1]]
    assert filter_audit.audit_documents(empty, labels).count() == 0


def test_adjacent_swaps_reach_every_order():
    for n in range(6):
        order = list(range(n))
        seen = {tuple(order)}
        for at in filter_audit.adjacent_swaps(n):
            order[at : at + 2] = reversed(order[at : at + 2])
            seen.add(tuple(order))
        assert len(seen) == len(list(itertools.permutations(range(n))))


def test_fingerprints_estimate_shared_shingles():
    rng = random.Random(8)
    prints = fingerprints.Fingerprinter()
    vocabulary = [f"w{i}" for i in range(3000)]
    for n, part in itertools.product((8, 60, 400, 3000), (0.0, 0.3, 0.7, 0.95, 1.0)):
        errors = []
        for _ in range(12):
            one = rng.choices(vocabulary, k=n)
            other = one[: int(n * part)] + rng.choices(vocabulary, k=n - int(n * part))
            a, b = " ".join(one), " ".join(other)
            sa, sb = set(shingle_set(a)), set(shingle_set(b))
            guess = prints.likeness(prints.values(a), prints.values(b))
            errors.append(guess - len(sa & sb) / len(sa | sb))
            assert np.array_equal(prints.unpack(prints.pack(prints.values(a))), prints.values(a))
        assert abs(np.mean(errors)) < 0.05, (n, part)
        assert max(map(abs, errors)) < (0.3 if n == 8 else 0.13), (n, part)
    assert prints.likeness(prints.values(""), prints.values(" \n")) == 1.0
    assert prints.likeness(prints.values(""), prints.values("a b")) == 0.0


def test_equal_texts_have_equal_fingerprints(docs, empty):
    by_text = defaultdict(set)
    for row in fingerprints.fingerprint(docs, "text").select("text", "fingerprint").collect():
        by_text[row["text"] or ""].add(row["fingerprint"])
    assert all(len(found) == 1 for found in by_text.values())
    assert by_text[""] == {""}
    assert len(set.union(*by_text.values())) == len({text.strip().lower() for text in by_text})
    assert fingerprints.fingerprint(empty, "text").count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_groups_equal_comparing_all_words(spark, empty):
    rng = random.Random(4)
    counts = Counter()
    letters = "abé"
    for _ in range(250):  # few letters, so that many words are one edit apart, also within runs of one letter
        word = "".join(rng.choices(letters, weights=(6, 2, 1), k=rng.choice((7, 8, 9))))
        counts[word] += rng.choice((1, 2, 3, 30, 300, 3000))
    counts |= Counter({"commonword": 2000, "commonwod": 200, "comonwod": 20, "comonod": 2, "xcommonword": 1, "short": 50, "a" * 5000: 2})
    rows = [(word,) for word, n in counts.items() for _ in range(n)] + [(None,)]
    got = spellings.group_spellings(spark.createDataFrame(rows, "word string")).collect()

    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    form, near = {}, {}
    for w, n in words.items():
        others = [v for v in words if abs(len(v) - len(w)) <= 1 and one_edit(w, v)]
        near[w] = len(others)
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best is not None and words[best] >= 10 * n else None
    assert len(got) == len(words)
    for r in got:
        root = r["word"]
        while form[root] is not None:
            root = form[root]
        best = form[r["word"]]
        assert tuple(r) == (r["word"], best, root, words[r["word"]], near[r["word"]], words.get(best)), r["word"]
    assert {r["word"]: r["root"] for r in got}["comonod"] == "commonword"
    assert spellings.group_spellings(empty.select("word")).count() == 0


def test_word_runs_are_whole_and_lower_only_ascii(spark, docs):
    rows = [(1, "Größere ÀBCDEFG abcdef x1234567 ABCDEFGHİJKLMNOP"), (2, None), (3, "")]
    found = spellings.word_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(1, "größere"), (1, "Àbcdefg"), (1, "abcdefgh"), (1, "jklmnop")]
    want = sum(len(re.findall(r"[A-Za-zÀ-ÿ]{7,}", row[1] or "")) for row in texts())
    assert spellings.word_runs(docs).agg(F.count("*")).first()[0] == want
