"""Operators over documents, compared with plain Python on small made-up texts."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from column_atlas.llm import decontamination, licenses, line_dedup, packing, similar_documents, token_files
from column_atlas.llm.hash_index import PerfectHash
from column_atlas.llm.shingles import overlap_groups, shingle_set
from column_atlas.llm.tokens import PieceIds, piece_ids
from column_atlas.session import fresh_folder

# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, n_lines string, component_id string, place string, start long"
WORDS = [f"{a}{b}" for a in ("ba", "de", "ki", "lo", "nu", "ra", "se") for b in ("m", "n", "r", "st", "x")]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts() -> list[tuple]:
    """Invented texts: copies, near copies, shared lines, nulls, blanks, one long text, repeated rows."""
    rng = random.Random(5)
    def prose(n):
        return " ".join(rng.choices(WORDS, k=n))

    base, shared = prose(120), "  A line that Many documents SHARE \t"
    found = [None, "", " \n ", "one two", "one TWO", "\n\n", "Größe  naïve x\r\n\t½ 日本 <|endoftext|>"]
    found += [base, base.upper(), base + " end", "start " + base, prose(40) + " " + base[:200]]
    found += [f"{prose(30)}\n{shared}\n{prose(12)}\n{shared.lower()}" for _ in range(5)]
    found += [prose(20_000)]
    rows = [(i, text, f"s{i % 3}" if i % 5 else None) for i, text in enumerate(found)]
    rows += [rows[7], rows[13], (None, base, "s1"), (None, shared, None)]
    return [(*row, "x", "y", "z", 1) for row in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_pieces_give_the_same_ids_as_whole_texts(vocabulary):
    encoder, plain = piece_ids(vocabulary), Tokenizer.from_file(vocabulary)
    odd = ["<|endoftext|>", " <|endoftext|>\nx<|endoftext", "a  b", " a", "x\n\n\ny  z ", "it's 'll DON'T", "a\x1c.\x1cb", ".\x85 .", "é ü.***", "ﬀ ǆ ɐ", "12ab 3"]
    for text in [row[1] or "" for row in texts()] + odd:
        want = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == want


def test_any_white_space_gives_the_same_ids_as_whole_texts(vocabulary):
    encoder, plain, rng = piece_ids(vocabulary), Tokenizer.from_file(vocabulary), random.Random(3)
    signs = [" ", " ", " ", "\n", "\t", "\r", "\x1c", "\x85", "\u3000", "a", "Word", "7", ".", "**", "é", "'s", "日"]
    for _ in range(20_000):
        text = "".join(rng.choices(signs, k=rng.randrange(12)))
        found = np.frombuffer(encoder.encode(text), encoder.dtype).tolist()
        assert found == plain.encode(text, add_special_tokens=False).ids, text


def test_new_words_of_many_texts_are_encoded_together(vocabulary):
    encoder, plain, rng = PieceIds(vocabulary), Tokenizer.from_file(vocabulary), random.Random(5)
    words = ["".join(rng.choices("abdefghßéñ", k=8)) for _ in range(3000)]
    ends = ["", ".", ",\n", "***", ".\nThe", "'s", "7", "\u0301", ".'s", "\n\n\nx"]
    texts = [" ".join(w + rng.choice(ends) for w in words[i : i + 30]) for i in range(0, 3000, 30)]
    texts += [None, "", "a  b", "<|endoftext|> a", " " + words[0], "日本 語"]
    singly, one = [], encoder.ids_of
    encoder.ids_of = lambda piece: singly.append(piece) or one(piece)
    found = [np.frombuffer(x, encoder.dtype).tolist() for x in encoder.encode_all(texts)]
    assert found == [plain.encode(text or "", add_special_tokens=False).ids for text in texts]
    latin = set(words) & {piece.strip() for piece in singly}
    assert len(latin) <= 110  # those that begin a text


def test_words_stay_apart_where_the_vocabulary_could_join_them(tmp_path):
    signs = sorted(pre_tokenizers.ByteLevel.alphabet())
    model = models.BPE({sign: i for i, sign in enumerate([*signs, "aĠ"])}, [("a", "Ġ")])
    plain = Tokenizer(model)
    plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    plain.save(str(tmp_path / "joining.json"))
    encoder, text = PieceIds(str(tmp_path / "joining.json")), "a ba ca, da e"
    assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == plain.encode(text).ids


def test_token_files_round_trip(spark, docs, empty, vocabulary):
    path = fresh_folder(spark, "test-token-files")
    token_files.write_token_files(docs, path, vocabulary, end_id=0)
    found = token_files.read_token_files(spark, path).withColumn("crc", token_files.ids_crc32("ids")).orderBy("start").collect()
    rows = sorted(texts(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    encode, start = Tokenizer.from_file(vocabulary).encode, 0
    assert len(found) == len(rows)
    for got, row in zip(found, rows):
        want = encode(row[1] or "", add_special_tokens=False).ids + [0]
        assert (got["doc_id"], got["start"], got["n_tokens"], got["ids"]) == (row[0], start, len(want), want)
        assert got["crc"] == zlib.crc32(np.array(want, "<u4").tobytes())
        start += len(want)
    path = fresh_folder(spark, "test-token-files")
    token_files.write_token_files(empty, path, vocabulary)
    assert token_files.read_token_files(spark, path).count() == 0


def test_packing_places_every_token_once(docs, empty, vocabulary):
    plain = Tokenizer.from_file(vocabulary)
    pieces = packing.pack(docs, vocabulary, end_id=1, length=256).orderBy("sequence_id", "offset").collect()
    want = sorted(plain.encode(r[1] or "", add_special_tokens=False).ids + [1] for r in texts())
    found, at, open_ = [], 0, {}
    for piece in pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(at, 256)
        at += piece["length"]
        ids = open_.setdefault(piece["source"], [])  # a source's documents follow each other
        assert piece["start"] == len(ids)
        ids += np.frombuffer(bytes(piece["ids"]), "<u4").tolist()
        if len(ids) == piece["doc_tokens"]:
            found.append(open_.pop(piece["source"]))
    assert sorted(found) == want
    assert packing.pack(empty, vocabulary).count() == 0


@pytest.mark.parametrize("weights", [None, {"s1": 900.0, "s2": 5.0}])
def test_every_sequence_holds_each_source_in_its_share(spark, vocabulary, weights):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(WORDS, k=rng.choice((3, 40, 400)))), f"s{min(i % 8, 3)}") for i in range(400)]
    rows += [(1000 + i, "ba de", f"tiny{i}") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)
    pieces = packing.pack(docs, vocabulary, length=256, weights=weights).toPandas()
    totals = pieces.groupby("source")["length"].sum()
    share = totals.astype(float)
    for source, weight in (weights or {}).items():
        share[source] = weight
    share = share / share.sum() * 256
    held = pieces.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    assert list(held.index) == list(range(len(held))) and (held.sum(axis=1)[:-1] == 256).all()
    full = held.iloc[: len(held) - 1]
    if weights:  # until the first queue runs dry
        full = full.iloc[: int(min(totals[s] / share[s] for s in ("s0", "s1", "s2", "s3"))) - 1]
    assert len(full) > 20
    for source in ("s0", "s1", "s2", "s3"):
        if share[source] >= 32:
            assert (abs(full[source] - share[source]) <= 1).all()


def test_packing_refuses_impossible_shares(docs, vocabulary):
    for wrong in ({"weights": {"a": 0.0}}, {"least": 1}):
        with pytest.raises(ValueError):
            packing.pack(docs, vocabulary, **wrong)


def test_rounds_stay_exact_for_a_huge_corpus():
    tokens = [10**13 + 7, 3 * 10**12 + 1, 5 * 10**11 + 3]
    rounds = packing.Rounds.plan([(n, float(n)) for n in tokens], 2048)
    for place in (0, 2048 * 10**9, sum(tokens) - 1, sum(tokens)):
        got = rounds.first(np.arange(4), np.full(4, place))
        assert got.tolist() == [sum(tokens[:i]) * place // sum(tokens) for i in range(4)]


def test_sequences_are_padded_except_at_a_power_of_two(spark, vocabulary):
    for words, long in ((9, 16), (7, 8)):
        pieces = packing.pack(spark.createDataFrame([(1, " a" * words, "s")], "doc_id long, text string, source string"), vocabulary, length=16)
        (row,) = packing.sequences(pieces, pad_id=5).collect()
        assert len(row["ids"]) == long and row["ids"][words] == 1 and set(row["ids"][words + 1 :]) <= {5}


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    index = PerfectHash.from_bytes(PerfectHash.build(keys).to_bytes())
    assert sorted(index.find(keys)) == list(range(len(keys)))


def test_repeated_lines_go_but_for_the_largest_document(docs, empty):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").encode().lower()

    rows, holders = texts(), {}
    for row in rows:
        for line in {key(x) for x in (row[1] or "").split("\n") if len(key(x).decode()) >= 20}:
            holders.setdefault(line, []).append(-1 if row[0] is None else row[0])
    want = []
    for row in rows:
        lines = (row[1] or "").split("\n")
        own = -1 if row[0] is None else row[0]
        kept = [x for x in lines if len(holders.get(key(x), [])) < 3 or max(holders[key(x)]) == own]
        want.append((str(row[0]), row[1] if len(kept) == len(lines) else "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = line_dedup.drop_repeated_lines(docs)
    got = [(str(r["doc_id"]), r["text"], r["n_lines"], r["n_dropped"]) for r in found.collect()]
    assert sorted(map(str, got)) == sorted(map(str, want)) and any(x[3] for x in want)
    assert set(docs.columns) < set(found.columns)
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_similar_documents_match_all_pairs(docs, empty):
    rows = texts()
    sets = [set(shingle_set(row[1]).tolist()) for row in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[i] if g == group[j] else g for g in group]
    ids = [min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group]
    want = sorted(str((r[0], len(s), c)) for r, s, c in zip(rows, sets, ids))
    found = similar_documents.near_duplicates(docs)
    assert sorted(str((r["doc_id"], r["n_shingles"], r["component_id"])) for r in found.collect()) == want
    kept = [r["doc_id"] for r in similar_documents.keep_one(docs).collect() if r["doc_id"] is not None]
    assert len(kept) == len(set(kept)) and {0, 1, 7} <= set(kept) and not {8, 9, 10} & set(kept)
    assert similar_documents.near_duplicates(empty).count() == 0


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(3)
    base = rng.choices(WORDS, k=150)
    rows = []
    for i in range(60):
        words = list(base)
        for at in rng.sample(range(150), i % 5):
            words[at] = f"new{i}"
        rows.append((i, " ".join(words)))
    monkeypatch.setattr(similar_documents, "_BLOCK", 10)
    monkeypatch.setattr(similar_documents, "_LONG", 8)
    found = {r["doc_id"]: r["component_id"] for r in similar_documents.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = overlap_groups([shingle_set(text) for _, text in rows], 80)
    assert found == dict(enumerate(want.tolist()))


def test_overlap_groups_match_all_pairs():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.choice(60, rng.integers(1, 50))).astype(np.uint64) for _ in range(120)]
    group = np.arange(len(sets))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)):
                group[(group == group[i]) | (group == group[j])] = min(group[i], group[j])
    assert (overlap_groups(sets, 80) == group).all()


def test_benchmark_items_are_found_by_built_in_functions_only(spark, docs, empty):
    rng = random.Random(9)
    item = rng.choices(WORDS, k=40)
    near = item[:-2] + ["other", "end"]
    far = [w if i % 4 else "other" for i, w in enumerate(item)]
    rows = [(i, " ".join(["x", *words, "y"]).upper()) for i, words in enumerate((item, near, far))] + [(3, None), (None, " ".join(item))]
    held = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, ""), (5, " ".join(item))], "item_id long, text string")
    found = decontamination.find_benchmark_items(held, items)
    got = {(r["doc_id"], r["item_id"]): (r["start_word"], r["similarity"]) for r in found.collect()}
    assert got == {(0, 5): (1, 1.0), (1, 5): (1, 34 / 38), (None, 5): (0, 1.0)}
    plan = found._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
    assert {r["doc_id"] for r in decontamination.drop_contaminated(held, items).collect()} == {2, 3}
    assert decontamination.find_benchmark_items(empty, items).count() == 0
    assert decontamination.find_benchmark_items(docs, items.limit(0)).count() == 0


def test_license_wording(spark, docs, empty):
    cases = {
        "Licensed under the Apache License, Version 2.0.": ("", "apache-2.0"),
        "Licensed under the Apache Software License 2.0": ("", ""),
        "Copyright (c) 2020 Some One. ALL rights\nreserved! all rights reserved": ("reserved", "copyright,reserved"),
        "GNU General Public License, version 3; CC-BY": ("cc-by,gpl", "cc-by,gpl,gpl-3.0"),
        "Released under the terms of the MIT License": ("", "mit"),
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in licenses.scan_licenses(rows).collect()}
    assert [(found[i]["base_labels"], found[i]["labels"]) for i in range(len(cases))] == list(cases.values())
    assert (found[2]["n_base"], found[2]["first_word"], found[2]["last_word"], found[2]["n_words"]) == (2, 5, 8, 11)
    assert licenses.scan_licenses(docs).count() == docs.count() and licenses.scan_licenses(empty).count() == 0
    with pytest.raises(ValueError):
        licenses.Automaton("<<beginOptional>>never closed")


def test_changed_licenses_lose_their_label():
    scanner = licenses.Scanner(licenses.PHRASES, licenses.TEMPLATES)

    def labels(text):
        return scanner.scan(text)[5]

    for label, extra in (("mit", " but not for evil"), ("bsd", " All advertising must name the authors.")):
        (template,) = (form for form in licenses.TEMPLATES[label] if len(form) > 500)
        shorter = re.sub("<<beginOptional>>[^<]*<<endOptional>>", "", template)
        for text in (template, shorter):
            text = re.sub("<<var;[^>]*>>", "The Holders", re.sub("<<(begin|end)Optional>>", "", text))
            assert labels(f"x {text}. y") == f"{label},{label}-opening"
            middle = text.index(".", len(text) // 3) + 1
            assert labels(text[:middle] + extra + text[middle:]) == f"{label}-opening"
            assert labels(text.rsplit(" ", 1)[0]) == f"{label}-opening"


def test_lines_that_share_a_place_in_the_index(spark):
    # Made-up hashes: three lines at one place, held by 3, 2 and 4 documents.
    held = [(7, mark, doc) for mark, docs in ((1, 3), (2, 2), (3, 4)) for doc in range(docs)] + [(8, 1, 0)]
    lines = spark.createDataFrame(held, "place long, mark long, doc_id long")
    index = line_dedup.line_index(lines, 1).toPandas()
    assert np.frombuffer(index["counts"][0], "<u4").sum() == len(held)
    lost = line_dedup.repeated(lines.toPandas(), index, 3)
    assert sorted(zip(lost["mark"], lost["doc_id"])) == [(1, 0), (1, 1), (3, 0), (3, 1), (3, 2)]


def test_similarities_that_sketches_would_overlook_are_refused(docs):
    with pytest.raises(ValueError):
        similar_documents.near_duplicates(docs, percent=30)
