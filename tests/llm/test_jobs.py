"""The corpus jobs' own columns, compared with plain Python over whole tables."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from column_atlas.llm import jobs


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict:
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def test_checksums_of_what_line_dedup_keeps(spark, folder, texts):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").encode().lower()

    holders = {}
    for doc, text in texts.items():
        for line in {key(x) for x in text.split("\n")}:
            if len(line.decode()) >= 20:
                holders.setdefault(line, []).append(doc)
    want = set()
    for doc, text in texts.items():
        lines = text.split("\n")
        kept = [x for x in lines if len(holders.get(key(x), [])) < 3 or max(holders[key(x)]) == doc]
        want.add((doc, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    assert {tuple(r) for r in jobs.documents_without_repeated_lines(spark, folder).collect()} == want


def test_checksums_of_packed_pieces(spark, folder, texts):
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    ids = {doc: np.array(encode(text, add_special_tokens=False).ids + [1], "<u4") for doc, text in texts.items()}
    placed = dict.fromkeys(ids, 0)
    for piece in jobs.packed_pieces(spark, folder).orderBy("doc_id", "start").collect():
        own = ids[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (placed[piece["doc_id"]], len(own))
        placed[piece["doc_id"]] += piece["length"]
        assert piece["ids_crc32"] == zlib.crc32(own[piece["start"] : placed[piece["doc_id"]]].tobytes())
        assert piece["offset"] + piece["length"] <= 2048
    assert placed == {doc: len(own) for doc, own in ids.items()}


@pytest.mark.parametrize("job, limit", [(jobs.toxicity_scores, 0.5), (jobs.quality_scores, 0.3)])
def test_scores_say_which_documents_were_held_out(spark, folder, texts, job, limit):
    found = job(spark, folder).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(texts)
    for row in found:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= limit)
