"""Corpus jobs over a folder of tables; each takes (spark, sf_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from column_atlas.llm import (
    decontamination,
    filter_audit,
    language,
    licenses,
    line_dedup,
    packing,
    quality,
    similar_documents,
    token_files,
    toxicity,
    vectors,
)
from column_atlas.session import fresh_folder


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document by a model fitted on four fifths of the labelled ones."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    known = labels.where(_fold(5) != 0).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(docs.select("doc_id", "text"), toxicity.train(docs, known))
    return scored.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document by a model fitted on four fifths of the labelled ones; 0.3 and more is kept."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    known = labels.where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score(docs.select("doc_id", "text"), quality.train(docs, known))
    return scored.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document by centroids fitted on two thirds of them."""
    docs = _table(spark, sf_dir, "documents")
    model = language.train(docs.where(_fold(3) != 1).select("text", F.col("lang").alias("label")))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "rejected")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens, with their ids' checksums."""
    pieces = packing.pack(_table(spark, sf_dir, "documents"), _vocabulary(), end_id=1, length=2048)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "padded_length",
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License wording in every document."""
    return licenses.scan_licenses(_table(spark, sf_dir, "documents"))


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels."""
    return vectors.link_vectors(_table(spark, sf_dir, "embeddings"), near=0.93)


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines dropped from every document, and the checksum of what stays."""
    kept = line_dedup.drop_repeated_lines(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    text = F.coalesce(F.col("text"), F.lit(""))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return decontamination.find_benchmark_items(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return similar_documents.near_duplicates(_table(spark, sf_dir, "documents"))


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids to ORC files and describe what the files hold."""
    path = fresh_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, sf_dir, "documents"), path, _vocabulary(), end_id=0)
    found = token_files.read_token_files(spark, path)
    return found.select("doc_id", "start", "n_tokens", token_files.ids_crc32("ids").alias("ids_crc32"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each of five filters removes at every step of every order, for each source."""
    return filter_audit.audit_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))
