"""The staged pipeline on the smallest tables."""

import corpus_pipeline


def test_stages_pass_documents_on(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    kept = {row["doc_id"] for row in packed.select("doc_id").distinct().collect()}
    assert 0.8 * docs.count() < len(kept) < docs.count()
    assert all(callable(stage) for _, stage in corpus_pipeline.STAGES)
