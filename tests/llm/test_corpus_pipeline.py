"""The corpus pipeline over rows with nulls, repeats and further columns."""

import corpus_pipeline
from releasewatch.session import staged


def test_stages_keep_columns_and_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = staged(stage(spark, docs, odd), "test-stage")
        assert after.columns == docs.columns, name
        kept = after.count()
        assert 0.6 * before < kept <= before, name
        docs, before = after, kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == \
        {r.doc_id for r in docs.select("doc_id").distinct().collect()}
