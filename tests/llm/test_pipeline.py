"""The corpus pipeline as a whole, on real and on odd rows."""

import corpus_pipeline


def test_stages_pass_documents_on(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    seen = {r.doc_id for r in docs.collect()}
    columns = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tiny_dir)
        assert docs.dtypes == columns, name
    out = corpus_pipeline.run(spark, tiny_dir)
    rows = out.collect()
    assert {r.shard for r in rows} <= set(range(8)) and {r.doc_id for r in rows} <= seen
    assert len({r.doc_id for r in rows}) > len(seen) / 4


def test_odd_tables(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
