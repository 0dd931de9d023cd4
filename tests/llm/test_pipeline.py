"""The corpus pipeline over a small folder."""

import corpus_pipeline


def test_stages_shrink_the_corpus_and_keep_its_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[-1] > 0.5 * counts[0]
    assert corpus_pipeline.run(spark, small_dir).count() == counts[-1]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).where("n_tokens <> size(pieces)").count() == 0
