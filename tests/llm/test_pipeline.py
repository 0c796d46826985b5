"""The stages on small documents with odd rows and an extra column."""

import os

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path, sf0001):
    source = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).selectExpr("*", "'x' AS text_2")
    odd = spark.createDataFrame([(9001, None, None, None, None, "x"), (9002, "12 34", "en", "s", 5, "x")], source.schema)
    source.unionByName(odd).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(os.path.join(sf0001, "benchmark.parquet")).write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, sizes = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        kept.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        sizes.append(docs.count())
    assert source.count() >= sizes[0] > 0.98 * source.count()
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.7 * sizes[0]
    out = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert len(out) == sizes[-1] and out.round_trip.all() and (out.n_tokens > 0).all()
