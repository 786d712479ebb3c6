"""The pipeline's stages on the given documents and on odd rows."""

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents


def test_stages_keep_columns_and_take_effect(spark, sf0001):
    docs = spark.read.parquet(sf0001 + "/documents.parquet")
    columns, size = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns
    kept = docs.count()
    assert 0.4 * size < kept < size
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() == kept


def test_odd_rows(spark, sf0001):
    odd = documents(spark, [*ODD_TEXTS, *ODD_TEXTS])
    odd = odd.union(odd).union(odd.selectExpr("cast(null as long) doc_id", "text", "null", "null", "null"))
    for docs in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, docs, sf0001).collect()
