"""The corpus pipeline over a whole small table: what each stage keeps and returns."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).checkpoint()
        assert after.columns == docs.columns
        assert after.join(docs, "doc_id", "left_anti").count() == 0
        docs = after
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[1] > 0.8 * sizes[0] and sizes[3] == sizes[2]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == sizes[-1]
