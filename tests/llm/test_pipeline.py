"""Every stage of the corpus pipeline takes odd rows and keeps the documents' columns."""

import corpus_pipeline
from tests.llm.rows import odd_rows


def test_stages_on_odd_rows(spark, tmp_path):
    rows = [(i, t, "en", None, None) for i, t in odd_rows(n=30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "the end the end")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        for given in (docs, docs.where("false")):
            kept = stage(spark, given, str(tmp_path))
            if number < len(corpus_pipeline.STAGES) - 1:
                assert kept.columns == docs.columns
            assert kept.count() <= given.count()
    assert "ids" in corpus_pipeline.run(spark, str(tmp_path)).columns
