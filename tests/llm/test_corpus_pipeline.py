"""The stages keep clean documents and all their columns, whatever these are called."""

import corpus_pipeline
from vigilqc.llm import decontaminate, ngram_join, pseudonyms
from vigilqc.llm.pieces import model_bytes, PieceModel


def test_run_keeps_each_clean_text_once(spark, scratch_dir):
    # Texts, labels and the benchmark item are made up for the test.
    rows = [(i, f"letter {i} tells of the {i * 7} birds that came to garden number {i} in the spring of that year", "a", "b", "c", 1) for i in range(20)]
    rows += [(40, rows[3][1], None, None, None, None), (41, "what is the tallest mountain on earth", "a", "b", "c", 2), (42, None, "a", "b", "c", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, contamination string, `meta.lang` string, __new string, kept_id int")
    docs.write.parquet(scratch_dir + "/documents.parquet")
    spark.createDataFrame([("q1", "What is the tallest mountain on earth")], "item_id string, text string").write.parquet(scratch_dir + "/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(scratch_dir + "/labels.parquet")
    found = {r["doc_id"]: r["token_ids"] for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert set(found) == {*range(20), 42}
    assert PieceModel(model_bytes()).decode(found[5]) == rows[5][1]
    for stage in (ngram_join.one_of_each_component, decontaminate.without_benchmark, pseudonyms.private_values_replaced):
        assert stage(spark, docs, scratch_dir).columns == docs.columns
