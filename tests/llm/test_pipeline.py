"""The corpus pipeline, stage by stage, on the small corpus."""

from pyspark.sql import functions as F

import corpus_pipeline
from wardstream.llm.near_duplicates import near_duplicates


def test_stages_keep_the_columns_and_take_effect(spark, docs, texts):
    # Columns whose names the stages use inside must come through unchanged.
    docs = docs.withColumns({"times": F.lit("kept"), "copy": F.lit("as is"), "doc": F.col("doc_id")})
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_before, docs = docs, stage(spark, docs, "")
        if name != "tokens":
            assert docs.schema.names == docs_before.schema.names
            assert docs.where("times != 'kept' or copy != 'as is' or doc != doc_id or spans != 'd'").count() == 0
        seen[name] = {r["doc_id"] for r in docs.collect()}
    assert not seen["quality rules"] & {300, 301, 302, 303, 308}
    assert set(range(60)) <= seen["quality rules"]
    assert seen["near duplicates"] == set(range(60)) | (seen["quality rules"] & set(range(300, 310)))
    assert seen["tokens"] == seen["source mix"] <= seen["personal data"] == seen["near duplicates"]


def test_near_duplicates_share_runs_of_five_words(spark):
    # One of 44 words differs: the texts share 37 of 45 runs of four words, and 35 of 45 runs of five.
    words = [f"w{k}" for k in range(44)]
    changed = [*words[:20], "changed", *words[21:]]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert near_duplicates(docs).where("kept").count() == 1
    assert corpus_pipeline.keep_one_of_each(spark, docs, "").count() == 2


def test_an_empty_table_and_repeated_rows(spark, docs, nothing, tmp_path):
    nothing.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    once = docs.where("doc_id < 3")
    assert corpus_pipeline.keep_one_of_each(spark, once.union(once), "").count() == 3
    assert corpus_pipeline.mask_personal_data(spark, once.union(once), "").count() == 6
