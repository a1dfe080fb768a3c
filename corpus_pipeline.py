"""Prepare the documents table for training: filter, deduplicate, mask, mix and tokenize.

Each stage takes (spark, docs, sf_dir) and works on what the stage before it kept.
run() writes every stage's result to the shared folder in spark.checkpoint.dir and
reads it again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstream.llm.mixing import mixed_documents
from wardstream.llm.near_duplicates import near_duplicates
from wardstream.llm.personal_data import masked
from wardstream.llm.pieces import encoded
from wardstream.llm.quality import quality_verdicts
from wardstream.llm.queries import tokenizer_file
from wardstream.llm.storage import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the quality rules reject, null and empty ones among them. Repeated rows share one verdict."""
    return docs.join(quality_verdicts(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id in each group of near duplicates, by runs of five words.

    Null and empty texts resemble nothing and stay. Of rows that repeat a doc_id, one stays.
    """
    kept = docs.join(near_duplicates(docs, words=5).where("kept").select("doc_id"), "doc_id", "left_semi")
    return kept.dropDuplicates(["doc_id"]).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in place of each span. Every row stays, null and empty texts unchanged."""
    return masked(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat each document as often as the mix takes it, to the nearest whole number; untaken ones go, empty ones too."""
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    copies = mixed_documents(docs).where("size > 0").select(F.explode(F.array_repeat("doc_id", times)).alias("doc_id"))
    return docs.join(copies, "doc_id").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, ids, n_tokens and restored of each text; a row for every copy."""
    return encoded(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in sf_dir."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
