"""Jobs over a folder of corpus tables: documents, labels, embeddings and pages."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstream.llm import (
    backoff, decontamination, language_id, main_text, mixing, near_duplicates, neighbours, personal_data, pieces, quality, resampling, toxicity,
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The merge model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _held_out() -> Column:
    """A quarter of the documents, chosen by id, from which no model learns."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document, learned from the languages of those not held out."""
    docs = _table(spark, sf_dir, "documents")
    found = language_id.predicted(docs, language_id.fitted(docs.where(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.quality_verdicts(_table(spark, sf_dir, "documents"))


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return near_duplicates.near_duplicates(_table(spark, sf_dir, "documents"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pieces.encoded(_table(spark, sf_dir, "documents"), tokenizer_file())


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mixing.mixed_documents(_table(spark, sf_dir, "documents"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of the four kinds, a digest of the base spans, and all spans as kind:start:end."""
    found = personal_data.personal_spans(_table(spark, sf_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(joined(F.filter("spans", lambda s: s["base"])), 256).alias("base_sha256"), joined("spans").alias("spans"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of those not held out; 0.3 or more counts as toxic."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    labelled = toxicity.labelled_texts(docs, _table(spark, sf_dir, "labels").where(~_held_out()))
    found = toxicity.scored(docs, toxicity.fitted(labelled))
    return found.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    pages = _table(spark, sf_dir, "pages")
    return main_text.main_texts(pages, main_text.fitted(pages))


def vector_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    return neighbours.nearest_neighbours(_table(spark, sf_dir, "embeddings"), F.expr("vec_id % 20 = 0"))


def document_fluency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model score of each document under counts from all of them."""
    return backoff.backoff_scores(_table(spark, sf_dir, "documents"))


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document in passages of the benchmark, and a digest of the items that they are from."""
    found = decontamination.passages(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents drawn for looking like the benchmark, with the weights and scores of all."""
    return resampling.resampled(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
