"""Language-model scores of documents by stupid backoff.

Counts come from all words of all documents. A pair of neighbouring words scores the
share of the pair among all pairs that begin alike, or for a pair in one document
alone a fixed part of the second word's own share. The pairs of each document join a
table of pair counts and one of word counts, both partitioned by their keys, and
their logarithms add up to its score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstream.llm.storage import stored
from wardstream.llm.words import hashed_words, in_slices

#: Words whose counts are broadcast, so that none of them fills a task; the others join a partitioned table.
BITS = 19
COMMON_WORDS = (1 << BITS) - 1
#: Set in the code of every word that isn't common. Common words are numbered from 1, and the start of a text is 0.
RARE = np.uint64(1 << 63)
BACKOFF = 0.4
#: Pairs in fewer documents back off.
LEAST_TEXTS = 2


def _word_counts(docs: DataFrame) -> DataFrame:
    """word (its hash, marked as RARE) and how often it occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in in_slices(batch["text"].tolist(), 1 << 21):
                words, counts = np.unique(hashed_words(part)[0] | RARE, return_counts=True)
                yield pd.DataFrame({"word": words.view(np.int64), "n": counts})

    return docs.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _pairs(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """doc_id, first, second and n: how often each pair of neighbours occurs in a document.

    `common` holds the common words by falling frequency. Two of them share `first`
    and leave `second` 0; with the order of the columns, that makes most rows small on disk.
    """
    order = np.argsort(common)
    known = docs.sparkSession.sparkContext.broadcast((common[order], order + 1))

    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, (sorted_words, numbers) = batch["doc_id"].to_numpy(), known.value
            for first, part in in_slices(batch["text"].tolist()):
                hashes, begins = hashed_words(part)
                if not len(hashes):
                    continue
                distinct, words = np.unique(hashes | RARE, return_inverse=True)
                at = np.minimum(np.searchsorted(sorted_words, distinct), len(sorted_words) - 1)
                codes = np.append(np.where(sorted_words[at] == distinct, numbers[at], distinct.view(np.int64)), 0)
                size = len(codes)
                before = np.concatenate(([size - 1], words[:-1]))
                before[begins[:-1][begins[:-1] < begins[1:]]] = size - 1
                text = np.repeat(np.arange(len(part)), np.diff(begins))
                pairs, n = np.unique((text * size + before) * size + words, return_counts=True)
                rest, words = np.divmod(pairs, size)
                text, before = np.divmod(rest, size)
                a, b = codes[before], codes[words]
                both = (a >= 0) & (b >= 0)
                yield pd.DataFrame({"second": np.where(both, 0, b), "n": n, "doc_id": ids[first + text], "first": np.where(both, a << BITS | b, a)})

    return docs.select("doc_id", "text").mapInPandas(pair, "second long, n int, doc_id long, first long")


def backoff_scores(docs: DataFrame, most: int = COMMON_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, log_score (summed over its words) and mean_log_score.

    Words are lower-cased, and each has its own count, however rare. A null text, or
    one without words, has no words, score 0 and a null mean. Equal texts have equal
    scores; columns besides doc_id and text are ignored. The counts of the `most`
    most frequent words are broadcast, which doesn't change the scores.
    """
    spark = docs.sparkSession
    counts = stored(_word_counts(docs))
    total = max(counts.agg(F.sum("n")).first()[0] or 0, 1)
    common = counts.orderBy(F.desc("n"), "word").limit(min(most, COMMON_WORDS)).toArrow()
    table = pa.table({"word": np.arange(len(common) + 1), "common": np.log(np.append(max(docs.count(), 1), common["n"].to_numpy()))})

    # The pairs and their counts read the same exchange, so it carries doc_id for both.
    pairs = _pairs(docs, common["word"].to_numpy().view(np.uint64)).where("doc_id is not null and first is not null and second is not null").repartition("first", "second")
    together = pairs.groupBy("first", "second").agg(F.sum("n").alias("seen"), F.count("doc_id").alias("texts")).where(F.col("texts") >= LEAST_TEXTS)
    # A score is the pair's count over the first word's, or a fixed part of the second word's share: either way it takes one word's count.
    found, packed = F.col("together").isNotNull(), F.col("second") == 0
    first = F.when(packed, F.shiftright("first", BITS)).otherwise(F.col("first"))
    second = F.when(packed, F.col("first").bitwiseAND((1 << BITS) - 1)).otherwise(F.col("second"))
    scored = (
        pairs.join(together.select("first", "second", F.log("seen").alias("together")).hint("shuffle_hash"), ["first", "second"], "left")
        .select("doc_id", "n", F.coalesce("together", F.lit(math.log(BACKOFF / total))).alias("score"),
                F.when(found, -F.col("n")).otherwise(F.col("n")).alias("times"), F.when(found, first).otherwise(second).alias("word"))
        .join(F.broadcast(spark.createDataFrame(table)), "word", "left")
        .groupBy("doc_id", F.when(F.col("word") < 0, F.col("word")).alias("rare")).agg(
            F.sum("n").alias("n_words"), F.sum(F.col("n") * F.col("score") + F.col("times") * F.coalesce("common", F.lit(0.0))).alias("score"), F.sum(F.when(F.col("word") < 0, F.col("times"))).alias("times")))
    # Rows without a rare word are spread by document; their keys aren't negative and so match no word.
    # Words seen once add log 1, which is nothing.
    spread = scored.withColumn("word", F.coalesce("rare", F.shiftrightunsigned(F.xxhash64("doc_id"), 1)))
    summed = spread.join(counts.where("n > 1"), "word", "left").groupBy("doc_id").agg(
        F.sum("n_words").alias("n_words"), F.sum(F.col("score") + F.coalesce(F.col("times") * F.log("n"), F.lit(0.0))).alias("log_score"))
    return docs.select("doc_id").join(summed, "doc_id", "left").select(
        "doc_id", F.coalesce("n_words", F.lit(0)).alias("n_words"), F.coalesce("log_score", F.lit(0.0)).alias("log_score"),
        (F.col("log_score") / F.col("n_words")).alias("mean_log_score"))
