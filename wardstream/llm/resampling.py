"""Documents drawn by how much they look like a target corpus.

Features are all runs of one to three words, hashed into buckets. A bucket's gain
compares its share among the target's features with that among the documents'; a
document's weight is the sum of its features' gains, and random noise on top turns
a ranking by weight into a draw.

Newlines cut texts into lines. The corpus counts take each distinct line once and
multiply by its occurrences; runs of words that go across lines are added apart.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstream.llm.storage import stored
from wardstream.llm.words import MARKS, bounded_words, in_slices

BUCKETS = 10_000
FEATURE_WORDS = 3
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
#: Longest run of bytes that a checksum moves over by one table.
NEAR = 64


@lru_cache(1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Steps of the CRC-32 checksum: for one byte, over n zero bytes up to NEAR, and over 2 ** n of them.

    Moving a checksum over zero bytes is linear, so four lookups, one for each of its bytes, make a move.
    """
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = (byte >> np.uint32(1)) ^ np.where(byte & 1, np.uint32(0xEDB88320), np.uint32(0))
    moves = [np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)])]
    for _ in range(NEAR):
        moves.append((moves[-1] >> np.uint32(8)) ^ byte[moves[-1] & np.uint32(255)])
    doubled = [moves[1]]
    for _ in range(31):
        doubled.append(_moved(doubled[-1], doubled[-1][None], np.zeros((4, 256), np.int64)))
    return byte, np.stack(moves), np.stack(doubled)


def _moved(sums: np.ndarray, moves: np.ndarray, by: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce([moves[by, k, (sums >> np.uint32(8 * k)) & np.uint32(255)] for k in range(4)])


def _followed(sums: np.ndarray, more: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Checksums of byte strings with others appended: `more` are the checksums of these, `size` their lengths."""
    _, near, doubled = _tables()
    out = _moved(sums, near, np.minimum(size, NEAR))
    far = np.flatnonzero(size > NEAR)
    for bit in range(int(size.max(initial=0) - NEAR).bit_length() if len(far) else 0):
        some = far[(size[far] - NEAR) >> bit & 1 == 1]
        out[some] = _moved(out[some], doubled, np.full(len(some), bit))
    return out ^ more


def _word_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each word, all of them byte by byte; of long ones apart."""
    byte, size = _tables()[0], ends - starts
    order = np.argsort(-size, kind="stable")
    order = order[size[order] <= NEAR]
    left, at = np.searchsorted(-size[order], -np.arange(NEAR), "left"), starts[order]
    sums = np.full(len(order), 0xFFFFFFFF, np.uint32)
    for k in range(NEAR):
        n = left[k]
        if not n:
            break
        sums[:n] = (sums[:n] >> np.uint32(8)) ^ byte[(sums[:n] ^ data[at[:n] + k]) & np.uint32(255)]
    out = np.empty(len(size), np.uint32)
    out[order] = ~sums
    for k in np.flatnonzero(size > NEAR):
        out[k] = zlib.crc32(data[starts[k] : ends[k]])
    return out


def _features(words: tuple[np.ndarray, np.ndarray, np.ndarray], place: np.ndarray, text: np.ndarray, line: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length the buckets of all runs of words, and the text of each run.

    place numbers the words within all texts, text says whose they are. With `line`, only runs across lines count.
    """
    data, starts, ends = words
    own = _word_sums(data, starts, ends)
    size = ends - starts + 1
    spaced = _followed(np.full(len(own), zlib.crc32(b" "), np.uint32), own, size - 1)
    run = own
    for n in range(FEATURE_WORDS):
        last = len(own) - n
        if n:
            run = _followed(run[:last], spaced[n:], size[n:])
        whole = (text[:last] == text[n:]) & (place[n:] == place[:last] + n)
        if line is not None:
            whole &= line[:last] != line[n:]
        yield (run[whole] % np.uint32(BUCKETS)).astype(np.int64), text[:last][whole]


def _within(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All features of each text."""
    data, starts, ends, begins = bounded_words(texts, MARKS)
    return _features((data, starts, ends), np.arange(len(starts)), np.repeat(np.arange(len(texts)), np.diff(begins)))


def _across_lines(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features that go across the lines of a text. Only words close to the end of a line take part."""
    data, starts, ends, begins = bounded_words(texts, MARKS)
    line = np.cumsum(data == 10)[starts] if len(starts) else starts
    reach = FEATURE_WORDS - 1
    turn = np.flatnonzero(np.diff(line)) + 1
    near = np.unique(turn[:, None] + np.arange(-reach, reach))
    near = near[(near >= 0) & (near < len(starts))]
    return _features((data, starts[near], ends[near]), near, np.searchsorted(begins, near, "right") - 1, line[near])


def _counted(rows: DataFrame, features: Callable[[list[bytes]], Iterator[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """bucket and n: the features of all rows (text, times), each as often as its row counts. One row per task and bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS)
        for batch in batches:
            times = batch["times"].to_numpy()
            for first, part in in_slices(batch["text"].tolist()):
                for buckets, text in features(part):
                    total += np.bincount(buckets, times[first + text], BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total.astype(np.int64)})

    return rows.mapInPandas(count, "bucket int, n long")


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall in each bucket. Null texts have none."""
    texts = docs.where("text is not null").select("text")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("text")).groupBy("text").agg(F.count("*").alias("times"))
    rows = _counted(lines, _within).unionAll(_counted(texts.withColumn("times", F.lit(1)), _across_lines))
    out = np.zeros(BUCKETS, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the documents, each count raised by one."""
    own = (docs + 1.0) * (target.sum() + float(BUCKETS))
    return np.floor(1000 * np.log((target + 1.0) * (docs.sum() + float(BUCKETS)) / own)).astype(np.int64)


def weighed(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of each whole text."""

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = np.zeros((3, len(batch)), np.int64)
            for first, part in in_slices(batch["text"].tolist()):
                for n, (buckets, text) in enumerate(_within(part)):
                    found = np.bincount(text, minlength=len(part)), np.bincount(text, gain[buckets], len(part)).astype(np.int64)
                    out[0, first : first + len(part)] += found[0] * (n == 0)
                    out[1:, first : first + len(part)] += found
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": out[0], "n_features": out[1], "weight": out[2]})

    return docs.select("doc_id", "text").mapInPandas(weigh, "doc_id long, n_words long, n_features long, weight long")


def _noise() -> Column:
    """Gumbel noise in thousandths, drawn from a hash of the doc_id, so that reruns agree."""
    drawn = F.conv(F.substring(F.sha2(F.concat_ws("", F.lit(f"{SEED}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2.0**32)))


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score and rank.

    Of the documents with `least_words` words or more, `percent` in a hundred are drawn,
    those with the highest scores, ties to the smaller doc_id; rank numbers them from 1 and is
    null for all others. A null text, or one without words, has no features and weight 0.
    Repeated rows each count and get ranks of their own. An empty target makes rare features
    gain. Columns of docs besides doc_id and text, and of target besides text, are ignored.
    """
    rows = weighed(docs, gains(bucket_counts(docs), bucket_counts(target))).withColumn("score", F.col("weight") + _noise())
    # Ranges of the order are numbered once and stored, so each holds a part of the ranking and only their sizes are summed.
    order = [F.col("n_words") < least_words, F.col("score").desc(), F.col("doc_id")]
    rows = stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    sizes = rows.groupBy("part").agg(F.count("*").alias("size"), F.count_if(F.col("n_words") >= least_words).alias("long"))
    ahead = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    sizes = sizes.select("part", ahead.alias("ahead"), F.floor(F.sum("long").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    rank = F.col("ahead") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    ranked = rows.join(F.broadcast(sizes), "part").withColumn("rank", rank)
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")).alias("rank"))
