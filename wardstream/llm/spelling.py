"""Words that differ by one letter from a far more frequent one, grouped under it.

Pairs of near words are found by pivotal grams. A word's prefix is its three rarest
bigrams, and its pivots are two of them that don't overlap, chosen to be rarest
together. One edit leaves the left pivot and all before it as they are, or the right
pivot and all behind it. So a word looks up both among the prefix bigrams of the words
whose length differs by one at most, and candidates are compared letter by letter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from math import ceil, log2, log10

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstream.llm.storage import stored

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How many times as frequent as a word its form must be.
RATIO = 10
#: Bigrams that one edit can change, and one more.
PREFIX = 3
PIVOTS = 2
#: Distinct words that a task counts before it passes their counts on.
HELD_WORDS = 1 << 18


def counted_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """word and n, its occurrences in all texts: runs of the letters A to Z and \u00c0 to \u00ff, A to Z in lower case.

    Words with fewer letters or occurrences are left out, null texts have none, and
    repeated rows count as often as they occur.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        word = re.compile(f"[a-z\u00c0-\u00ff]{{{least_letters},}}")
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                # bytes.lower() changes A to Z alone.
                counts.update(word.findall(text.encode().lower().decode()))
                if len(counts) > HELD_WORDS:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts.clear()
        yield pd.DataFrame(counts.items(), columns=["word", "n"]).astype({"word": object, "n": "int64"})

    found = docs.where("text is not null").select("text").mapInPandas(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def pivots(grams: list[tuple[int, int]]) -> list[int]:
    """Places of PIVOTS grams that don't overlap and are rarest together, from (place, rank by frequency) in order of place."""
    best: list[list[tuple[int, list[int]] | None]] = [[(0, [])] + [None] * PIVOTS]
    for k, (place, rank) in enumerate(grams):
        apart = next((j for j in range(k, 0, -1) if grams[j - 1][0] <= place - 2), 0)
        row = list(best[k])
        for m in range(1, PIVOTS + 1):
            if (before := best[apart][m - 1]) is not None:
                with_this = before[0] + rank, [*before[1], place]
                row[m] = with_this if row[m] is None else min(row[m], with_this)
        best.append(row)
    return best[-1][PIVOTS][1]


def _keys(words: DataFrame, ranks: dict[str, int]) -> DataFrame:
    """word, n, its letters and last, the rank that ends its prefix, once for each key: those it looks up, and those it is found by.

    letters has a bit for each letter that occurs an odd number of times. One edit changes two bits at most.
    """
    shared = words.sparkSession.sparkContext.broadcast(ranks)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            out = []
            for word, n in zip(batch["word"], batch["n"], strict=True):
                data, size = word.encode("latin-1"), len(word)
                letters = reduce(lambda bits, c: bits ^ 1 << c % 61, data, 0)
                found = [known[word[k : k + 2]] for k in range(size - 1)]
                last = sorted(found)[PREFIX - 1]
                # Every place of the last bigram belongs to the prefix, as an edit may change which comes first.
                prefix = [k for k, rank in enumerate(found) if rank <= last]
                left, right = pivots([(k, found[k]) for k in prefix])
                # Checksums of the word up to each place, and from each place on.
                heads = [*accumulate((data[k : k + 1] for k in range(size)), lambda x, c: zlib.crc32(c, x), initial=0)]
                tails = [*accumulate((data[k : k + 1] for k in reversed(range(size))), lambda x, c: zlib.crc32(c, x), initial=1)]
                up_to, on = (lambda k: heads[k + 2] << 21), (lambda k: tails[size - k] << 21 | 1 << 20)
                out += [(word, n, letters, last, True, x | m & 0xFFFFF) for x in (up_to(left), on(right)) for m in (size - 1, size, size + 1)]
                out += [(word, n, letters, last, False, x | size & 0xFFFFF) for k in prefix for x in (up_to(k), on(k))]
            yield pd.DataFrame(out, columns=["word", "n", "letters", "last", "looks_up", "key"]).astype({"looks_up": bool})

    return words.mapInPandas(index, "word string, n long, letters long, last long, looks_up boolean, key long")


def near_words(words: DataFrame) -> DataFrame:
    """word and near (n, word) of every two words (word, n) that one inserted, deleted or replaced letter tells apart, both ways round.

    Words are distinct, of the letters that counted_words() finds, and have four letters or more.
    """
    pairs = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda k: F.substring(F.col("word"), k, F.lit(2))))
    # 90 letters make 8,100 bigrams at most.
    counts = words.select(pairs.alias("gram")).groupBy("gram").count().orderBy("count", "gram").collect()
    keys = stored(_keys(words, {r["gram"]: k for k, r in enumerate(counts)}))
    looking = keys.where("looks_up").select("key", "word", "n", "letters", "last")
    there = keys.where("not looks_up").select("key", F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("letters").alias("other_letters"), F.col("last").alias("other_last"))
    # The word whose prefix ends first finds the other.
    found = looking.join(there, "key").where("last <= other_last and bit_count(letters ^ other_letters) <= 2 and word != other and levenshtein(word, other, 1) = 1")
    both = F.array(*(F.struct(F.col(a).alias("word"), F.struct(F.col(f"{b}n").alias("n"), F.col(c).alias("word")).alias("near")) for a, b, c in (("word", "other_", "other"), ("other", "", "word"))))
    return found.select(F.explode(both).alias("pair")).select("pair.*").distinct()


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """word, n, n_near, form, form_n and root of each row of words (word, n).

    n_near counts the words one edit away. form is the most frequent of them, ties to the
    smallest, if it occurs `ratio` (over 1) times as often as the word, else null. root is the last word
    that forms lead to, and the word itself if it has none. An empty table gives an empty one.
    """
    words = stored(words.select("word", "n"))
    best = F.min_by("near", F.struct(-F.col("near.n"), F.col("near.word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("form"))
    rows = stored(words.join(near, "word", "left").withColumn("form", F.when(F.col("form.n") >= ratio * F.col("n"), F.col("form"))))
    roots = rows.where("form is not null").select("word", F.col("form.word").alias("root"))
    # Each form is `ratio` times as frequent as the last, so chains are short; every step doubles what is followed.
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(ceil(log2(log10(most) / log10(ratio) + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return rows.join(roots, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("form.word").alias("form"), F.col("form.n").alias("form_n"), F.coalesce("root", "word").alias("root"))
