"""Toxicity of texts, with disguised words restored first.

Writers hide words behind digits and symbols, spaces between letters, and repeated
letters. Each disguised word spans a lattice of letters that it may stand for, and
a Viterbi search under a character language model finds the likeliest reading.
The words of the restored text are then looked up among those that labelled texts
show to be toxic.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstream.llm.storage import stored

#: Letters that a character may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
WORD = re.compile(r"[^\W\d_]+")
#: A sign three times in a row or more.
THRICE = re.compile(r"([^\s\d])\1\1+")
#: Letters around or before digits or symbols, and letters parted by single separators.
MIXED = re.compile(
    r"(?<![^\W_])(?:[^\W_]{0,24}[0-9@$!|+]{1,3}(?=[^\W\d_])[^\W_]{1,24}(?:[0-9@$!|+]{1,3}[^\W_]{1,24})*[@$!|+]{0,3}"
    r"|[^\W\d_][^\W_]{0,24}?[0-9@$!|+]{1,4}(?![^\W_]))")
SPACED = re.compile(r"(?<![^\W_])(?:[^\W_]([ .*_-])(?=[^\W_](?![^\W_]))){2,24}[^\W_](?![^\W_])")
LONGEST = 40
#: Words that teach the language model, and those considered as signs of toxicity.
MODEL_WORDS, SIGNS = 50_000, 2_000


class Spelling:
    """A character model of three letters at a time, and the readings that it prefers."""

    def __init__(self, words: Iterable[tuple[str, int]]):
        self.seen, self.before, self.counts = Counter(), Counter(), dict(words)
        self.total = sum(self.counts.values()) + 1
        for word, count in self.counts.items():
            padded = f"  {word} "
            for k in range(len(word) + 1):
                self.seen[padded[k : k + 3]] += count
                self.before[padded[k : k + 2]] += count
        self.restored = lru_cache(1 << 16)(self._restored)

    def cost(self, before: str, letter: str) -> float:
        return -log((self.seen[before + letter] + 0.05) / (self.before[before] + 2.0))

    def _restored(self, word: str) -> str:
        """The likeliest reading of a disguised word without its separators.

        Digits and symbols at its end may be letters, or a number or marks after the word.
        """
        best, ends = {"  ": (0.0, "")}, []
        at, last = 0, len(word.rstrip("".join(STANDS_FOR)))
        for char, run in groupby(word):
            if 0 < last <= at:
                ends += self._ended(best)
            size = sum(1 for _ in run)
            at += size
            # A run of one character may stand for one letter or a double one.
            lengths = range(1, min(size, 2) + 1)
            after: dict[str, tuple[float, str]] = {}
            for before, (cost, text) in best.items():
                for letter in STANDS_FOR.get(char, char):
                    state, total = before, cost
                    for n in lengths:
                        total, state = total + self.cost(state, letter), state[1] + letter
                        if state not in after or total < after[state][0]:
                            after[state] = (total, text + n * letter)
            best = after
        return min(ends + self._ended(best))[1]

    def _ended(self, best: dict[str, tuple[float, str]]) -> list[tuple[float, str]]:
        return [(cost + self.cost(state, " "), text) for state, (cost, text) in best.items()]

    def parted(self, letters: str) -> tuple[str, ...]:
        """The likeliest words of letters written apart, where any gap may end a word."""
        best = [(0.0, ())]
        for end in range(1, len(letters) + 1):
            ways = []
            for start, (cost, words) in enumerate(best):
                word = self.restored(letters[start:end])
                # An unknown word counts as seen once, and less likely with each letter.
                own = log(self.total / self.counts[word]) if word in self.counts else log(self.total) + len(word)
                ways.append((cost + own, (*words, word)))
            best.append(min(ways))
        return best[-1][1]

    def words(self, text: str) -> set[str]:
        """The distinct words of a text in lower case, and the readings of disguised ones."""
        text = text.lower()
        found = set(WORD.findall(text))
        if THRICE.search(text):
            # Two of a letter are as good as many, so that no disguise is too long.
            found.update(self.restored(THRICE.sub(r"\1\1", word)) for word in [w for w in found if THRICE.search(w)])
            text = THRICE.sub(r"\1\1", text)
        for m in MIXED.finditer(text):
            if len(m[0]) <= LONGEST:
                found.add(self.restored(m[0]))
        for m in SPACED.finditer(text):
            found.update(self.parted(re.sub(r"[ .*_-]", "", m[0])))
        return found


def chosen_signs(held: DataFrame, counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Signs of toxicity, with the share of texts holding each that are toxic.

    ``counts`` has the toxic and clean texts of each considered word, in the order of toxic
    texts less three times the clean ones; ``held`` has the considered words of toxic texts in
    that order, and the number n of texts with the same ones. A word is a sign if it marks three texts
    that no earlier sign marks, or six that no single earlier sign accounts for; words that merely
    stand beside a sign, as in copies of one text, do neither.

    Each round counts, over all texts, how many a word marks alone at least and at most while
    earlier words are open. That settles most words at once, and the first open one always.
    """
    place = {word: k for k, word in enumerate(counts)}
    pairs = held.select("n", F.posexplode("words").alias("at", "word"), "words").select("n", "word", F.explode(F.slice("words", F.lit(1), F.col("at"))).alias("earlier"))
    own = held.sparkSession.createDataFrame([(w, n) for w, (n, _) in counts.items()], "word string, own long")
    beside = defaultdict(list)
    shared = pairs.groupBy("word", "earlier").agg(F.sum("n").alias("both")).join(F.broadcast(own), "word").where("both >= 0.8 * own")
    for r in shared.select("word", "earlier").collect():
        beside[r["word"]].append(r["earlier"])
    signs, dropped, left = [], [], list(counts)
    while left:
        open_words = F.array_except("words", _words(dropped))
        first = F.array_position(F.transform(open_words, lambda w: F.array_contains(_words(signs), w)), True).cast("int")
        reached = F.when(first > 0, F.slice(open_words, F.lit(1), first)).otherwise(open_words)
        marked = held.select("n", F.posexplode(reached).alias("at", "word")).groupBy("word").agg(
            F.sum(F.when(F.col("at") == 0, F.col("n")).otherwise(0)).alias("least"), F.sum("n").alias("most"))
        alone = {r["word"]: (r["least"], r["most"]) for r in marked.collect()}
        taken, gone, still = set(signs), set(dropped), []
        for word in left:
            (least, most), (toxic, clean) = alone.get(word, (0, 0)), counts[word]
            apart = toxic - 3 * clean >= 6 and not taken.intersection(beside[word])
            if least >= 3 or apart and gone.issuperset(beside[word]):
                taken.add(word)
            elif most < 3 and not apart:
                gone.add(word)
            else:
                still.append(word)
        signs, dropped, left = sorted(taken, key=place.get), sorted(gone, key=place.get), still
    return {w: counts[w][0] / (sum(counts[w]) + 0.5) for w in signs}


def _words(words: Iterable[str]) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


class Model:
    """Signs of toxicity, the share of toxic texts among those without any, and the spelling model."""

    def __init__(self, signs: dict[str, float], rest: float, words: list[tuple[str, int]]):
        self.signs, self.rest, self.spelling_words = signs, rest, words

    def scorer(self):
        spelling, signs = Spelling(self.spelling_words), self.signs

        def score(text: str | None) -> float:
            clean = 1 - self.rest
            for sign in signs.keys() & spelling.words(text or ""):
                clean *= 1 - signs[sign]
            return 1 - clean

        return score


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, text, text_id and toxic of all labelled documents.

    Labels grow with the documents, so both are sorted at any size and no label table is broadcast.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    return texts.join(labels.where("toxic is not null").select("doc_id", "toxic").hint("merge"), "doc_id")


def fitted(labelled: DataFrame) -> Model:
    """Learn from all rows (doc_id, text, toxic) whose label isn't null. Equal texts count once.

    With the text_id of labelled_texts, equal texts are found without moving the texts themselves.
    """
    if "text_id" not in labelled.columns:
        labelled = labelled.withColumn("text_id", F.xxhash64("text"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
    texts = stored(labelled.where("toxic is not null and text is not null").groupBy("text_id").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")))
    total = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    rows = stored(labelled.select("doc_id", words.alias("words")).join(texts.select("doc_id", "toxic"), "doc_id"))
    counts = stored(rows.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("toxic").cast("long").alias("toxic"), F.sum(1 - F.col("toxic")).cast("long").alias("clean")).where("toxic + clean > 1"))
    common = [(r["word"], r["n"]) for r in counts.select("word", (F.col("toxic") + F.col("clean")).alias("n")).orderBy(F.desc("n"), "word").limit(MODEL_WORDS).collect()]
    signs = counts.where("toxic >= 3 and toxic - 3 * clean >= 3").orderBy(F.col("clean") * 3 - F.col("toxic"), "word").limit(SIGNS).collect()
    considered = {r["word"]: (r["toxic"], r["clean"]) for r in signs}
    held = stored(rows.where("toxic = 1").groupBy(F.array_intersect(_words(considered), "words").alias("words")).agg(F.count("*").alias("n")))
    found = chosen_signs(held, considered)
    of, without = held.agg(F.sum("n"), F.sum(F.when(F.arrays_overlap("words", _words(found)), 0).otherwise(F.col("n")))).first()
    missed = (without or 0) / (of or 1) * total.get(1, 0)
    return Model(found, min((missed + 1) / (missed + total.get(0, 0) + 20), 0.25), common)


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1) of each whole text; a null or empty text scores as one without signs.

    Equal texts get equal scores; columns besides doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value.scorer()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [own(t) for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")
