"""Language of a text from a blended-spectrum kernel.

A text is the set of its character n-grams of one to four letters, word ends
included. The kernel of two texts is the number of n-grams that both hold, over
the geometric mean of the sizes of their sets. A bounded sample of labelled texts
gives the landmarks of a Nyström approximation and, in the space that it spans,
one kernel ridge regression for each language against the rest. Batches of texts
are scored by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstream.llm.words import mixed

LONGEST = 4
#: n-grams are numbered by a hash of so many bits.
BITS = 20
#: Labelled texts per language that a model learns from, in order of a hash of their ids.
TRAINING_TEXTS = 400
LANDMARKS = 60
RIDGE = 0.01
UNKNOWN = "und"
ROWS = 128


def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


class NGrams:
    """Finds the n-grams of whole texts."""

    def __init__(self):
        self.letter = _letters()

    def __call__(self, text: str | None) -> np.ndarray:
        """Sorted numbers of the n-grams; none if the text is null or has no letter."""
        points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
        inside = self.letter[points]
        if not inside.any():
            return np.empty(0, np.int32)
        # Whatever lies between words counts as one gap.
        points = np.concatenate(([0], np.where(inside, points, 0), [0])).astype(np.uint64)
        points = points[np.concatenate(([True], (points[1:] != 0) | (points[:-1] != 0)))]
        seen, grams = np.zeros(1 << BITS, bool), np.zeros(len(points), np.uint64)
        for size in range(1, min(LONGEST, len(points)) + 1):
            grams = mixed(grams[: len(points) - size + 1] + points[size - 1 :])
            seen[grams >> np.uint64(64 - BITS)] = True
        return np.flatnonzero(seen).astype(np.int32)


class Model(NamedTuple):
    languages: list[str]
    columns: np.ndarray  # place of each n-gram among those of the landmarks, or -1
    landmarks: np.ndarray  # presence of n-grams, a column for each landmark, over the root of its size
    weights: np.ndarray  # from kernel values with the landmarks to a value for each language


def _kernel(sets: list[np.ndarray], columns: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    present = np.zeros((len(sets), len(landmarks)), np.float32)
    for k, s in enumerate(sets):
        at = columns[s]
        present[k, at[at >= 0]] = 1 / np.sqrt(max(len(s), 1))
    return present @ landmarks


def trained(sets: list[np.ndarray], languages: list[str]) -> Model:
    """Fit a model to n-gram sets and their languages; without any, it knows `und` alone."""
    if not sets:
        return Model([UNKNOWN], np.full(1 << BITS, -1, np.int32), np.zeros((1, 1), np.float32), np.zeros((1, 1), np.float32))
    names = sorted(set(languages))
    own = np.array([names.index(x) for x in languages])
    chosen = [sets[k] for n in range(len(names)) for k in np.flatnonzero(own == n)[:LANDMARKS]]
    known = np.unique(np.concatenate(chosen))
    columns = np.full(1 << BITS, -1, np.int32)
    columns[known] = np.arange(len(known))
    landmarks = np.zeros((len(known), len(chosen)), np.float32)
    for k, s in enumerate(chosen):
        landmarks[columns[s], k] = 1 / np.sqrt(len(s))
    values, vectors = np.linalg.eigh(_kernel(chosen, columns, landmarks).astype(float))
    good = values > 1e-6 * values[-1]
    spanned = vectors[:, good] / np.sqrt(values[good])
    features = _kernel(sets, columns, landmarks) @ spanned
    targets = np.where(own[:, None] == np.arange(len(names)), 1.0, -1.0)
    shares = 1 / np.bincount(own)[own]  # each language weighs the same
    solved = np.linalg.solve((features * shares[:, None]).T @ features + RIDGE * np.eye(features.shape[1]) / len(names), (features * shares[:, None]).T @ targets)
    return Model(names, columns, landmarks, (spanned @ solved).astype(np.float32))


def fitted(labelled: DataFrame, most: int = TRAINING_TEXTS) -> Model:
    """Learn from `most` texts of each language at most; rows (doc_id, text, lang) without text or lang don't count."""
    known = labelled.where("lang is not null and text is not null")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = known.select("doc_id", "lang").withColumn("rank", rank).where(F.col("rank") <= most)

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = NGrams()
        for batch in batches:
            for text, lang, rank in zip(batch["text"], batch["lang"], batch["rank"], strict=True):
                yield pd.DataFrame({"lang": [lang], "rank": [rank], "grams": [found(text).tobytes()]})

    rows = known.select("doc_id", "text").join(F.broadcast(picked), "doc_id").mapInPandas(grams, "lang string, rank int, grams binary").toPandas()
    rows = rows[rows["grams"].str.len() > 0].sort_values(["lang", "rank"])
    return trained([np.frombuffer(g, np.int32) for g in rows["grams"]], rows["lang"].tolist())


def predicted(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of each whole text.

    A text that is null or has no letter gets `und` and 0. Equal texts get equal
    results. Columns besides doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, own = NGrams(), shared.value
        for batch in batches:
            for k in range(0, len(batch), ROWS):
                part = batch.iloc[k : k + ROWS]
                sets = [found(t) for t in part["text"]]
                values = _kernel(sets, own.columns, own.landmarks) @ own.weights
                some = np.array([len(s) > 0 for s in sets])
                best = np.array(own.languages, object)[values.argmax(axis=1)]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"], "lang_pred": np.where(some, best, UNKNOWN),
                    "score": np.where(some, np.clip((values.max(axis=1) + 1) / 2, 0, 1), 0.0).astype(float)})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, lang_pred string, score double")
