"""Quality rules: fixed limits first, then robust outliers per language and source.

Each text becomes a short vector of ratios. A minimum-covariance-determinant
estimate per language and source describes its ordinary texts; a text far from
it in Mahalanobis distance is rejected. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstream.llm.storage import stored

GAP = r"[\x20\x09-\x0D]+"
FEATURES = ("x0", "x1", "x2", "x3", "x4", "x5")
PAIRS = tuple(combinations_with_replacement(range(len(FEATURES)), 2))
#: Least standard deviation of each feature. Most ordinary texts hold no symbols or repeats at all.
LEAST_SPREAD = (0.05, 0.06, 0.12, 0.1, 0.05, 0.08)
#: A source's estimate counts this many average texts of its language besides its own.
LANGUAGE_TEXTS = 200
CORE_SHARE = 0.7
#: The innermost 70% of normal vectors with six numbers vary less than all, by this factor.
CORE_FACTOR = 1.43
STEPS = 3
#: Squared distance beyond which a text goes: the 0.9999 quantile of chi-square with six degrees of freedom.
FARTHEST = 27.86


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value worked out once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column, size: int = 5) -> Column:
    """Words inside windows of `size` words that occur twice or more."""

    def windows(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - size), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(size))))

    def covered(p: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.size(p) - 1),
            F.lit(0),
            lambda n, k: n + F.coalesce(F.least(F.lit(size), F.get(p, k + 1) - F.get(p, k)), F.lit(size)),
        )

    def places(s: Column) -> Column:
        twice = F.filter(
            F.sequence(F.lit(0), F.size(s) - 1),
            lambda k: (F.get(s, k)["g"] == F.get(s, k - 1)["g"]) | (F.get(s, k)["g"] == F.get(s, k + 1)["g"]),
        )
        return F.sort_array(F.transform(twice, lambda k: F.get(s, k)["i"]))

    def count(g: Column) -> Column:
        in_order = F.sort_array(F.transform(g, lambda x, i: F.struct(x.alias("g"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(_let(_let(in_order, places), covered))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < size, 0).otherwise(_let(_let(hashes, windows), count))


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of each whole text; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return docs.select(
        "doc_id", "lang", "source",
        _let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        )).alias("w"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.regexp_count(text, F.lit(r"[.,;:!?]")).cast("long").alias("n_marks"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _let(lines, F.size).cast("long").alias("n_lines"),
    ).select("*", "w.*").drop("w")


def _features() -> list[Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [
        F.log(chars / words),
        F.sqrt(F.col("n_symbols") / chars),
        F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
        F.sqrt(F.col("n_repeat_words") / words),
        F.sqrt(F.col("n_upper") / chars),
        F.sqrt(F.col("n_marks") / words),
    ]


def _chances() -> list[Column]:
    """Variance of each feature that chance alone gives a text of this length.

    The root of a share counted over n things varies by 1 / 4n, and the logarithm of a mean
    word length by about 0.3 / n. Ordinary texts hold no symbols, so chance adds none.
    """
    words, chars, lines = (F.greatest(c, F.lit(1)) for c in ("n_words", "word_chars", "n_lines"))
    return [0.3 / words, F.lit(0.0), 0.25 / lines, 0.25 / words, 0.25 / chars, 0.25 / words]


def _start(rows: DataFrame) -> DataFrame:
    """The first shape, per language: medians, and spreads from the median distance to them."""
    centre = stored(rows.groupBy("language").agg(*(F.percentile_approx(x, 0.5, 1000).alias(f"m{i}") for i, x in enumerate(FEATURES))))
    spread = rows.join(centre, "language").groupBy("language", *centre.columns[1:]).agg(*(
        F.percentile_approx(F.abs(F.col(x) - F.col(f"m{i}")), 0.5, 1000).alias(f"s{i}") for i, x in enumerate(FEATURES)))
    return spread.select(
        "language", *centre.columns[1:],
        *(F.greatest((1.48 * F.col(f"s{i}")) ** 2, F.lit(least**2)).alias(f"b{i}") for i, least in enumerate(LEAST_SPREAD)),
        *(F.lit(float(i == j)).alias(f"l{j}{i}") for i, j in PAIRS))


def _shape(core: DataFrame) -> DataFrame:
    """Per group the mean and own variance of each feature, and the Cholesky factor of their correlations.

    Each group's sums take in those of LANGUAGE_TEXTS average texts of its language, so that a
    small source leans on its language and a large one stands for itself, without a step between.
    """
    sums = core.groupBy("language", "group").agg(
        F.count("*").alias("n"),
        *(F.sum(x).alias(f"m{i}") for i, x in enumerate(FEATURES)),
        *(F.sum(f"v{i}").alias(f"v{i}") for i in range(len(FEATURES))),
        *(F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"c{j}{i}") for i, j in PAIRS))
    language = Window.partitionBy("language")
    found = sums.select("group", *(
        ((F.col(c) + LANGUAGE_TEXTS * F.sum(c).over(language) / F.sum("n").over(language)) / (F.col("n") + LANGUAGE_TEXTS)).alias(c)
        for c in sums.columns[3:]))
    found = found.withColumns({
        f"c{j}{i}": CORE_FACTOR * (F.col(f"c{j}{i}") - F.col(f"m{i}") * F.col(f"m{j}")) + (LEAST_SPREAD[i] ** 2 if i == j else 0.0)
        for i, j in PAIRS})
    for j in range(len(FEATURES)):
        least = F.lit(LEAST_SPREAD[j] ** 2) / F.col(f"c{j}{j}")
        rest = 1 - sum((F.col(f"l{j}{k}") ** 2 for k in range(j)), F.lit(0.0))
        found = found.withColumn(f"l{j}{j}", F.sqrt(F.greatest(rest, least)))
        found = found.withColumns({
            f"l{i}{j}": (F.col(f"c{i}{j}") / F.sqrt(F.col(f"c{i}{i}") * F.col(f"c{j}{j}"))
                         - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))) / F.col(f"l{j}{j}")
            for i in range(j + 1, len(FEATURES))
        })
    own = (F.greatest(F.col(f"c{i}{i}") - F.col(f"v{i}"), F.lit(least**2)).alias(f"b{i}") for i, least in enumerate(LEAST_SPREAD))
    return found.select("group", *(f"m{i}" for i in range(len(FEATURES))), *own, *(f"l{j}{i}" for i, j in PAIRS))


def _distances(rows: DataFrame, shape: DataFrame) -> DataFrame:
    """rows with `distance`, squared, from the shape of their group or language; null without one.

    Each feature is measured by its own variance and that of chance at the text's length.
    """
    placed = rows.join(shape, shape.columns[0], "left")
    for i, x in enumerate(FEATURES):
        ahead = sum((F.col(f"l{i}{k}") * F.col(f"z{k}") for k in range(i)), F.lit(0.0))
        placed = placed.withColumn(f"z{i}", ((F.col(x) - F.col(f"m{i}")) / F.sqrt(F.col(f"b{i}") + F.col(f"v{i}")) - ahead) / F.col(f"l{i}{i}"))
    square = sum((F.col(f"z{i}") ** 2 for i in range(len(FEATURES))), F.lit(0.0))
    return placed.select(*rows.columns, square.alias("distance"))


def quality_verdicts(docs: DataFrame, farthest: float = FARTHEST) -> DataFrame:
    """One row per document: its counts, base_failed, distance and kept.

    base_failed: fewer than 10 words, or more than a fifth of the words in repeated
    five-word windows. Other texts are kept unless `distance` exceeds `farthest`.
    Null languages and sources form groups of their own. A null or empty text fails.
    Repeated rows stay, equal texts of one group get equal verdicts, and other columns
    of docs are ignored.
    """
    language = F.xxhash64(F.coalesce("lang", F.lit("")), F.col("lang").isNull())
    counted = stored(text_counts(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"),
        language.alias("language"), F.xxhash64(language, F.coalesce("source", F.lit("")), F.col("source").isNull()).alias("group"),
        *(x.alias(n) for n, x in zip(FEATURES, _features(), strict=True)),
        *(x.alias(f"v{i}") for i, x in enumerate(_chances()))))
    judged = counted.where(~F.col("base_failed")).select("language", "group", *FEATURES, *(f"v{i}" for i in range(len(FEATURES))))
    # Stored shapes and edges have a known size, so Spark sends small ones to the texts instead of shuffling those.
    shape = stored(_start(judged))
    for _ in range(STEPS):
        placed = _distances(judged, shape)
        edge = stored(placed.groupBy("group").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("edge")))
        shape = stored(_shape(placed.join(edge, "group").where("distance <= edge")))
    return _distances(counted, shape).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= farthest)).alias("kept"), "distance")
