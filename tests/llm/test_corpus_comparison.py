"""Benchmark passages, resampling and spelling variants, each against a plain reading of small tables."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from wardstream.llm import decontamination, resampling, spelling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return (text or "").encode().lower().decode()


def words(text):
    return WORD.findall(lower(text))


@pytest.fixture(scope="module")
def items(spark, texts):
    """Items with passages of the texts, short ones, one without an id and one without words; made up for the test."""
    cut = [" ".join(words(texts[k][1])[a:b]) for k, a, b in ((0, 5, 30), (1, 0, 12), (2, 40, 49), (3, 10, 20))]
    rows = [(1, cut[0].upper()), (2, cut[1]), (2, cut[0]), (10, cut[2]), (None, cut[3]), (4, "Two, words!"), (5, ""), (6, None), (7, "..."), (8, "emoji \U0001f600 \u6f22\u5b57")]
    return spark.createDataFrame(rows, "item_id long, text string")


def expected_passages(texts, items):
    out = {}
    for doc_id, text, *_ in texts:
        own, hit, found = words(text), set(), set()
        for item_id, passage in items:
            w = words(passage)
            size = min(10, len(w))
            windows = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if w else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.add(item_id)
        out[doc_id] = len(own), len(hit), sorted(str(x) for x in found - {None})
    return out


@pytest.mark.parametrize("part_bytes", [1 << 24, 150])
def test_passages_match_a_plain_search_in_one_scan_and_in_several(docs, texts, items, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    found = {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in decontamination.passages(docs, items).collect()}
    assert found == expected_passages(texts, items.collect())
    assert sum(n > 0 for _, n, _ in found.values()) > 5


def test_passages_are_cut_out_and_columns_stay(spark):
    # Made up for the test.
    item = "one two three four five six seven eight nine ten eleven"
    texts = [f"Before it.  {item.title()} -- after it, and much more text follows here to keep the document", item, "clean text", None]
    docs = spark.createDataFrame([(k, t, "r", "f") for k, t in enumerate(texts)] * 2, "doc_id long, text string, row string, found string")
    items = spark.createDataFrame([("a", item)], "item_id string, text string")
    left = decontamination.decontaminated(docs, items)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text or "", r.row) for r in left.collect()) == sorted([
        (0, "Before it. -- after it, and much more text follows here to keep the document", "r"), (2, "clean text", "r"), (3, "", "r")] * 2)


def test_nothing_is_found_without_items_or_documents(docs, texts, items, nothing):
    assert decontamination.passages(nothing, items).count() == 0
    assert {r.n_hit for r in decontamination.passages(docs, items.limit(0)).collect()} == {0}
    assert resampling.resampled(nothing, items).count() == 0
    assert spelling.spelling_variants(spelling.counted_words(nothing)).count() == 0


def features(own):
    return Counter(zlib.crc32(" ".join(own[k : k + n]).encode()) % resampling.BUCKETS for n in (1, 2, 3) for k in range(len(own) - n + 1))


def test_resampling_matches_plain_counts(spark, docs, texts, items):
    lines = [(400, "a b\nc\n\nd e f\n" * 9, None, None), (401, "x" * 70 + " " + "y" * 3000 + "\nz " * 30, None, None), (402, "\n", None, None)]
    rows = [*texts, *lines]
    extra = spark.createDataFrame([x[:2] for x in lines], "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in resampling.resampled(docs.unionByName(extra, allowMissingColumns=True), items, percent=30).collect()}
    own = {k: features(words(t)) for k, t, *_ in rows}
    seen, wanted = sum(own.values(), Counter()), sum((features(words(r.text)) for r in items.collect()), Counter())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (seen.total() + 10000) / ((seen[b] + 1) * (wanted.total() + 10000)))) for b in range(10000)]
    expected = {}
    for k, counts in own.items():
        h = int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] * n for b, n in counts.items())
        expected[k] = counts.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    long = [k for k, t, *_ in rows if len(words(t)) >= 20]
    drawn = sorted(long, key=lambda k: (-expected[k][2], k))[: 30 * len(long) // 100]
    ranks = {k: n for n, k in enumerate(drawn, 1)}
    assert found == {k: (*v, ranks.get(k)) for k, v in expected.items()}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :])


def test_spelling_variants_match_all_pairs(spark):
    # Words of few letters, so that many are near and share their bigrams; made up for the test.
    rng = random.Random(3)
    counts = {"".join(rng.choice("ab\u00e9") for _ in range(rng.randint(4, 7))): rng.choice([2, 3, 5, 40, 700, 9000]) for _ in range(250)}
    counts |= {"a" * 300: 2, "a" * 299: 30, "b" + "a" * 299: 400, "stationary": 2000, "stationery": 100, "stationry": 3}
    found = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert found.keys() == counts.keys()
    forms = {}
    for word, n in counts.items():
        near = [x for x in counts if abs(len(x) - len(word)) < 2 and one_edit(word, x)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
        assert (found[word].n, found[word].n_near, found[word].form, found[word].form_n) == (n, len(near), forms[word], counts.get(forms[word])), word
    for word in counts:
        last = word
        while forms[last]:
            last = forms[last]
        assert found[word].root == last
    assert found["stationry"].root == "stationary"


def test_words_are_counted_over_all_texts(spark):
    rows = spark.createDataFrame([("Stations, STATIONS \u00c9COLIER x stationsx1stations", ), (None, ), ("\u00c9colier \u00e9colier short", )], "text string")
    assert {r.word: r.n for r in spelling.counted_words(rows).collect()} == {"stations": 3, "\u00c9colier": 2}
    assert {r.word: r.n for r in spelling.counted_words(rows, least_count=1).collect()} == {"stations": 3, "stationsx": 1, "\u00c9colier": 2, "\u00e9colier": 1}
