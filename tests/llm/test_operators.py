"""Each corpus operator against a plain reading of small tables, and on empty ones."""

import math
import os
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wardstream.llm import backoff, language_id, main_text, mixing, near_duplicates, neighbours, personal_data, pieces, quality, toxicity

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
ALL = {
    "quality": quality.quality_verdicts,
    "duplicates": near_duplicates.near_duplicates,
    "mix": mixing.mixed_documents,
    "personal data": personal_data.personal_spans,
    "backoff": backoff.backoff_scores,
    "language": lambda d: language_id.predicted(d, language_id.fitted(d)),
    "toxicity": lambda d: toxicity.scored(d, toxicity.fitted(d.withColumn("toxic", (F.col("doc_id") % 2).cast("int")))),
    "pieces": lambda d: pieces.encoded(d, MODEL),
}


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("name", ALL)
def test_an_empty_table_gives_an_empty_result(nothing, name):
    assert ALL[name](nothing).count() == 0


def test_quality_counts_match_a_plain_reading(docs, texts):
    found = by_id(quality.quality_verdicts(docs))
    assert len(found) == len(texts)
    for i, text, *_ in texts:
        w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        runs = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        seen = Counter(runs)
        repeated = len({k + j for k, x in enumerate(runs) if seen[x] > 1 for j in range(5)})
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), repeated)
        assert r["base_failed"] == (len(w) < 10 or 100 * repeated > 20 * len(w))
        assert r["kept"] == (not r["base_failed"])


def test_quality_rejects_an_outlier(docs, texts):
    shouting = docs.where("doc_id = 4").withColumns({"doc_id": F.lit(999).cast("long"), "text": F.regexp_replace(F.upper("text"), " ", "### ")})
    assert not by_id(quality.quality_verdicts(docs.union(shouting)))[999]["kept"]


def test_quality_distances_match_a_plain_estimate(spark):
    # Texts made up for the test: two large sources, one of three texts, and rows without a source.
    rng = np.random.default_rng(3)
    sizes = [(k, ("a", "b", None)[k % 3] if k > 3 else "small", int(n)) for k, n in enumerate(rng.integers(10, 200, 240))]
    texts = [(k, "\n".join(" ".join(("Aa"[rng.random() < 0.9]) + "b" * rng.integers(1, 9) + "." * (rng.random() < 0.2) for _ in range(7)) for _ in range(n // 7 + 2)), "en", s) for k, s, n in sizes]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")
    found = by_id(quality.quality_verdicts(docs))
    rows = np.array([tuple(r) for r in quality.text_counts(docs).orderBy("doc_id").select(*quality._features(), *quality._chances()).collect()])
    x, chance = rows[:, :6], rows[:, 6:]
    least, sources = np.array(quality.LEAST_SPREAD) ** 2, np.array([str(s) for *_, s in texts])

    def middle(values, share=0.5):
        return np.quantile(values, share, axis=0, method="inverted_cdf")

    own = np.maximum((1.48 * middle(abs(x - middle(x)))) ** 2, least)
    distance = ((x - middle(x)) ** 2 / (own + chance)).sum(axis=1)
    for _ in range(quality.STEPS):
        core = np.zeros(len(x), bool)
        for s in set(sources):
            core |= (sources == s) & (distance <= middle(distance[sources == s], quality.CORE_SHARE))
        for s in set(sources):
            weight = core * ((sources == s) + quality.LANGUAGE_TEXTS / core.sum())
            mean = np.average(x, axis=0, weights=weight)
            spread = quality.CORE_FACTOR * np.cov(x.T, aweights=weight, ddof=0) + np.diag(least)
            scale = np.sqrt(np.diag(spread))
            own = np.maximum(scale**2 - np.average(chance, axis=0, weights=weight), least)
            z = ((x - mean) / np.sqrt(own + chance))[sources == s]
            distance[sources == s] = (z @ np.linalg.inv(spread / np.outer(scale, scale)) * z).sum(axis=1)
    assert [found[k]["distance"] for k in range(len(x))] == pytest.approx(list(distance), rel=1e-6)


def test_quality_rejects_labelled_junk_and_keeps_good_texts(spark, sf_medium):
    folder, read = os.path.join(os.path.dirname(sf_medium), "sf0.1"), spark.read.parquet
    judged = quality.quality_verdicts(read(f"{folder}/documents.parquet")).where("not base_failed").join(read(f"{folder}/labels.parquet"), "doc_id")
    kept = {r["quality"]: r["share"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[0] <= 0.05 and kept[1] >= 0.99


def test_duplicates_match_brute_force(docs, texts):
    sets = {}
    for i, text, *_ in texts:
        w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = words(w)
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if group == before:
            break
    found = by_id(near_duplicates.near_duplicates(docs))
    assert {i: (len(sets[i]), group[i], group[i] == i) for i in sets} == {i: tuple(r)[1:] for i, r in found.items()}


def test_components_join_long_chains(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 90)], "a long, b long")
    assert {r["id"]: r["component"] for r in near_duplicates.components(links).collect()} == {**dict.fromkeys(range(1, 41), 0), 100: 90}


def test_mix_nears_its_targets_and_repeats(docs, texts):
    found = by_id(mixing.mixed_documents(docs))
    assert found == by_id(mixing.mixed_documents(docs.orderBy(F.desc("doc_id"))))
    sources = {i: s for i, _, _, s in texts}
    assert sum({sources[i]: r["target"] for i, r in found.items()}.values()) == pytest.approx(sum(len(words(t)) for _, t, *_ in texts))
    for source in set(sources.values()):
        own = [r for i, r in found.items() if sources[i] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.01)
        assert all(r["taken"] <= 3 * r["size"] and own[0]["target"] <= 3 * r["source_size"] for r in own)


def test_blocks_cut_sources_of_any_size(spark):
    rows = [(size, blocks, word) for size, blocks in [(10**13, 4882812500), (10, 3), (7, 7), (5, 1)] for word in {0, 1, size // 2, size - 1}]
    placed = spark.createDataFrame(rows, "source_size long, blocks long, word long").withColumn("block", mixing.block_of(F.col("word")))
    found = placed.withColumns({"start": mixing.block_start(F.col("block")), "next": mixing.block_start(F.col("block") + 1)}).collect()
    assert len(found) == len(rows)
    assert all(r.start <= r.word < r.next and 0 <= r.block < r.blocks and r.next - r.start - r.source_size // r.blocks in (0, 1) for r in found)


def test_personal_data_is_found_and_masked(spark):
    # made up for the test
    text = "😀 write to ann.b@mail.example.com or +1 (555) 010-9999, host 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111."
    rows = spark.createDataFrame([(1, text, "en", "s", len(text)), (2, None, None, None, None), (3, "", "", "", 0)], "doc_id long, text string, lang string, source string, n_chars long")
    spans = by_id(personal_data.personal_spans(rows))
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in spans[1]["spans"]] == [
        ("email", "ann.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert spans[2]["spans"] == spans[3]["spans"] == []
    masked = by_id(personal_data.masked(rows))
    assert masked[1]["text"] == "😀 write to [email] or [phone], host [ip] not 10.0.0.256, card [card]."
    assert masked[1]["n_chars"] == len(masked[1]["text"]) and masked[2]["text"] is None


def test_national_phone_numbers_are_masked(spark):
    # Numbers made up for the test.
    numbers = {
        "Téléphone : {}, le matin": ["06 12 34 56 78", "01.99.00.12.34"], "Telefon {} ab 9 Uhr": ["030 12345678", "(0221) 4710 123", "0171/1234567"],
        "Teléfono {}.": ["612 345 678", "91 123 45 67", "612 34 56 78"], "Phone {} today": ["(555) 010-9999"]}
    texts = [(form, form.format(number)) for form, own in numbers.items() for number in own]
    others = ["am 01.05.2019 um 12 Uhr", "10 000 000 euros", "von 2010 bis 2019, 1 234 567 Leute"]
    rows = spark.createDataFrame([(k, t, len(t)) for k, t in enumerate([t for _, t in texts] + others)], "doc_id long, text string, n_chars long")
    found = by_id(personal_data.masked(rows))
    assert [found[k]["text"] for k in range(len(found))] == [form.format("[phone]") for form, _ in texts] + others


def test_labelers_that_agree_are_believed():
    counts = np.array([500, 20, 20, 0, 20, 5, 5, 100.0])
    _, rate, posterior = personal_data.reliabilities(counts)
    assert (rate[1] > rate[0]).all() and posterior[7] > 0.9 > 0.1 > posterior[0]


@pytest.mark.parametrize("most", [5, backoff.COMMON_WORDS])
def test_backoff_scores_match_a_plain_count(docs, texts, most):
    own = {i: (t or "").encode().lower().split() for i, t, *_ in texts}
    pairs = {i: list(zip([None, *w], w, strict=False)) for i, w in own.items()}
    seen, ones = Counter(p for x in pairs.values() for p in x), Counter(w for x in own.values() for w in x)
    held, total = Counter(p for x in pairs.values() for p in set(x)), sum(ones.values())
    ones[None] = len(own)
    found = by_id(backoff.backoff_scores(docs, most))
    for i, x in pairs.items():
        score = sum(math.log(seen[p] / ones[p[0]] if held[p] > 1 else 0.4 * ones[p[1]] / total) for p in x)
        assert found[i]["log_score"] == pytest.approx(score) and found[i]["n_words"] == len(x)


def test_languages_are_told_apart(docs, texts):
    held_out = docs.where("doc_id % 5 = 0")
    found = by_id(language_id.predicted(docs, language_id.fitted(docs.where("doc_id % 5 != 0"))))
    assert all(found[r["doc_id"]]["lang_pred"] == r["lang"] for r in held_out.where("doc_id < 60").collect())
    assert [found[i]["lang_pred"] for i in (300, 301, 302, 306)] == ["und"] * 4


def test_disguised_words_are_restored():
    spelling = toxicity.Spelling([("idiot", 50), ("stupid", 50), ("hello", 100), ("there", 100)])
    for text, word in (("1d10t", "idiot"), ("an i d i o t", "idiot"), ("stuuuupid", "stupid"), ("st" + "u" * 50 + "pid", "stupid"), ("1d1" + "0" * 2 + "t" * 60, "idiot"), ("hello", "hello")):
        assert word in spelling.words(text)


def test_disguises_at_the_end_and_between_words_are_restored():
    # Disguised insults, made up for the test.
    spelling = toxicity.Spelling([("idiot", 50), ("worthless", 50), ("loser", 50), ("a", 500), ("what", 100), ("as", 300), ("ass", 20)])
    for text, word in (("idio7", "idiot"), ("worthle55", "worthless"), ("worthle$$", "worthless"), ("w0rthle$$!", "worthless"), ("1d10t!!!", "idiot"),
                       ("what a l o s e r", "loser"), ("a l.o.s.e.r", "loser"), ("i d i o t a", "idiot")):
        assert word in spelling.words(text), text
    assert "ass" not in spelling.words("as 5, as! as5")


def test_every_labelled_text_counts_for_toxicity(spark):
    # 30000 texts, made up for the test; "grobble" and "snarf" stand for insults, and "beside" only goes with one of them.
    insult = F.expr("CASE WHEN id % 10000 = 7 THEN ' snarf' WHEN id % 10 = 0 THEN ' grobble beside' ELSE '' END")
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.hex(F.col("id")), insult).alias("text"), (insult != "").cast("int").alias("toxic"))
    labelled = toxicity.labelled_texts(rows.drop("toxic"), rows.drop("text"))
    assert labelled.count() == 30_000
    model = toxicity.fitted(labelled)
    assert model.signs == {"beside": 3000 / 3000.5, "snarf": 3 / 3.5}
    assert dict(model.spelling_words)["text"] == 30_000


def test_equal_labelled_texts_are_found_without_moving_texts(spark):
    docs = spark.createDataFrame([(k, f"text {k % 3}") for k in range(9)], "doc_id long, text string")
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    keys = toxicity.labelled_texts(docs, labels).select("doc_id", "text_id", "toxic")
    assert keys.groupBy("text_id").count().count() == 3
    below = keys._jdf.queryExecution().optimizedPlan().toString().split("Join Inner")[1]
    assert "AS text_id" in below and "BroadcastHashJoin" not in keys._jdf.queryExecution().executedPlan().toString()


def test_signs_of_toxicity_are_learned(spark, texts):
    # "grobble" stands for an insult, made up for the test
    rows = [(k, t + (" grobble" if k % 3 == 0 else ""), int(k % 3 == 0)) for k, t, *_ in texts[:60]]
    model = toxicity.fitted(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert "grobble" in model.signs
    asked = spark.createDataFrame([(1, "you gr0bble"), (2, "hello there"), (3, None)], "doc_id long, text string")
    found = by_id(toxicity.scored(asked, model))
    assert found[1]["score"] > 0.8 > 0.3 > found[2]["score"] == found[3]["score"]


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav><div class=cookie-notice>We use cookies.</div>"
        "<article><h1>A  title</h1><p>First &amp; best paragraph,\n with some <b>bold</b> words in it.<p>Second.</article>"
        "<section class=comments><p>Nice article, thank you very much for writing it.</section><footer>End</footer></body></html>")
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, ""), (4, "u", "<p>")], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in main_text.main_texts(pages, main_text.fitted(pages)).collect()}
    assert found == {1: "A title\nFirst & best paragraph, with some bold words in it.\nSecond.", 2: "", 3: "", 4: ""}


def test_ids_made_from_headings_do_not_hide_them(spark):
    page = (
        "<body><nav id=menu><a href=/>Home</a></nav><article><h1 id='social-history'>Social history</h1><p id=share-of-work>How people shared their work in the old towns.</p>"
        '<h2 id="search-results">Search results</h2><p>What the search of the archive brought to light.</p><h2 id="form-and-function">Form and function</h2>'
        "<p>Why the houses look as they do.</p><h3 class=related>More to read</h3></article><div id=comments><p>Nice article, thank you.</p></div></body>")
    pages = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    assert main_text.main_texts(pages, main_text.fitted(pages)).first()["text"].split("\n") == [
        "Social history", "How people shared their work in the old towns.", "Search results", "What the search of the archive brought to light.",
        "Form and function", "Why the houses look as they do."]


@pytest.mark.parametrize("opened", ["<a ", "<!x ", "<script ", "<p class='x' "])
def test_tags_left_open_take_linear_time(opened):
    start = time.process_time()
    main_text.parsed("<p>before</p>" + opened * (1_000_000 // len(opened)))
    assert time.process_time() - start < 10


def test_pieces_match_the_library_and_decode(docs, texts):
    library = SentencePieceProcessor(model_file=MODEL)
    encoded = pieces.encoded(docs, MODEL, most=50)
    found, decoded = by_id(encoded), by_id(pieces.decoded(encoded, MODEL))
    for i, text, *_ in texts:
        assert found[i]["ids"] == library.encode(text or "") and found[i]["restored"] and decoded[i]["text"] == (text or "")


def test_units_are_counted_as_they_are_encoded(texts):
    odd = [t for _, t, *_ in texts if t] + ["  two  marks ", f"own{pieces.MARK} mark", f"{pieces.MARK} a{pieces.MARK}b", "a\n\n b\r c,d  ", " ", "x" + " " * 9]
    assert pieces.unit_counts(odd) == Counter(u for t in odd for u in pieces.UNIT.findall(pieces.marked(t)))


def test_restored_tells_whether_decoding_gives_back_the_text(spark):
    rows = [(1, "plain words, twice  spaced \x01 😀"), (2, f"own{pieces.MARK}mark"), (3, pieces.MARK), (4, " "), (5, None)]
    encoded = pieces.encoded(spark.createDataFrame(rows, "doc_id long, text string"), MODEL, most=5)
    decoded = {r["doc_id"]: r["text"] for r in pieces.decoded(encoded, MODEL).collect()}
    assert {r["doc_id"]: r["restored"] for r in encoded.collect()} == {k: decoded[k] == (t or "") for k, t in rows}


def test_pieces_cut_between_letters_and_signs(spark):
    library = SentencePieceProcessor(model_file=MODEL)
    rows = ["f(x);\r\n  y = [a_1,b2]", "l'été, «déjà»… 3²=9 — “so”.\r", "a\tb\x00c \x0d", "don’t: 12,5% (µm) ªº  .", "नमस्ते दुनिया, привет!мир"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")
    for r in pieces.encoded(docs, MODEL, most=5).collect():
        assert r["ids"] == library.encode(rows[r["doc_id"]]) and r["restored"]


def test_the_lattice_finds_what_merging_finds(spark):
    with open(MODEL, "rb") as f:
        content = f.read()
    table = pieces.Pieces(content)
    units = [");\r", "▁walking", "▁thereunder", "▁über", "▁▁▁", "▁a", "▁unbelievably", "▁zzzz"]
    found = {r["word"]: tuple(r["ids"]) for r in pieces.encoded_words(spark.createDataFrame([(u,) for u in units], "word string"), content).collect()}
    assert found == {u: table.merged(u) for u in units}


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((300, 8)).round(2)
    x[50:60] = x[0]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, []), (304, [None] * 8), (305, [1.0, 2.0])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.expr("vec_id % 10 = 0"), 5).collect()
    assert len(found) == 30 * 5
    for q in range(0, 300, 10):
        scores = [(-(x[q] * x[k]).sum(), k) for k in range(300) if k != q]
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == [k for _, k in sorted(scores)[:5]]


def test_hilbert_keys_visit_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    order = np.argsort(neighbours.hilbert_keys(cells, 3))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()
