"""The corpus jobs over stored tables, against plain readings of the small corpus."""

import hashlib
import re

import pytest

from wardstream.llm import queries

PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    # The addresses and numbers are made up for the test.
    texts = [
        "write to ann@example.org, or b@c@d.example.com; 10.0.0.1 and 999.1.1.1 and 010.000.0.255",
        "card 4111 1111 1111 1111 or 4111-1111-1111-1112, call +44 (20) 7946 0958 or +1 2",
        "no data @example.com 1.2.3.4.5.6.7.8 é😀 x@y.zz a@b.c@d.e",
        "0" * 5000 + ".1.1.1",
    ]
    extra = spark.createDataFrame([(900 + k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    root = str(tmp_path_factory.mktemp("corpus"))
    docs.unionByName(extra, allowMissingColumns=True).write.parquet(f"{root}/documents.parquet")
    return root


def test_personal_data_spans_match_plain_patterns(spark, folder):
    rows = queries.document_personal_data(spark, folder).collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        found = [
            f"{kind}:{m.start()}:{m.end()}"
            for kind, (pattern, holds) in PATTERNS.items()
            for m in re.finditer(pattern, texts[r.doc_id]) if len(m[0]) < 4000 and holds(m[0]) or len(m[0]) > 4000 and kind == "ip"
        ]
        assert r.base_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest(), (r.doc_id, found, r.spans)
        spans = [s for s in r.spans.split(",") if s]
        assert set(found) <= set(spans)
        assert [r[f"n_{kind}"] for kind in PATTERNS] == [sum(s.startswith(kind) for s in spans) for kind in PATTERNS]
    assert sum(r.n_card for r in rows) == 1


@pytest.mark.parametrize("job", [queries.document_language, queries.document_quality, queries.document_duplicates,
                                 queries.document_mix, queries.document_fluency, queries.document_tokens])
def test_every_document_gets_one_row(spark, folder, job):
    ids = [r.doc_id for r in job(spark, folder).select("doc_id").collect()]
    assert sorted(ids) == sorted(r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect())
