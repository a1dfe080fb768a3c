"""Personal data in texts: fixed patterns, and further spans by weak supervision.

Fixed patterns give the base spans. Looser patterns give candidates, on which
labelers vote: the strict shape, a gazetteer and the words before the span.
Expectation-maximisation estimates how reliable each labeler is, without any
labels, and the resulting posteriors train a classifier of spans. Votes and
features are few-valued, so both fits run on a small table of counts.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice, takewhile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstream.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

#: Candidates beyond the fixed patterns, by kind.
LOOSE = {
    "email": re.compile(r"\b[\w.+-]{1,64} ?(?:@|\[at\]|\(at\)) ?[\w-]{1,63}(?: ?(?:\.|\[dot\]|\(dot\)) ?[\w-]{1,63}){1,4}", re.I),
    # 9 to 12 digits from a leading 0, as in France and Germany; four groups, as in Spain; three groups.
    "phone": re.compile(
        r"(?<![\w.+-])(?:\(?0[1-9](?:\)?[ ./-]{0,3}[0-9]){7,10}|[6-9][0-9]{1,2}(?:[ .-][0-9]{2,3}){3}"
        r"|(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,5})(?![\w-])"),
}
STRICT = {
    "email": re.compile(r"\S+ ?(?:\[at\]|\(at\)|@) ?\S+ ?(?:\[dot\]|\(dot\)|\.) ?[a-z]{2,6}", re.I),
    # North America, France, Germany, Spain.
    "phone": re.compile(
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[1-9](?:[ .-]?[0-9]{2}){4}"
        r"|(?:\(0[1-9][0-9]{1,4}\) ?|0[1-9][0-9]{1,4}(?: ?[/-] ?| ))[0-9]{3,8}(?:[ -][0-9]{2,5}){0,2}"
        r"|[6-9][0-9]{2}(?:(?:[ .-][0-9]{3}){2}|(?:[ .-][0-9]{2}){3})|[89][0-9][ .-][0-9]{3}(?:[ .-][0-9]{2}){2}"),
}
#: Endings of common mail domains; area codes never begin with 0 or 1, but for one 0 ahead of them in France and Germany.
GAZETTEER = {"email": re.compile(r"(?:com|org|net|edu|gov|io|de|fr|es|uk|eu)$", re.I), "phone": re.compile(r"\A\(?(?:0[1-9]|[2-9])")}
CONTEXT = {
    "email": re.compile(r"(?:e-?mail|mail|contact|write|address|correo|courriel|kontakt)\W*(?:\w+\W+){0,2}$", re.I),
    "phone": re.compile(r"(?:phone|tel|call|mobile?|fax|cell|telefon|handy|teléfono|móvil|téléphone|portable)\W*(?:\w+\W+){0,2}$", re.I),
}
VOTERS = 3


def _luhn(digits: str) -> bool:
    twice = "0246813579"
    return sum(int(d if k % 2 == 0 else twice[int(d)]) for k, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every fixed pattern, in order of kind and start."""
    found, last = [], 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            last = m.end()
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 16 and 16 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGIT.findall(m[0])) <= 15]
    return found


def candidates(text: str, base: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, int]]:
    """(kind, start, end, code) of loose matches clear of the base spans; code holds each labeler's vote as a bit.

    A phone number may hold an IP address: 01.99.00.12.34 begins like one.
    """
    taken = sorted((a, b, k) for k, a, b in base)
    ends = [b for _, b, _ in taken]
    for kind, loose in LOOSE.items():
        if kind == "email" and not ("@" in text or "at]" in text.lower() or "at)" in text.lower()):
            continue
        for m in loose.finditer(text):
            met = takewhile(lambda s: s[0] < m.end(), islice(taken, bisect_right(ends, m.start()), None))
            if not all(kind == "phone" and k == "ip" and m.start() <= a and b < m.end() for a, b, k in met):
                continue
            votes = STRICT[kind].fullmatch(m[0]), GAZETTEER[kind].search(m[0]), CONTEXT[kind].search(text[max(0, m.start() - 40) : m.start()])
            yield kind, m.start(), m.end(), sum(1 << k for k, v in enumerate(votes) if v)


def found_spans(docs: DataFrame) -> DataFrame:
    """doc_id and its base and candidate spans (kind, start, end, code), where code is null for base spans."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                text = text if isinstance(text, str) else ""
                base = base_spans(text)
                out.append([(KINDS.index(k), a, b, None) for k, a, b in base] + [(KINDS.index(k), a, b, c) for k, a, b, c in candidates(text, base)])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": out})

    return docs.select("doc_id", "text").mapInPandas(search, "doc_id long, spans array<struct<kind:int,start:int,end:int,code:int>>")


def reliabilities(counts: np.ndarray, rounds: int = 50) -> tuple[float, np.ndarray, np.ndarray]:
    """Share of true spans, each labeler's rate of votes on true and on false ones, and the posterior by code.

    counts[code] is the number of candidates with those votes. Labelers are
    taken as independent given the truth, and start as better than chance.
    """
    votes = (np.arange(1 << VOTERS)[:, None] >> np.arange(VOTERS)) & 1
    share, rate = 0.3, np.array([[0.2] * VOTERS, [0.8] * VOTERS])
    total = max(counts.sum(), 1)
    for _ in range(rounds):
        odds = np.prod(np.where(votes, rate[:, None], 1 - rate[:, None]), axis=2) * np.array([[1 - share], [share]])
        posterior = odds[1] / odds.sum(axis=0)
        share = float(np.clip((counts * posterior).sum() / total, 0.001, 0.999))
        for k, weight in enumerate((1 - posterior, posterior)):
            rate[k] = ((counts * weight) @ votes + 2 * (0.2, 0.8)[k]) / ((counts * weight).sum() + 2)
    return share, rate, posterior


def accepted_codes(counts: np.ndarray, least: float = 0.9) -> list[int]:
    """Codes that a logistic classifier, fitted to the posteriors of EM, calls personal data."""
    _, _, posterior = reliabilities(counts)
    votes = np.hstack([(np.arange(1 << VOTERS)[:, None] >> np.arange(VOTERS)) & 1, np.ones((1 << VOTERS, 1))])
    weight, seen = np.zeros(VOTERS + 1), counts + 0.01
    for _ in range(30):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-votes @ weight))
        slope = votes.T @ (seen * (posterior - p)) - 0.01 * weight
        weight += np.linalg.solve((votes * (seen * p * (1 - p))[:, None]).T @ votes + 0.01 * np.eye(VOTERS + 1), slope)
    return [int(c) for c in np.flatnonzero(1 / (1 + np.exp(-votes @ weight)) >= least) if bin(c).count("1") >= 2]


def personal_spans(docs: DataFrame) -> DataFrame:
    """doc_id and `spans`: (kind, start, end, base) of the personal data in each whole text.

    kind is a name of KINDS; start and end count code points, end exclusive. Spans
    are in order of kind, then start. A null or empty text has none, equal texts
    have equal spans, and columns besides doc_id and text are ignored.
    """
    found = stored(found_spans(docs))
    seen = found.select(F.explode("spans").alias("s")).where("s.code is not null").groupBy("s.kind", "s.code").count().collect()
    accepted = []
    for kind in range(len(KINDS)):
        counts = np.zeros(1 << VOTERS)
        for row in seen:
            if row["kind"] == kind:
                counts[row["code"]] = row["count"]
        accepted += [kind << VOTERS | c for c in (accepted_codes(counts) if counts.any() else ())]
    known = F.array(*map(F.lit, accepted)).cast("array<int>")
    kept = F.filter("spans", lambda s: s["code"].isNull() | F.array_contains(known, F.shiftleft(s["kind"], VOTERS) + s["code"]))
    return found.select("doc_id", F.transform(F.sort_array(kept), lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["code"].isNull().alias("base"))).alias("spans"))


def masked(docs: DataFrame) -> DataFrame:
    """docs with each personal span of the text replaced by its kind in brackets, and n_chars recounted.

    Other columns stay as they are, whatever their names. Null and empty texts stay too, and
    repeated rows are each masked.
    """
    rest = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    in_order = F.sort_array(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("longest"), s["end"].alias("end"), s["kind"].alias("kind"))))
    text = F.aggregate(
        in_order, rest,
        lambda r, s: F.when(s["start"] < r["at"], F.struct(F.greatest(r["at"], s["end"]).alias("at"), r["done"].alias("done"))).otherwise(F.struct(
            s["end"].alias("at"),
            F.concat(r["done"], F.substring("doc.text", r["at"] + 1, s["start"] - r["at"]), F.lit("["), s["kind"], F.lit("]")).alias("done"))),
        lambda r: F.concat(r["done"], F.substring("doc.text", r["at"] + 1, F.char_length("doc.text"))))
    spans = personal_spans(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id"])
    # The row stays in a column of its own, so that no name of docs can clash with `spans`.
    joined = docs.select("doc_id", F.struct("*").alias("doc")).join(spans, "doc_id", "left")
    changed = joined.withColumn("text", F.when(F.col("spans").isNotNull(), text).otherwise(F.col("doc.text")))
    n_chars = F.when(F.col("spans").isNotNull(), F.char_length("text").cast("long")).otherwise(F.col("doc.n_chars"))
    new = {"text": F.col("text"), "n_chars": n_chars}
    return changed.select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))
