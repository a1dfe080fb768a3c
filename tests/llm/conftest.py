"""Small corpora for the operators: ordinary texts, copies and odd rows, all made up."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, id string, component string, spans string, word string, key string"
WORDS = {
    "en": "the of and house water green walking under seven people morning light river table".split(),
    "de": "der und nicht haus wasser grün gehen über sieben leute morgen licht fluss tisch".split(),
}


def sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "er", "in"]) for _ in range(n)) + "."


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """(doc_id, text, lang, source): 60 texts, exact and near copies, and odd rows."""
    rng = random.Random(5)
    rows = [(k, sentence(rng, ("en", "de")[k % 2], 80), ("en", "de")[k % 2], f"s{k % 3}") for k in range(60)]
    rows += [(100 + k, rows[0][1], "en", "s0") for k in range(5)]
    for k in range(30):
        words = rows[1][1].split()
        words[k * 2] = "changed"
        rows.append((200 + k, " ".join(words), "de", "s1"))
    odd = [None, "", " \n\t ", "one", "two words", "Two Words", "12 34 !!", "a" * 5000, "long " * 20000, "emoji 😀 漢字 \x01\x7f end"]
    return rows + [(300 + k, t, None, None) for k, t in enumerate(odd)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators also use inside."""
    return spark.createDataFrame([(*t, len(t[1] or ""), *"abcdef") for t in texts], SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
