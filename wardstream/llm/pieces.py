"""SentencePiece encoding and decoding by a relational lattice.

Common words of the corpus are encoded as a relation: every substring joins the
piece table, the edges of a word form a lattice, and a fold over the lattice
finds its path. The models here merge pairs of pieces in order of their score,
so the path isn't the one with the best total: it is the only one in which every
two neighbours are pieces that merging leaves apart. The encoded words are
broadcast, up to a fixed number; rarer words are merged where they are met.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wardstream.llm.storage import stored

#: Stands for a space inside pieces.
MARK = "▁"
#: Punctuation, digits and symbols. Pieces never join these with letters.
SIGNS = r"\x0D!-@\[-`{-~\xA1-\xBF\u2010-\u2580\u2582-\u2BFF"
CONTROLS = r"\x00-\x0C\x0E-\x1F"
#: What is encoded by itself: letters or signs with the marks before them, marks alone, or one control character.
UNIT_PATTERN = f"{MARK}*(?:[^{MARK}{CONTROLS}{SIGNS}]+|[{SIGNS}]+)|{MARK}+|[{CONTROLS}]"
UNIT = re.compile(UNIT_PATTERN)
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
#: Words that are broadcast with their ids, some 40 bytes each.
COMMON_WORDS = 200_000
LONGEST_COMMON = 40
#: Rank of neighbours that make no piece.
APART = float("inf")


class Pieces:
    """The piece table of a byte-fallback merge model, read from its file."""

    def __init__(self, content: bytes):
        model = SentencePieceProcessor(model_proto=content)
        ids = range(model.vocab_size())
        self.names = [model.id_to_piece(i) for i in ids]
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.ids = {p: i for i, p in enumerate(self.names) if i not in special}
        self.ranks = {p: -model.get_score(i) for p, i in self.ids.items()}
        self.bytes = {int(self.names[i][1:-1], 16): i for i in ids if model.is_byte(i)}
        if crossing := [p for p in self.ids if not UNIT.fullmatch(p)]:
            raise ValueError(f"pieces that join letters with signs or words with each other: {crossing[:5]}")
        self.longest = max(map(len, self.ids))
        self.plain = [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else b"" if i in special else p.replace(MARK, " ").encode() for i, p in enumerate(self.names)]
        self.merged = lru_cache(1 << 18)(self._merged)

    def _merged(self, unit: str) -> tuple[int, ...]:
        """Ids of one unit: the neighbours of best score merge first, the leftmost on ties."""
        parts, rank = list(unit), self.ranks.get
        joined = [rank(a + b, APART) for a, b in zip(parts, parts[1:], strict=False)]
        while joined and (best := min(joined)) < APART:
            k = joined.index(best)
            parts[k] += parts.pop(k + 1)
            del joined[k]
            if k:
                joined[k - 1] = rank(parts[k - 1] + parts[k], APART)
            if k < len(joined):
                joined[k] = rank(parts[k] + parts[k + 1], APART)
        return tuple(i for p in parts for i in ((self.ids[p],) if p in self.ids else (self.bytes[b] for b in p.encode())))

    def apart(self, left: int, right: int) -> bool:
        """Whether merging leaves these two pieces side by side."""
        return self.merged(self.names[left] + self.names[right]) == (left, right)

    def plain_bytes(self, ids: Iterable[int]) -> bytes:
        """What the ids stand for, in UTF-8."""
        return b"".join(map(self.plain.__getitem__, ids))

    def decoded(self, ids: np.ndarray) -> str:
        return self.plain_bytes(ids.tolist()).decode(errors="replace")[1:]


@lru_cache(2)
def _pieces(content: bytes) -> Pieces:
    return Pieces(content)


class Encodings(dict):
    """By unit: its ids as 32-bit integers in a row. Units not held are merged."""

    def __init__(self, pieces: Pieces, stream: bytes):
        #: Units met whose ids decode to something else.
        self.altered: set[str] = set()
        self._pieces = pieces
        rows = pa.ipc.open_stream(stream).read_all()
        super().__init__((word, self._checked(word, ids)) for batch in rows.to_batches() for word, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        self._merged = lru_cache(1 << 18)(lambda unit: self._checked(unit, pieces._merged(unit)))

    def _checked(self, unit: str, ids: Sequence[int]) -> bytes:
        if self._pieces.plain_bytes(ids) != unit.replace(MARK, " ").encode():
            self.altered.add(unit)
        return array("i", ids).tobytes()

    def __missing__(self, unit: str) -> bytes:
        return self._merged(unit)

    def encoded(self, text: str) -> tuple[bytes, bool]:
        """The ids of a text, and whether they decode to it. A mark in the text itself decodes to a space."""
        units = UNIT.findall(marked(text))
        ids = b"".join(map(self.__getitem__, units))
        return ids, MARK not in text and (not self.altered or self.altered.isdisjoint(units))


@lru_cache(1)
def _encodings(content: bytes, stream: bytes) -> Encodings:
    return Encodings(_pieces(content), stream)


def marked(text: str) -> str:
    """The text as the model sees it: a mark ahead and one for each space. Empty texts stay empty."""
    return MARK + text.replace(" ", MARK) if text else ""


def unit_counts(texts: Iterable[str]) -> dict[str, int]:
    """How often each unit occurs in the texts. Repeated words are cut into units once."""
    words: Counter[str] = Counter()
    for text in texts:
        seen = marked(text)
        # A unit may begin with several marks, but never has one further on.
        words.update(MARKED_WORD.findall(seen) if MARK * 2 in seen else [MARK + w for w in seen.split(MARK)[1:]])
    units: dict[str, int] = defaultdict(int)
    for word, n in words.items():
        for unit in UNIT.findall(word):
            units[unit] += n
    return units


def common_words(docs: DataFrame, most: int = COMMON_WORDS) -> DataFrame:
    """The `most` most frequent units of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 4096):
                units = unit_counts(batch["text"].slice(k, 4096).to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array(list(units), pa.string()), pa.array(list(units.values()), pa.int64())], ["word", "n"])

    words = docs.where("text != ''").select("text").mapInArrow(count, "word string, n long")
    counts = words.groupBy("word").agg(F.sum("n").alias("count")).where(F.char_length("word").between(2, LONGEST_COMMON) & (F.col("count") > 1))
    return counts.orderBy(F.desc("count"), "word").limit(most).select("word")


def encoded_words(words: DataFrame, content: bytes) -> DataFrame:
    """word and ids, for each word that pieces cover wholly; words with other characters are left out."""
    pieces = Pieces(content)
    spark = words.sparkSession
    table = F.broadcast(spark.createDataFrame(list(pieces.ids.items()), "piece string, id int"))
    ends = F.sequence(F.col("start") + 1, F.least(F.char_length("word"), F.col("start") + pieces.longest))
    spans = words.repartition("word").select("word", F.explode(F.sequence(F.lit(0), F.char_length("word") - 1)).alias("start")).select("word", "start", F.explode(ends).alias("end"))
    edges = spans.withColumn("piece", F.substring("word", F.col("start") + 1, F.col("end") - F.col("start"))).join(table, "piece").select("word", "start", "end", "id")

    @F.pandas_udf("boolean")
    def apart(left: pd.Series, right: pd.Series) -> pd.Series:
        own = _pieces(content)
        pairs, back = np.unique(left.to_numpy().astype(np.int64) << 32 | right.to_numpy(), return_inverse=True)
        return pd.Series(np.array([own.apart(int(p >> 32), int(p & 0xFFFFFFFF)) for p in pairs], bool)[back])

    before = edges.where("start > 0").select("word", "start", "end", "id")
    after = edges.select("word", F.col("end").alias("start"), F.col("id").alias("left"))
    steps = before.join(after, ["word", "start"]).where(apart("left", "id")).select("word", F.struct("start", "end", "left", "id").alias("edge"))
    first = edges.where("start = 0").select("word", F.struct("start", "end", F.lit(-1).alias("left"), "id").alias("edge"))
    lattice = steps.union(first).groupBy("word").agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    # paths[k] holds the ids up to character k, once they are known; an edge adds to the path that ends in its left piece.
    paths = F.transform(F.sequence(F.lit(0), F.char_length("word")), lambda k: F.when(k == 0, F.array(F.lit(-1))))
    folded = F.aggregate("edges", paths, lambda p, e: F.when(
        F.element_at(F.get(p, e["start"]), -1) == e["left"],
        F.transform(p, lambda x, k: F.when(k == e["end"], F.concat(F.get(p, e["start"]), F.array(e["id"]))).otherwise(x))).otherwise(p))
    return lattice.select("word", F.element_at(folded, -1).alias("ids")).where("ids is not null").select("word", F.slice("ids", F.lit(2), F.size("ids") - 1).alias("ids"))


def encoded(docs: DataFrame, model_file: str, most: int = COMMON_WORDS) -> DataFrame:
    """doc_id, ids, n_tokens and restored (whether decoding gives back the text) of each whole text.

    model_file names a byte-fallback merge model. A null or empty text has no ids;
    equal texts have equal ids; columns besides doc_id and text are ignored.
    """
    with open(model_file, "rb") as f:
        content = f.read()
    spark = docs.sparkSession
    common = stored(encoded_words(stored(common_words(docs, most)), content)).toArrow()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, common.schema) as stream:
        stream.write_table(common)
    known = spark.sparkContext.broadcast(sink.getvalue().to_pybytes())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _encodings(content, known.value)
        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                ids, restored = zip(*(table.encoded(text or "") for text in part["text"].to_pylist()), strict=True)
                sizes = np.array([len(i) // 4 for i in ids])
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, sizes.cumsum()), pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, pa.array(sizes), pa.array(restored, pa.bool_())], ["doc_id", "ids", "n_tokens", "restored"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>, n_tokens long, restored boolean")


def decoded(tokens: DataFrame, model_file: str) -> DataFrame:
    """doc_id and the text that the ids stand for; null or empty ids give an empty text."""
    with open(model_file, "rb") as f:
        content = f.read()

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        pieces = _pieces(content)
        return ids.map(lambda x: "" if x is None else pieces.decoded(x))

    return tokens.select("doc_id", decode("ids").alias("text"))
