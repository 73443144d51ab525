"""Byte-level BPE for whole corpora: distinct words are encoded once and their ids joined back by position.

The byte-level split pattern cuts a text into pieces ("words" here) that BPE
never merges across, so a text's ids are its words' ids in order. Spark counts
the words of all texts, encodes the distinct ones, and each task then looks up
the ids of its words. Decoding joins every id with the bytes of its piece.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.llm import textbatch as tb
from pixelfold.llm.rows import annotate

LETTER, NUMBER, SPACE, OTHER, UNKNOWN = range(5)
# White space of the split pattern besides what Unicode's Z categories hold: tab to carriage return, next line.
_CONTROL_SPACES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x85)
_CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")
_APOSTROPHE = 39
_TEXT_CHUNK = 1 << 19
_classes: np.ndarray | None = None
_loaded: dict[int, Bpe] = {}


def vocabulary_path(path: str | None = None) -> str:
    """The given vocabulary file, or byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _character_classes() -> np.ndarray:
    """Class of every code point; those that this Python's Unicode tables don't know yet are UNKNOWN."""
    global _classes
    if _classes is None:
        by_category = {"L": LETTER, "N": NUMBER, "Z": SPACE}
        _classes = np.fromiter(
            (UNKNOWN if (c := unicodedata.category(chr(i))) == "Cn" else by_category.get(c[0], OTHER) for i in range(0x110000)),
            dtype=np.uint8,
            count=0x110000,
        )
        _classes[list(_CONTROL_SPACES)] = SPACE
    return _classes


def _alphabet() -> np.ndarray:
    """The character that stands for each byte in a byte-level vocabulary: itself if it prints, else 256 and up in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    points = np.zeros(256, dtype=np.uint32)
    points[plain] = plain
    rest = np.setdiff1d(np.arange(256), plain)
    points[rest] = 256 + np.arange(len(rest))
    return points


def split_words(points: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Start of every word of the byte-level split pattern, over code points of several texts.

    Runs of letters, of digits and of other characters are words and take one
    preceding blank with them; white space before a word gives up its last
    character; 's 't 'm 'd 're 've 'll stand alone where a word may begin.
    """
    n = len(points)
    if not n:
        return np.zeros(0, dtype=np.int64)
    first = np.zeros(n + 1, dtype=bool)
    first[offsets] = True
    first = first[:-1]
    previous = np.empty_like(classes)
    previous[0] = OTHER
    previous[1:] = classes[:-1]
    run = first | (classes != previous)
    blank_before = np.zeros(n, dtype=bool)
    blank_before[1:] = points[:-1] == 0x20
    blank_before &= ~first
    space = classes == SPACE
    start = run & (space | ~blank_before)
    begins = np.flatnonzero(run & ~space & ~first & (previous == SPACE))
    start[begins - 1] = True
    marks = np.flatnonzero((points == _APOSTROPHE) & (first | ((previous != OTHER) & ~blank_before)))
    if len(marks):
        padded = np.concatenate([points, np.zeros(2, points.dtype)])
        text_end = offsets[np.searchsorted(offsets, marks, side="right")]
        for ending in _CONTRACTIONS:
            hit = marks + 1 + len(ending) <= text_end
            for k, letter in enumerate(ending, 1):
                hit &= padded[marks + k] == ord(letter)
            at = marks[hit]
            start[at + 1] = False
            after = at + 1 + len(ending)
            start[after[after < n]] = True
    return np.flatnonzero(start)


class WordIds:
    """Ids by word hash, in sorted arrays; starts anew when it holds too many words."""

    def __init__(self, limit: int = 1 << 20):
        self.limit = limit
        self.base: list[np.ndarray] | None = None
        self.clear()

    def clear(self) -> None:
        """Forget all words but those of the given table."""
        self.keys = np.zeros(0, np.uint64)
        self.begin = np.zeros(0, np.int32)
        self.length = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint16)
        if self.base is not None and len(self.base[0]):
            self.add(*self.base)

    def start_with(self, table: list[np.ndarray]) -> None:
        """Begin from a table of (hashes, id counts, ids), unless it is in use already."""
        if self.base is not table:
            self.base = table
            self.clear()

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index, whether it is there) for each key."""
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = 0
        return at, (self.keys[at] == keys) if len(self.keys) else np.zeros(len(keys), bool)

    def add(self, keys: np.ndarray, length: np.ndarray, ids: np.ndarray) -> None:
        """Add words that aren't there yet."""
        begin = len(self.ids) + np.concatenate([[0], np.cumsum(length[:-1], dtype=np.int64)])
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys = np.insert(self.keys, at, keys[order])
        self.begin = np.insert(self.begin, at, begin[order])
        self.length = np.insert(self.length, at, length[order])
        self.ids = np.concatenate([self.ids, ids.astype(np.uint16)])


class Bpe:
    """A byte-level BPE vocabulary of at most 65,536 pieces, with the words encoded so far."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.known = WordIds()
        self._pieces: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each word, all ids)."""
        data = [w.encode("utf-8", "replace") for w in words]
        ends = np.cumsum([0, *map(len, data)])
        text = _alphabet()[np.frombuffer(b"".join(data), dtype=np.uint8)].tobytes().decode("utf-32-le")
        tokenize = self.tokenizer.model.tokenize
        found = [[t.id for t in tokenize(text[i:j])] for i, j in zip(ends[:-1].tolist(), ends[1:].tolist())]
        length = np.fromiter(map(len, found), np.int32, len(found))
        return length, np.fromiter((i for ids in found for i in ids), np.uint16, int(length.sum()))

    def words(self, column: pa.Array) -> Iterator[tuple[int, int, str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """By chunk: (first row, end row, characters, text offsets, word starts, word hashes, rows to encode whole)."""
        table = _character_classes()
        for a, b, data, offsets in tb.chunks(column, _TEXT_CHUNK):
            raw = data.tobytes()
            text = raw.decode("utf-8", "replace")
            points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
            lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            at = lead[offsets]
            classes = table[points]
            odd = np.flatnonzero(classes == UNKNOWN)
            for special in self.special:
                place = text.find(special)
                while place >= 0:
                    odd = np.append(odd, place)
                    place = text.find(special, place + 1)
            whole = np.unique(np.searchsorted(at, odd, side="right") - 1)
            starts = split_words(points, at, classes)
            ends = np.append(starts[1:], len(points))[: len(starts)]
            yield a, b, text, at, starts, tb.span_hashes(tb.mix(points.astype(np.uint64) + np.uint64(1)), starts, ends), whole

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """(row, ids) of every text, in order, equal to the vocabulary's own encoding."""
        for a, b, text, at, starts, hashes, whole in self.words(column):
            codes, distinct = pd.factorize(hashes)
            if len(self.known.keys) > self.known.limit:
                self.known.clear()
            index, there = self.known.find(distinct)
            if not there.all():
                sample = np.zeros(len(distinct), np.int64)
                sample[codes[::-1]] = np.arange(len(codes))[::-1]
                ends = np.append(starts, len(text))
                missing = np.flatnonzero(~there)
                words = [text[starts[i] : ends[i + 1]] for i in sample[missing]]
                self.known.add(distinct[missing], *self.encode_words(words))
                index, _ = self.known.find(distinct)
            index = index[codes]
            length = self.known.length[index]
            ids = self.known.ids[tb.ragged(self.known.begin[index], length)]
            cuts = np.concatenate([[0], np.cumsum(length, dtype=np.int64)])[np.searchsorted(starts, at)]
            special_rows = set(whole.tolist())
            for row in range(b - a):
                if row in special_rows:
                    own = self.tokenizer.encode(text[at[row] : at[row + 1]], add_special_tokens=False).ids
                    yield a + row, np.array(own, dtype=np.uint16)
                else:
                    yield a + row, ids[cuts[row] : cuts[row + 1]]

    def pieces(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The id-to-piece table: (first byte, length) of each id's piece, and all bytes."""
        if self._pieces is None:
            byte_of = {chr(c): b for b, c in enumerate(_alphabet().tolist())}
            texts = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
            found = [
                bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else t.encode()
                for t in (texts.get(i, "") for i in range(max(texts) + 1))
            ]
            length = np.fromiter(map(len, found), np.int64, len(found))
            self._pieces = np.cumsum(length) - length, length, np.frombuffer(b"".join(found), dtype=np.uint8)
        return self._pieces

    def decode(self, ids: np.ndarray) -> str:
        """Join ids with their pieces; bytes that aren't UTF-8 become replacement characters."""
        begin, length, data = self.pieces()
        return data[tb.ragged(begin[ids], length[ids])].tobytes().decode("utf-8", "replace")


def load(definition: str) -> Bpe:
    """The vocabulary, kept by the Python process so that later batches find the words encoded so far."""
    key = hash(definition)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Bpe(definition)
    return _loaded[key]


def read_definition(path: str | None) -> str:
    with open(vocabulary_path(path), encoding="utf-8") as f:
        return f.read()


def word_table(docs: DataFrame, vocabulary: str | None = None, max_words: int = 1 << 19) -> list[np.ndarray]:
    """Encode each distinct word of the corpus that occurs at least twice, once.

    Returns sorted hashes, id counts and ids of the ``max_words`` most frequent
    ones at most (about 10 MB by default), which bounds what tasks are sent.
    Fewer are returned when words tie at the limit.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(vocabulary))

    def count(batches):
        bpe = load(definition.value)
        for batch in batches:
            for _, _, text, _, starts, hashes, _ in bpe.words(batch.column(0)):
                codes, distinct = pd.factorize(hashes)
                seen = np.bincount(codes, minlength=len(distinct))
                sample = np.zeros(len(distinct), np.int64)
                sample[codes] = np.arange(len(codes))
                ends = np.append(starts, len(text))
                words = [text[starts[i] : ends[i + 1]] for i in sample]
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(words, pa.string()), pa.array(seen)], ["h", "word", "n"])

    def encode(batches):
        bpe = load(definition.value)
        for batch in batches:
            length, ids = bpe.encode_words(batch.column(1).to_pylist())
            ends = np.concatenate([[0], np.cumsum(length * 2, dtype=np.int32)]).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(ids.tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], ["h", "ids"])

    counted = (
        docs.select("text").mapInArrow(count, "h long, word string, n long")
        .groupBy("h").agg(F.first("word").alias("word"), F.sum("n").alias("n"))
        .where("n > 1")
    ).persist(StorageLevel.DISK_ONLY)
    # Powers of sqrt(2) as bounds: a few hundred rows whatever the corpus.
    by_size = counted.groupBy(F.floor(2 * F.log2("n")).alias("size")).count().orderBy(F.desc("size")).collect()
    least, total = None, 0
    for r in by_size:
        total += r["count"]
        if total > max_words:
            break
        least = r["size"]
    head = counted.where(F.floor(2 * F.log2("n")) >= F.lit(least)) if least is not None else counted.limit(0)
    table = head.select("h", "word").mapInArrow(encode, "h long, ids binary").toArrow()
    counted.unpersist()
    keys = table["h"].to_numpy().view(np.uint64)
    ids = table["ids"].combine_chunks() if table.num_rows else pa.array([], pa.binary())
    length = np.fromiter((len(x.as_py()) // 2 for x in ids), np.int32, len(ids))
    return [keys, length, np.frombuffer(b"".join(ids.to_pylist()), np.uint16)]


def encode_texts(docs: DataFrame, vocabulary: str | None = None, max_words: int = 1 << 19, decoded: bool = False) -> DataFrame:
    """Add ``ids`` (little-endian unsigned 32-bit integers) and ``n_tokens`` to every row.

    With ``decoded``, the text that the ids stand for takes the place of ``text``.

    Words missing from the broadcast word table, most of which occur once, are
    encoded by the task that meets them. A null or empty text has no ids.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(vocabulary))
    table = spark.sparkContext.broadcast(word_table(docs, vocabulary, max_words))

    def encode(texts: pa.Array) -> list[pa.Array]:
        bpe = load(definition.value)
        bpe.known.start_with(table.value)
        raw, count, back = [], [], []
        for _, ids in bpe.encode(texts):
            raw.append(ids.astype("<u4").tobytes())
            count.append(len(ids))
            if decoded:
                back.append(bpe.decode(ids))
        return [pa.array(raw, pa.binary()), pa.array(count, pa.int64()), *([pa.array(back, pa.string())] if decoded else [])]

    return annotate(docs, "ids binary, n_tokens long" + ", text string" * decoded, encode)


def decode_ids(encoded: DataFrame, vocabulary: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``, the text that the row's ``ids`` stand for; null ids give an empty text."""
    definition = encoded.sparkSession.sparkContext.broadcast(read_definition(vocabulary))

    def decode(ids: pa.Array) -> list[pa.Array]:
        bpe = load(definition.value)
        return [pa.array([bpe.decode(np.frombuffer(x or b"", "<u4")) for x in ids.to_pylist()], pa.string())]

    return annotate(encoded, "decoded string", decode, keep, ("ids",))


def checked_round_trip(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every text; add ``ids``, ``n_tokens`` and SHA-256 digests of the ids and the decoded text."""
    digests = {"ids_sha256": F.sha2("ids", 256), "decoded_sha256": F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)}
    return encode_texts(docs, vocabulary, decoded=True).withColumns(digests)
