"""Align the tokens of two tokenisers on the same texts: a byte-level BPE (A) and a piece model with byte fallback (B).

Both spell a text with one blank before it. Where a token of A and a token of B
end at the same byte, the text is cut into groups; two tokens are linked if they
have bytes in common.

A part of a text gives a fragment: an open beginning up to its first common cut,
closed groups, and an open end. Two neighbouring fragments compose to one: what
the first leaves open and the second begins with is aligned together. This is
associative, so very long texts are cut into parts that all tasks share, and
their fragments are composed in a tree. Other texts are a single fragment.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.llm import bpe
from pixelfold.llm import textbatch as tb
from pixelfold.llm.rows import annotate, quoted, row_key, with_columns
from pixelfold.session import fresh_dir

FIELDS = "n_a long, n_b long, n_groups long, n_links long, groups string, links binary"
_FRAGMENT = (
    "k binary, part long, spelled boolean, a_start long, b_start long, first_a binary, first_b binary, "
    "cut long, last_a binary, last_b binary, n_a long, n_b long, n_groups long, n_links long, groups string, links binary"
)
# Neighbouring fragments that one task composes.
FAN_IN = 8
_NONE = np.zeros(0, np.uint16)
_encoders: dict[int, tuple[bpe.Bpe, Pieces]] = {}


class Pieces:
    """A sentencepiece model whose pieces never go on after a word's last letter, with the words encoded so far."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = p = SentencePieceProcessor(model_proto=model)
        texts = [p.id_to_piece(i) for i in range(p.get_piece_size())]
        if any(left != "▁" and right == "▁" for t in texts for left, right in zip(t, t[1:])):
            raise ValueError("the model has pieces that span words")
        self.spelled = [
            b"" if p.is_control(i) or p.is_unknown(i) else bytes([int(t[3:5], 16)]) if p.is_byte(i) else t.replace("▁", " ").encode()
            for i, t in enumerate(texts)
        ]
        self.length = np.fromiter(map(len, self.spelled), np.int64, len(texts))
        self.blank = [p.piece_to_id("▁")]
        self.known = bpe.WordIds()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, number of ids by text) of texts that begin with a blank. Words that the ids don't spell have none."""
        ids, counts = [_NONE], [np.zeros(0, np.int64)]
        for _, _, data, offsets in tb.chunks(column):
            blank = data == 32
            first = blank.copy()
            first[1:] &= ~blank[:-1]
            first[offsets[:-1][np.diff(offsets) > 0]] = True
            starts = np.flatnonzero(first)
            ends = np.append(starts[1:], len(data))[: len(starts)]
            codes, distinct = pd.factorize(tb.byte_hashes(data, starts, ends))
            if len(self.known.keys) > self.known.limit or len(self.known.ids) > 8 * self.known.limit:
                self.known.clear()
            index, there = self.known.find(distinct)
            if not there.all():
                sample = np.zeros(len(distinct), np.int64)
                sample[codes] = np.arange(len(codes))
                missing, raw = np.flatnonzero(~there), data.tobytes()
                words = [raw[starts[i] : ends[i]] for i in sample[missing]]
                # The model puts the first blank itself, except before nothing.
                found = self.processor.encode([w[1:].decode("utf-8", "replace") for w in words], num_threads=1)
                found = [self.blank if w == b" " else x for x, w in zip(found, words)]
                found = [x if b"".join(map(self.spelled.__getitem__, x)) == w else [] for x, w in zip(found, words)]
                length = np.fromiter(map(len, found), np.int32, len(found))
                self.known.add(distinct[missing], length, np.fromiter((i for x in found for i in x), np.uint16, int(length.sum())))
                index, _ = self.known.find(distinct)
            index = index[codes]
            length = self.known.length[index]
            ids.append(self.known.ids[tb.ragged(self.known.begin[index], length)])
            total = np.concatenate([[0], np.cumsum(length, dtype=np.int64)])
            counts.append(np.diff(total[np.searchsorted(starts, offsets)]))
        return np.concatenate(ids), np.concatenate(counts)


def _load(definition: str, model: bytes) -> tuple[bpe.Bpe, Pieces]:
    key = hash((definition, model))
    if key not in _encoders:
        first = bpe.Bpe(definition)
        first.tokenizer.encode_special_tokens, first.special = True, []
        _encoders.clear()
        _encoders[key] = first, Pieces(model)
    return _encoders[key]


def _encode_a(encoder: bpe.Bpe, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    found = [ids for _, ids in encoder.encode(column)]
    return np.concatenate([_NONE, *found]), np.fromiter(map(len, found), np.int64, len(found))


_digits: list[np.ndarray] = []


def _decimals() -> list[np.ndarray]:
    """Begin and length of every 16-bit number in decimal, each with room for a mark after it, and their characters."""
    if not _digits:
        texts = [b"%d," % i for i in range(1 << 16)]
        length = np.fromiter(map(len, texts), np.int64, len(texts))
        _digits.extend([np.cumsum(length) - length, length, np.frombuffer(b"".join(texts), np.uint8)])
    return _digits


@dataclass
class Groups:
    """Closed groups of several texts, by text: counts, the groups in writing, and distinct links with their number."""

    n_groups: np.ndarray
    n_links: np.ndarray
    written: list[bytes]
    links: list[bytes]


def _closed(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray, text_ends: np.ndarray) -> Groups:
    """Groups of texts in which A and B begin and end together; ends count from the first text's start."""
    # Both lists of ends are sorted, so a stable sort merges them; at a common cut the end of A comes first.
    merged = np.concatenate([a_ends, b_ends])
    order = np.argsort(merged, kind="stable")
    merged, of_a = merged[order], order < len(a)
    cut = np.zeros(len(merged), dtype=bool)
    cut[1:] = merged[1:] == merged[:-1]
    up_to_a, up_to_b, up_to_cut = np.cumsum(of_a), np.cumsum(~of_a), np.cumsum(cut)
    # Between two neighbouring ends lie the common bytes of exactly one pair of tokens.
    pair = a[(up_to_a - of_a)[~cut]].astype(np.uint64) << np.uint64(16) | b[(up_to_b - ~of_a)[~cut]]
    text = np.searchsorted(text_ends, merged[~cut])
    distinct, n = np.unique(text.astype(np.uint64) << np.uint64(32) | pair, return_counts=True)
    packed = np.stack([distinct.astype(np.uint32), n.astype(np.uint32)], axis=1)
    of_text = np.searchsorted(distinct >> np.uint64(32), np.arange(len(text_ends) + 1, dtype=np.uint64))

    begin, length, characters = _decimals()
    cuts, through_a, through_b = merged[cut], up_to_a[cut], up_to_b[cut]
    group = up_to_cut - cut
    group_a, group_b = group[of_a], group[~of_a]
    place_a = np.arange(len(a)) + np.concatenate([[0], through_b])[group_a]
    place_b = np.arange(len(b)) + through_a[group_b]
    tokens = np.zeros(len(a) + len(b), np.uint16)
    tokens[place_a], tokens[place_b] = a, b
    size = length[tokens]
    last = np.cumsum(size) - 1
    out = characters[tb.ragged(begin[tokens], size)]
    out[last[place_a[through_a - 1]]] = ord("|")
    out[last[place_b[through_b - 1]]] = ord(";")
    groups = np.searchsorted(cuts, text_ends, side="right")
    stop = np.concatenate([[0], np.concatenate([[-1], last[place_b[through_b - 1]]])[groups] + 1])
    raw = out.tobytes()
    return Groups(
        np.diff(groups, prepend=0),
        np.bincount(text, minlength=len(text_ends))[: len(text_ends)],
        [raw[i : max(j - 1, i)] for i, j in zip(stop[:-1].tolist(), stop[1:].tolist())],
        [packed[i:j].tobytes() for i, j in zip(of_text[:-1], of_text[1:])],
    )


def _added(links: list[bytes]) -> bytes:
    """One table of links from several."""
    table = np.frombuffer(b"".join(links), np.uint32).reshape(-1, 2)
    keys, at = np.unique(table[:, 0], return_inverse=True)
    return np.stack([keys, np.bincount(at, table[:, 1], len(keys)).astype(np.uint32)], axis=1).tobytes()


@dataclass
class Fragment:
    """Part of a text: open tokens up to the first common cut, closed groups, open tokens from the last cut on.

    Without a common cut (``cut`` is None) all tokens are in the open beginning.
    """

    a_start: int
    b_start: int
    first_a: np.ndarray
    first_b: np.ndarray
    cut: int | None
    last_a: np.ndarray
    last_b: np.ndarray
    n_groups: int
    n_links: int
    groups: bytes
    links: bytes

    @classmethod
    def of(cls, a_start: int, a: np.ndarray, b_start: int, b: np.ndarray, lengths: tuple[np.ndarray, np.ndarray]) -> Fragment:
        """The fragment of tokens a and b, which begin at the given bytes of their text."""
        a_ends, b_ends = a_start + np.cumsum(lengths[0][a]), b_start + np.cumsum(lengths[1][b])
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        if a_start == b_start:
            cuts = np.concatenate([[a_start], cuts])
        if not len(cuts):
            return cls(a_start, b_start, a, b, None, _NONE, _NONE, 0, 0, b"", b"")
        (i, j), (k, m) = (np.searchsorted(ends, cuts[[0, -1]], side="right") for ends in (a_ends, b_ends))
        inner = _closed(a[i:j], a_ends[i:j] - cuts[0], b[k:m], b_ends[k:m] - cuts[0], cuts[-1:] - cuts[0])
        counts = int(inner.n_groups[0]), int(inner.n_links[0])
        return cls(a_start, b_start, a[:i], b[:k], int(cuts[-1]), a[j:], b[m:], *counts, inner.written[0], inner.links[0])

    def compose(self, after: Fragment, lengths: tuple[np.ndarray, np.ndarray]) -> Fragment:
        """This fragment and the one that follows it as one."""
        if self.cut is None:
            start, a, b = (self.a_start, self.b_start), self.first_a, self.first_b
        else:
            start, a, b = (self.cut, self.cut), self.last_a, self.last_b
        between = Fragment.of(start[0], np.concatenate([a, after.first_a]), start[1], np.concatenate([b, after.first_b]), lengths)
        parts = [between] if self.cut is None else [self, between]
        parts += [after] if after.cut is not None else []
        first, last = parts[0], parts[-1]
        return Fragment(
            first.a_start, first.b_start, first.first_a, first.first_b, last.cut, last.last_a, last.last_b,
            sum(p.n_groups for p in parts), sum(p.n_links for p in parts), b";".join(p.groups for p in parts if p.groups), _added([p.links for p in parts]),
        )


def _in_parts(long: DataFrame, encoders, part_chars: int) -> DataFrame:
    """The columns of ``FIELDS`` by row key ``k``, for texts that are cut into parts of about ``part_chars`` characters."""

    def cut(batches):
        first, _ = encoders()
        for batch in batches:
            for i, key in enumerate(batch.column(1)):
                column = pc.binary_join_element_wise(" ", batch.column(0)[i : i + 1], "")
                for _, _, text, _, starts, _, whole in first.words(column):
                    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
                    size = np.concatenate([[0], np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))])
                    blank = np.flatnonzero((points[1:] == 32) & (points[:-1] != 32)) + 1
                    if len(whole):
                        # Characters of unknown kind: cut only at single blanks between ASCII characters.
                        inner = blank[blank + 1 < len(points)]
                        starts = inner[(points[inner - 1] > 32) & (points[inner - 1] < 127) & (points[inner + 1] > 32) & (points[inner + 1] < 127)]
                    at = np.arange(part_chars, len(points), part_chars)
                    ends = [np.concatenate([[0], np.append(s, len(points))[np.searchsorted(s, at)], [len(points)]]) for s in (starts, blank)]
                    for part, (a, a_end, b, b_end) in enumerate(zip(ends[0], ends[0][1:], ends[1], ends[1][1:])):
                        values = key.as_py(), part, size[a], size[b], text[a:a_end], text[b:b_end]
                        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values], ["k", "part", "a_start", "b_start", "a", "b"])

    def row(key: bytes, part: int, spelled: bool, n_a: int, n_b: int, f: Fragment) -> pa.RecordBatch:
        opened = [x.tobytes() for x in (f.first_a, f.first_b)], [x.tobytes() for x in (f.last_a, f.last_b)]
        values = [key, part, spelled, f.a_start, f.b_start, *opened[0], f.cut, *opened[1], n_a, n_b, f.n_groups, f.n_links, f.groups.decode(), f.links]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

    binary, whole_number = pa.binary(), pa.int64()
    of_type = {"binary": binary, "long": whole_number, "boolean": pa.bool_(), "string": pa.string()}
    names, types = zip(*((name, of_type[kind]) for name, kind in (field.split() for field in _FRAGMENT.split(", "))))

    def encode(batches):
        first, second = encoders()
        lengths = first.pieces()[1], second.length
        for batch in batches:
            for i, (key, part, a_start, b_start, a, b) in enumerate(zip(*(c.to_pylist() for c in batch.columns))):
                ids_a, _ = _encode_a(first, batch.column(4)[i : i + 1])
                ids_b, _ = second.encode(batch.column(5)[i : i + 1])
                spelled = int(lengths[0][ids_a].sum()) == len(a.encode()) and int(lengths[1][ids_b].sum()) == len(b.encode())
                yield row(key, part, spelled, len(ids_a), len(ids_b), Fragment.of(a_start, ids_a, b_start, ids_b, lengths))

    def compose(group: pa.Table) -> pa.Table:
        first, second = encoders()
        lengths, done = (first.pieces()[1], second.length), None
        rows = group.sort_by("part").to_pylist()
        for r in rows:
            opened = {name: np.frombuffer(r[name], np.uint16) for name in ("first_a", "first_b", "last_a", "last_b")}
            f = Fragment(**{name: r[name] for name in ("a_start", "b_start", "cut", "n_groups", "n_links", "links")}, groups=r["groups"].encode(), **opened)
            done = f if done is None else done.compose(f, lengths)
        totals = (sum(r[name] for r in rows) for name in ("n_a", "n_b"))
        return pa.Table.from_batches([row(rows[0]["k"], rows[0]["part"] // FAN_IN, all(r["spelled"] for r in rows), *totals, done)])

    parts = long.select("text", row_key().alias("k")).dropDuplicates(["k"]).mapInArrow(cut, "k binary, part long, a_start long, b_start long, a string, b string")
    folder = fresh_dir(long.sparkSession, "token-fragments")
    parts.repartition("k", "part").mapInArrow(encode, _FRAGMENT).write.parquet(folder)
    fragments = long.sparkSession.read.parquet(folder)
    most = fragments.agg(F.max("part")).first()[0] or 0
    while most:
        fragments, most = fragments.groupBy("k", F.floor(F.col("part") / FAN_IN)).applyInArrow(compose, _FRAGMENT), most // FAN_IN
    fields = [f.split()[0] for f in FIELDS.split(", ")]
    return fragments.where("spelled").select("k", *fields)


def align_tokens(docs: DataFrame, byte_level: str | None = None, piece_model: str | None = None, part_chars: int = 1 << 16) -> DataFrame:
    """Add how the tokens of two vocabularies go together in every text.

    New columns: ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``groups``
    (such as ``12,7|40;3|5,6``: ids of A and of B, group by group) and ``links``
    (see ``link_table``). Texts that are null, empty or not spelled by the tokens
    of both vocabularies have zeros and empty values. Special tokens in a text are
    plain text. Rows equal in doc_id and text have equal results.

    The vocabularies are byte_bpe_50k.json and piece_bpe_32k.model in the folder
    that TOKENIZER_DIR names, unless other files are given.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(bpe.read_definition(byte_level))
    with open(piece_model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    encoders = lambda: _load(definition.value, model.value)

    def align(texts: pa.Array) -> list[pa.Array]:
        first, second = encoders()
        n, written, links = [np.zeros((4, 0), np.int64)], [], []
        for i, j, data, offsets in tb.chunks(texts):
            own = pc.binary_join_element_wise(" ", texts[i:j].fill_null(""), "")
            a, in_a = _encode_a(first, own)
            b, in_b = second.encode(own)
            size = np.diff(offsets) + 1
            sums = (np.concatenate([[0], np.cumsum(lengths[ids])]) for lengths, ids in ((first.pieces()[1], a), (second.length, b)))
            spelled = size > 1
            for total, count in zip(sums, (in_a, in_b)):
                spelled &= np.diff(total[np.concatenate([[0], np.cumsum(count)])]) == size
            a, b = a[np.repeat(spelled, in_a)], b[np.repeat(spelled, in_b)]
            ends = np.cumsum(first.pieces()[1][a]), np.cumsum(second.length[b])
            found = _closed(a, ends[0], b, ends[1], np.cumsum(np.where(spelled, size, 0)))
            n.append(np.stack([in_a * spelled, in_b * spelled, found.n_groups, found.n_links]))
            written += [w.decode() for w in found.written]
            links += found.links
        return [*map(pa.array, np.concatenate(n, axis=1)), pa.array(written, pa.string()), pa.array(links, pa.binary())]

    fits = F.coalesce(F.length("text") <= part_chars, F.lit(True))
    long = docs.where(~fits)
    names = [f.split()[0] for f in FIELDS.split(", ")]
    given = [c for c in docs.columns if c.lower() not in names]
    joined = with_columns(long, _in_parts(long, encoders, part_chars), "k")
    blank = {"groups": F.lit(""), "links": F.lit(b"")}
    joined = joined.select(*map(quoted, given), *(F.coalesce(name, blank.get(name, F.lit(0))).alias(name) for name in names))
    return annotate(docs.where(fits), FIELDS, align).union(joined)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many documents hold each linked pair of ids: (a, b, n, best), where ``best`` marks the highest n of its a."""

    def count(batches):
        for batch in batches:
            links = np.frombuffer(b"".join(x.as_py() or b"" for x in batch.column(0)), np.uint32)[::2]
            pairs, n = np.unique(links, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (pairs >> 16, pairs & 0xFFFF, n)], ["a", "b", "n"])

    counted = aligned.select("links").mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    return counted.join(counted.groupBy("a").agg(F.max("n").alias("most")), "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame, max_pairs: int = 1 << 20) -> DataFrame:
    """Add ``n_best``, the links that are their A id's most widespread ones, and ``count_sum``, all links' document counts together.

    ``aligned`` has the ``links`` of ``align_tokens``. The ``max_pairs`` most
    widespread pairs are sent to all tasks (13 MB at most by default). Rarer
    pairs are in few documents each and are joined.
    """
    spark = aligned.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        folder = fresh_dir(spark, name)
        df.write.parquet(folder)
        return spark.read.parquet(folder)

    names = [c for c in aligned.columns if c.lower() not in ("n_best", "count_sum")]
    given = aligned.select(*(quoted(c).alias(f"c{i}") for i, c in enumerate(names)), F.col("links").alias("links"), F.monotonically_increasing_id().alias("row"))
    given = stored(given, "token-links")
    counts = stored(link_counts(given), "link-counts")
    top = counts.orderBy(F.desc("n"), "a", "b").limit(max_pairs).toArrow().sort_by([("a", "ascending"), ("b", "ascending")])
    a, b, n, best = (top[c].to_numpy() for c in ("a", "b", "n", "best"))
    known = spark.sparkContext.broadcast(((a << 16 | b).astype(np.uint32), n, best))

    def rate(links: pa.Array) -> list[pa.Array]:
        pairs, n, best = known.value
        raw = [x.as_py() or b"" for x in links]
        row = np.repeat(np.arange(len(raw)), [len(x) // 8 for x in raw])
        pair, times = np.frombuffer(b"".join(raw), np.uint32).reshape(-1, 2).T
        at = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
        there = pairs[at] == pair if len(pairs) else np.zeros(len(pair), bool)
        at, own, rest = at[there], times[there].astype(np.int64), np.flatnonzero(~there)
        sums = []
        for values in (own * best[at], own * n[at]):
            total = np.zeros(len(raw), np.int64)
            np.add.at(total, row[there], values)
            sums.append(total)
        ends = np.searchsorted(row[rest], np.arange(len(raw) + 1)).astype(np.int32)
        left = pa.ListArray.from_arrays(pa.array(ends), pa.array(pair[rest].astype(np.int64) << 32 | times[rest]))
        return [*map(pa.array, sums), left]

    rated = annotate(given, "n_best long, count_sum long, rest array<long>", rate, [c for c in given.columns if c != "links"], ("links",))
    rare = rated.where("size(rest) > 0").select("row", F.explode("rest").alias("link"))
    pair, times = F.shiftrightunsigned("link", 32), F.col("link").bitwiseAND(0xFFFFFFFF)
    rare = rare.select("row", F.shiftright(pair, 16).alias("a"), pair.bitwiseAND(0xFFFF).alias("b"), times.alias("times"))
    more = rare.join(counts, ["a", "b"]).groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more"))
    out = [F.col(f"c{i}").alias(c) for i, c in enumerate(names)]
    full = rated.where("size(rest) = 0").select(*out, "n_best", "count_sum")
    return full.union(rated.where("size(rest) > 0").join(more, "row").select(*out, F.col("n_best") + F.col("more_best"), F.col("count_sum") + F.col("more")))
