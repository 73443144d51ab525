"""Vectorised words, lines and hashes over Arrow string columns.

A column is cut into chunks of whole texts with about a megabyte of UTF-8
each, so memory stays bounded by the longest text. Within a chunk all work is
numpy arithmetic on the bytes. Words are maximal runs of bytes other than the
ASCII white space 0x20 and 0x09-0x0D, which no multi-byte character contains.

Hashes are polynomial sums over a random table modulo 2**64, finished by a bit
mixer. They depend on content alone, so equal texts get equal hashes on every
machine and in every run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _U(0x9E3779B97F4A7C15))
_BASE = 0x2545F4914F6CDD1D
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for at least n positions."""
    if not _powers or len(_powers[0]) < n:
        size = 1 << max(12, int(n).bit_length())
        _powers.clear()
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers.append(np.multiply.accumulate(steps))
    return _powers


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for every span; equal content and length give equal hashes."""
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    lengths = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * down[starts] + lengths * _U(0x9E3779B97F4A7C15))


class Spans:
    """Compares spans of a sequence of hashes in constant time each."""

    def __init__(self, values: np.ndarray):
        self.up = _power_tables(len(values) + 1)[0]
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self.up[: len(values)], out=self.sums[1:])

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether values[a : a + length] equals values[b : b + length], where a <= b."""
        first, second = (self.sums[x + length] - self.sums[x] for x in (a, b))
        return first * self.up[b - a] == second

    def alike_after(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values, ``limit`` at most, are the same from a and from b onwards, where a <= b."""
        return self._alike(limit, lambda i, n: self.equal(a[i], b[i], n))

    def alike_before(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values, ``limit`` at most, are the same back from a and from b, where a <= b."""
        return self._alike(limit, lambda i, n: self.equal(a[i] - n, b[i] - n, n))

    @staticmethod
    def _alike(limit: np.ndarray, same: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        length = np.zeros(len(limit), dtype=np.int64)
        step = 1 << int(limit.max(initial=0)).bit_length()
        while step := step >> 1:
            open_ = np.flatnonzero(length + step <= limit)
            longer = length[open_] + step
            hit = same(open_, longer)
            length[open_[hit]] = longer[hit]
        return length


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, end row, bytes, text offsets); null texts are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        own = offsets[first : end + 1]
        yield first, end, data[own[0] : own[-1]], own - own[0]
        first = end


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class Words:
    """The words of a chunk: byte spans, and where each text's words begin."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        solid = ~_SPACE[data]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[offsets] = True
        before = np.empty(len(data), dtype=bool)
        before[:1] = False
        before[1:] = solid[:-1]
        after = np.empty(len(data), dtype=bool)
        after[-1:] = False
        after[:-1] = solid[1:]
        self.data = data
        self.starts = np.flatnonzero(solid & (~before | cut[:-1]))
        self.ends = np.flatnonzero(solid & (~after | cut[1:])) + 1
        self.offsets = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, data: np.ndarray | None = None) -> np.ndarray:
        """One hash per word; pass folded bytes of equal length to hash them instead."""
        return span_hashes(_BYTE_VALUES[self.data if data is None else data], self.starts, self.ends)

    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def joined(self, stay: np.ndarray) -> tuple[bytes, list[int]]:
        """The marked words of every text joined by one blank: (all bytes, where each text begins and ends)."""
        kept, text = np.flatnonzero(stay), self.text_of()[stay]
        last = np.append(text[1:] != text[:-1], True)[: len(kept)]
        size = self.ends[kept] - self.starts[kept] + ~last
        begin = np.cumsum(size) - size
        total = int(size.sum())
        padded = np.append(self.data, np.uint8(32))
        out = padded[np.arange(total) + np.repeat(self.starts[kept] - begin, size)]
        out[(begin + size - 1)[~last]] = 32
        cuts = np.concatenate([[0], np.cumsum(np.bincount(text, size, len(self.counts)))]).astype(np.int64)
        return out.tobytes(), cuts.tolist()


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Fold A-Z to a-z in UTF-8 bytes."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per byte span."""
    return span_hashes(_BYTE_VALUES[data], starts, ends)


def ragged(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indices begin[i] .. begin[i] + length[i] - 1 for every i, one after another."""
    ends = np.cumsum(length, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(begin - (ends - length), length) + np.arange(total)


def windows(hashes: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of k consecutive words within a text: (first word's index, hash)."""
    counts = np.maximum(np.diff(offsets) - k + 1, 0)
    begin = np.concatenate([[0], np.cumsum(counts)])
    first = np.arange(begin[-1]) + np.repeat(offsets[:-1] - begin[:-1], counts)
    return first, span_hashes(hashes, first, first + k)


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words' letters and digits, and each text's first term; words of marks alone are left out.

    Expects text in lower case, so that "Word," and "WORD!!" are one term.
    """
    words = Words(data, offsets)
    letters = np.flatnonzero(((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57)) | (data >= 128))
    begin, end = np.searchsorted(letters, words.starts), np.searchsorted(letters, words.ends)
    solid = end > begin
    hashes = byte_hashes(data[letters], begin[solid], end[solid])
    return hashes, np.concatenate([[0], np.cumsum(solid)])[words.offsets]
