"""Sparse features of whole texts for linear and factorisation models: hashed words and structure statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pixelfold.llm import textbatch as tb

STATISTICS = ("bias", "log_words", "word_length", "long_words", "upper", "digits", "symbols", "marks", "line_length", "repeated_words", "repeated_lines", "bare_marks")
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>{}[]\\^~=+_@/"))
_MARKS = np.isin(np.arange(256), list(b"!?.,;:'\"()-"))
_SOLID = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(sums[offsets])


def features(column: pa.Array, buckets: int, stems: tuple[int, ...] = ()) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """By chunk: (first row, end row, text index, bucket, value) of all non-zero features.

    Words keep their letters and digits only, in lower case. Each text's word
    counts are damped and scaled to length one. With ``stems``, words also count
    by their first so many bytes, and counts are damped but not scaled, so that
    a few telling words weigh the same in long texts. Statistics follow the
    ``buckets`` hashed words in the order of STATISTICS.
    """
    for a, b, data, offsets in tb.chunks(column):
        words = tb.Words(data, offsets)
        n = np.maximum(words.counts, 1)
        lower = tb.lower_ascii(data)
        plain = ((lower >= 97) & (lower <= 122)) | ((lower >= 48) & (lower <= 57)) | (lower >= 128)
        # Letters alone decide the bucket, so "word," and "Word!!" meet.
        letters = np.flatnonzero(plain)
        begin, end = np.searchsorted(letters, words.starts), np.searchsorted(letters, words.ends)
        hashes = tb.byte_hashes(lower[letters], begin, end)
        text = words.text_of()
        solid = end > begin
        cells = [text[solid] * buckets + (hashes[solid] % np.uint64(buckets)).astype(np.int64)]
        for size in stems:
            long = np.flatnonzero(end - begin > size)
            stem = tb.byte_hashes(lower[letters], begin[long], begin[long] + size)
            cells.append(text[long] * buckets + (stem % np.uint64(buckets)).astype(np.int64))
        cell, count = np.unique(np.concatenate(cells), return_counts=True)
        rows, value = cell // buckets, 1 + np.log(count)
        norm = np.full(b - a, 4.0) if stems else np.sqrt(np.bincount(rows, value**2, b - a))
        size = np.maximum(_per_text(_SOLID[data], offsets), 1)
        share = lambda mask: _per_text(mask, offsets) / size
        lines = _per_text(data == 10, offsets) + 1
        whole = np.unique(np.stack([text.astype(np.uint64), hashes]), axis=1)[0].astype(np.int64) if len(text) else text
        breaks = np.flatnonzero(data == 10)
        line_start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
        line_end = np.sort(np.concatenate([breaks, offsets[1:]]))
        line_text = np.repeat(np.arange(b - a), lines)
        line = np.stack([line_text.astype(np.uint64), tb.byte_hashes(data, line_start, line_end)])[:, line_end > line_start]
        distinct = np.unique(line, axis=1)[0].astype(np.int64) if line.shape[1] else np.zeros(0, np.int64)
        full = np.maximum(np.bincount(line[0].astype(np.int64), minlength=b - a), 1)
        statistics = np.stack([
            np.ones(b - a),
            np.log1p(words.counts) / 8,
            size / n / 10,
            np.bincount(text, (words.ends - words.starts) > 20, b - a) / n,
            share((data >= 65) & (data <= 90)),
            share((data >= 48) & (data <= 57)),
            share(_SYMBOLS[data]),
            share(_MARKS[data]),
            np.log1p(n / lines) / 6,
            1 - np.bincount(whole, minlength=b - a) / n,
            1 - np.bincount(distinct, minlength=b - a) / full,
            np.bincount(text, ~solid, b - a) / n,
        ])
        k = len(STATISTICS)
        yield (
            a, b,
            np.concatenate([rows, np.tile(np.arange(b - a), k)]),
            np.concatenate([cell % buckets, np.repeat(buckets + np.arange(k), b - a)]),
            np.concatenate([value / norm[rows], statistics.ravel()]).astype(np.float32),
        )
