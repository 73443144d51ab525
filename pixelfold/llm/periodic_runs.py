"""Find stretches of text that repeat themselves, such as loops left by generators and scrapers, and collapse them.

A run is a longest stretch of words in which words q apart are the same. Periods
are searched by octave: [1], [2, 3], [4 .. 7] and so on. A run of period p holds
two periods, so some multiple of the octave's lower end lies in its first one.
From each such boundary the common prefix with every later position of the
octave (the text's Z-function there) and the common suffix before it give the run.

A text that fits into one tile is searched by the task that reads it. Longer
ones are cut into tiles that overlap by two periods and more. Tiles are dealt to
all tasks, and what they find is stitched by document and period.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelfold.llm import textbatch as tb
from pixelfold.llm.rows import annotate, row_key, with_columns

RUNS = "runs array<struct<start: long, length: long, period: long>>"


def _octave_runs(spans: tb.Spans, values: np.ndarray, offsets: np.ndarray, octave: int) -> np.ndarray:
    """Rows (first word, end, period) of repetitions whose period is in [2**octave, 2**(octave + 1))."""
    least = 1 << octave
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    boundary = np.arange(0, len(values), least)
    boundary = boundary[boundary + least < offsets[text[boundary] + 1]]
    a = np.repeat(boundary, least)
    b = a + np.tile(np.arange(least, 2 * least), len(boundary))
    begin, end = offsets[text[a]], offsets[text[a] + 1]
    near = np.flatnonzero(b < end)
    near = near[values[a[near]] == values[b[near]]]
    if (half := least // 2) > 1:
        # A repetition goes on for half a period at least, on one side of the boundary.
        i, j = a[near], b[near]
        after, before = j + half <= end[near], i - half >= begin[near]
        after[after] = spans.equal(i[after], j[after], half)
        before[before] = spans.equal(i[before] - half, j[before] - half, half)
        near = near[after | before]
    a, b, begin, end = a[near], b[near], begin[near], end[near]
    after, before = spans.alike_after(a, b, end - b), spans.alike_before(a, b, a - begin)
    found = after + before >= b - a
    return np.stack([a - before, b + after, b - a], axis=1)[found]


def _smallest_periods(found: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period, in order."""
    found = found[np.lexsort(found.T[::-1])]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    return found[new]


def _repetitions(values: np.ndarray, offsets: np.ndarray, octaves: range) -> np.ndarray:
    spans = tb.Spans(values)
    return _smallest_periods(np.concatenate([np.zeros((0, 3), np.int64), *(_octave_runs(spans, values, offsets, k) for k in octaves)]))


def _octaves(words: int) -> range:
    """Octaves of the periods that fit twice into so many words."""
    return range(max(words // 2, 0).bit_length())


def _kept(words: tb.Words, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Marks the words that stay: all but those after a run's first period."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    return np.cumsum(change)[:-1] == 0


def _joined(words: tb.Words, stay: np.ndarray) -> list[str]:
    raw, cuts = words.joined(stay)
    return [raw[i:j].decode("utf-8", "replace") for i, j in zip(cuts[:-1], cuts[1:])]


def _in_tiles(long: DataFrame, shortest: int, tile_words: int) -> DataFrame:
    """``runs`` by row key of texts that may span several tiles."""

    def tiles(batches):
        for batch in batches:
            for row, _, data, offsets in tb.chunks(batch.column(0), 1):
                codes = np.unique(tb.Words(data, offsets).hashes(), return_inverse=True)[1].astype(np.int32)
                if not (octaves := _octaves(len(codes))):
                    continue
                # Low octaves share their tiles; each higher one has its own, four of its smallest periods apart.
                shared = min(len(octaves), max((tile_words // 4).bit_length(), 1))
                for low, high in [(0, shared), *((k, k + 1) for k in octaves[shared:])]:
                    overlap = 4 << (high - 1)
                    step = max(tile_words, overlap)
                    for start in range(0, max(len(codes) - overlap, 1), step):
                        own = codes[start : start + step + overlap]
                        columns = [batch.column(1)[row : row + 1], *map(pa.array, ([low], [high], [start], [len(codes)], [own.tobytes()]))]
                        yield pa.RecordBatch.from_arrays(columns, ["k", "low", "high", "start", "n", "codes"])

    def solve(batches):
        for batch in batches:
            for key, low, high, start, n, codes in zip(*batch.columns):
                values = tb.mix(np.frombuffer(codes.as_buffer(), np.int32).astype(np.uint64) + np.uint64(1))
                found = _repetitions(values, np.array([0, len(values)]), range(low.as_py(), high.as_py()))
                cut = (found[:, 0] == 0) & (start.as_py() > 0) | (found[:, 1] == len(values)) & (start.as_py() + len(values) < n.as_py())
                begin, end, period = found[cut | (found[:, 1] - found[:, 0] >= shortest)].T
                columns = [pa.array([key.as_py()] * len(begin), pa.binary()), *map(pa.array, (begin + start.as_py(), end + start.as_py(), period))]
                yield pa.RecordBatch.from_arrays(columns, ["k", "start", "end", "period"])

    dealt = long.select("text", row_key().alias("k")).mapInArrow(tiles, "k binary, low long, high long, start long, n long, codes binary")
    found = dealt.repartition("k", "low", "start").mapInArrow(solve, "k binary, start long, end long, period long")
    # Two finds of one period are parts of one run if they have a whole period in common.
    order = Window.partitionBy("k", "period").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parts = found.withColumn("opens", F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True)).cast("int"))
    parts = parts.withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    whole = parts.groupBy("k", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    whole = whole.groupBy("k", "start", "end").agg(F.min("period").alias("period")).where(F.col("end") - F.col("start") >= shortest)
    run = F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period")
    return whole.groupBy("k").agg(F.array_sort(F.collect_list(run)).alias("runs"))


def collapse_runs(docs: DataFrame, shortest: int = 12, tile_words: int = 1 << 14) -> DataFrame:
    """Keep one period of every run of at least ``shortest`` words and two periods.

    Adds ``runs`` (start, length and smallest period in words, by start, then
    period) and replaces ``text`` by the words that stay, joined by one blank. A
    word goes if any run holds it after that run's first period. Empty texts have
    no runs; a null text stays null. Rows equal in doc_id and text have equal results.

    Texts of more than ``2 * tile_words`` bytes are searched in tiles of about ``tile_words`` words.
    """

    def whole(texts: pa.Array) -> list[pa.Array]:
        collapsed, counts, parts = [], [], []
        for _, _, data, offsets in tb.chunks(texts):
            words = tb.Words(data, offsets)
            found = _repetitions(words.hashes(), words.offsets, _octaves(int(words.counts.max(initial=0))))
            start, end, period = found[found[:, 1] - found[:, 0] >= shortest].T
            text = np.searchsorted(words.offsets, start, side="right") - 1
            collapsed += _joined(words, _kept(words, start, end, period))
            counts.append(np.bincount(text, minlength=len(words.counts)))
            parts.append(np.stack([start - words.offsets[text], end - start, period]))
        columns = np.concatenate([np.zeros((3, 0), np.int64), *parts], axis=1)
        runs = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
        ends = np.cumsum(np.concatenate([[0], *counts])).astype(np.int32)
        return [pa.array(collapsed, pa.string(), mask=np.asarray(texts.is_null())), pa.ListArray.from_arrays(pa.array(ends), runs)]

    def cut(texts: pa.Array, runs: pa.Array) -> list[pa.Array]:
        collapsed = []
        for row, _, data, offsets in tb.chunks(texts, 1):
            words = tb.Words(data, offsets)
            own = runs[row].values
            start, length, period = ([] if own is None else own.field(i).to_numpy() for i in range(3))
            start, length, period = (np.asarray(x, np.int64) for x in (start, length, period))
            collapsed += _joined(words, _kept(words, start, start + length, period))
        return [pa.array(collapsed, pa.string()), runs]

    fits = F.coalesce(F.octet_length("text") <= 2 * tile_words, F.lit(True))
    long = docs.where(~fits)
    joined = with_columns(long, _in_tiles(long, shortest, tile_words), "k")
    joined = joined.withColumn("runs", F.coalesce("runs", F.array().cast(RUNS.split(" ", 1)[1])))
    given = [c for c in docs.columns if c.lower() not in ("text", "runs")]
    short = annotate(docs.where(fits), "text string, " + RUNS, whole)
    return short.union(annotate(joined, "text string, " + RUNS, cut, given, ("text", "runs")))
