"""Remove lines that many documents share, such as navigation, notices and boilerplate.

Two Bloom filters over line hashes hold what was seen once and what was seen
again. Tasks contribute the filter positions of their lines; whole lines
travel only if the second filter suspects that they repeat. Those are counted
exactly, and the confirmed ones are dropped from their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.llm import textbatch as tb
from pixelfold.llm.repeat_filter import repeat_filter, suspected
from pixelfold.llm.rows import annotate, row_key, with_columns
from pixelfold.session import fresh_dir

COMMON_LINES = 1000


def _lines(column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """By chunk: (folded bytes, row, line number, key start, key end, key hash) of lines with a key."""
    for a, b, data, offsets in tb.chunks(column):
        words = tb.Words(data, offsets)
        breaks = np.flatnonzero(data == 10)
        starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
        ends = np.sort(np.concatenate([breaks, offsets[1:]]))
        per_text = np.diff(np.searchsorted(breaks, offsets)) + 1
        text = np.repeat(np.arange(b - a), per_text)
        number = np.arange(len(ends)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        i, j = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
        full = j > i
        lower = tb.lower_ascii(data)
        begin, end = words.starts[i[full]], words.ends[j[full] - 1]
        yield lower, a + text[full], number[full], begin, end, tb.byte_hashes(lower, begin, end)


def _hashes_by_document(column: pa.Array) -> list[np.ndarray]:
    """Key hashes of a batch's lines, each once per document."""
    found = [np.stack([row.astype(np.uint64), h]) for _, row, _, _, _, h in _lines(column)]
    return [np.unique(np.concatenate(found, axis=1), axis=1)[1]] if found else []


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False, filter_bits: int = 1 << 27) -> DataFrame:
    """Drop lines whose key occurs in at least ``min_docs`` documents (2 or more).

    A line's key is the line without ASCII white space at its ends, A-Z in
    lower case; lines without a key always stay. With ``keep_first`` the first
    occurrence stays (smallest doc_id, then line number). Rows equal in
    doc_id and text count as one document. Returns the given columns with the kept ``text``, and ``n_lines``
    and ``n_dropped``. A null text counts as one empty line and stays null.

    ``filter_bits`` bounds the broadcast (16 MB by default). A corpus with more
    lines than bits gets the same result, but more lines travel for counting.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2")
    spark = docs.sparkSession
    repeats = spark.sparkContext.broadcast(repeat_filter(docs.select("text"), _hashes_by_document, filter_bits))

    def suspects(batches):
        for batch in batches:
            ids, keys = batch.column(1), batch.column(2)
            for lower, row, number, begin, end, h in _lines(batch.column(0)):
                hit = suspected(repeats.value, h)
                raw = lower.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(row[hit])),
                        keys.take(pa.array(row[hit])),
                        pa.array(number[hit].astype(np.int32)),
                        pa.array([raw[i:j] for i, j in zip(begin[hit].tolist(), end[hit].tolist())], pa.binary()),
                    ],
                    ["doc_id", "k", "line", "key"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("text", "doc_id", row_key().alias("k")).mapInArrow(suspects, f"doc_id {id_type}, k binary, line int, key binary")
    folder = fresh_dir(spark, "suspected-lines")
    found.select("doc_id", "k", "line", F.unhex(F.md5("key")).alias("h")).write.parquet(folder)
    found = spark.read.parquet(folder)
    place = F.struct("doc_id", "k", "line")
    in_doc = found.groupBy("h", "k").agg(F.min(place).alias("place"))
    frequent = in_doc.groupBy("h").agg(F.count("*").alias("n"), F.min("place").alias("first")).where(F.col("n") >= min_docs)
    # The most common lines are sent to all tasks, so that none of them gathers in one.
    common = F.broadcast(frequent.orderBy(F.desc("n"), "h").limit(COMMON_LINES))
    rare = found.join(common.select("h"), "h", "left_anti").join(frequent, "h")
    dropped = found.join(common, "h").unionByName(rare)
    if keep_first:
        dropped = dropped.where(~place.eqNullSafe(F.col("first")))
    lines = dropped.groupBy("k").agg(F.collect_set("line").alias("_dropped"))
    joined = with_columns(docs, lines, "k")

    def cut(texts: pa.Array, drops: pa.Array) -> list[pa.Array]:
        kept, total, gone = [], [], []
        for text, drop in zip(texts.to_pylist(), drops.to_pylist()):
            total.append((text or "").count("\n") + 1)
            gone.append(len(drop or ()))
            if drop:
                out = set(drop)
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in out)
            kept.append(text)
        return [pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())]

    return annotate(joined, "text string, n_lines long, n_dropped long", cut, [c for c in docs.columns if c != "text"], ("text", "_dropped"))
