"""Remove word sequences that occur earlier in the corpus, whatever document they are in.

The corpus is a de Bruijn graph whose edges are windows of ``window`` words.
Consecutive windows with the same anchor (their smallest hash of a few words)
form a path. Paths with equal words are compacted to one row that
knows the first place they occur at; every other place of the path goes. Paths
that share an anchor but not all words are where the graph branches: Spark
joins compare their windows one by one.

Documents then look up their own first places, so each removal is checked
against document and word position.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.llm import textbatch as tb
from pixelfold.llm.repeat_filter import repeat_filter, suspected
from pixelfold.llm.rows import annotate, quoted
from pixelfold.session import fresh_dir


def _paths(data: np.ndarray, offsets: np.ndarray, window: int, anchor: int):
    """(words, window hashes, first word of each window, path starts, path ends, anchor hashes) of a chunk."""
    words = tb.Words(data, offsets)
    hashes = words.hashes()
    first, edges = tb.windows(hashes, words.offsets, window)
    at, short = tb.windows(hashes, words.offsets, anchor)
    values = np.zeros(len(words), np.uint64)
    values[at] = short
    place, least = first.copy(), values[first]
    for step in range(1, window - anchor + 1):
        other = values[first + step]
        less = other < least
        place[less] = first[less] + step
        least = np.minimum(least, other)
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    return words, edges, first, starts, np.append(starts[1:], len(edges))[: len(starts)], least[starts]


def _positions(lists: pa.Array, a: int, b: int, offsets: np.ndarray) -> np.ndarray:
    """Word positions in rows a to b, given within each text, as positions in the chunk."""
    own = lists.slice(a, b - a)
    sizes = own.value_lengths().fill_null(0).to_numpy()
    return own.flatten().to_numpy() + np.repeat(offsets[:-1], sizes)


def drop_repeated_spans(docs: DataFrame, window: int = 20, anchor: int = 8, filter_bits: int = 1 << 28) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that also starts earlier.

    Earlier means a smaller doc_id, or an earlier word of the same document;
    documents with the same doc_id follow a hash of their text, and null ids
    come first. Rows equal in doc_id and text count as one document. Sequences
    are judged on the input, not on what is left. Returns the given columns with
    ``text`` as the kept words joined by one space, and ``n_words`` and
    ``n_removed``. A null text becomes empty.

    ``filter_bits`` bounds the broadcast (32 MB by default) that spares most
    unrepeated paths the shuffle. The result doesn't depend on it.
    """
    spark = docs.sparkSession
    anchors_of = lambda column: [_paths(data, offsets, window, anchor)[-1] for _, _, data, offsets in tb.chunks(column, 2 << 20)]
    repeats = spark.sparkContext.broadcast(repeat_filter(docs.select("text"), anchors_of, filter_bits))

    def paths(batches):
        for batch in batches:
            for a, b, data, offsets in tb.chunks(batch.column(0), 2 << 20):
                words, edges, first, starts, ends, least = _paths(data, offsets, window, anchor)
                hit = suspected(repeats.value, least)
                starts, ends, least = starts[hit], ends[hit], least[hit]
                row = np.searchsorted(words.offsets, first[starts], side="right") - 1
                start = first[starts] - words.offsets[row]
                # Equal paths of a chunk are one row, for the earliest of them.
                order = pc.sort_indices(batch.slice(a, b - a).select(["id", "mark"]), sort_keys=[("id", "ascending"), ("mark", "ascending")], null_placement="at_start")
                rank = np.empty(b - a, np.int64)
                rank[order.to_numpy()] = np.arange(b - a)
                content = tb.span_hashes(edges, starts, ends)
                order = np.lexsort((start, rank[row], content))
                keep = order[np.diff(content[order], prepend=content[order[:1]] + np.uint64(1)) != 0]
                starts, ends, at = starts[keep], ends[keep], pa.array(a + row[keep])
                cuts = np.concatenate([[0], np.cumsum(8 * (ends - starts))]).astype(np.int32)
                held = pa.Array.from_buffers(pa.binary(), len(keep), [None, pa.py_buffer(cuts), pa.py_buffer(edges[tb.ragged(starts, ends - starts)].tobytes())])
                columns = [pa.array(least[keep].view(np.int64)), pa.array(content[keep].view(np.int64)), batch.column(1).take(at), batch.column(2).take(at), pa.array(start[keep].astype(np.int32)), held]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "content", "id", "mark", "start", "edges"])

    def unpack(batches):
        for batch in batches:
            found = [np.frombuffer(x, np.int64) for x in batch.column(3).to_pylist()]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            index = pa.array(np.repeat(np.arange(len(found)), sizes))
            offset = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            start = np.repeat(batch.column(2).to_numpy(), sizes) + offset
            edges = np.concatenate(found) if found else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(edges), batch.column(0).take(index), batch.column(1).take(index), pa.array(start.astype(np.int32))], ["edge", "id", "mark", "start"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    marked = docs.select("text", F.col("doc_id").alias("id"), F.hash("text").alias("mark"))
    place = F.struct("id", "mark", "start")
    folder = fresh_dir(spark, "repeated-paths")
    (
        marked.mapInArrow(paths, f"anchor long, content long, id {id_type}, mark int, start int, edges binary")
        .groupBy("content").agg(F.min(place).alias("place"), F.first("anchor").alias("anchor"), F.first("edges").alias("edges"))
        .select("anchor", "place.*", "edges").write.parquet(folder)
    )
    compact = spark.read.parquet(folder)
    branching = compact.groupBy("anchor").count().where("count > 1").select("anchor")
    edges = compact.join(branching, "anchor").select("id", "mark", "start", "edges").mapInArrow(unpack, f"edge long, id {id_type}, mark int, start int")
    firsts = edges.groupBy("edge").agg(F.min(place).alias("first"), F.count("*").alias("seen")).where("seen > 1").select("edge", "first")
    later = edges.join(firsts, "edge").where(~place.eqNullSafe(F.col("first"))).select("id", "mark", "start", F.lit(True).alias("later"))
    places = compact.select("id", "mark", "start", F.lit(False).alias("later")).union(later)
    places = places.groupBy("id", "mark").agg(
        F.collect_list(F.when(~F.col("later"), F.col("start"))).alias("firsts"), F.collect_list(F.when(F.col("later"), F.col("start"))).alias("later")
    )
    old = [c for c in docs.columns if c.lower() not in ("text", "n_words", "n_removed")]
    left = docs.select(F.col("doc_id").alias("_id"), F.hash("text").alias("_mark"), "text", F.struct(F.lit(0).alias("none"), *(quoted(c).alias(f"c{i}") for i, c in enumerate(old))).alias("_row"))
    joined = left.join(places, F.col("_id").eqNullSafe(F.col("id")) & (F.col("_mark") == F.col("mark")), "left")

    def cut(texts: pa.Array, firsts: pa.Array, later: pa.Array) -> list[pa.Array]:
        kept, total, gone = [], [], []
        for a, b, data, offsets in tb.chunks(texts):
            words, _, first, starts, ends, least = _paths(data, offsets, window, anchor)
            hit = suspected(repeats.value, least)
            begin, size = first[starts[hit]], (ends - starts)[hit]
            own = [_positions(x, a, b, words.offsets) for x in (firsts, later)]
            again = ~np.isin(begin, own[0])
            covered = np.zeros(len(words) + 1, np.int64)
            np.add.at(covered, begin[again], 1)
            np.add.at(covered, begin[again] + size[again] + window - 1, -1)
            np.add.at(covered, own[1], 1)
            np.add.at(covered, own[1] + window, -1)
            stay = np.cumsum(covered[:-1]) == 0
            out, cuts = words.joined(stay)
            kept += [out[i:j] for i, j in zip(cuts[:-1], cuts[1:])]
            total.append(words.counts)
            gone.append(words.counts - np.diff(np.concatenate([[0], np.cumsum(stay)])[words.offsets]))
        empty = [np.zeros(0, np.int64)]
        return [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(np.concatenate(total or empty)), pa.array(np.concatenate(gone or empty))]

    done = annotate(joined, "text string, n_words long, n_removed long", cut, ["_row"], ("text", "firsts", "later"))
    return done.select(*(F.col(f"_row.c{i}").alias(c) for i, c in enumerate(old)), "text", "n_words", "n_removed")
