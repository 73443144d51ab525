"""Find benchmark items inside training texts.

The items are indexed by term with BM25 impacts, scaled so that an item scores
1 against itself. Every passage of every text is a query. Upper bounds per
block of items, as in block-max WAND, rule out nearly all items; open blocks
are scored in full, and what reaches the threshold must also share the item's
question and its answer word for word.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.llm import textbatch as tb
from pixelfold.llm.rows import keeping_columns, row_key

BLOCK_ITEMS = 16


class ItemIndex:
    """Inverted index of benchmark items with a bound per term and block, for scores from ``threshold``."""

    def __init__(self, ids: list, texts: list[str], threshold: float, k1: float = 1.2, b: float = 0.5, common: float = 0.1):
        parts = [_question_and_answer(t) for t in texts]
        self.ids = ids
        self.threshold = threshold
        self.parts = [[_terms(p) for p in pair] for pair in parts]
        whole = [_terms(t) for t in texts]
        sizes = np.array([len(w) for w in whole], np.int64)
        self.longest = int(max(sizes, default=1))
        item = np.repeat(np.arange(len(ids)), sizes)
        self.terms, term = np.unique(np.concatenate([*whole, np.zeros(0, np.uint64)]), return_inverse=True)
        pair, count = np.unique(item * max(1, len(self.terms)) + term, return_counts=True)
        item, term = pair // max(1, len(self.terms)), pair % max(1, len(self.terms))
        holders = np.bincount(term, minlength=len(self.terms))
        rarity = np.log1p((len(ids) - holders + 0.5) / (holders + 0.5))
        impact = rarity[term] * count * (k1 + 1) / (count + k1 * (1 - b + b * sizes[item] / max(1, sizes.mean() if len(sizes) else 1)))
        impact /= np.maximum(np.bincount(item, impact, len(ids)), 1e-9)[item]
        self.items = _lists(term, item, impact, len(self.terms))
        # Terms of many items aren't looked up for the bounds: each block counts them as if they were all there.
        many = holders > max(1, common * len(ids))
        blocks = -(-max(1, len(ids)) // BLOCK_ITEMS)
        self.rest = np.zeros(blocks)
        np.maximum.at(self.rest, np.arange(len(ids)) // BLOCK_ITEMS, np.bincount(item, impact * many[term], len(ids)))
        # Where such terms could make a hit by themselves, as with repeated items, the block looks up all of its terms.
        whole = self.rest >= threshold - 1e-6
        self.rest[whole] = 0
        listed = ~many[term] | whole[item // BLOCK_ITEMS]
        cell, place = np.unique(term[listed] * blocks + item[listed] // BLOCK_ITEMS, return_inverse=True)
        highest = np.zeros(len(cell))
        np.maximum.at(highest, place, impact[listed])
        self.blocks = _lists(cell // blocks, cell % blocks, highest, len(self.terms))

    def search(self, passage: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(passage, item, score) of all pairs that reach the threshold, from distinct (passage, term) pairs."""
        key, bound = _sums(self.blocks, passage, term, len(self.rest))
        # The slack covers sums that differ in their last digits by the order of terms.
        alive = bound + self.rest[key % len(self.rest)] >= self.threshold - 1e-6
        opened = key[alive]
        if not len(opened):
            return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        own = np.isin(passage, opened // len(self.rest))
        key, score = _sums(self.items, passage[own], term[own], len(self.ids))
        at, item = key // len(self.ids), key % len(self.ids)
        hit = (score >= self.threshold) & np.isin(at * len(self.rest) + item // BLOCK_ITEMS, opened)
        return at[hit], item[hit], score[hit]


def _lists(term: np.ndarray, to: np.ndarray, value: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(term, kind="stable")
    return np.searchsorted(term[order], np.arange(n + 1)), to[order], value[order]


def _sums(lists, passage: np.ndarray, term: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Add up list values by passage and list entry; the keys are passage * width + entry."""
    begin, to, value = lists
    size = begin[term + 1] - begin[term]
    at = tb.ragged(begin[term], size)
    key, place = np.unique(np.repeat(passage, size) * width + to[at], return_inverse=True)
    return key, np.bincount(place, value[at], len(key))


def _terms(text: str) -> np.ndarray:
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    return tb.terms(data, np.array([0, len(data)]))[0]


def _question_and_answer(text: str) -> tuple[str, str]:
    """An item's last sentence answers what stands before it; a single sentence is split at two thirds."""
    sentences = [s for s in re.split(r"(?<=[.?!])\s+|\n", text) if s.strip()]
    if len(sentences) > 1:
        return " ".join(sentences[:-1]), sentences[-1]
    words = text.split()
    cut = -(-2 * len(words) // 3)
    return " ".join(words[:cut]), " ".join(words[cut:])


def _overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of the part's word triples (or of the whole part, if shorter) that the passage holds."""
    k = min(3, len(part))
    if not k:
        return 1.0
    runs = lambda x: tb.windows(x, np.array([0, len(x)]), k)[1]
    return float(np.isin(runs(part), runs(passage)).mean())


def find_benchmark_items(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.6, block_rows: int = 20_000) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, row key, item_id and score.

    ``items`` has item_id and text. They are indexed in broadcast blocks of about
    ``block_rows``, each against all documents, so any number of items works.
    Passages are twice as long as the longest item and overlap by half, so that
    every item lies within one. Items without words and null texts match
    nothing. Rows equal in doc_id and text give one result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.lower("text").alias("text"), "doc_id", row_key().alias("row_key"))
    item_type, id_type = (df.schema[c].dataType.simpleString() for df, c in ((items, "item_id"), (docs, "doc_id")))
    usable = items.where(F.col("text").rlike(r"[\p{L}\p{N}]")).select("item_id", "text").distinct()
    n_blocks = max(1, -(-usable.count() // block_rows))

    def search(index):
        def run(batches):
            own = index.value
            step = max(32, own.longest)
            for batch in batches:
                for a, _, data, offsets in tb.chunks(batch.column(0)):
                    hashes, begin = tb.terms(data, offsets)
                    sizes = np.diff(begin)
                    text = np.repeat(np.arange(len(sizes)), sizes)
                    # Passage p of a text covers its steps p and p + 1.
                    first = np.cumsum(sizes // step + 2) - sizes // step - 1
                    term = np.minimum(np.searchsorted(own.terms, hashes), max(0, len(own.terms) - 1))
                    known = np.flatnonzero(own.terms[term] == hashes) if len(own.terms) else np.zeros(0, int)
                    later = first[text[known]] + (known - begin[text[known]]) // step
                    pair = np.unique(np.concatenate([later, later - 1]) * len(own.terms) + np.tile(term[known], 2))
                    found = own.search(pair // len(own.terms), pair % len(own.terms)) if len(pair) else ((), (), ())
                    best: dict[tuple[int, int], float] = {}
                    for passage, item, score in zip(*found):
                        row = int(np.searchsorted(first - 1, passage, side="right")) - 1
                        start = begin[row] + max(0, passage - first[row]) * step
                        words = hashes[start : min(begin[row + 1], start + 2 * step)]
                        if all(_overlap(part, words) >= overlap for part in own.parts[item]):
                            best[row, item] = max(score, best.get((row, item), 0.0))
                    rows = pa.array([a + r for r, _ in best], pa.int64())
                    columns = [batch.column(1).take(rows), batch.column(2).take(rows), pa.array([own.ids[i] for _, i in best], pa_type), pa.array(best.values(), pa.float64())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "item_id", "score"])

        return run

    pa_type = items.select("item_id").limit(0).toArrow().schema.field(0).type
    hits = []
    for block in range(n_blocks):
        rows = usable.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).collect()
        index = spark.sparkContext.broadcast(ItemIndex([r.item_id for r in rows], [r.text for r in rows], threshold))
        hits.append(texts.mapInArrow(search(index), f"doc_id {id_type}, row_key binary, item_id {item_type}, score double"))
    return reduce(DataFrame.union, hits).groupBy("doc_id", "row_key", "item_id").agg(F.max("score").alias("score"))


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Documents without any benchmark item in them, with all their columns.

    Null and empty texts hold no item and stay. Rows equal in doc_id and text stay or go together.
    """

    def clean(docs: DataFrame) -> DataFrame:
        found = find_benchmark_items(docs, items, **options).select("row_key").distinct()
        return docs.join(found, row_key() == F.col("row_key"), "left_anti")

    return keeping_columns(docs, clean)
