"""Toxicity categories by a classifier chain of linear models.

Each link predicts one category from hashed words, word stems and structure,
and from the probabilities that the links before it gave. So that a link
learns from probabilities as unsure as those it will meet later, the earlier
ones are predicted for training rows by models that haven't seen them.

Where only one label is given, its texts are grouped by the words that tell them
from others. These kinds of abuse, such as those of different languages, are the
chain's first links.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.llm.features import STATISTICS, features
from pixelfold.llm.fitting import fit, sigmoid
from pixelfold.llm.rows import annotate, quoted

STEMS = (4, 5, 6, 7)


@dataclass
class Chain:
    categories: tuple[str, ...]
    weights: np.ndarray  # categories x (features, then earlier categories)
    buckets: int
    cut: float = 0.5  # From this probability on, the last category is taken to hold.

    def probabilities(self, row: np.ndarray, column: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
        """Rows x categories, each link fed with the ones before it."""
        width = self.buckets + len(STATISTICS)
        out = np.zeros((n, len(self.categories)))
        for k, weights in enumerate(self.weights):
            score = np.bincount(row, weights[column] * value, n) + out[:, :k] @ weights[width : width + k]
            out[:, k] = sigmoid(score)
        return out


def _log_ratios(columns: list[np.ndarray], labels: np.ndarray, width: int, buckets: int, prior: float = 5.0, least: int = 3) -> np.ndarray:
    """How much likelier a hashed word is in one class than in the other; rare words get 0, other features 1."""
    count = lambda label: np.bincount(np.concatenate([c for c, y in zip(columns, labels) if y == label] or [np.zeros(0, int)]), minlength=width)
    ones, zeros, share = count(1), count(0), np.clip(np.mean(labels) if len(labels) else 0.5, 1e-6, 1 - 1e-6)
    ratio = np.log((ones + prior * share) / share) - np.log((zeros + prior * (1 - share)) / (1 - share))
    ratio[ones + zeros < least] = 0
    ratio[buckets:] = 1
    return ratio


def _kinds(columns: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray, kinds: int, words: int = 256) -> np.ndarray:
    """Group the rows of label 1 by their most telling words (k-means on directions); other rows are -1."""
    own = np.flatnonzero(labels == 1)
    out = np.full(len(labels), -1)
    if not len(own):
        return out
    seen = np.bincount(np.concatenate([columns[i] for i in own]), minlength=len(ratio))[: len(ratio)]
    telling = np.sort(np.argsort(-seen * ratio, kind="stable")[:words])
    rows = np.stack([np.isin(telling, columns[i]) for i in own]).astype(float)
    rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
    centres = rows[:1]
    while len(centres) < kinds:
        centres = np.concatenate([centres, rows[[np.argmin((rows @ centres.T).max(axis=1))]]])
    for _ in range(20):
        group = np.argmax(rows @ centres.T, axis=1)
        sums = np.stack([rows[group == k].sum(axis=0) for k in range(kinds)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    out[own] = group
    return out


def _best_cut(guess: np.ndarray, labels: np.ndarray) -> float:
    """The probability that parts the labels best, by the F1 of label 1; 0.5 if one of them is missing."""
    if len(np.unique(labels)) < 2:
        return 0.5
    order = np.argsort(-guess, kind="stable")
    hits = np.cumsum(labels[order])
    best = int(np.argmax(2 * hits / (np.arange(1, len(order) + 1) + labels.sum())))
    return float(guess[order[best : best + 2]].mean())


def train(labelled: DataFrame, categories: tuple[str, ...], kinds: int = 0, max_rows: int = 10_000, buckets: int = 1 << 15, folds: int = 3, seed: int = 7) -> Chain:
    """Learn a chain over the 0/1 columns ``categories``, in that order, from ``text``.

    A null label leaves the row out of that link only. At most ``max_rows``
    rows are used, those with the smallest hash of their text. A category with
    a single class in the sample gets a constant model. With ``kinds``, so many
    groups of the last category's texts come first, as kind_1, kind_2 and so on.
    """
    labels = [quoted(c).cast("double").alias(f"y{k}") for k, c in enumerate(categories)]
    sample = labelled.select("text", *labels).orderBy(F.xxhash64("text"), *(f"y{k}" for k in range(len(categories)))).limit(max_rows)

    def extract(batches):
        for batch in batches:
            for a, b, row, column, value in features(batch.column(0), buckets, STEMS):
                order = np.argsort(row, kind="stable")
                cuts = np.searchsorted(row[order], np.arange(b - a + 1))
                pack = lambda x, t: pa.array([x[order[i:j]].astype(t).tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([*(c.slice(a, b - a) for c in batch.columns[1:]), pack(column, np.int32), pack(value, np.float32)], names)

    names = [*(f"y{k}" for k in range(len(categories))), "columns", "values"]
    found = sample.mapInArrow(extract, ", ".join(f"{n} {'binary' if n in ('columns', 'values') else 'double'}" for n in names)).toArrow()
    columns = [np.frombuffer(x, np.int32) for x in found["columns"].to_pylist()]
    values = [np.frombuffer(x, np.float32) for x in found["values"].to_pylist()]
    width = buckets + len(STATISTICS)
    fold = np.arange(len(columns)) % folds
    labels = [found[f"y{k}"].to_numpy(zero_copy_only=False) for k in range(len(categories))]
    if kinds:
        known = np.nan_to_num(labels[-1])
        group = _kinds(columns, known, _log_ratios(columns, known, width, buckets)[:buckets], kinds)
        labels = [np.where(np.isnan(labels[-1]), np.nan, group == k) for k in range(kinds)] + labels
        categories = (*(f"kind_{k + 1}" for k in range(kinds)), *categories)
    weights = np.zeros((len(categories), width + len(categories)))
    cut = 0.5
    for k, label in enumerate(labels):
        known = ~np.isnan(label)

        def learn(rows: np.ndarray) -> np.ndarray:
            scale = _log_ratios([columns[i] for i in rows], label[rows], width + len(categories), buckets)
            scaled = [values[i] * scale[columns[i]] for i in rows]
            return scale * fit([columns[i] for i in rows], scaled, label[rows], len(scale), buckets, epochs=8, decay=1e-3, seed=seed)[:, 0]

        weights[k] = learn(np.flatnonzero(known))
        guess = np.zeros(len(columns))
        for own in range(folds):
            other = learn(np.flatnonzero(known & (fold != own)))
            for i in np.flatnonzero(fold == own):
                guess[i] = sigmoid(np.sum(other[columns[i]] * values[i]))
        if k + 1 < len(categories):
            columns = [np.append(c, np.int32(width + k)) for c in columns]
            values = [np.append(v, np.float32(g)) for v, g in zip(values, guess)]
        else:
            cut = _best_cut(guess[known], label[known])
    return Chain(tuple(categories), weights, buckets, cut)


def score(docs: DataFrame, chain: Chain) -> DataFrame:
    """Add one probability column per category, named after it; null and empty texts get one too."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def compute(texts: pa.Array) -> list[pa.Array]:
        model = shared.value
        out = np.zeros((len(texts), len(model.categories)))
        for a, b, row, column, value in features(texts, model.buckets, STEMS):
            out[a:b] = model.probabilities(row, column, value, b - a)
        return [pa.array(np.ascontiguousarray(c)) for c in out.T]

    return annotate(docs, ", ".join(f"`{c}` double" for c in chain.categories), compute)
