"""Quality classifier: a factorisation machine over hashed words, structure statistics and given metadata.

Besides a weight per feature it learns a short vector per feature, whose
products stand for pairs of features. The sum over all pairs of a text costs
linear time: half of (square of the sum less the sum of squares).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.llm.features import STATISTICS, features
from pixelfold.llm.fitting import fit
from pixelfold.llm.rows import annotate


@dataclass
class FactorisationMachine:
    weights: np.ndarray  # one per feature
    factors: np.ndarray  # features x rank
    buckets: int

    def scores(self, row: np.ndarray, column: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
        """Log-odds of label 1 for n rows of sparse features."""
        out = np.bincount(row, self.weights[column] * value, n)
        for factor in self.factors.T:
            part = factor[column] * value
            out += (np.bincount(row, part, n) ** 2 - np.bincount(row, part**2, n)) / 2
        return out


def _metadata(columns: list[pa.Array], rows: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """A hashed feature for each metadata value; nulls have none."""
    from pixelfold.llm import textbatch as tb

    row, column = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for k, values in enumerate(columns):
        there = np.flatnonzero(values.is_valid().to_numpy(zero_copy_only=False))
        texts = pa.array([f"{k}={v}" for v in values.take(pa.array(there)).to_pylist()], pa.string())
        for a, b, data, offsets in tb.chunks(texts):
            row.append(there[a:b])
            column.append((tb.byte_hashes(data, offsets[:-1], offsets[1:]) % np.uint64(buckets)).astype(np.int64))
    return np.concatenate(row), np.concatenate(column)


def train(
    labelled: DataFrame,
    metadata: tuple[str, ...] = (),
    max_rows: int = 8_000,
    buckets: int = 1 << 14,
    rank: int = 4,
    epochs: int = 12,
    rate: float = 0.02,
    decay: float = 1e-4,
    seed: int = 7,
) -> FactorisationMachine:
    """Learn from ``text`` and ``label`` (0 or 1); other rows are left out.

    At most ``max_rows`` rows are used, those with the smallest hash of their
    text, so the fit takes bounded memory and repeats on any cluster. With one class or none, every score is 0.5 or that class.
    """
    rows = labelled.where(F.col("label").isin(0, 1)).select(F.col("label").cast("double").alias("label"), "text", *metadata)
    sample = rows.orderBy(F.xxhash64("text"), "label").limit(max_rows)

    def extract(batches):
        for batch in batches:
            extra = _metadata(batch.columns[2:], len(batch), buckets)
            labels = batch.column(0).to_numpy()
            for a, b, row, column, value in features(batch.column(1), buckets):
                own = (extra[0] >= a) & (extra[0] < b)
                row, column = np.append(row, extra[0][own] - a), np.append(column, extra[1][own])
                value = np.append(value, np.ones(own.sum(), np.float32))
                order = np.argsort(row, kind="stable")
                cuts = np.searchsorted(row[order], np.arange(b - a + 1))
                pack = lambda x, t: pa.array([x[order[i:j]].astype(t).tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(labels[a:b]), pack(column, np.int32), pack(value, np.float32)], ["label", "columns", "values"])

    found = sample.mapInArrow(extract, "label double, columns binary, values binary").toArrow()
    columns = [np.frombuffer(x, np.int32) for x in found["columns"].to_pylist()]
    values = [np.frombuffer(x, np.float32) for x in found["values"].to_pylist()]
    width = buckets + len(STATISTICS)
    parameters = fit(columns, values, found["label"].to_numpy(), width, buckets, rank, epochs, rate, decay, seed)
    return FactorisationMachine(parameters[:, 0].copy(), parameters[:, 1:].copy(), buckets)


def score(docs: DataFrame, model: FactorisationMachine, metadata: tuple[str, ...] = ()) -> DataFrame:
    """Add ``score``, the probability of label 1 (0 to 1), to every row; empty and null texts get one too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array, *others: pa.Array) -> list[pa.Array]:
        model, out = shared.value, np.zeros(len(texts))
        extra = _metadata(list(others), len(texts), model.buckets)
        for a, b, row, column, value in features(texts, model.buckets):
            own = (extra[0] >= a) & (extra[0] < b)
            row, column = np.append(row, extra[0][own] - a), np.append(column, extra[1][own])
            out[a:b] = model.scores(row, column, np.append(value, np.ones(own.sum())), b - a)
        return [pa.array(1 / (1 + np.exp(-np.clip(out, -30, 30))))]

    return annotate(docs, "score double", compute, inputs=("text", *metadata))
