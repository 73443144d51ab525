"""Logistic regression and factorisation machines on a bounded sample of sparse rows."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(
    columns: list[np.ndarray],
    values: list[np.ndarray],
    labels: np.ndarray,
    width: int,
    bias: int,
    rank: int = 0,
    epochs: int = 12,
    rate: float = 0.02,
    decay: float = 1e-4,
    seed: int = 7,
) -> np.ndarray:
    """Minimise log loss with Adam; returns width x (1 + rank): weights, then factors.

    ``columns`` and ``values`` hold each row's non-zero features, and ``bias``
    is the column that is 1 in every row. Labels of one class, or none, give a
    constant model for that class, or for 0.5. Few rows make smaller batches,
    so that they still get enough steps.
    """
    random = np.random.default_rng(seed)
    parameters = np.zeros((width, 1 + rank))
    if not len(labels) or np.all(labels == labels[0]):
        parameters[bias, 0] = 0 if not len(labels) else 8 if labels[0] else -8
        return parameters
    parameters[:, 1:] = random.normal(0, 0.05, (width, rank))
    batch = int(np.clip(len(labels) // 32, 4, 128))
    moment, spread, step = np.zeros_like(parameters), np.zeros_like(parameters), 0
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for part in np.array_split(order, -(-len(order) // batch)):
            step += 1
            column = np.concatenate([columns[i] for i in part])
            value = np.concatenate([values[i] for i in part]).astype(float)[:, None]
            sizes = np.array([len(columns[i]) for i in part])
            row, begin = np.repeat(np.arange(len(part)), sizes), np.cumsum(sizes) - sizes
            product = parameters[column] * value
            sums = np.add.reduceat(product, begin)
            score = sums[:, 0] + (sums[:, 1:] ** 2 - np.add.reduceat(product[:, 1:] ** 2, begin)).sum(1) / 2
            error = (sigmoid(score) - labels[part]) / len(part)
            slope = np.concatenate([value, value * (sums[row, 1:] - product[:, 1:])], axis=1) * error[row, None]
            gradient = np.stack([np.bincount(column, s, width) for s in slope.T], axis=1) + decay * parameters
            moment += 0.1 * (gradient - moment)
            spread += 0.01 * (gradient**2 - spread)
            parameters -= rate * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return parameters
