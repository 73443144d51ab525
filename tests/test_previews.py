"""Pixel decoding against Spark's image reader, and the preview jobs against plain versions."""

import collections
import hashlib
import itertools
import math
import os
import struct
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pixelfold.operators import previews
from pixelfold.plans import preview_queries
from tests.conftest import data


def rows_of(folder, table):
    return pq.read_table(f"{data(folder)}/{table}.parquet").to_pylist()


def grey(image):
    return 0.299 * image[..., 0] + 0.587 * image[..., 1] + 0.114 * image[..., 2]


def test_few_pictures_share_buckets():
    rng = np.random.default_rng(5)
    # Made-up pictures: a grey level with a slope down, one across and a band, as bright and as uneven as photos are.
    x = np.linspace(-1, 1, 8)
    shapes = np.stack([np.ones((8, 8)), np.tile(x, (8, 1)), np.tile(x, (8, 1)).T, np.tile(x * x, (8, 1)), np.tile(x * x, (8, 1)).T]).reshape(5, 64)
    cells = rng.normal([128, 0, 0, 0, 0], [30, 15, 15, 20, 20], (3000, 5)) @ shapes
    # Each has a copy that differs by 1.5 grey levels on average: everywhere, or in one cell alone.
    change = np.where(np.arange(3000)[:, None] % 2 == 0, 1.5, 96.0 * np.eye(64)[np.arange(3000) % 64])
    strength = np.concatenate([cells, cells + change]) @ previews.PATTERNS.T[:, : previews.BUCKETED] / 64
    own, near = previews._buckets(strength, 1.5 + previews.ROUNDING)
    assert all(own[i + 3000] in near[i] and own[i] in near[i + 3000] for i in range(3000))
    sizes = collections.Counter(own.tolist())
    assert sum(sizes[key] for keys in near for key in keys) < 6000 * 6000 / 1000


def test_leaks_between_splits(spark):
    shown = {r["photo_id"]: hashlib.sha256(r["content"]).hexdigest() for r in rows_of("sf0.1", "photo_previews")}
    groups = collections.defaultdict(list)
    for r in preview_queries.labelled_previews(spark, data("sf0.1")).collect():
        groups[shown[r.photo_id]].append(r)
    expected = {
        (h, len({r.photo_id for r in own}), len({r.label for r in own}), *(sum(r.split == s for r in own) for s in ("train", "val", "test")))
        for h, own in groups.items()
        if len({r.split for r in own}) > 1
    }
    found = preview_queries.audit_split_leakage(spark, data("sf0.1")).collect()
    assert {tuple(r) for r in found} == expected and expected


def test_classifier_learns_from_pixels(spark):
    found = preview_queries.train_preview_classifier(spark, data("sf0.1")).collect()
    truth, guess = (np.array([r[c] for r in found]) for c in ("label", "prediction"))
    assert all(abs(sum(r.probability) - 1) < 1e-6 and max(r.probability) == r.probability[r.prediction] for r in found)
    f1 = 0.0
    for c in range(6):
        both = np.sum((truth == c) & (guess == c))
        f1 += np.mean(truth == c) * 2 * both / max(1, np.sum(truth == c) + np.sum(guess == c))
    assert len(found) >= 100 and f1 >= 0.65


def tiny_network() -> bytes:
    """An ONNX file that averages each colour channel and doubles it, written field by field."""

    def varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)

    def number(field, value):
        return varint(field << 3) + varint(value)

    def part(field, body):
        body = body.encode() if isinstance(body, str) else body
        return varint(field << 3 | 2) + varint(len(body)) + body

    def value(name, *sizes):
        shape = b"".join(part(1, part(2, s) if isinstance(s, str) else number(1, s)) for s in sizes)
        return part(1, name) + part(2, part(1, number(1, 1) + part(2, shape)))

    def node(kind, inputs, output):
        return part(1, b"".join(part(1, i) for i in inputs) + part(2, output) + part(4, kind))

    graph = node("GlobalAveragePool", ["x"], "mean") + node("Add", ["mean", "mean"], "y") + part(2, "g")
    graph += part(11, value("x", "n", 3, 224, 224)) + part(12, value("y", "n", 3, 1, 1))
    return number(1, 8) + part(7, graph) + part(8, part(1, "") + number(2, 13))
