"""What small preview images show: statistics, near duplicates, and features for a classifier.

Pixels are decoded where the bytes are read and turned into a few numbers per
image at once, so neither bytes nor pixels are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.functions.pixels import decode_image
from pixelfold.session import fresh_dir

GREY = np.array([0.299, 0.587, 0.114])
CELLS = 8
# Patterns of light and dark cells, each 1 or -1 by cell: stripes that change sign so many times down and across.
_STRIPES = np.array([[1, 1, 1, 1, 1, 1, 1, 1], [1, 1, 1, 1, -1, -1, -1, -1], [1, 1, -1, -1, -1, -1, 1, 1], [1, 1, -1, -1, 1, 1, -1, -1]])
_CHANGES = ((0, 0), (0, 1), (1, 0), (0, 2), (2, 0), (0, 3), (3, 0), (1, 1), (1, 2), (2, 1), (2, 2))
PATTERNS = np.stack([np.outer(_STRIPES[down], _STRIPES[across]).ravel() for down, across in _CHANGES])
# The first patterns, which vary most, make a picture's bucket, so many grey levels wide; the others are compared within it.
BUCKETED, BUCKET = 5, 4.0
# Sums of grey levels are exact to far less than this.
ROUNDING = 1e-9


def described(previews: DataFrame, schema: str, describe: Callable[[np.ndarray], tuple | None], keep_all: bool = True) -> DataFrame:
    """``describe(pixels)`` beside each photo_id and the SHA-256 of its bytes; nulls for what can't be decoded or described."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for content in batch.column(2):
                image = decode_image(content.as_py())
                rows.append((None if image is None else describe(image)) or (None,) * len(names))
            found = pa.RecordBatch.from_arrays([*batch.columns[:2], *(pa.array(c, t) for c, t in zip(zip(*rows), types))], ["photo_id", "content_sha256", *names])
            yield found if keep_all else found.filter(found.column(2).is_valid())

    types = [pa.list_(pa.float64()) if "array" in field else pa.float64() for field in schema.split(", ")]
    return previews.select("photo_id", F.sha2("content", 256).alias("content_sha256"), "content").mapInArrow(run, f"photo_id long, content_sha256 string, {schema}")


def _statistics(image: np.ndarray) -> tuple[float, ...]:
    grey = image @ GREY
    counts = np.bincount(np.rint(grey).astype(int).ravel())
    share = counts[counts > 0] / grey.size
    spread = image.max(axis=2).astype(float) - image.min(axis=2)
    # Rounding noise in a uniform image isn't contrast.
    contrast = 0.0 if grey.max() == grey.min() else grey.std() / 255
    return grey.mean() / 255, contrast, spread.mean() / 255, abs(float(-(share * np.log2(share)).sum()))


def photo_statistics(previews: DataFrame) -> DataFrame:
    """Brightness, contrast and saturation (0 to 1) and entropy in bits of every photo; nulls if it can't be decoded."""
    fields = "brightness double, contrast double, saturation double, entropy double"
    return described(previews, fields, _statistics).drop("content_sha256")


def cell_means(image: np.ndarray, cells: int = CELLS) -> np.ndarray | None:
    """Mean colour of each of cells x cells parts of an image; ``None`` if a side has fewer pixels than that."""
    height, width = image.shape[:2]
    if min(height, width) < cells:
        return None
    row, column = (np.arange(n) * cells // n for n in (height, width))
    place = (row[:, None] * cells + column).ravel()
    sums = [np.bincount(place, image[..., c].ravel(), cells * cells) for c in range(3)]
    return np.stack(sums, axis=1) / np.bincount(place)[:, None]


def _buckets(strength: np.ndarray, reach: float) -> tuple[np.ndarray, list[list[int]]]:
    """Each picture's own bucket, and all buckets that strengths within ``reach`` may lie in."""
    width = max(BUCKET, 2 * reach)
    place = np.floor(strength / width)
    low = strength - place * width
    # A bucket is at least twice as wide as the reach, so at most one neighbour along each pattern is near.
    steps = np.where(low <= reach, -1, np.where(width - low <= reach, 1, 0))
    weight = 1 << 10 * np.arange(strength.shape[1])
    own, near = (place.astype(int) + 512) @ weight, []
    for key, moves in zip(own.tolist(), (steps * weight).tolist()):
        keys = [key]
        for move in filter(None, moves):
            keys += [k + move for k in keys]
        near.append(keys)
    return own, near


def near_duplicates(previews: DataFrame, limit: float = 1.5) -> DataFrame:
    """Pairs of different pictures that look the same: (photo_id_a, photo_id_b, distance).

    Distance is the mean difference in grey level over 8 x 8 cells, ``limit`` at
    most. Photos with identical bytes are one picture, under the smallest
    photo_id. Pictures that can't be decoded or have a side under 8 pixels are left out.

    How strongly a picture shows a pattern of light and dark differs between two
    pictures by no more than their cells do on average. A few coarse patterns
    put each picture into a bucket. Those in the few buckets that near pictures
    can lie in are compared by finer patterns, and by cells if these are alike
    too. No near pair is missed.
    """
    spark = previews.sparkSession

    def describe(image: np.ndarray) -> tuple | None:
        means = cell_means(image)
        return None if means is None else ((means @ GREY).tolist(),)

    finer = [f"s{k}" for k in range(BUCKETED, len(PATTERNS))]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.stack([np.asarray(x.as_py()) for x in batch.column(1)]) if len(batch) else np.zeros((0, CELLS * CELLS))
            strength = cells @ PATTERNS.T / PATTERNS.shape[1]
            own, near = _buckets(strength[:, :BUCKETED], limit + ROUNDING)
            columns = [pa.array(own, pa.int64()), pa.array(near, pa.list_(pa.int64())), *(pa.array(s) for s in strength.T[BUCKETED:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], ["photo_id", "cells", "own", "near", *finer])

    found = described(previews, "cells array<double>", describe, keep_all=False)
    pictures = found.groupBy("content_sha256").agg(F.min("photo_id").alias("photo_id"), F.first("cells").alias("cells")).select("photo_id", "cells")
    dealt = pictures.mapInArrow(deal, f"photo_id long, cells array<double>, own long, near array<long>, {', '.join(f'{s} double' for s in finer)}")
    folder = fresh_dir(spark, "pictures")
    dealt.withColumn("picture", F.monotonically_increasing_id()).write.parquet(folder)
    dealt = spark.read.parquet(folder)

    # Each picture comes in many buckets in x, which its size on disk doesn't tell; so x isn't to be sent whole to all tasks.
    x = dealt.select("picture", "photo_id", *finer, F.explode("near").alias("bucket")).hint("merge").alias("x")
    y = dealt.select("picture", "photo_id", *finer, F.col("own").alias("bucket")).alias("y")
    alike = (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.photo_id") < F.col("y.photo_id"))
    for s in finer:
        alike &= F.abs(F.col(f"x.{s}") - F.col(f"y.{s}")) <= limit + ROUNDING
    pairs = x.join(y, alike).select(*(F.col(f"{side}.{c}").alias(f"{c}_{to}") for side, to in (("x", "a"), ("y", "b")) for c in ("picture", "photo_id")))
    for to in "ab":
        pairs = pairs.join(dealt.select(F.col("picture").alias(f"picture_{to}"), F.col("cells").alias(to)), f"picture_{to}")
    apart = F.aggregate(F.zip_with("a", "b", lambda x, y: F.abs(x - y)), F.lit(0.0), lambda total, x: total + x) / (CELLS * CELLS)
    return pairs.select("photo_id_a", "photo_id_b", apart.alias("distance")).where(F.col("distance") <= limit)


def _look(image: np.ndarray) -> tuple[list[float]]:
    """Colours and edges of an image: mean colours and their spread by cell, a colour histogram, and edge directions by quarter."""
    if min(image.shape[:2]) < CELLS:
        image = np.kron(image, np.ones((CELLS, CELLS, 1), np.uint8))
    scaled = image / 255.0
    coarse = cell_means(image, 6) / 255
    spread = np.sqrt(np.maximum(cell_means(np.square(scaled), 6) - coarse**2, 0))
    colours = np.bincount((image // 64 @ np.array([16, 4, 1])).ravel(), minlength=64) / image[..., 0].size
    grey = scaled @ GREY
    down, across = np.gradient(grey)
    strength = np.hypot(down, across)
    direction = (np.arctan2(down, across) % np.pi / np.pi * 8).astype(int) % 8
    row, column = (np.arange(n) * 3 // n for n in grey.shape)
    edges = np.bincount(((row[:, None] * 3 + column) * 8 + direction).ravel(), strength.ravel(), 72) / grey.size * 9
    return (np.concatenate([coarse.ravel(), spread.ravel(), np.sqrt(colours), np.sqrt(edges)]).tolist(),)


BLACK = np.zeros((CELLS, CELLS, 3), np.uint8)


def looks(previews: DataFrame) -> DataFrame:
    """(photo_id, look): numbers that describe what a preview shows; one that can't be decoded counts as black."""
    black = F.array(*map(F.lit, _look(BLACK)[0]))
    return described(previews, "look array<double>", _look).select("photo_id", F.coalesce("look", black).alias("look"))
