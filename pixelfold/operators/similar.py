"""Search by example: for every picture, those that look most like it.

Comparing all pictures with each other grows with the square of their number.
Here several trees each cut the collection into groups of similar pictures of
about equal size, and pictures are compared within their groups. Near pictures
that one tree separates meet in another.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.operators.previews import cell_means, described
from pixelfold.session import fresh_dir

CELLS = 4
# Colours are kept in steps of 1/64 grey level, so that distances are whole numbers and equal in every tree.
STEPS = 64
# Parts that each group is cut into at every level of a tree.
WAYS = 4


def _directions(pictures: DataFrame, count: int, sample: int = 1000) -> np.ndarray:
    """Directions along which pictures differ, drawn from the differences within a fixed sample of at most ``sample`` pictures."""
    rows = pictures.orderBy(F.xxhash64("photo_id"), "photo_id").limit(sample).collect()
    seen = np.array([r.cells for r in rows], float)
    mixed = np.random.default_rng(1).normal(size=(count, len(seen))) @ (seen - seen.mean(axis=0))
    return mixed / np.maximum(np.linalg.norm(mixed, axis=1, keepdims=True), 1e-9)


def _grouped(pictures: DataFrame, group_size: int, trees: int) -> DataFrame:
    """(photo_id, tree, part): a group of at most about ``group_size`` pictures in each tree; one group if all fit."""
    spark = pictures.sparkSession
    levels = math.ceil(math.log(max(1.0, pictures.count() / group_size), WAYS))
    if levels == 0:
        return pictures.select("photo_id", F.lit(0).alias("tree"), F.lit(0).cast("long").alias("part"))
    directions = _directions(pictures, trees * levels)

    def place(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            cells = batch.column(1).flatten().to_numpy().reshape(len(ids), -1)
            # A tiny shift by photo keeps large groups of equal pictures divisible.
            shift = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) / 2.0**64 * 1e-3
            along = (cells @ directions.T + shift[:, None]).reshape(-1, levels)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, trees)), pa.array(np.tile(np.arange(trees, dtype=np.int32), len(ids))), pa.array(list(along), pa.list_(pa.float64()))],
                ["photo_id", "tree", "along"],
            )

    rows = pictures.select("photo_id", "cells").mapInArrow(place, "photo_id long, tree int, along array<double>").withColumn("part", F.lit(0).cast("long"))
    for level in range(levels):
        out = fresh_dir(spark, "picture-groups")
        rows.write.parquet(out)
        rows = spark.read.parquet(out)
        value = F.col("along")[level]
        cuts = rows.groupBy("tree", "part").agg(F.percentile_approx(value, [k / WAYS for k in range(1, WAYS)], 1000).alias("cuts"))
        passed = F.size(F.filter("cuts", lambda cut: cut < value))
        rows = rows.join(cuts, ["tree", "part"]).select("photo_id", "tree", "along", (F.col("part") * WAYS + passed).alias("part"))
    return rows.drop("along")


def similar_photos(previews: DataFrame, count: int = 10, group_size: int = 2000, trees: int = 8) -> DataFrame:
    """(photo_id, rank, similar_id, distance): the ``count`` pictures most like each one, nearest first.

    Distance is the mean difference of the colours of 4 x 4 cells, in grey
    levels. Photos with identical bytes are one picture, under the smallest
    photo_id. Pictures that can't be decoded or have a side under 8 pixels are
    left out. Up to ``group_size`` pictures are compared in full; beyond that a
    few neighbours may be missed, and more ``trees`` find more of them.
    """

    def describe(image: np.ndarray) -> tuple | None:
        return None if min(image.shape[:2]) < 8 else ((cell_means(image, CELLS) * STEPS).round().ravel().tolist(),)

    def nearest(group: pa.Table) -> pa.Table:
        ids = group.column("photo_id").to_numpy()
        cells = group.column("cells").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        found = []
        for start in range(0, len(ids), 64):
            own = np.arange(start, min(start + 64, len(ids)))
            apart = np.abs(cells[own, None] - cells[None]).sum(axis=2, dtype=np.int64)
            apart[own - start, own] = np.iinfo(np.int64).max
            chosen = np.argsort(apart, axis=1, kind="stable")[:, : min(count, len(ids) - 1)]
            found += [[{"apart": int(apart[i, j]), "similar_id": int(ids[j])} for j in row] for i, row in enumerate(chosen)]
        return pa.table({"photo_id": ids, "near": pa.array(found, pa.list_(pa.struct([("apart", pa.int64()), ("similar_id", pa.int64())])))})

    out = fresh_dir(previews.sparkSession, "pictures")
    seen = described(previews, "cells array<double>", describe, keep_all=False)
    pictures = seen.groupBy("content_sha256").agg(F.min("photo_id").alias("photo_id"), F.first("cells").cast("array<int>").alias("cells"))
    pictures.select("photo_id", "cells").write.parquet(out)
    pictures = previews.sparkSession.read.parquet(out)
    compared = _grouped(pictures, group_size, trees).join(pictures, "photo_id").groupBy("tree", "part")
    near = compared.applyInArrow(nearest, "photo_id long, near array<struct<apart: long, similar_id: long>>")
    best = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("near")))), 1, count)
    ranked = near.groupBy("photo_id").agg(best.alias("near")).select("photo_id", F.posexplode("near").alias("rank", "s"))
    return ranked.select("photo_id", (F.col("rank") + 1).alias("rank"), "s.similar_id", (F.col("s.apart") / (STEPS * 3 * CELLS**2)).alias("distance"))
