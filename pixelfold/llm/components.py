"""Connected components of links between rows, by alternating star operations on the link table.

A link table of a proven small size is finished by a single task instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).where("a != b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
    return moved.where("a != b").distinct()


def _finish(batches):
    """(node, component) of all links (a, b) of a small table."""
    table = [np.stack([c.to_numpy() for c in batch.columns]) for batch in batches]
    if not table:
        return
    nodes, ends = np.unique(np.concatenate(table, axis=1), return_inverse=True)
    ends, least = ends.reshape(2, -1), np.arange(len(nodes))
    while True:
        low, high = np.sort(least[ends], axis=0)
        if (low == high).all():
            break
        np.minimum.at(least, high, low)
        while (least[least] != least).any():
            least = least[least]
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[least])], ["node", "component"])


def components(links: DataFrame, small: int = 1 << 20) -> DataFrame:
    """(node, component) of all nodes in links (a, b) of long integers; a component is named after its smallest node.

    Up to ``small`` links (16 MB by default) are finished by one task. With more,
    rounds grow with the logarithm of a component's size, and each ends in a
    checkpoint, so a lost executor repeats one round at most.
    """
    links = links.select("a", "b").where("a != b").distinct().checkpoint()
    if links.count() <= small:
        return links.coalesce(1).mapInArrow(_finish, "node long, component long")
    before = None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
