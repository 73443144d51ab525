"""Exact ranks within large groups without putting a group in one task.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sends each group
to a single task, which fails when one class holds a third of the data.
When the ordering key is a hex digest, its first characters split every
group into many buckets that sort in the same order as the full key:

1. count rows per (group, bucket) - a partial aggregate, tiny result;
2. turn the counts into each bucket's starting offset (a window over the
   small count table);
3. rank rows inside their (group, bucket) and add the offset.

The result equals a global ``row_number`` over the group, for any
partitioning of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_rank(
    df: DataFrame,
    group_cols: list[str],
    hex_key: str,
    tie_cols: list[str],
    prefix_len: int = 3,
) -> DataFrame:
    """Add ``_rank`` (1-based, ordered by ``hex_key`` then ``tie_cols``) and ``_group_n`` per group.

    ``hex_key`` must be a lower-case hex string column. ``prefix_len`` hex
    characters give ``16 ** prefix_len`` buckets per group; the offsets table
    has at most that many rows per group and is broadcast.
    """
    bucketed = df.withColumn("_bucket", F.substring(F.col(hex_key), 1, prefix_len))
    counts = bucketed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_bucket_n"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*group_cols)
    offsets = counts.select(
        *group_cols,
        "_bucket",
        F.coalesce(F.sum("_bucket_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_bucket_n").over(whole).alias("_group_n"),
    )
    inner = Window.partitionBy(*group_cols, "_bucket").orderBy(F.col(hex_key), *[F.col(c) for c in tie_cols])
    ranked = bucketed.withColumn("_inner", F.row_number().over(inner))
    return (
        ranked.join(F.broadcast(offsets), [*group_cols, "_bucket"])
        .withColumn("_rank", F.col("_offset") + F.col("_inner"))
        .drop("_bucket", "_inner", "_offset")
    )
