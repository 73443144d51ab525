"""Few large archives instead of many small files, with an index from each path to its archive.

A distributed file store keeps every file name in memory, so millions of small
photos cost it more than their bytes do. An archive is a folder
``files/archive=<name>`` of Parquet data that holds whole files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.sources.files import newest_places, placed_images


def _fill(prefix: str, limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Names an archive for each (item, length) of a part; all of a part's archives but one get over half full."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = f"{prefix}{TaskContext.get().partitionId():05d}-"
        archives, current, held = 1, 0, 0
        for batch in batches:
            names = []
            for length in batch.column(1).to_pylist():
                if held + length <= limit:
                    held += length
                    names.append(f"{start}{current:06d}")
                    continue
                names.append(f"{start}{archives:06d}")
                # A long file gets an archive of its own, and the current one stays open for shorter files.
                if 2 * length <= limit:
                    current, held = archives, length
                archives += 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string())], ["item", "length", "archive"])

    return run


def archive_files(listing: DataFrame, out: str, limit: int) -> DataFrame:
    """Write the newest version of every image file into archives below ``out``, and return the index of paths.

    The files of an archive have ``limit`` bytes at most together; a longer file
    has one to itself. All archives but one are over half full. Sizes alone
    decide what goes where; after that the bytes are shuffled once.
    """
    spark = listing.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    images = placed_images(listing).withColumn("length", F.octet_length("content").cast("long"))
    schema = "item string, length long, archive string"
    # Parts are dealt as the join below deals them, so that an archive's files meet in one task.
    newest = newest_places(images).select("place", "length").repartition(parts, "place")
    newest.mapInArrow(_fill("p", limit), schema).write.parquet(f"{out}/plan")
    plan = spark.read.parquet(f"{out}/plan")
    # One archive a part may be less than half full; these are put together in turn.
    light = plan.groupBy("archive").agg(F.sum("length").alias("length")).where(F.col("length") * 2 <= limit)
    merged = light.repartition(1).mapInArrow(_fill("m", limit), schema).select(F.col("item").alias("archive"), F.col("archive").alias("into"))
    named = plan.join(merged, "archive", "left").select(F.col("item").alias("place"), F.coalesce("into", "archive").alias("archive"))
    packed = images.join(named.hint("shuffle_hash"), "place").select("path", "length", F.sha2("content", 256).alias("content_sha256"), "content", "archive")
    # Image bytes are compressed already.
    packed.write.partitionBy("archive").option("compression", "none").parquet(f"{out}/files")
    index = spark.read.parquet(f"{out}/files").select("path", "archive", "length", "content_sha256")
    # In path order, so that looking up a path reads a small part of the index.
    index.repartitionByRange("path").sortWithinPartitions("path").write.parquet(f"{out}/index")
    return spark.read.parquet(f"{out}/index")


def read_archived(spark: SparkSession, out: str, path: str) -> bytes | None:
    """The bytes of one file, read from its archive; ``None`` if no archive holds the path."""
    entry = spark.read.parquet(f"{out}/index").where(F.col("path") == path).first()
    if entry is None:
        return None
    archive = spark.read.parquet(f"{out}/files/archive={entry.archive}")
    return bytes(archive.where(F.col("path") == path).first().content)
