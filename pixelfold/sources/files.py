"""The raw file listing: which rows are images, their names, folders and latest bytes.

The listing has the binary-file reader's schema (``path, modificationTime,
length, content``). ``content`` is by far the widest column, so everything
here that does not return bytes selects the narrow columns first and lets the
Parquet scan prune ``content`` away.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelfold.functions.columns import file_name, folder

# Schema of a file listing as Spark's binaryFile reader returns it.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("modificationTime", T.TimestampType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

# File-name endings that mark an image, compared case-insensitively.
IMAGE_EXTENSIONS = (".jpg", ".jpeg", ".png")

# Hadoop glob selecting the same names when listing a folder directly.
IMAGE_GLOB = "*.{[jJ][pP][gG],[jJ][pP][eE][gG],[pP][nN][gG]}"


def is_image_name(name) -> "F.Column":
    low = F.lower(name)
    cond = None
    for ext in IMAGE_EXTENSIONS:
        c = low.endswith(ext)
        cond = c if cond is None else cond | c
    return cond


def read_listing_folder(spark, root: str) -> DataFrame:
    """List image files under a folder tree with the binaryFile reader.

    Spark's file listing skips names starting with '_' or '.', so a
    collection that holds such camera names (``_DSC0001.JPG``) should be
    read from a manifest table in the listing schema instead.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", IMAGE_GLOB)
        .load(root)
    )


def image_rows(listing: DataFrame, with_content: bool = True) -> DataFrame:
    """Rows of the listing whose base name is an image name, every version kept."""
    cols = ["path", "modificationTime", "length"] + (["content"] if with_content else [])
    return listing.select(*cols).withColumn("file_name", file_name(F.col("path"))).filter(
        is_image_name(F.col("file_name"))
    )


def version_order() -> list:
    """Newest version first; ties (same path and time) broken on length and a content hash."""
    return [
        F.col("modificationTime").desc(),
        F.col("length").desc(),
        F.col("content_hash").desc(),
    ]


def with_content_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("content_hash", F.xxhash64("content"))


def placed_images(listing: DataFrame) -> DataFrame:
    """Image rows with ``place``, which names a row by its file and position there, or by its order in other sources."""
    try:
        place = listing.select("*", F.concat_ws(":", "_metadata.row_index", "_metadata.file_path").alias("place"))
    except AnalysisException:
        place = listing.select("*", F.monotonically_increasing_id().cast("string").alias("place"))
    named = place.withColumn("file_name", file_name(F.col("path"))).where(is_image_name(F.col("file_name")))
    return named.select("path", "file_name", "modificationTime", "length", "content", "place")


def newest_places(images: DataFrame) -> DataFrame:
    """(path, place, length) of each path's newest version, found on narrow columns alone."""
    newest = F.max(F.struct("modificationTime", "length", "content_hash", "place"))
    return with_content_hash(images).groupBy("path").agg(newest.alias("v")).select("path", "v.place", "v.length")


def latest_image_files(listing: DataFrame) -> DataFrame:
    """One row per image path with its latest bytes.

    Repeated rows collapse and the greatest ``modificationTime`` wins. The
    winners are chosen first, without their bytes; then only their bytes are
    shuffled, once, and nothing sorts them.
    """
    images = placed_images(listing)
    newest = newest_places(images).select("place").hint("shuffle_hash")
    return images.join(newest, "place", "left_semi").select("path", "file_name", "modificationTime", "length", "content")


def image_file_names(listing: DataFrame) -> DataFrame:
    """One row per distinct image path with its base name; reads no bytes."""
    return image_rows(listing, with_content=False).select("path", "file_name").distinct()


def folder_inventory(listing: DataFrame, n: int = 5) -> DataFrame:
    """Every folder holding image files: its file count and its first ``n`` names in byte order.

    The count is a partial-then-final aggregate and the first names come from a
    rank filter that Spark applies per partition before the shuffle, so a folder
    holding a large share of the collection never lands whole in one task.
    """
    names = image_file_names(listing).withColumn("folder", folder(F.col("path")))
    counts = names.groupBy("folder").agg(F.count(F.lit(1)).alias("n_files"))
    w = Window.partitionBy("folder").orderBy("file_name")
    firsts = (
        names.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= n)
        .groupBy("folder")
        .agg(F.sort_array(F.collect_list("file_name")).alias("first_names"))
    )
    return counts.join(firsts, "folder").select("folder", "n_files", "first_names")


def folder_activity(listing: DataFrame) -> DataFrame:
    """Per folder: first and last upload, distinct files and the bytes of their newest versions; reads no content."""
    name_length = F.length(F.substring_index("path", "/", -1))
    files = listing.groupBy("path").agg(
        F.min("modificationTime").alias("first"), F.max(F.struct("modificationTime", "length")).alias("newest")
    )
    return (
        files.withColumn("folder", F.left("path", F.length("path") - name_length - 1))
        .groupBy("folder")
        .agg(
            F.min("first").alias("first_upload"),
            F.max("newest.modificationTime").alias("last_upload"),
            F.count("*").alias("n_files"),
            F.sum("newest.length").alias("bytes"),
        )
    )


def duplicate_content(listing: DataFrame) -> DataFrame:
    """Image paths whose newest bytes also lie in another folder, with the size of each group of copies.

    Bytes are hashed where they are read; only hashes are shuffled.
    """
    w = Window.partitionBy("path").orderBy(*version_order())
    hashed = with_content_hash(image_rows(listing)).withColumn("content_sha256", F.sha2("content", 256)).drop("content")
    newest = hashed.withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
    place = F.left("path", F.length("path") - F.length("file_name") - 1)
    groups = newest.groupBy("content_sha256").agg(F.count("*").alias("n_files"), F.min(place).alias("a"), F.max(place).alias("b"))
    found = newest.join(groups.where("a != b"), "content_sha256")
    return found.select("path", "content_sha256", "length", "n_files", (F.col("n_files") * F.col("length")).alias("total_bytes"))


def backup_coverage(listing: DataFrame, backup: DataFrame) -> DataFrame:
    """For every image path: whether some backup path holds its newest bytes, only those of an earlier version, or none.

    Bytes are hashed where they are read; only hashes are shuffled. ``n_copies``
    counts the backup paths whose newest version has the photo's newest bytes.
    """
    versions = lambda df: with_content_hash(image_rows(df)).withColumn("sha", F.unhex(F.sha2("content", 256))).drop("content", "file_name")
    newest = F.max(F.struct("modificationTime", "length", "content_hash", "sha"))
    held = versions(backup).groupBy("path").agg(newest.alias("v")).groupBy("v.sha").agg(F.count("*").alias("copies"))
    listed = versions(listing).distinct().join(held, "sha", "left").withColumn("copies", F.coalesce("copies", F.lit(0)))
    current = F.max(F.struct("modificationTime", "length", "content_hash", "copies"))
    found = listed.groupBy("path").agg(current.alias("v"), F.max("copies").alias("any"))
    status = F.when(F.col("v.copies") > 0, "current").when(F.col("any") > 0, "outdated").otherwise("missing")
    return found.select("path", "v.length", status.alias("status"), F.col("v.copies").alias("n_copies"))


def _open_files(batches):
    import os
    from urllib.parse import urlsplit

    import pyarrow as pa
    from pyarrow import fs as pafs

    filesystems = {}

    def resolve(path):
        uri = path if "://" in path else "file://" + os.path.abspath(path)
        parts = urlsplit(uri)
        key = (parts.scheme, parts.netloc)
        if key not in filesystems:
            filesystems[key] = pafs.FileSystem.from_uri(uri)[0]
        return filesystems[key], parts.path

    for batch in batches:
        times, lengths, contents = [], [], []
        for path in batch.column("path").to_pylist():
            try:
                filesystem, local = resolve(path)
                info = filesystem.get_file_info(local)
                with filesystem.open_input_stream(local) as stream:
                    data = stream.read()
            except (OSError, ValueError):
                times.append(None)
                lengths.append(None)
                contents.append(None)
                continue
            times.append(info.mtime)
            lengths.append(len(data))
            contents.append(data)
        yield pa.RecordBatch.from_pydict(
            {
                "path": batch.column("path"),
                "modificationTime": pa.array(times, pa.timestamp("us", tz="UTC")),
                "length": pa.array(lengths, pa.int64()),
                "content": pa.array(contents, pa.binary()),
            }
        )


def read_manifest(manifest: DataFrame) -> DataFrame:
    """Open the files named in a ``path`` column on the executors; returns the listing schema.

    Unlike Spark's folder listing this keeps names starting with '_' or '.'
    and empty files. Files that cannot be opened keep their path with null
    time, length and content. Paths may be local or any URI pyarrow can open.
    """
    return manifest.select("path").mapInArrow(_open_files, LISTING_SCHEMA)
