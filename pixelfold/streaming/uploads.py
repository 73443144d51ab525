"""Running count of image files written per day, from the listing as a stream.

A repeated listing row counts once (exact de-duplication on path and
modification time, kept in the state store without a watermark, because
late files must still count in their own day). The per-day aggregate is
emitted in complete mode and committed as one snapshot per micro-batch
(see ``pixelfold.streaming.source`` for the append-only commit layout).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.session import fresh_dir
from pixelfold.functions.columns import file_name
from pixelfold.sources.files import is_image_name
from pyspark.sql import types as T

from pixelfold.streaming.source import init_batches, read_latest, read_listing_table_stream, write_batch

UPLOADS_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("n_files", T.LongType()),
        T.StructField("bytes", T.LongType()),
    ]
)


def utc_day(ts):
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def uploads_per_day(listing: DataFrame) -> DataFrame:
    """Per UTC day: distinct (path, modificationTime) image files and their bytes."""
    images = listing.select("path", "modificationTime", "length").filter(
        is_image_name(file_name(F.col("path")))
    )
    unique = images.dropDuplicates(["path", "modificationTime"])
    day = utc_day(F.col("modificationTime"))
    return unique.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").cast("long").alias("bytes")
    )


def run_uploads_per_day(spark: SparkSession, listing_stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Process every available listing file, then return the current per-day counts.

    Progress and de-duplication state live in ``checkpoint``; running again
    with the same folders resumes where the last run stopped.
    """
    start_uploads_per_day(listing_stream, out, checkpoint).awaitTermination()
    return read_latest(spark, out, UPLOADS_SCHEMA)


def start_uploads_per_day(listing_stream: DataFrame, out: str, checkpoint: str, every: str | None = None):
    """Start the per-day counter; ``every`` (e.g. '5 minutes') keeps it running, None drains what is there."""
    init_batches(listing_stream.sparkSession, out)
    writer = (
        uploads_per_day(listing_stream)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def uploads_per_day_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream ``<base_dir>/photo_files.parquet`` through the per-day upload counter."""
    work = fresh_dir(spark, "uploads-per-day")
    stream = read_listing_table_stream(spark, base_dir, "photo_files")
    return run_uploads_per_day(spark, stream, f"{work}/out", f"{work}/checkpoint")


# Reference SQL (DuckDB): per UTC day, distinct (path, modificationTime) image rows and their bytes.
UPLOADS_PER_DAY_SQL = """
WITH images AS (
  SELECT DISTINCT path, modificationTime, length
  FROM photo_files
  WHERE lower(string_split(path, '/')[-1]) LIKE '%.jpg'
     OR lower(string_split(path, '/')[-1]) LIKE '%.jpeg'
     OR lower(string_split(path, '/')[-1]) LIKE '%.png'
)
SELECT CAST(timezone('UTC', modificationTime) AS DATE) AS day, count(*) AS n_files, CAST(sum(length) AS BIGINT) AS bytes
FROM images GROUP BY 1
"""
