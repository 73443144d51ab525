"""When and where each user takes pictures: outings, and positions for photos that have none.

A user may hold a large share of the collection, so nothing gathers all of a
user's photos. Photos of one day are never more than 24 hours apart; whole days
are summed up first, or worked on one by one with their neighbours' nearest photo.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelfold.functions.columns import capture_time

LONGEST_BREAK = "INTERVAL 24 HOURS"


def user_photos(catalog: DataFrame, root: str) -> DataFrame:
    """Photos below ``<root>/<user>/`` with a capture time: path, user, captured, latitude, longitude."""
    root = root.rstrip("/") + "/"
    captured = capture_time(F.col("datetime_original"), F.col("datetime"))
    user = F.substring_index(F.substring("path", len(root) + 1, 1 << 30), "/", 1)
    found = catalog.where(F.col("path").startswith(root)).select("path", user.alias("user"), captured.alias("captured"), "latitude", "longitude")
    return found.where("captured is not null")


def photo_outings(photos: DataFrame) -> DataFrame:
    """Photos of each user in outings, which end when the next photo is more than 24 hours later."""
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    days = photos.groupBy("user", F.to_date("captured").alias("day")).agg(
        F.min("captured").alias("started"),
        F.max("captured").alias("ended"),
        F.count("*").alias("n"),
        F.count_if(located).alias("n_located"),
        F.sum(F.when(located, F.col("latitude"))).alias("latitude"),
        F.sum(F.when(located, F.col("longitude"))).alias("longitude"),
    )
    in_order = Window.partitionBy("user").orderBy("day")
    opens = F.coalesce(F.col("started") > F.lag("ended").over(in_order) + F.expr(LONGEST_BREAK), F.lit(True))
    outing = F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    grouped = days.withColumn("opens", opens.cast("int")).withColumn("outing", outing).groupBy("user", "outing")
    mean = lambda name: F.try_divide(F.sum(name), F.sum("n_located")).alias(name)
    summed = grouped.agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("n").alias("n"), F.sum("n_located").alias("n_located"), mean("latitude"), mean("longitude"))
    return summed.drop("outing")


def nearest_positions(photos: DataFrame) -> DataFrame:
    """For photos without a position: that of the same user's photo taken nearest in time, 24 hours away at most.

    Equally near ones: the earlier, then the smallest path.
    """
    photos = photos.withColumn("day", F.to_date("captured"))
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    source = F.struct("captured", "path", "latitude", "longitude")
    known = photos.where(located).groupBy("user", "day", "captured").agg(F.min_by(source, "path").alias("source"))
    # A day also sees the last located photo of the day before and the first one of the day after.
    edges = known.groupBy("user", "day").agg(F.max("source").alias("last"), F.min("source").alias("first"))
    lent = edges.select("user", F.explode(F.array(F.struct(F.date_add("day", 1).alias("day"), F.col("last").alias("source")), F.struct(F.date_sub("day", 1).alias("day"), F.col("first").alias("source")))).alias("e"))
    sources = known.select("user", "day", "source").union(lent.select("user", "e.day", "e.source"))
    rows = photos.where(~located).select("user", "day", "captured", "path", F.lit(None).cast(sources.schema["source"].dataType).alias("source"))
    rows = rows.union(sources.select("user", "day", "source.captured", F.lit(None).cast("string"), "source"))
    in_order = Window.partitionBy("user", "day").orderBy("captured")
    before = F.last("source", ignorenulls=True).over(in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.first("source", ignorenulls=True).over(in_order.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    near = rows.withColumn("before", before).withColumn("after", after).where("path is not null")

    seconds = lambda a, b: F.timestamp_diff("SECOND", a, b)
    since, until = seconds(F.col("before.captured"), F.col("captured")), seconds(F.col("captured"), F.col("after.captured"))
    chosen = F.when(F.col("after").isNull() | (since <= until), F.col("before")).otherwise(F.col("after"))
    apart = F.least(since, until)
    found = near.select("path", chosen.alias("s"), apart.alias("seconds_apart")).where(F.col("seconds_apart") <= 24 * 3600)
    return found.select("path", F.col("s.path").alias("source_path"), "s.latitude", "s.longitude", "seconds_apart")
