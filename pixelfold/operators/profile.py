"""Catalog profiling: dimensions, size classes, aspect ratios, file-name dates.

Each report is a small aggregate over the catalog table. Aggregations are
partial-then-final (map-side combine), top-k reports use Spark's
``TakeOrderedAndProject``, and global values (min, max, totals) are scalar
subqueries, so no report funnels rows through one task or the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixelfold.functions.columns import (
    aspect_ratio,
    capture_time,
    date_from_name,
    resolution,
    size_category,
)


def with_dimensions(catalog: DataFrame) -> DataFrame:
    """Catalog rows whose width and height were both read."""
    return catalog.filter(F.col("width").isNotNull() & F.col("height").isNotNull())


def photo_profile(catalog: DataFrame) -> DataFrame:
    """Per-photo derived columns over rows with dimensions."""
    dims = with_dimensions(catalog)
    res = resolution(F.col("width"), F.col("height"))
    named = date_from_name(F.col("file_name"))
    return dims.select(
        "path",
        "file_name",
        "width",
        "height",
        res.alias("resolution"),
        size_category(res).alias("size_category"),
        aspect_ratio(F.col("width"), F.col("height")).alias("aspect_ratio"),
        named.alias("date_from_name"),
        F.year(named).alias("year"),
    )


def dated_photos(catalog: DataFrame) -> DataFrame:
    return photo_profile(catalog).filter(F.col("date_from_name").isNotNull()).select(
        "path", "file_name", "date_from_name", "year"
    )


def photo_count(catalog: DataFrame) -> DataFrame:
    return catalog.agg(F.count(F.lit(1)).alias("n_photos"))


def missing_metadata_counts(catalog: DataFrame) -> DataFrame:
    dims = with_dimensions(catalog)
    return dims.agg(
        F.count_if(F.col("datetime").isNull()).alias("missing_datetime"),
        F.count_if(F.col("camera_model").isNull()).alias("missing_camera"),
    )


def histogram(spark: SparkSession, values: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram over ``[min, max]`` with ``bins`` bins, every bin emitted.

    Bin ``i`` spans ``[lo + i*((hi-lo)/bins), lo + (i+1)*((hi-lo)/bins))`` and the
    last bin also holds ``hi``; a constant column is widened by 0.5 on each side.
    Values are assigned against those exact edges, so counts agree with the
    reported ``bin_lo``/``bin_hi``. Empty input gives no rows.
    """
    x = values.select(F.col(column).cast("double").alias("x")).filter(F.col("x").isNotNull())
    stats = x.agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
    widened = stats.select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    )
    edges = widened.select(
        F.struct(F.col("lo"), ((F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("step")).alias("e")
    ).scalar()

    def edge(i: Column) -> Column:
        return F.col("_e.lo") + i.cast("double") * F.col("_e.step")

    guess = F.least(
        F.greatest(F.floor((F.col("x") - F.col("_e.lo")) / F.col("_e.step")).cast("int"), F.lit(0)),
        F.lit(bins - 1),
    )
    lower_fix = F.when(F.col("x") < edge(F.col("_g")), F.col("_g") - 1).otherwise(F.col("_g"))
    assigned = (
        x.withColumn("_e", edges)
        .withColumn("_g", guess)
        .withColumn("_b", lower_fix)
        .select(
            F.when((F.col("x") >= edge(F.col("_b") + 1)) & (F.col("_b") < bins - 1), F.col("_b") + 1)
            .otherwise(F.col("_b"))
            .alias("bin")
        )
    )
    counts = assigned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"), edges.alias("_e"))
    grid = grid.select("bin", edge(F.col("bin")).alias("bin_lo"), edge(F.col("bin") + 1).alias("bin_hi"))
    return (
        grid.filter(F.col("bin_lo").isNotNull())
        .join(F.broadcast(counts), "bin", "left")
        .select("bin", "bin_lo", "bin_hi", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    )


def resolution_histogram(spark: SparkSession, catalog: DataFrame, bins: int = 20) -> DataFrame:
    return histogram(spark, photo_profile(catalog), "resolution", bins)


def aspect_ratio_histogram(spark: SparkSession, catalog: DataFrame, bins: int = 20) -> DataFrame:
    return histogram(spark, photo_profile(catalog), "aspect_ratio", bins)


def size_category_counts(catalog: DataFrame) -> DataFrame:
    return (
        photo_profile(catalog)
        .groupBy("size_category")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "size_category")
    )


def photos_per_year(catalog: DataFrame) -> DataFrame:
    return (
        dated_photos(catalog)
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("year")
    )


def ranked_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k.

    ``limit`` after ``orderBy`` becomes a per-partition top-k, so only ``k``
    rows per partition reach the final merge; ranking then runs on ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_resolutions(catalog: DataFrame, k: int = 10) -> DataFrame:
    counts = photo_profile(catalog).groupBy("resolution").agg(F.count(F.lit(1)).alias("n"))
    return ranked_top(counts, [F.desc("n"), F.asc("resolution")], k).select("rank", "resolution", "n")


def catalog_preview(catalog: DataFrame, n: int = 5) -> DataFrame:
    cols = ["path", "file_name", "format", "width", "height", "datetime", "camera_model"]
    return ranked_top(catalog.select(*cols), [F.asc("path")], n).select("rank", *cols)


def extraction_outcomes(catalog: DataFrame) -> DataFrame:
    """Count files by extraction outcome: empty, unreadable, exif_damaged, no_exif, exif."""
    outcome = (
        F.when(F.col("length") == 0, F.lit("empty"))
        .when(F.col("format").isNull(), F.lit("unreadable"))
        .when(F.col("has_exif") & F.col("exif_damaged"), F.lit("exif_damaged"))
        .when(~F.col("has_exif"), F.lit("no_exif"))
        .otherwise(F.lit("exif"))
    )
    return catalog.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n"))


def orientation_profile(catalog: DataFrame) -> DataFrame:
    """Photos with dimensions per Orientation value, and the share of all whose width and height swap on display."""
    dims = with_dimensions(catalog)
    swapped = dims.agg(F.avg(F.coalesce(F.col("orientation").between(5, 8), F.lit(False)).cast("int"))).scalar()
    return dims.groupBy("orientation").agg(F.count("*").alias("n")).withColumn("swap_share", swapped)


def photo_dates(catalog: DataFrame) -> DataFrame:
    """Every photo's best date and where it comes from.

    The camera's date goes before that in the file name. They conflict when more
    than one day apart, since a name may hold the date of another time zone.
    """
    camera = F.to_date(capture_time(F.col("datetime_original"), F.col("datetime")))
    dated = catalog.select("path", camera.alias("camera_date"), date_from_name(F.col("file_name")).alias("name_date"))
    a, b = F.col("camera_date"), F.col("name_date")
    source = F.when(a.isNotNull(), "camera").when(b.isNotNull(), "name").otherwise("none")
    conflict = F.coalesce(F.abs(F.datediff(a, b)) > 1, F.lit(False))
    return dated.select("path", a, b, F.coalesce(a, b).alias("taken_on"), source.alias("source"), conflict.alias("conflict"))


def degraded_reuploads(versions: DataFrame) -> DataFrame:
    """Paths whose newest version has fewer pixels than an earlier one, or lacks its position or capture time.

    ``versions`` has the catalog's columns for every listed version of a path.
    """
    pixels = F.coalesce(F.col("width").cast("long") * F.col("height"), F.lit(0))
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    timed = capture_time(F.col("datetime_original"), F.col("datetime")).isNotNull()
    facts = versions.select("path", "modificationTime", "length", "content_hash", pixels.alias("pixels"), located.alias("located"), timed.alias("timed"))
    newest = F.max("modificationTime").over(Window.partitionBy("path"))
    earlier = lambda value: F.max(F.when(F.col("modificationTime") < F.col("newest"), value))
    current = F.max(F.struct("modificationTime", "length", "content_hash", "pixels", "located", "timed"))
    found = facts.withColumn("newest", newest).groupBy("path").agg(
        current.alias("c"), earlier(F.col("pixels")).alias("best_pixels"), earlier(F.col("located")).alias("was_located"), earlier(F.col("timed")).alias("was_timed")
    )
    lost = [(~F.col(f"c.{name}") & F.col(f"was_{name}")).alias(alias) for name, alias in (("located", "lost_position"), ("timed", "lost_capture_time"))]
    found = found.where("best_pixels is not null").select("path", "c.pixels", "best_pixels", *lost)
    return found.where("pixels < best_pixels or lost_position or lost_capture_time")
