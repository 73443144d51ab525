"""Camera, capture-time and exposure reports over the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.functions.columns import (
    HIGH_LIMIT,
    capture_time,
    make_key,
    resolution,
    season,
)
from pixelfold.operators.profile import with_dimensions


def _with_make_key(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("make_key", make_key(F.col("camera_make")))


def _with_capture_time(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn(
        "captured", capture_time(F.col("datetime_original"), F.col("datetime"))
    ).filter(F.col("captured").isNotNull())


def device_profile(catalog: DataFrame) -> DataFrame:
    """Photo counts and shares overall, per make and per make and model.

    One rollup computes all three levels in a single aggregation; the total
    for the shares is a scalar subquery.
    """
    keyed = _with_make_key(catalog).select("make_key", "camera_model")
    total = catalog.agg(F.count(F.lit(1))).scalar()
    rolled = keyed.rollup("make_key", "camera_model").agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("model"))
        .when(F.col("_gid") == 1, F.lit("make"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(
        level.alias("level"),
        "make_key",
        "camera_model",
        "n",
        (F.col("n") / total).alias("share"),
    )


def capture_hours(catalog: DataFrame) -> DataFrame:
    timed = _with_capture_time(catalog)
    return timed.groupBy(F.hour("captured").alias("hour")).agg(F.count(F.lit(1)).alias("n"))


def seasonal_pattern(catalog: DataFrame) -> DataFrame:
    timed = _with_capture_time(catalog)
    counts = timed.groupBy(F.month("captured").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("month", season(F.col("month")).alias("season"), "n")


def iso_distribution(catalog: DataFrame) -> DataFrame:
    return (
        catalog.filter(F.col("iso").isNotNull())
        .groupBy("iso")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def focal_length_distribution(catalog: DataFrame) -> DataFrame:
    return (
        catalog.filter(F.col("focal_length").isNotNull() & ~F.isnan("focal_length"))
        .groupBy("focal_length")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def device_by_year(catalog: DataFrame) -> DataFrame:
    timed = _with_make_key(_with_capture_time(catalog))
    return timed.groupBy("make_key", F.year("captured").alias("year")).agg(
        F.count(F.lit(1)).alias("n")
    )


def camera_resolution_profile(catalog: DataFrame) -> DataFrame:
    dims = _with_make_key(with_dimensions(catalog))
    res = resolution(F.col("width"), F.col("height"))
    return dims.groupBy("make_key", "camera_model").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(res).alias("min_resolution"),
        F.max(res).alias("max_resolution"),
        F.avg(res).alias("avg_resolution"),
        F.avg((res >= HIGH_LIMIT).cast("double")).alias("high_share"),
    )


def approx_distinct_camera_models(catalog: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (make, model) pairs; mergeable across partitions."""
    keyed = _with_make_key(catalog).filter(
        F.col("make_key").isNotNull() & F.col("camera_model").isNotNull()
    )
    pair = F.struct("make_key", "camera_model")
    return keyed.agg(F.approx_count_distinct(pair, rsd).cast("long").alias("n_models"))


# Quantile points reported for the pixel-count distribution.
RESOLUTION_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_resolution_quantiles(catalog: DataFrame, probs=None, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantile sketch of pixel counts (rank error at most n / accuracy)."""
    probs = list(probs or RESOLUTION_QUANTILES)
    res = resolution(F.col("width"), F.col("height"))
    q = with_dimensions(catalog).agg(
        F.percentile_approx(res, [float(p) for p in probs], accuracy).alias("q")
    )
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return q.select(F.explode(F.arrays_zip(ps.alias("p"), F.col("q").alias("resolution"))).alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.resolution").cast("long").alias("resolution")
    )
