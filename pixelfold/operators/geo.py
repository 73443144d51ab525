"""Where photos were taken: point layer, coverage, centre and dense grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.operators.profile import ranked_top


def geotagged(catalog: DataFrame) -> DataFrame:
    """Catalog rows with both a latitude and a longitude."""
    return catalog.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def geotagged_photos(catalog: DataFrame) -> DataFrame:
    return geotagged(catalog).select("path", "file_name", "latitude", "longitude")


def geo_points(catalog: DataFrame) -> DataFrame:
    """The map's point layer: one row per geotagged photo."""
    return geotagged(catalog).select("path", "latitude", "longitude")


def geotag_coverage(catalog: DataFrame) -> DataFrame:
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return catalog.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(located).alias("with_location"),
    )


def geo_centroid(catalog: DataFrame) -> DataFrame:
    """Plain arithmetic mean of coordinates (not a spherical mean), for centring a map."""
    return geotagged(catalog).agg(
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")
    )


def geo_hotspots(catalog: DataFrame, cell_deg: float = 1.0, k: int = 20) -> DataFrame:
    """The ``k`` grid cells of ``cell_deg`` degrees holding the most geotagged photos."""
    cells = geotagged(catalog).select(
        F.floor(F.col("latitude") / cell_deg).cast("int").alias("cell_lat"),
        F.floor(F.col("longitude") / cell_deg).cast("int").alias("cell_lon"),
    )
    counts = cells.groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("n"))
    order = [F.desc("n"), F.asc("cell_lat"), F.asc("cell_lon")]
    return ranked_top(counts, order, k).select("rank", "cell_lat", "cell_lon", "n")
