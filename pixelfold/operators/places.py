"""Places where many photos were taken, of any shape: density clustering of positions on the globe.

A photo is a core photo if enough photos lie within a radius of it. Core photos
within the radius of each other share a place, and other photos join the place
of their nearest core photo.

Space is cut into cubes whose diagonal is the radius. All photos of a cube with
enough of them are core photos of one place, however many they are. So only the
few photos of thin cubes are compared with others one by one, and places are
made of cubes. The earth's surface bounds the number of cubes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold.session import fresh_dir

EARTH_KM = 6371.0
# Rounding in coordinates stays far below this share of a distance.
SLACK = 1e-9
AXES = ("x", "y", "z")
# Boxes get this many times narrower at each step, and single positions after the last step.
NARROWER, STEPS = 4, 8


def great_circle_km(a: str, b: str) -> Column:
    """Distance between the positions (latitude, longitude) in two struct columns."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(f"{side}.{name}") for side in (a, b) for name in ("latitude", "longitude"))
    half = lambda angle: F.pow(F.sin(angle / 2), 2)
    share = half(lat_b - lat_a) + F.cos(lat_a) * F.cos(lat_b) * half(lon_b - lon_a)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(share, F.lit(1.0))))


def _chord_km(radius_km: float) -> float:
    """The straight line through the globe between two points that far apart."""
    return 2 * EARTH_KM * math.sin(radius_km / 2 / EARTH_KM)


def _box(radius_km: float, narrower: int = 1) -> Column:
    """The cube, or a box that many times narrower, in which a position (x, y, z) lies."""
    side = _chord_km(radius_km) * (1 - SLACK) / math.sqrt(3)
    return F.array(*(F.floor(F.col(c) * (narrower / side)) for c in AXES))


def _cube_id(cube: str) -> Column:
    ids = [F.element_at(cube, i + 1) + (1 << 19) for i in range(3)]
    return F.shiftleft(ids[0], 40) + F.shiftleft(ids[1], 20) + ids[2]


def _near_cubes(some: DataFrame, others: DataFrame, later_half: bool = False) -> DataFrame:
    """Ids (cube_a, cube_b) of cubes of positions in ``some`` and in ``others`` that are at most two steps apart along every axis.

    These are 125 cubes around each, the cube itself included, or with
    ``later_half`` the 62 that follow it. Most of them are empty, so positions
    are looked up only for those that aren't. The many rows come from a small
    table, whose size would have Spark collect them and send them to all tasks;
    so the join is said to sort both sides.
    """
    step = lambda n: F.shiftleft((n / 25).cast("long") % 5 - 2, 40) + F.shiftleft((n / 5).cast("long") % 5 - 2, 20) + n % 5 - 2
    around = F.transform(F.sequence(F.lit(63 if later_half else 0).cast("long"), F.lit(124).cast("long")), lambda n: F.col("cube_a") + step(n))
    a = some.select(_cube_id("cube").alias("cube_a")).distinct().select("cube_a", F.explode(around).alias("cube_b"))
    return a.hint("merge").join(others.select(_cube_id("cube").alias("cube_b")).distinct(), "cube_b")


def _join_cubes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cubes linked in pairs (a, b), each with one cube that stands for all it is connected with."""
    above: dict[int, int] = {}

    def top(cube: int) -> int:
        while above.setdefault(cube, cube) != cube:
            above[cube] = above[above[cube]]
            cube = above[cube]
        return cube

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            low, high = sorted((top(a), top(b)))
            above[high] = low
    yield pa.RecordBatch.from_arrays([pa.array(list(above), pa.int64()), pa.array([top(c) for c in above], pa.int64())], ["a", "b"])


def _linked_cubes(core: DataFrame, radius_km: float) -> DataFrame:
    """Pairs of cubes (a, b) that hold core positions within reach of each other.

    Boxes around the positions settle most pairs: even their farthest corners are
    near enough, or their nearest ones aren't. The rest is tried again with
    narrower boxes, at last with single positions.
    """
    chord = _chord_km(radius_km)

    def box_key(step: int) -> Column:
        return F.array("latitude", "longitude") if step > STEPS else _box(radius_km, NARROWER**step)

    def boxes(step: int, name: str) -> DataFrame:
        limits = [f(c).alias(f"{f.__name__}_{c}") for c in AXES for f in (F.min, F.max)]
        rows = core.withColumn("key", box_key(step)).groupBy("key").agg(
            *limits, F.count("*").alias("n"), F.min("latitude").alias("latitude"), F.min("longitude").alias("longitude"), F.first(box_key(max(step - 1, 0))).alias("above")
        )
        return rows.select(F.struct("*").alias(name))

    def judged(pairs: DataFrame) -> DataFrame:
        apart = lambda c: (F.col(f"a.min_{c}") - F.col(f"b.max_{c}"), F.col(f"b.min_{c}") - F.col(f"a.max_{c}"))
        nearest = F.sqrt(sum(F.pow(F.greatest(F.lit(0.0), *apart(c)), 2) for c in AXES))
        farthest = F.sqrt(sum(F.pow(F.least(*apart(c)), 2) for c in AXES))
        single = (F.col("a.n") == 1) & (F.col("b.n") == 1)
        exact = great_circle_km("a", "b") <= radius_km
        sure = F.when(single, exact).otherwise(farthest <= chord * (1 - SLACK))
        near = F.when(single, exact).otherwise(nearest <= chord * (1 + SLACK))
        return pairs.where(near).select("cube_a", "cube_b", F.col("a.key").alias("key_a"), F.col("b.key").alias("key_b"), sure.alias("sure"))

    a, b = (boxes(0, side).withColumn(f"cube_{side}", _cube_id(f"{side}.key")) for side in "ab")
    pairs = _near_cubes(core, core, later_half=True).join(a, "cube_a").join(b, "cube_b")
    links = None
    for step in range(1, STEPS + 3):
        out = fresh_dir(core.sparkSession, "linked-cubes")
        judged(pairs).write.parquet(out)
        found = core.sparkSession.read.parquet(out)
        sure = found.where("sure").select("cube_a", "cube_b").distinct()
        links = sure if links is None else links.union(sure)
        unsettled = found.where("not sure").join(sure, ["cube_a", "cube_b"], "left_anti")
        if unsettled.isEmpty():
            break
        pairs = unsettled.join(boxes(step, "a"), F.col("key_a") == F.col("a.above")).join(boxes(step, "b"), F.col("key_b") == F.col("b.above"))
    return links.toDF("a", "b")


def photo_places(photos: DataFrame, radius_km: float = 25.0, least: int = 5) -> DataFrame:
    """(path, place, is_core, n) of every photo (path, latitude, longitude) that belongs to a place.

    A place is named by the smallest path among its core photos and has ``n``
    photos. Core photos have ``least`` photos within ``radius_km``, themselves
    included. Photos far from all core photos are left out.
    """
    spark = photos.sparkSession
    out = fresh_dir(spark, "photo-places")

    lat, lon = F.radians("latitude"), F.radians("longitude")
    spots = photos.groupBy("latitude", "longitude").agg(F.min("path").alias("path"), F.count("*").alias("n"))
    spots = spots.select("*", *((value * EARTH_KM).alias(c) for c, value in zip(AXES, (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))))
    spots.withColumn("cube", _box(radius_km)).write.parquet(f"{out}/spots")
    spots = spark.read.parquet(f"{out}/spots")

    full = spots.groupBy("cube").agg(F.sum("n").alias("held"))
    thin = spots.join(full.where(F.col("held") < least), "cube", "left_semi")

    def within_reach(some: DataFrame, others: DataFrame) -> DataFrame:
        """Pairs (a, b) of positions within the radius; summed up at once by the callers, never stored."""
        a, b = (rows.select(F.struct(*rows.columns).alias(side), _cube_id("cube").alias(f"cube_{side}")) for rows, side in ((some, "a"), (others, "b")))
        return _near_cubes(some, others).join(a, "cube_a").join(b, "cube_b").withColumn("km", great_circle_km("a", "b")).where(F.col("km") <= radius_km)

    counted = within_reach(thin, spots).groupBy("a").agg((F.sum("b.n") >= least).alias("is_core")).select("a.*", "is_core")
    counted.write.parquet(f"{out}/thin")
    counted = spark.read.parquet(f"{out}/thin")
    dense = spots.join(full.where(F.col("held") >= least), "cube", "left_semi")
    core = dense.unionByName(counted.where("is_core").drop("is_core"))

    links = _linked_cubes(core, radius_km)
    joined = links.mapInArrow(_join_cubes, "a long, b long").repartition(1).mapInArrow(_join_cubes, "a long, b long")
    joined.write.parquet(f"{out}/joined")
    joined = spark.read.parquet(f"{out}/joined").toDF("id", "top")

    lone = within_reach(counted.where("not is_core").drop("is_core"), core).groupBy("a").agg(F.min(F.struct("km", "b.path", "b.cube")).alias("b"))
    columns = ["latitude", "longitude", "path", "n"]
    members = core.select(*columns, "cube", F.lit(True).alias("is_core")).union(lone.select(*(f"a.{c}" for c in columns), "b.cube", F.lit(False)))
    members = members.withColumn("id", _cube_id("cube")).join(joined, "id", "left").withColumn("top", F.coalesce("top", "id"))
    members.select(*columns, "is_core", "top").write.parquet(f"{out}/members")
    members = spark.read.parquet(f"{out}/members")
    places = members.groupBy("top").agg(F.min(F.when(F.col("is_core"), F.col("path"))).alias("place"), F.sum("n").alias("n"))
    named = members.select("latitude", "longitude", "is_core", "top").join(places, "top")
    return photos.join(named, ["latitude", "longitude"]).select("path", "place", "is_core", "n")
