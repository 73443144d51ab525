"""Archives, places, search by example and labels for the whole collection, against plain versions."""

import collections
import hashlib
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pixelfold.functions.labels import CLASSES
from pixelfold.operators import archives, places
from pixelfold.plans import catalog_queries, image_queries
from tests.conftest import data


@pytest.mark.parametrize("limit", [262_144, 3_000])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archives_hold_every_file(spark, scratch, folder, limit):
    listing = spark.read.parquet(f"{data(folder)}/photo_files.parquet")
    index = archives.archive_files(listing, f"{scratch}/a", limit).collect()
    files = {r.path: bytes(r.content) for r in catalog_queries.scan_image_files(spark, data(folder)).collect()}
    assert {r.path: (r.length, r.content_sha256) for r in index} == {p: (len(c), hashlib.sha256(c).hexdigest()) for p, c in files.items()}
    assert len(index) == len(files)
    held = collections.defaultdict(list)
    for r in index:
        held[r.archive].append(r.length)
    for lengths in held.values():
        assert sum(lengths) <= limit or sum(length > 0 for length in lengths) == 1
    assert len(held) <= 1 + 2 * sum(map(len, files.values())) / limit
    for path in sorted(files)[:: len(files) // 3]:
        assert archives.read_archived(spark, f"{scratch}/a", path) == files[path]
    assert archives.read_archived(spark, f"{scratch}/a", "no such path") is None


def plain_places(photos, radius, least):
    """Places by comparing all photos with each other."""
    paths = [p for p, _, _ in photos]
    lat, lon = np.radians([[a, b] for _, a, b in photos]).reshape(-1, 2).T
    share = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    km = 2 * 6371 * np.arcsin(np.sqrt(np.minimum(share, 1)))
    core = (km <= radius).sum(axis=1) >= least
    place = {}
    for first in sorted(np.flatnonzero(core), key=lambda i: paths[i].encode()):
        reached = [] if first in place else [first]
        while reached:
            i = reached.pop()
            if i not in place:
                place[i] = paths[first]
                reached += np.flatnonzero(core & (km[i] <= radius)).tolist()
    for i in np.flatnonzero(~core):
        near = [(km[i, j], paths[j].encode(), j) for j in np.flatnonzero(core & (km[i] <= radius))]
        if near:
            place[i] = place[min(near)[2]]
    sizes = collections.Counter(place.values())
    return {(paths[i], name, bool(core[i]), sizes[name]) for i, name in place.items()}


def scattered(seed):
    """Made-up positions: a chain across the 180th meridian, one at a pole, a dense town, and lone photos."""
    rng = np.random.default_rng(seed)
    chain = np.stack([rng.normal(10, 0.05, 300), (np.linspace(175, 185, 300) + 180) % 360 - 180], axis=1)
    pole = np.stack([rng.uniform(89.7, 90, 40), rng.uniform(-180, 180, 40)], axis=1)
    town = np.repeat(rng.normal([48, 2], 0.02, (30, 2)), 5, axis=0)
    rim = rng.normal([48, 2], 0.25, (250, 2))
    return np.concatenate([chain, pole, town, rim, rng.uniform([-60, -180], [70, 180], (200, 2))])


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize(("radius", "least"), [(25.0, 5), (6.0, 3)])
def test_places(spark, seed, radius, least):
    photos = [(f"/é {i * 7919 % 1000}", float(a), float(b)) for i, (a, b) in enumerate(scattered(seed))]
    found = places.photo_places(spark.createDataFrame(photos, "path string, latitude double, longitude double"), radius, least)
    expected = plain_places(photos, radius, least)
    assert {tuple(r) for r in found.collect()} == expected and len({r[1] for r in expected}) >= 3


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_places_of_the_collection(spark, folder):
    photos = [tuple(r) for r in catalog_queries.geotagged_photos(spark, data(folder)).select("path", "latitude", "longitude").collect()]
    found = [tuple(r) for r in catalog_queries.find_photo_places(spark, data(folder)).collect()]
    assert set(found) == plain_places(photos, 25.0, 5) and len(found) == len(set(found))


def test_near_cubes_are_not_sent_whole_to_all_tasks(spark):
    cubes = spark.range(50).selectExpr("array(id, id, id) AS cube")
    near = places._near_cubes(cubes, cubes)
    # A cube on the diagonal meets itself and up to two on either side.
    assert near.count() == 50 * 5 - 6 and places._near_cubes(cubes, cubes, later_half=True).count() == 50 * 2 - 3
    assert "BroadcastExchange" not in near._jdf.queryExecution().executedPlan().toString()


def test_places_of_an_empty_table(spark):
    assert places.photo_places(spark.createDataFrame([], "path string, latitude double, longitude double")).collect() == []


def test_labels_for_the_whole_collection(spark):
    rows = pq.read_table(f"{data('sf0.1')}/photo_features.parquet", columns=["photo_id", "semantic_bucket"]).to_pylist()
    known = {r["photo_id"] for r in rows if r["semantic_bucket"] in CLASSES}
    found = {r.photo_id: r for r in image_queries.label_photo_collection(spark, data("sf0.1")).collect()}
    assert found.keys() == {r["photo_id"] for r in rows} - known
    assert all(abs(sum(r.probability) - 1) < 1e-6 and max(r.probability) == r.probability[r.prediction] for r in found.values())
    # Labels in other spellings aren't used for learning, but they are true.
    spelled = {r["photo_id"]: (r["semantic_bucket"] or "").strip().lower().replace("-", "_").replace(" ", "_") for r in rows}
    truth = {p: CLASSES.index(label) for p, label in spelled.items() if p in found and label in CLASSES}
    pairs = collections.Counter((t, found[p].prediction) for p, t in truth.items())
    f1 = 0.0
    for c in range(6):
        actual, guessed = sum(n for (t, _), n in pairs.items() if t == c), sum(n for (_, g), n in pairs.items() if g == c)
        f1 += actual / len(truth) * 2 * pairs[c, c] / max(1, actual + guessed)
    assert len(truth) >= 100 and f1 >= 0.75
