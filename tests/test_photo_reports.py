"""Outings, positions, dates, backups and suspect labels against plain loops."""

import collections
import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from pixelfold.operators import metrics, outings
from pixelfold.operators.extract import extract_versions, to_catalog
from pixelfold.plans import catalog_queries, training_queries
from pixelfold.session import read_table
from tests.conftest import data

DAY = dt.timedelta(hours=24)


def plain_outings(photos):
    """(user, started, ended, n, n_located) one photo after another."""
    found = []
    for r in sorted(photos, key=lambda r: (r.user, r.captured)):
        located = r.latitude is not None and r.longitude is not None
        if found and found[-1][0] == r.user and r.captured - found[-1][2] <= DAY:
            found[-1][2:] = [r.captured, found[-1][3] + 1, found[-1][4] + located]
        else:
            found.append([r.user, r.captured, r.captured, 1, int(located)])
    return sorted(map(tuple, found))


@pytest.fixture(scope="module")
def photos(spark):
    """All users' photos of the sf0.1 tables."""
    catalog = catalog_queries.build_photo_catalog(spark, data("sf0.1"))
    return outings.user_photos(catalog, catalog_queries.USER_ROOT).collect()


def test_outings(spark, photos):
    found = catalog_queries.photo_outings(spark, data("sf0.1")).collect()
    assert sorted((r.user, r.started, r.ended, r.n, r.n_located) for r in found) == plain_outings(photos)
    for r in found:
        own = [p.latitude for p in photos if p.user == r.user and r.started <= p.captured <= r.ended and p.latitude is not None and p.longitude is not None]
        assert (r.latitude is None) if not own else abs(r.latitude - sum(own) / len(own)) < 1e-9


def test_a_break_of_exactly_a_day_does_not_end_an_outing(spark):
    start = dt.datetime(2024, 2, 28, 12)
    times = [start, start + DAY, start + 2 * DAY, start + 3 * DAY + dt.timedelta(seconds=1), start + 3 * DAY + dt.timedelta(seconds=1)]
    rows = spark.createDataFrame([(str(i), "u", t, None, None) for i, t in enumerate(times)], "path string, user string, captured timestamp_ntz, latitude double, longitude double")
    found = outings.photo_outings(rows).orderBy("started").collect()
    assert [(r.started, r.n) for r in found] == [(times[0], 3), (times[3], 2)]


def test_positions_from_the_nearest_photo(spark, photos):
    expected = {}
    located = collections.defaultdict(list)
    for p in photos:
        if p.latitude is not None and p.longitude is not None:
            located[p.user].append(p)
    for p in photos:
        if (p.latitude is None or p.longitude is None) and located[p.user]:
            best = min(located[p.user], key=lambda s: (abs(s.captured - p.captured), s.captured, s.path.encode()))
            if abs(best.captured - p.captured) <= DAY:
                expected[p.path] = (best.path, best.latitude, best.longitude, abs(best.captured - p.captured).total_seconds())
    found = catalog_queries.infer_photo_locations(spark, data("sf0.1")).collect()
    assert {r.path: tuple(r)[1:] for r in found} == expected and len(found) == len(expected) > 100


def test_dates(spark):
    rows = {r.path: r for r in catalog_queries.resolve_photo_dates(spark, data("sf0.1")).collect()}
    named = {r.path: r.date_from_name for r in catalog_queries.dated_photos(spark, data("sf0.1")).collect()}
    assert len(rows) == catalog_queries.photo_count(spark, data("sf0.1")).first()[0]
    assert all(rows[path].name_date == date for path, date in named.items())
    for r in rows.values():
        a, b = r.camera_date, r.name_date
        assert r.taken_on == (a or b) and r.source == ("camera" if a else "name" if b else "none")
        assert r.conflict == bool(a and b and abs((a - b).days) > 1)
    assert {r.source for r in rows.values()} == {"camera", "name", "none"} and any(r.conflict for r in rows.values())


def test_orientations(spark):
    found = catalog_queries.exif_orientation_profile(spark, data("sf0.1")).collect()
    n = catalog_queries.photos_with_dimensions(spark, data("sf0.1")).count()
    assert sum(r.n for r in found) == n and {3, 6, 8, None} <= {r.orientation for r in found}
    assert all(abs(r.swap_share - sum(x.n for x in found if x.orientation in (5, 6, 7, 8)) / n) < 1e-12 for r in found)


def newest_first(rows):
    return sorted(rows, key=lambda r: (r.modificationTime, r.length, r.content_hash), reverse=True)


def test_backups(spark):
    versions = {}
    for table in ("photo_files", "backup_files"):
        listed = catalog_queries.files.with_content_hash(catalog_queries.files.image_rows(read_table(spark, data("sf0.1"), table)))
        versions[table] = collections.defaultdict(list)
        for r in listed.collect():
            versions[table][r.path].append(r)
    digest = lambda r: hashlib.sha256(r.content).digest()
    held = collections.Counter(digest(newest_first(rows)[0]) for rows in versions["backup_files"].values())
    expected = {}
    for path, rows in versions["photo_files"].items():
        newest = newest_first(rows)[0]
        status = "current" if held[digest(newest)] else "outdated" if any(held[digest(r)] for r in rows) else "missing"
        expected[path] = (newest.length, status, held[digest(newest)])
    found = {r.path: tuple(r)[1:] for r in catalog_queries.audit_backup_coverage(spark, data("sf0.1")).collect()}
    assert found == expected and {s for _, s, _ in found.values()} == {"current", "outdated", "missing"}


def test_worse_reuploads(spark):
    versions = collections.defaultdict(list)
    for r in to_catalog(extract_versions(read_table(spark, data("sf0.1"), "photo_files"))).collect():
        versions[r.path].append(r)
    pixels = lambda r: (r.width or 0) * (r.height or 0)
    located = lambda r: r.latitude is not None and r.longitude is not None
    expected = {}
    for path, rows in versions.items():
        now = newest_first(rows)[0]
        earlier = [r for r in rows if r.modificationTime < now.modificationTime]
        if earlier:
            lost = not located(now) and any(map(located, earlier))
            if pixels(now) < max(map(pixels, earlier)) or lost:
                expected[path] = (pixels(now), max(map(pixels, earlier)), lost)
    found = {r.path: r for r in catalog_queries.find_degraded_reuploads(spark, data("sf0.1")).collect()}
    assert expected.items() <= {p: (r.pixels, r.best_pixels, r.lost_position) for p, r in found.items()}.items()
    assert all(r.lost_capture_time for p, r in found.items() if p not in expected) and any(r.lost_position for r in found.values())


def test_suspect_labels(spark):
    best = {r.run_id: r.best_epoch for r in training_queries.best_epoch(spark, data("sf0.1")).collect()}
    votes = collections.defaultdict(list)
    for r in training_queries.predict_photo_labels(spark, data("sf0.1")).where("prediction is not null").collect():
        if best.get(r.run_id) == r.epoch:
            votes[r.photo_id].append(r)
    labels = {tuple(r) for r in training_queries.dataset.known_labels(read_table(spark, data("sf0.1"), "photo_features")).select("photo_id", "label").collect()}
    expected = {}
    for photo_id, label in labels:
        against = collections.Counter(v.prediction for v in votes[photo_id] if v.prediction != label)
        if 2 * against.total() > len(votes[photo_id]):
            suggested = min(against, key=lambda c: (-against[c], c))
            expected[photo_id, label] = (len(votes[photo_id]), against.total(), suggested)
    found = training_queries.suspect_photo_labels(spark, data("sf0.1")).collect()
    assert {(r.photo_id, r.label): (r.n_runs, r.n_against, r.suggested) for r in found} == expected and len(found) == len(expected) > 0
    for r in found:
        own = [v.probability for v in votes[r.photo_id] if v.prediction == r.suggested]
        assert abs(r.probability - sum(own) / len(own)) < 1e-9


def test_a_photo_with_two_labels_is_judged_under_each(spark):
    predictions = spark.createDataFrame([(1, 2, 7, 3, 0.5), (2, 1, 7, 3, 0.7), (3, 1, 7, 4, 0.9)], "run_id int, epoch int, photo_id long, prediction int, probability double")
    best = spark.createDataFrame([(1, 2), (2, 1), (3, 1)], "run_id int, best_epoch int")
    labelled = spark.createDataFrame([(7, 3), (7, 0), (7, 0)], "photo_id long, label int")
    found = metrics.suspect_labels(predictions, best, labelled).withColumn("probability", F.round("probability", 6)).collect()
    assert [tuple(r) for r in found] == [(7, 0, 3, 3, 3, 0.6)]
