"""Catalog reports checked against a plain-Python computation over the raw listing.

The brute force walks the listing row by row: picks each image path's newest
version, reads its header with the same byte reader, and recomputes the
reports with Python's own date, regex and arithmetic rules.
"""

import datetime as dt
import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from pixelfold.functions.imagebytes import RECORD_FIELDS, extract_record
from pixelfold.plans import catalog_queries as cq
from tests.conftest import data


def signed64(v):
    return v - (1 << 64) if v >= 1 << 63 else v


@pytest.fixture(scope="module")
def base():
    return data("sf0.01")


@pytest.fixture(scope="module")
def brute(base):
    table = pq.read_table(f"{base}/photo_files.parquet").to_pylist()
    newest = {}
    for row in table:
        name = row["path"].rsplit("/", 1)[-1]
        if not name.lower().endswith((".jpg", ".jpeg", ".png")):
            continue
        key = (row["modificationTime"], row["length"], signed64(xxhash.xxh64_intdigest(row["content"], seed=42)))
        if row["path"] not in newest or key > newest[row["path"]][0]:
            newest[row["path"]] = (key, row)
    photos = []
    for path, (_, row) in newest.items():
        rec = dict(zip(RECORD_FIELDS, extract_record(row["content"])))
        rec["path"], rec["file_name"], rec["length"] = path, path.rsplit("/", 1)[-1], row["length"]
        if rec["lat_dms"] is not None and rec["lon_dms"] is not None:
            for side, ref_key, neg in (("lat", "lat_ref", "S"), ("lon", "lon_ref", "W")):
                d, m, s = rec[f"{side}_dms"]
                value = d + m / 60.0 + s / 3600.0
                ref = rec[ref_key]
                rec["latitude" if side == "lat" else "longitude"] = -value if ref and ref.strip().upper() == neg else value
        else:
            rec["latitude"] = rec["longitude"] = None
        photos.append(rec)
    return photos


def with_dims(photos):
    return [p for p in photos if p["width"] is not None and p["height"] is not None]


def size_class(res):
    return "Low" if res < 1_000_000 else ("Medium" if res < 5_000_000 else "High")


def name_date(name):
    m = re.search(r"[0-9]{8}", name)
    if not m:
        return None
    tok = m.group(0)
    try:
        d = dt.date(int(tok[:4]), int(tok[4:6]), int(tok[6:]))
    except ValueError:
        return None
    return d if dt.date(1677, 9, 22) <= d <= dt.date(2262, 4, 11) else None


def exif_time(text):
    if text is None or not re.fullmatch(r"[0-9]{4}:[0-9]{2}:[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y:%m:%d %H:%M:%S")
    except ValueError:
        return None


def capture(p):
    return exif_time(p["datetime_original"]) or exif_time(p["datetime"])


def make_key(make):
    return None if make is None else make.strip().lower()


def as_counter(rows, key_cols, n="n"):
    return Counter({tuple(r[c] for c in key_cols): r[n] for r in rows})


def test_counts_and_sizes(spark, base, brute):
    dims = with_dims(brute)
    assert cq.photo_count(spark, base).first().n_photos == len(brute)
    got = cq.missing_metadata_counts(spark, base).first()
    assert got.missing_datetime == sum(p["datetime"] is None for p in dims)
    assert got.missing_camera == sum(p["camera_model"] is None for p in dims)
    want = Counter(size_class(p["width"] * p["height"]) for p in dims)
    assert as_counter(cq.size_category_counts(spark, base).collect(), ["size_category"]) == Counter({(k,): v for k, v in want.items()})
    res = Counter(p["width"] * p["height"] for p in dims)
    top = sorted(res.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got_top = [(r.resolution, r.n) for r in cq.top_resolutions(spark, base).orderBy("rank").collect()]
    assert got_top == top


def test_name_dates_and_years(spark, base, brute):
    dims = with_dims(brute)
    want = {p["path"]: name_date(p["file_name"]) for p in dims if name_date(p["file_name"]) is not None}
    got = {r.path: r.date_from_name for r in cq.dated_photos(spark, base).collect()}
    assert got == want
    years = Counter(d.year for d in want.values())
    assert as_counter(cq.photos_per_year(spark, base).collect(), ["year"]) == Counter({(k,): v for k, v in years.items()})


def test_capture_time_reports(spark, base, brute):
    times = [(p, capture(p)) for p in brute]
    timed = [(p, t) for p, t in times if t is not None]
    hours = Counter((t.hour,) for _, t in timed)
    assert as_counter(cq.capture_hours(spark, base).collect(), ["hour"]) == hours
    months = Counter((t.month,) for _, t in timed)
    assert as_counter(cq.seasonal_pattern(spark, base).collect(), ["month"]) == months
    by_year = Counter((make_key(p["camera_make"]), t.year) for p, t in timed)
    assert as_counter(cq.device_by_year(spark, base).collect(), ["make_key", "year"]) == by_year


def test_device_reports(spark, base, brute):
    total = len(brute)
    got = {(r.level, r.make_key, r.camera_model): (r.n, r.share) for r in cq.device_profile(spark, base).collect()}
    makes = Counter(make_key(p["camera_make"]) for p in brute)
    models = Counter((make_key(p["camera_make"]), p["camera_model"]) for p in brute)
    assert got[("all", None, None)] == (total, 1.0)
    for mk, n in makes.items():
        assert got[("make", mk, None)][0] == n
    for (mk, model), n in models.items():
        assert got[("model", mk, model)] == (n, pytest.approx(n / total))
    assert len(got) == 1 + len(makes) + len(models)
    exact_pairs = {(make_key(p["camera_make"]), p["camera_model"]) for p in brute if p["camera_make"] is not None and p["camera_model"] is not None}
    estimate = cq.approx_distinct_camera_models(spark, base).first().n_models
    assert abs(estimate - len(exact_pairs)) <= max(1, 0.05 * len(exact_pairs))
    iso = Counter((p["iso"],) for p in brute if p["iso"] is not None)
    assert as_counter(cq.iso_distribution(spark, base).collect(), ["iso"]) == iso
    focal = Counter((p["focal_length"],) for p in brute if p["focal_length"] is not None and not math.isnan(p["focal_length"]))
    assert as_counter(cq.focal_length_distribution(spark, base).collect(), ["focal_length"]) == focal
    dims = with_dims(brute)
    per_camera = {}
    for p in dims:
        per_camera.setdefault((make_key(p["camera_make"]), p["camera_model"]), []).append(p["width"] * p["height"])
    rows = {(r.make_key, r.camera_model): r for r in cq.camera_resolution_profile(spark, base).collect()}
    assert set(rows) == set(per_camera)
    for key, values in per_camera.items():
        r = rows[key]
        assert (r.n, r.min_resolution, r.max_resolution) == (len(values), min(values), max(values))
        assert r.avg_resolution == pytest.approx(np.mean(values))
        assert r.high_share == pytest.approx(np.mean([v >= 5_000_000 for v in values]))


def test_geo_reports(spark, base, brute):
    located = [p for p in brute if p["latitude"] is not None]
    got = {r.path: (r.latitude, r.longitude) for r in cq.geotagged_photos(spark, base).collect()}
    assert got == {p["path"]: (p["latitude"], p["longitude"]) for p in located}
    cov = cq.geotag_coverage(spark, base).first()
    assert (cov.total, cov.with_location) == (len(brute), len(located))
    centre = cq.geo_centroid(spark, base).first()
    assert centre.latitude == pytest.approx(np.mean([p["latitude"] for p in located]))
    cells = Counter((math.floor(p["latitude"]), math.floor(p["longitude"])) for p in located)
    top = sorted(cells.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:20]
    got_top = [((r.cell_lat, r.cell_lon), r.n) for r in cq.geo_hotspots(spark, base).orderBy("rank").collect()]
    assert got_top == top


def test_histograms_match_numpy(spark, base, brute):
    dims = with_dims(brute)
    res = np.array([p["width"] * p["height"] for p in dims], dtype=float)
    counts, _ = np.histogram(res, bins=20)
    assert [r.n for r in cq.resolution_histogram(spark, base).orderBy("bin").collect()] == counts.tolist()
    ratios = np.array([p["width"] / p["height"] for p in dims if p["height"] != 0], dtype=float)
    counts, _ = np.histogram(ratios, bins=20)
    assert [r.n for r in cq.aspect_ratio_histogram(spark, base).orderBy("bin").collect()] == counts.tolist()


def test_extraction_outcomes(spark, base, brute):
    def outcome(p):
        if p["length"] == 0:
            return "empty"
        if p["format"] is None:
            return "unreadable"
        if p["has_exif"] and p["exif_damaged"]:
            return "exif_damaged"
        return "exif" if p["has_exif"] else "no_exif"

    got = as_counter(cq.extraction_error_counts(spark, base).collect(), ["outcome"])
    assert got == Counter((outcome(p),) for p in brute)
