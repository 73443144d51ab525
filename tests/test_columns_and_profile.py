"""Column functions and catalog reports on small hand-built tables."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelfold.functions import columns as C
from pixelfold.operators import devices, geo, profile


def one_col(spark, values, typ):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_size_category_edges(spark):
    df = one_col(spark, [999999, 1000000, 4999999, 5000000, None], "bigint")
    got = [r[0] for r in df.select(C.size_category(F.col("v"))).collect()]
    assert got == ["Low", "Medium", "Medium", "High", None]


@pytest.mark.parametrize(
    "name,expected",
    [
        ("IMG_20200229_1.jpg", dt.date(2020, 2, 29)),
        ("20190704123000.jpg", dt.date(2019, 7, 4)),
        ("IMG_20231345.jpg", None),
        ("12340101.png", None),
        ("im7.jpg", None),
        ("99999999_20200101.jpg", None),
        ("IMG_٢٠٢٠٠١٠١.jpg", None),  # Arabic-Indic digits
        ("16770922_x.jpg", dt.date(1677, 9, 22)),
        ("16770921_x.jpg", None),
        ("22620411_x.jpg", dt.date(2262, 4, 11)),
        ("22620412_x.jpg", None),
    ],
)
def test_date_from_name(spark, name, expected):
    got = one_col(spark, [name], "string").select(C.date_from_name(F.col("v"))).first()[0]
    assert got == expected


def test_dms_to_decimal_and_hemispheres(spark):
    df = spark.createDataFrame(
        [([33.0, 52.0, 12.0], None), ([33.0, 52.0, 12.0], "S"), ([33.0, 52.0, 12.0], " w "), ([1.0, 0.0, 0.0], "n")],
        "d array<double>, r string",
    )
    got = [r[0] for r in df.select(C.dms_to_decimal(F.col("d"), F.col("r"))).collect()]
    assert got[0] == pytest.approx(33.87)
    assert got[1] == pytest.approx(-33.87)
    assert got[2] == pytest.approx(-33.87)
    assert got[3] == 1.0
    assert df.select(C.dms_to_decimal(F.col("d"))).first()[0] == pytest.approx(33.87)


@pytest.mark.parametrize(
    "text,hour",
    [
        ("2021:03:04 05:06:07", 5),
        ("0000:00:00 00:00:00", None),
        ("    :  :     :  :  ", None),
        ("2021:02:30 10:00:00", None),
        ("2021-03-04 05:06:07", None),
        ("2021:03:04 24:00:00", None),
        ("2021:03:04 05:06:07 ", None),
        (None, None),
    ],
)
def test_exif_time_validity(spark, text, hour):
    got = one_col(spark, [text], "string").select(F.hour(C.exif_time(F.col("v")))).first()[0]
    assert got == hour


def test_make_key_ignores_case_and_padding(spark):
    df = one_col(spark, ["Canon ", "  CANON\t", "canon", None], "string")
    assert [r[0] for r in df.select(C.make_key(F.col("v"))).collect()] == ["canon", "canon", "canon", None]


def test_folder_and_file_name(spark):
    df = one_col(spark, ["hdfs://h:1/a b/ c/x y.JPG", "hdfs://h:1/top.png"], "string")
    rows = df.select(C.folder(F.col("v")), C.file_name(F.col("v"))).collect()
    assert [tuple(r) for r in rows] == [("hdfs://h:1/a b/ c", "x y.JPG"), ("hdfs://h:1", "top.png")]


def hist(spark, values, bins):
    df = one_col(spark, [None if v is None else float(v) for v in values], "double")
    return [tuple(r) for r in profile.histogram(spark, df, "v", bins).orderBy("bin").collect()]


def test_histogram_hand_cases(spark):
    assert [r[3] for r in hist(spark, [0, 1, 2, 3, 4], 4)] == [1, 1, 1, 2]
    rows = hist(spark, [7, 7], 4)
    assert [r[3] for r in rows] == [0, 0, 2, 0]
    assert rows[0][1] == 6.5 and rows[-1][2] == 7.5
    assert hist(spark, [], 4) == []
    assert [r[3] for r in hist(spark, [1.0, None, 3.0], 2)] == [1, 1]


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.lognormal(14, 1, 500), [1e6, 5e6, 5e6]])
    counts, edges = np.histogram(values, bins=20)
    rows = hist(spark, [float(v) for v in values], 20)
    assert [r[3] for r in rows] == counts.tolist()
    assert [r[1] for r in rows] == pytest.approx(edges[:-1].tolist())
    assert sum(r[3] for r in rows) == len(values)


def catalog(spark, rows):
    schema = (
        "path string, file_name string, width int, height int, datetime string, camera_make string, "
        "camera_model string, datetime_original string, latitude double, longitude double, iso int, "
        "focal_length double"
    )
    return spark.createDataFrame(rows, schema)


def test_reports_on_a_small_catalog(spark):
    cat = catalog(
        spark,
        [
            ("/a/1.jpg", "1.jpg", 4000, 3000, "2020:01:01 10:00:00", "Canon ", "X", None, 10.5, -3.2, 100, 50.0),
            ("/a/2.jpg", "2.jpg", 3000, 4000, None, "canon", "X", "2020:07:01 23:10:00", -10.5, 3.2, 100, None),
            ("/b/3.jpg", "3.jpg", 1000, 1000, "bad", None, None, None, None, None, None, float("nan")),
            ("/b/4.jpg", "4.jpg", None, None, None, None, None, None, 10.9, -3.9, None, None),
        ],
    )
    assert profile.photo_count(cat).first()[0] == 4
    assert tuple(profile.missing_metadata_counts(cat).first()) == (1, 1)
    top = profile.top_resolutions(cat).collect()
    assert [(r.rank, r.resolution, r.n) for r in top] == [(1, 12000000, 2), (2, 1000000, 1)]
    assert tuple(geo.geotag_coverage(cat).first()) == (4, 3)
    hot = geo.geo_hotspots(cat).collect()
    assert [(r.rank, r.cell_lat, r.cell_lon, r.n) for r in hot] == [(1, 10, -4, 2), (2, -11, 3, 1)]
    hours = {r.hour: r.n for r in devices.capture_hours(cat).collect()}
    assert hours == {10: 1, 23: 1}
    seasons = {(r.month, r.season): r.n for r in devices.seasonal_pattern(cat).collect()}
    assert seasons == {(1, "DJF"): 1, (7, "JJA"): 1}
    levels = {(r.level, r.make_key, r.camera_model): (r.n, r.share) for r in devices.device_profile(cat).collect()}
    assert levels[("all", None, None)] == (4, 1.0)
    assert levels[("make", "canon", None)] == (2, 0.5)
    assert levels[("model", "canon", "X")] == (2, 0.5)
    assert levels[("make", None, None)] == (2, 0.5)
    assert levels[("model", None, None)] == (2, 0.5)
    assert [r.focal_length for r in devices.focal_length_distribution(cat).collect()] == [50.0]
    assert devices.approx_distinct_camera_models(cat).first()[0] == 1
