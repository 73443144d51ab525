"""Copies across folders, and reports after the listing has changed."""

import datetime as dt

from pixelfold.plans import catalog_queries as cq
from pixelfold.sources import files

SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def rows(*named):
    return [(path, dt.datetime(2020, 1, day), len(content), content) for path, day, content in named]


def test_copies_in_other_folders(spark):
    listing = rows(("a/x.jpg", 1, b"one"), ("a/x.jpg", 1, b"one"), ("b/y.png", 2, b"one"), ("a/z.jpg", 1, b"two"), ("a/w.jpg", 1, b"two"), ("c/x.jpg", 1, b"one"), ("c/x.jpg", 3, b"new"), ("d/x.txt", 1, b"one"))
    found = files.duplicate_content(spark.createDataFrame(listing, SCHEMA)).collect()
    assert {(r.path, r.length, r.n_files, r.total_bytes) for r in found} == {("a/x.jpg", 3, 2, 6), ("b/y.png", 3, 2, 6)}


def test_new_files_are_counted_in_the_same_session(spark, scratch):
    table = f"{scratch}/photo_files.parquet"
    spark.createDataFrame(rows(("a/x.jpg", 1, b"one")), SCHEMA).write.parquet(table)
    assert cq.photo_count(spark, scratch).first()[0] == 1
    spark.createDataFrame(rows(("a/y.jpg", 1, b"two")), SCHEMA).write.mode("append").parquet(table)
    assert cq.photo_count(spark, scratch).first()[0] == 2
