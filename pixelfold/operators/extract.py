"""Metadata extraction: file bytes -> one typed catalog row per image path.

The header reader runs in Arrow batches (``mapInArrow``) on the executors
that hold the bytes. Extraction happens on every listed version *before*
deduplication, so the step that picks each path's newest version shuffles
only small metadata rows, never file contents.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelfold.functions.columns import dms_to_decimal
from pixelfold.functions.imagebytes import RECORD_FIELDS, extract_record
from pixelfold.sources.files import image_rows, version_order, with_content_hash

_DMS = T.ArrayType(T.DoubleType())

# Fields the header reader returns for each file, in RECORD_FIELDS order.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("format", T.StringType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("has_exif", T.BooleanType()),
        T.StructField("exif_damaged", T.BooleanType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("camera_model", T.StringType()),
        T.StructField("camera_make", T.StringType()),
        T.StructField("iso", T.IntegerType()),
        T.StructField("focal_length", T.DoubleType()),
        T.StructField("datetime_original", T.StringType()),
        T.StructField("lat_dms", _DMS),
        T.StructField("lon_dms", _DMS),
        T.StructField("lat_ref", T.StringType()),
        T.StructField("lon_ref", T.StringType()),
        T.StructField("orientation", T.IntegerType()),
    ]
)

_KEY_FIELDS = [
    T.StructField("path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content_hash", T.LongType()),
]
EXTRACTED_SCHEMA = T.StructType(_KEY_FIELDS + list(RECORD_SCHEMA.fields))

_ARROW_TYPES = {
    "format": pa.string(), "width": pa.int32(), "height": pa.int32(),
    "has_exif": pa.bool_(), "exif_damaged": pa.bool_(),
    "datetime": pa.string(), "camera_model": pa.string(), "camera_make": pa.string(),
    "iso": pa.int32(), "focal_length": pa.float64(), "datetime_original": pa.string(),
    "lat_dms": pa.list_(pa.float64()), "lon_dms": pa.list_(pa.float64()),
    "lat_ref": pa.string(), "lon_ref": pa.string(), "orientation": pa.int32(),
}
_INT32_MAX = 2**31 - 1


def _clip_int(v):
    return v if v is None or v <= _INT32_MAX else None


def _extract_batches(batches):
    for batch in batches:
        records = [extract_record(b) for b in batch.column("content").to_pylist()]
        columns = {name: batch.column(name) for name in ("path", "file_name", "modificationTime", "length", "content_hash")}
        for k, name in enumerate(RECORD_FIELDS):
            values = [r[k] for r in records]
            if _ARROW_TYPES[name] == pa.int32():
                values = [_clip_int(v) for v in values]
            columns[name] = pa.array(values, type=_ARROW_TYPES[name])
        yield pa.RecordBatch.from_pydict(columns)


def extract_versions(listing: DataFrame) -> DataFrame:
    """Header metadata for every listed version of every image file (bytes dropped)."""
    files = with_content_hash(image_rows(listing)).select(
        "path", "file_name", "modificationTime", "length", "content_hash", "content"
    )
    return files.mapInArrow(_extract_batches, EXTRACTED_SCHEMA)


def _error_text(fmt, length):
    return F.when(fmt.isNull(), F.when(length == 0, F.lit("empty file")).otherwise(
        F.lit("not a readable JPEG or PNG header")))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Keep each path's newest version among extracted rows."""
    w = Window.partitionBy("path").orderBy(*version_order())
    return versions.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def to_catalog(latest: DataFrame) -> DataFrame:
    """Derive the catalog's signed coordinates and error text from extracted fields.

    Keeps the helper columns (length, modificationTime, EXIF state, raw GPS
    parts) that the error and upload reports read.
    """
    lat_ok = F.col("lat_dms").isNotNull() & F.col("lon_dms").isNotNull()
    return latest.select(
        "path",
        "file_name",
        "format",
        "width",
        "height",
        "datetime",
        "camera_make",
        "camera_model",
        "iso",
        "focal_length",
        "datetime_original",
        F.when(lat_ok, dms_to_decimal(F.col("lat_dms"), F.col("lat_ref"))).alias("latitude"),
        F.when(lat_ok, dms_to_decimal(F.col("lon_dms"), F.col("lon_ref"))).alias("longitude"),
        "lat_ref",
        "lon_ref",
        _error_text(F.col("format"), F.col("length")).alias("error"),
        "lat_dms",
        "lon_dms",
        "has_exif",
        "exif_damaged",
        "orientation",
        "length",
        "modificationTime",
        "content_hash",
    )


CATALOG_COLUMNS = [
    "path", "file_name", "format", "width", "height", "datetime", "camera_make",
    "camera_model", "iso", "focal_length", "datetime_original", "latitude",
    "longitude", "lat_ref", "lon_ref", "error",
]


def build_catalog(listing: DataFrame) -> DataFrame:
    """The photo catalog with helper columns: one row per image path, bad files included."""
    return to_catalog(latest_versions(extract_versions(listing)))
