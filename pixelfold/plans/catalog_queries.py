"""Ingestion and catalog reports as runnable queries.

Every function takes a SparkSession and the folder holding the tables
(``<base_dir>/photo_files.parquet`` and friends) and returns a DataFrame.
Reports over the catalog read the catalog table, which is extracted from
the file listing once per session (see ``pixelfold.sources.catalog``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.operators import archives, devices, geo, outings, places, profile, upsert
from pixelfold.operators.extract import CATALOG_COLUMNS, extract_versions, to_catalog
from pixelfold.session import fresh_dir, read_table, write_tables
from pixelfold.sources import files
from pixelfold.sources.catalog import catalog_table, write_catalog


def _listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "photo_files")


# ---- file listing -------------------------------------------------------


def scan_image_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Image files of the collection: one row per path with its latest bytes."""
    return files.latest_image_files(_listing(spark, base_dir))


def photo_file_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each image path with its base file name."""
    return files.image_file_names(_listing(spark, base_dir))


def folder_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every folder with its image-file count and first five names."""
    return files.folder_inventory(_listing(spark, base_dir))


# ---- extraction ---------------------------------------------------------


def folder_upload_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each folder was first and last written to, and what it holds."""
    return files.folder_activity(read_table(spark, base_dir, "photo_files"))


def duplicate_photo_content(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copies of photos in other folders and on the backup volume."""
    return files.duplicate_content(read_table(spark, base_dir, "photo_files").unionByName(read_table(spark, base_dir, "backup_files")))


def audit_backup_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the backup volume holds each photo in its newest version, only in an earlier one, or not at all."""
    return files.backup_coverage(_listing(spark, base_dir), read_table(spark, base_dir, "backup_files"))


def find_degraded_reuploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-uploaded photos whose newest version is worse than an earlier one."""
    return profile.degraded_reuploads(to_catalog(extracted_versions(spark, base_dir)))


def archive_photo_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all image files into archives of 256 KiB, and show which archive holds each path."""
    return archives.archive_files(_listing(spark, base_dir), fresh_dir(spark, "archives"), limit=262_144)


FOLDER_UPLOAD_ACTIVITY_SQL = """
WITH paths AS (
  SELECT path, left(path, greatest(length(path) - length(string_split(path, '/')[-1]) - 1, 0)) AS folder,
         min(modificationTime) AS first, max(modificationTime) AS last,
         max({'t': modificationTime, 'n': length}).n AS bytes
  FROM photo_files GROUP BY path)
SELECT folder, min(first) AS first_upload, max(last) AS last_upload, count(*) AS n_files, sum(bytes)::BIGINT AS bytes
FROM paths GROUP BY folder"""


def build_photo_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract the catalog from the file listing, write it as Parquet, and return it."""
    return catalog_table(spark, base_dir, refresh=True).select(*CATALOG_COLUMNS)


def extract_image_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """True format, width and height of each image path, read from its bytes."""
    return catalog_table(spark, base_dir).select("path", "format", "width", "height")


def extract_exif_basics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw EXIF modification time and camera model of each JPEG."""
    jpegs = catalog_table(spark, base_dir).filter(F.col("format") == "JPEG")
    return jpegs.select("path", "datetime", "camera_model")


def extract_capture_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Camera make, ISO, focal length and original capture time of each JPEG."""
    jpegs = catalog_table(spark, base_dir).filter(F.col("format") == "JPEG")
    return jpegs.select("path", "camera_make", "iso", "focal_length", "datetime_original")


def extract_gps_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """GPS parts and signed decimal coordinates of each JPEG."""
    jpegs = catalog_table(spark, base_dir).filter(F.col("format") == "JPEG")
    return jpegs.select("path", "lat_dms", "lon_dms", "lat_ref", "lon_ref", "latitude", "longitude")


def upsert_photo_catalog(spark: SparkSession, base_dir: str, n_batches: int = 4, root: str | None = None) -> DataFrame:
    """Merge the listing's new files into the catalog kept at ``root`` (by default a new, empty one); return the catalog."""
    root = root or fresh_dir(spark, "catalog-upsert")
    return upsert.upsert_in_batches(spark, _listing(spark, base_dir), root, n_batches)


def extraction_error_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files per extraction outcome, so bad files stay visible."""
    return profile.extraction_outcomes(catalog_table(spark, base_dir))


def extracted_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header metadata of every listed version (before choosing the newest)."""
    return extract_versions(_listing(spark, base_dir))


# ---- profile ------------------------------------------------------------


def _catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_table(spark, base_dir)


def photos_with_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.with_dimensions(_catalog(spark, base_dir)).select(
        "path", "file_name", "format", "width", "height"
    )


def dated_photos(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.dated_photos(_catalog(spark, base_dir))


def exif_orientation_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How stored pictures are to be turned for display."""
    return profile.orientation_profile(_catalog(spark, base_dir))


def resolve_photo_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best available date of every photo, with its source."""
    return profile.photo_dates(_catalog(spark, base_dir))


# Folder that holds one folder per user, as its paths appear in the listing.
USER_ROOT = "hdfs://store-a:9000/photos/users"


def photo_outings(spark: SparkSession, base_dir: str, root: str = USER_ROOT) -> DataFrame:
    """Outings of each user: time span, number of photos and mean position."""
    return outings.photo_outings(outings.user_photos(_catalog(spark, base_dir), root))


def infer_photo_locations(spark: SparkSession, base_dir: str, root: str = USER_ROOT) -> DataFrame:
    """Likely positions of photos that have none, from the same user's photos shortly before or after."""
    return outings.nearest_positions(outings.user_photos(_catalog(spark, base_dir), root))


def photo_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.photo_count(_catalog(spark, base_dir))


def missing_metadata_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.missing_metadata_counts(_catalog(spark, base_dir))


def resolution_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.resolution_histogram(spark, _catalog(spark, base_dir))


def aspect_ratio_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.aspect_ratio_histogram(spark, _catalog(spark, base_dir))


def size_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.size_category_counts(_catalog(spark, base_dir))


def photos_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.photos_per_year(_catalog(spark, base_dir))


def top_resolutions(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.top_resolutions(_catalog(spark, base_dir))


def catalog_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.catalog_preview(_catalog(spark, base_dir))


def profile_photo_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-photo profile columns; the summary reports are written alongside.

    Writes photo_count, missing_metadata_counts, resolution_histogram,
    aspect_ratio_histogram, size_category_counts, top_resolutions and
    photos_per_year as Parquet tables under one new output folder.
    """
    catalog = _catalog(spark, base_dir)
    out = fresh_dir(spark, "profile")
    reports = {
        "photo_count": profile.photo_count(catalog),
        "missing_metadata_counts": profile.missing_metadata_counts(catalog),
        "resolution_histogram": profile.resolution_histogram(spark, catalog),
        "aspect_ratio_histogram": profile.aspect_ratio_histogram(spark, catalog),
        "size_category_counts": profile.size_category_counts(catalog),
        "top_resolutions": profile.top_resolutions(catalog),
        "photos_per_year": profile.photos_per_year(catalog),
    }
    write_tables({f"{out}/{name}": df.coalesce(1) for name, df in reports.items()})
    return profile.photo_profile(catalog)


# ---- locations ----------------------------------------------------------


def geotagged_photos(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo.geotagged_photos(_catalog(spark, base_dir))


def find_photo_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places where at least five photos lie within 25 km of each other, and the photos of each."""
    return places.photo_places(geo.geo_points(_catalog(spark, base_dir)))


def geotag_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo.geotag_coverage(_catalog(spark, base_dir))


def geo_centroid(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo.geo_centroid(_catalog(spark, base_dir))


def geo_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo.geo_hotspots(_catalog(spark, base_dir))


def profile_photo_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The map's point layer; coverage and centre are written alongside."""
    catalog = _catalog(spark, base_dir)
    out = fresh_dir(spark, "locations")
    write_tables(
        {
            f"{out}/points": geo.geo_points(catalog),
            f"{out}/geotag_coverage": geo.geotag_coverage(catalog),
            f"{out}/geo_centroid": geo.geo_centroid(catalog),
        }
    )
    return spark.read.parquet(f"{out}/points")


# ---- devices and capture time -------------------------------------------


def device_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.device_profile(_catalog(spark, base_dir))


def capture_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.capture_hours(_catalog(spark, base_dir))


def seasonal_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.seasonal_pattern(_catalog(spark, base_dir))


def iso_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.iso_distribution(_catalog(spark, base_dir))


def focal_length_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.focal_length_distribution(_catalog(spark, base_dir))


def device_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.device_by_year(_catalog(spark, base_dir))


def camera_resolution_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.camera_resolution_profile(_catalog(spark, base_dir))


def approx_distinct_camera_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.approx_distinct_camera_models(_catalog(spark, base_dir))


def approx_resolution_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.approx_resolution_quantiles(_catalog(spark, base_dir))


def write_photo_catalog(spark: SparkSession, base_dir: str, out: str, fmt: str = "parquet") -> None:
    """Write the catalog of a listing to ``out`` as Parquet or CSV."""
    write_catalog(catalog_table(spark, base_dir).select(*CATALOG_COLUMNS), out, fmt)


# ---- reference SQL (DuckDB, over the raw tables) ------------------------

# Image rows of the listing with their base names, every version.
IMAGE_ROWS_SQL_CTE = """
image_rows AS (
  SELECT path, string_split(path, '/')[-1] AS file_name, modificationTime, length, content
  FROM photo_files
  WHERE lower(string_split(path, '/')[-1]) LIKE '%.jpg'
     OR lower(string_split(path, '/')[-1]) LIKE '%.jpeg'
     OR lower(string_split(path, '/')[-1]) LIKE '%.png'
)"""

# Latest version per image path.
SCAN_IMAGE_FILES_SQL = f"""
WITH {IMAGE_ROWS_SQL_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY modificationTime DESC, length DESC, content DESC) AS rk
  FROM image_rows
)
SELECT path, file_name, modificationTime, length, content FROM ranked WHERE rk = 1
"""

# Distinct image paths with their base names.
PHOTO_FILE_NAMES_SQL = f"""
WITH {IMAGE_ROWS_SQL_CTE}
SELECT DISTINCT path, file_name FROM image_rows
"""

# Folders with their image count and first five names in byte order.
FOLDER_INVENTORY_SQL = f"""
WITH {IMAGE_ROWS_SQL_CTE},
names AS (
  SELECT DISTINCT path, file_name, left(path, length(path) - length(file_name) - 1) AS folder
  FROM image_rows
)
SELECT folder, count(*) AS n_files, list(file_name ORDER BY file_name)[1:5] AS first_names
FROM names GROUP BY folder
"""
