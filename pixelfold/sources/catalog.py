"""The photo catalog table: build it once from the file listing, then read it.

Extraction is the only step that touches file bytes, so the catalog is
written as a Parquet table keyed by path and every report reads that table.
Writing it also cuts the lineage: a lost executor re-reads catalog files
instead of re-parsing the collection.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from pixelfold.operators.extract import build_catalog
from pixelfold.session import fresh_dir, read_table, table_state

_lock = threading.Lock()
_built: dict = {}


def write_catalog(catalog: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Persist a catalog as Parquet (default) or CSV at a new ``path`` (an existing one is an error)."""
    if fmt == "parquet":
        catalog.write.parquet(path)
    elif fmt == "csv":
        flat = catalog.drop("lat_dms", "lon_dms")
        flat.write.option("header", True).csv(path)
    else:
        raise ValueError(f"unsupported catalog format: {fmt}")


def materialize_catalog(spark: SparkSession, listing: DataFrame, name: str = "catalog") -> str:
    """Extract the catalog from a listing and write it to a new folder; return the folder."""
    out = fresh_dir(spark, name)
    write_catalog(build_catalog(listing), out)
    return out


def catalog_table(spark: SparkSession, base_dir: str, refresh: bool = False) -> DataFrame:
    """The catalog of ``<base_dir>/photo_files.parquet``, built once per session and state of the listing.

    Later calls in the same session read the already written table until the
    listing's files change; ``refresh=True`` builds it anew in any case.
    """
    key = (spark.sparkContext.applicationId, base_dir, table_state(spark, base_dir, "photo_files"))
    with _lock:
        path = None if refresh else _built.get(key)
        if path is None:
            path = materialize_catalog(spark, read_table(spark, base_dir, "photo_files"))
            _built[key] = path
    return spark.read.parquet(path)
