"""The labelled feature export, read with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.operators.dataset import FEATURES_SCHEMA


def read_features(spark: SparkSession, path: str, fmt: str = "parquet", quarantine: str | None = None) -> DataFrame:
    """Read the feature export with the declared column types, never an inferred schema.

    Rows without a ``photo_id`` are written to ``quarantine`` (when given) and
    left out of the result; all other rows are returned once per occurrence.
    """
    if fmt == "parquet":
        df = spark.read.schema(FEATURES_SCHEMA).parquet(path)
    elif fmt == "csv":
        # CSV columns are matched by header name, not position: read them as
        # text and cast each declared column; absent columns become null.
        raw = spark.read.option("header", True).csv(path)
        present = set(raw.columns)
        df = raw.select(
            *[
                (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
                for f in FEATURES_SCHEMA.fields
            ]
        )
    else:
        raise ValueError(f"unsupported feature format: {fmt}")
    if quarantine is not None:
        df.filter(F.col("photo_id").isNull()).write.parquet(quarantine)
    return df.filter(F.col("photo_id").isNotNull())
