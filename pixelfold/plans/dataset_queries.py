"""Classifier dataset preparation as runnable queries.

Every function takes a SparkSession and the folder holding the tables and
returns a DataFrame. The image for photo ``p`` is expected at
``<image_root>/im<p>.jpg``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.operators import dataset
from pixelfold.session import fresh_dir, read_table, table_path, write_tables
from pixelfold.sources.features import read_features

# Folder of the collection's labelled images, as its paths appear in the listing.
DEFAULT_IMAGE_ROOT = "hdfs://store-a:9000/photos/im"
DEFAULT_SEED = 42


def _features(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_features(spark, table_path(base_dir, "photo_features"))


def _listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "photo_files")


def verified_rows(
    spark: SparkSession, base_dir: str, image_root: str = DEFAULT_IMAGE_ROOT, extra: tuple = ()
) -> DataFrame:
    labelled = dataset.known_labels(_features(spark, base_dir), extra)
    return dataset.verify_images(labelled, _listing(spark, base_dir), image_root)


def split_rows(
    spark: SparkSession, base_dir: str, seeds=(DEFAULT_SEED,), image_root: str = DEFAULT_IMAGE_ROOT, extra: tuple = ()
) -> DataFrame:
    """Verified rows with their split for each seed (column ``seed``); ``extra`` feature columns kept."""
    return dataset.stratified_split(verified_rows(spark, base_dir, image_root, extra), seeds, extra)


def read_photo_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature export with declared types; rows without photo_id go to a quarantine folder."""
    return read_features(
        spark, table_path(base_dir, "photo_features"), quarantine=fresh_dir(spark, "features-quarantine")
    )


def known_label_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return dataset.known_labels(_features(spark, base_dir))


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return dataset.class_distribution(_features(spark, base_dir))


def verify_labelled_images(spark: SparkSession, base_dir: str) -> DataFrame:
    return verified_rows(spark, base_dir)


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_rows(spark, base_dir).drop("seed")


def prepare_classifier_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared rows with their split; train, val and test tables and the reports are written.

    Under one new output folder: ``train``, ``val`` and ``test`` Parquet
    tables, plus ``class_distribution`` and ``preparation_funnel``.
    """
    features = _features(spark, base_dir)
    prepared = split_rows(spark, base_dir).drop("seed")
    out = fresh_dir(spark, "dataset")
    prepared.write.partitionBy("split").parquet(f"{out}/splits")
    stored = spark.read.parquet(f"{out}/splits")
    tables = {f"{out}/{name}": stored.filter(F.col("split") == name).drop("split") for name in ("train", "val", "test")}
    tables[f"{out}/class_distribution"] = dataset.class_distribution(features)
    tables[f"{out}/preparation_funnel"] = dataset.preparation_funnel(
        features, stored.withColumn("seed", F.lit(DEFAULT_SEED))
    )
    write_tables(tables)
    return spark.read.parquet(f"{out}/splits").select("photo_id", "semantic_bucket", "label", "split")


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return dataset.class_weights(split_rows(spark, base_dir)).drop("seed")


def attach_class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = split_rows(spark, base_dir)
    weighted = dataset.attach_class_weights(rows, dataset.class_weights(rows))
    return weighted.select("photo_id", "label", "split", "weight")


def preparation_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return dataset.preparation_funnel(read_table(spark, base_dir, "photo_features"), split_rows(spark, base_dir))


def class_balance_by_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return dataset.class_balance_by_split(split_rows(spark, base_dir))


def training_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return dataset.training_batches(split_rows(spark, base_dir)).drop("seed")


def attach_images_to_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return dataset.attach_images(split_rows(spark, base_dir), _listing(spark, base_dir), DEFAULT_IMAGE_ROOT)


# ---- reference SQL (DuckDB, over the raw tables) ------------------------

# Known rows: the six class names exactly, with class index; then the rows
# whose image exists under the image root; then the per-class split for a
# table of seeds. ``{seeds}`` is a query yielding one ``seed`` column.
PREPARED_SQL_CTES = """
known AS (
  SELECT photo_id, semantic_bucket,
         CAST(list_position(['landscape_nature', 'portrait_people', 'urban_street',
                             'animals', 'travel_event', 'food'], semantic_bucket) - 1 AS INTEGER) AS label
  FROM photo_features
  WHERE photo_id IS NOT NULL
    AND semantic_bucket IN ('landscape_nature', 'portrait_people', 'urban_street',
                            'animals', 'travel_event', 'food')
),
verified AS (
  SELECT k.* FROM known k
  WHERE EXISTS (SELECT 1 FROM photo_files f
                WHERE f.path = 'hdfs://store-a:9000/photos/im/im' || CAST(k.photo_id AS VARCHAR) || '.jpg')
),
seeds AS ({seeds}),
ranked AS (
  SELECT s.seed, v.*,
         row_number() OVER (PARTITION BY s.seed, v.label
                            ORDER BY md5(CAST(s.seed AS VARCHAR) || ':' || CAST(v.photo_id AS VARCHAR)), v.photo_id) AS rk,
         count(*) OVER (PARTITION BY s.seed, v.label) AS n
  FROM verified v, seeds s
),
prepared AS (
  SELECT seed, photo_id, semantic_bucket, label,
         CASE WHEN rk <= (8 * n + 5) // 10 THEN 'train'
              WHEN rk <= (8 * n + 5) // 10 + (n - (8 * n + 5) // 10) // 2 THEN 'val'
              ELSE 'test' END AS split
  FROM ranked
),
train_counts AS (
  SELECT seed, label, count(*) AS n FROM prepared WHERE split = 'train' GROUP BY seed, label
),
weights AS (
  SELECT s.seed, CAST(g.label AS INTEGER) AS label,
         ['landscape_nature', 'portrait_people', 'urban_street', 'animals', 'travel_event', 'food'][g.label + 1] AS semantic_bucket,
         CAST(coalesce(c.n, 0) AS BIGINT) AS n,
         coalesce((SELECT sum(n) FROM train_counts t WHERE t.seed = s.seed), 0)
           / (6.0 * greatest(coalesce(c.n, 0), 1)) AS weight
  FROM seeds s CROSS JOIN (SELECT range AS label FROM range(6)) g
  LEFT JOIN train_counts c ON c.seed = s.seed AND c.label = g.label
)"""

SEED_42 = "SELECT 42 AS seed"

# Feature rows with a photo_id, unchanged.
READ_PHOTO_FEATURES_SQL = "SELECT * FROM photo_features WHERE photo_id IS NOT NULL"

KNOWN_LABEL_FEATURES_SQL = f"WITH {PREPARED_SQL_CTES.format(seeds=SEED_42)} SELECT photo_id, semantic_bucket, label FROM known"

CLASS_DISTRIBUTION_SQL = f"""WITH {PREPARED_SQL_CTES.format(seeds=SEED_42)}
SELECT semantic_bucket, label, count(*) AS n FROM known GROUP BY semantic_bucket, label"""

VERIFY_LABELLED_IMAGES_SQL = f"WITH {PREPARED_SQL_CTES.format(seeds=SEED_42)} SELECT photo_id, semantic_bucket, label FROM verified"

STRATIFIED_SPLIT_SQL = f"""WITH {PREPARED_SQL_CTES.format(seeds=SEED_42)}
SELECT photo_id, semantic_bucket, label, split FROM prepared"""

CLASS_WEIGHTS_SQL = f"""WITH {PREPARED_SQL_CTES.format(seeds=SEED_42)}
SELECT label, semantic_bucket, n, weight FROM weights"""

ATTACH_CLASS_WEIGHTS_SQL = f"""WITH {PREPARED_SQL_CTES.format(seeds=SEED_42)}
SELECT p.photo_id, p.label, p.split, w.weight
FROM prepared p JOIN weights w ON w.seed = p.seed AND w.label = p.label"""

PREPARATION_FUNNEL_SQL = f"""WITH {PREPARED_SQL_CTES.format(seeds=SEED_42)}
SELECT (SELECT count(*) FROM photo_features WHERE photo_id IS NOT NULL) AS rows_read,
       (SELECT count(*) FROM known) AS labelled,
       (SELECT count(*) FROM prepared) AS verified,
       (SELECT count(*) FROM prepared WHERE split = 'train') AS train,
       (SELECT count(*) FROM prepared WHERE split = 'val') AS val,
       (SELECT count(*) FROM prepared WHERE split = 'test') AS test"""

CLASS_BALANCE_BY_SPLIT_SQL = f"""WITH {PREPARED_SQL_CTES.format(seeds=SEED_42)}
SELECT split, label, semantic_bucket, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM prepared GROUP BY split, label, semantic_bucket"""

TRAINING_BATCHES_SQL = f"""WITH {PREPARED_SQL_CTES.format(seeds=SEED_42)},
epochs AS (SELECT CAST(range AS INTEGER) AS epoch FROM range(1, 26)),
ordered AS (
  SELECT e.epoch, p.photo_id, p.label,
         row_number() OVER (PARTITION BY e.epoch
                            ORDER BY md5('42:' || CAST(e.epoch AS VARCHAR) || ':' || CAST(p.photo_id AS VARCHAR)), p.photo_id, p.label) - 1 AS pos
  FROM prepared p, epochs e WHERE p.split = 'train'
)
SELECT epoch, CAST(pos // 32 AS INTEGER) AS batch, photo_id, label FROM ordered"""

ATTACH_IMAGES_TO_LABELS_SQL = f"""WITH {PREPARED_SQL_CTES.format(seeds=SEED_42)},
latest AS (
  SELECT path, length, content FROM (
    SELECT path, length, content,
           row_number() OVER (PARTITION BY path ORDER BY modificationTime DESC, length DESC, content DESC) AS rk
    FROM photo_files WHERE starts_with(path, 'hdfs://store-a:9000/photos/im/im')) WHERE rk = 1
)
SELECT p.photo_id, p.label, p.split, 'hdfs://store-a:9000/photos/im/im' || CAST(p.photo_id AS VARCHAR) || '.jpg' AS path,
       l.length, l.content
FROM prepared p LEFT JOIN latest l
  ON l.path = 'hdfs://store-a:9000/photos/im/im' || CAST(p.photo_id AS VARCHAR) || '.jpg'"""
