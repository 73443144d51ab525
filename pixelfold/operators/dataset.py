"""Classifier dataset preparation: labels, image checks, splits, weights, batches.

The pipeline is: feature export -> rows with one of the six class names ->
rows whose image file exists -> a reproducible 80/10/10 split within each
class -> inverse-frequency class weights from the train split -> per-epoch
shuffled training batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelfold.functions.labels import CLASSES, NUM_CLASSES, encode_label, image_name, is_known_label
from pixelfold.operators.ranking import exact_rank
from pixelfold.sources.files import newest_places, placed_images

# Split shares: (8n + 5) div 10 train rows per class, half the rest val.
TRAIN_NUMERATOR, TRAIN_ROUNDING, SPLIT_DENOMINATOR = 8, 5, 10


class NoLabelledImagesError(RuntimeError):
    """No labelled feature row has an image file; there is nothing to train on."""


def image_path(photo_id, image_root: str):
    """Path of a photo's image: ``<image_root>/im<photo_id>.jpg``."""
    return F.concat(F.lit(image_root.rstrip("/") + "/"), image_name(photo_id))


def known_labels(features: DataFrame, extra: tuple = ()) -> DataFrame:
    """Rows labelled exactly with one of the six class names, with the class index; multiplicity kept.

    Columns in ``extra`` (such as image statistics) are carried along.
    """
    return features.filter(is_known_label(F.col("semantic_bucket"))).select(
        "photo_id", "semantic_bucket", encode_label(F.col("semantic_bucket")).alias("label"), *extra
    )


def class_distribution(features: DataFrame) -> DataFrame:
    return (
        known_labels(features)
        .groupBy("semantic_bucket", "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def verify_images(labelled: DataFrame, listing: DataFrame, image_root: str, check_nonempty: bool = True) -> DataFrame:
    """Keep labelled rows whose image exists directly under ``image_root``.

    A semi-join on the exact path: the listing side reads only ``path`` and
    the prefix filter is pushed into the Parquet scan. Duplicate label rows
    survive as duplicates.
    """
    prefix = image_root.rstrip("/") + "/im"
    paths = listing.select("path").filter(F.col("path").startswith(prefix))
    verified = labelled.withColumn("_path", image_path(F.col("photo_id"), image_root)).join(
        paths, F.col("_path") == paths["path"], "left_semi"
    ).drop("_path")
    if check_nonempty and verified.isEmpty():
        raise NoLabelledImagesError(f"no labelled photo has an image under {image_root}")
    return verified


def split_key(seed, *parts):
    """Lower-case hex MD5 of ``seed:part1:part2...``, the seeded shuffle key."""
    pieces = [seed.cast("string")]
    for p in parts:
        pieces += [F.lit(":"), p.cast("string")]
    return F.md5(F.concat(*pieces))


def stratified_split(verified: DataFrame, seeds=(42,), extra: tuple = ()) -> DataFrame:
    """Assign each row to train, val or test, 80/10/10 within each class, per seed.

    Within a class of n rows ranked by (md5(seed:photo_id), photo_id), ranks
    up to (8n + 5) div 10 are train, the next half of the rest (rounded
    down) val, the remainder test. Ranks are exact and independent of
    partitioning; see ``exact_rank``.
    """
    seeded = verified.withColumn("seed", F.explode(F.array(*[F.lit(int(s)) for s in seeds])))
    keyed = seeded.withColumn("_key", split_key(F.col("seed"), F.col("photo_id")))
    ranked = exact_rank(keyed, ["seed", "label"], "_key", ["photo_id"])
    n = F.col("_group_n")
    n_train = F.floor((n * TRAIN_NUMERATOR + TRAIN_ROUNDING) / SPLIT_DENOMINATOR)
    n_val = F.floor((n - n_train) / 2)
    split = (
        F.when(F.col("_rank") <= n_train, F.lit("train"))
        .when(F.col("_rank") <= n_train + n_val, F.lit("val"))
        .otherwise(F.lit("test"))
    )
    return ranked.select("seed", "photo_id", "semantic_bucket", "label", split.alias("split"), *extra)


def class_vocabulary(seeds: DataFrame) -> DataFrame:
    """(seed, label, semantic_bucket) for every seed and all six classes."""
    named = F.arrays_zip(
        F.sequence(F.lit(0), F.lit(NUM_CLASSES - 1)).alias("label"),
        F.array(*[F.lit(c) for c in CLASSES]).alias("semantic_bucket"),
    )
    return seeds.select("seed", F.explode(named).alias("c")).select(
        "seed", F.col("c.label").cast("int").alias("label"), F.col("c.semantic_bucket").alias("semantic_bucket")
    )


def class_weights(split_rows: DataFrame) -> DataFrame:
    """Inverse-frequency weights N / (K * max(n_c, 1)) from each seed's train split; all six classes."""
    train = split_rows.filter(F.col("split") == "train")
    per_class = train.groupBy("seed", "label").agg(F.count(F.lit(1)).alias("n"))
    totals = per_class.groupBy("seed").agg(F.sum("n").alias("_total"))
    seeds = split_rows.select("seed").distinct()
    grid = class_vocabulary(seeds)
    return (
        grid.join(per_class, ["seed", "label"], "left")
        .join(totals, "seed", "left")
        .select(
            "seed",
            "label",
            "semantic_bucket",
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
            (
                F.coalesce(F.col("_total"), F.lit(0)).cast("double")
                / (F.lit(float(NUM_CLASSES)) * F.greatest(F.coalesce(F.col("n"), F.lit(0)), F.lit(1)))
            ).alias("weight"),
        )
    )


def attach_class_weights(split_rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Give every row its class weight. The weights table has six rows per seed, so it is broadcast."""
    return split_rows.join(F.broadcast(weights.select("seed", "label", "weight")), ["seed", "label"])


def preparation_funnel(features: DataFrame, split_rows: DataFrame) -> DataFrame:
    """One row of stage counts: read, labelled, verified and per split."""
    read = features.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(is_known_label(F.col("semantic_bucket")) & F.col("photo_id").isNotNull()).alias("labelled"),
    )
    splits = split_rows.agg(
        F.count(F.lit(1)).alias("verified"),
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "val").alias("val"),
        F.count_if(F.col("split") == "test").alias("test"),
    )
    return splits.select(
        read.select("rows_read").scalar().alias("rows_read"),
        read.select("labelled").scalar().alias("labelled"),
        "verified",
        "train",
        "val",
        "test",
    )


def class_balance_by_split(split_rows: DataFrame) -> DataFrame:
    """Rows per class in each split with the class's share of that split."""
    counts = split_rows.groupBy("split", "label", "semantic_bucket").agg(F.count(F.lit(1)).alias("n"))
    per_split = counts.groupBy("split").agg(F.sum("n").alias("_split_n"))
    return counts.join(F.broadcast(per_split), "split").select(
        "split", "label", "semantic_bucket", "n", (F.col("n") / F.col("_split_n")).alias("share")
    )


def training_batches(split_rows: DataFrame, epochs: int = 25, batch_size: int = 32) -> DataFrame:
    """Per-epoch shuffled batches of the train split; the short last batch is kept.

    Epoch e orders train rows by md5(seed:e:photo_id), then photo_id (then
    label, for a photo listed under two classes); the row
    at 0-based position p gets batch p div batch_size. Positions are exact
    global ranks per (seed, epoch).
    """
    train = split_rows.filter(F.col("split") == "train")
    per_epoch = train.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(int(epochs)))))
    keyed = per_epoch.withColumn("_key", split_key(F.col("seed"), F.col("epoch"), F.col("photo_id")))
    ranked = exact_rank(keyed, ["seed", "epoch"], "_key", ["photo_id", "label"])
    return ranked.select(
        "seed",
        F.col("epoch").cast("int").alias("epoch"),
        F.floor((F.col("_rank") - 1) / int(batch_size)).cast("int").alias("batch"),
        "photo_id",
        "label",
    )


def attach_images(split_rows: DataFrame, listing: DataFrame, image_root: str, partitions: int | None = None) -> DataFrame:
    """Pair each row with its image's latest bytes; missing files give null length and content.

    Only listing rows of the given photos take part. Their newest versions are
    chosen without the bytes, and take the photos' rows along; then these bytes
    alone are shuffled, once, and nothing sorts them. ``partitions`` fixes how many
    parts they come in; Spark chooses by size otherwise.
    """
    rows = split_rows.select(image_path(F.col("photo_id"), image_root).alias("path"), "photo_id", "label", "split")
    photos = rows.groupBy("path").agg(F.collect_list(F.struct("photo_id", "label", "split")).alias("rows"))
    files = placed_images(listing).where(F.col("path").startswith(image_root.rstrip("/") + "/im"))
    found = photos.join(newest_places(files.join(photos.select("path"), "path", "left_semi")), "path", "left")
    held = found.where("place is not null").select("rows", "place").hint("shuffle_hash")
    attached = (files.repartition(partitions, "place") if partitions else files).join(held, "place").select("path", "length", "content", F.explode("rows").alias("r"))
    missing = found.where("place is null").select("path", F.lit(None).cast("long").alias("length"), F.lit(None).cast("binary").alias("content"), F.explode("rows").alias("r"))
    return attached.union(missing).select("r.photo_id", "r.label", "r.split", "path", "length", "content")


# Declared schema of the labelled feature export.
FEATURES_SCHEMA = T.StructType(
    [
        T.StructField("photo_id", T.LongType()),
        T.StructField("semantic_bucket", T.StringType()),
        T.StructField("n_tags", T.IntegerType()),
        T.StructField("tags", T.StringType()),
        T.StructField("n_faces", T.IntegerType()),
    ]
    + [
        T.StructField(name, T.DoubleType())
        for name in (
            "brightness", "contrast", "saturation", "colorfulness", "sharpness",
            "edge_density", "green_ratio", "sky_ratio", "skin_ratio", "warm_ratio", "entropy",
        )
    ]
)
FEATURE_STATS = [f.name for f in FEATURES_SCHEMA.fields if f.name not in ("photo_id", "semantic_bucket", "tags", "n_tags")]
