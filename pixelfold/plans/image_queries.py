"""Image preparation, embedding and classifier jobs as runnable queries.

Images come from the prepared dataset: each prepared row is paired with its
image file's latest bytes and decoded (a black 224x224 image stands in for
missing or undecodable files). Augmentation queries prepare one epoch of the
training split; ``epoch`` selects which.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.operators import classify, dataset, images
from pixelfold.operators.embed import colour_layout, embed_images as run_embedding
from pixelfold.plans.dataset_queries import DEFAULT_IMAGE_ROOT, DEFAULT_SEED, split_rows
from pixelfold.session import fresh_dir, read_table, table_path, table_state
from pixelfold.sources.features import read_features

KEYS = ["photo_id", "label", "split"]


def decoded_images(spark: SparkSession, base_dir: str, *splits: str) -> DataFrame:
    """Decoded images of the prepared rows, or of the given splits alone; other rows' bytes are never fetched.

    Images come in at least as many parts as the cluster runs tasks, so that the
    work per image isn't squeezed into the few parts that their bytes would fill.
    """
    rows = split_rows(spark, base_dir)
    if splits:
        rows = rows.where(F.col("split").isin(*splits))
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    attached = dataset.attach_images(rows, read_table(spark, base_dir, "photo_files"), DEFAULT_IMAGE_ROOT, parts)
    return images.decode_rgb(attached, KEYS)


def _train_epoch(spark: SparkSession, base_dir: str, epoch: int, salt: str = "") -> DataFrame:
    train = decoded_images(spark, base_dir, "train")
    return images.with_aug_seed(train.withColumn("epoch", F.lit(int(epoch))), DEFAULT_SEED, salt=salt)


def decode_rgb_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """RGB pixels of every prepared row's image, or the black fallback image."""
    return decoded_images(spark, base_dir)


def resize_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded images resized so the shorter side is 256 (bilinear)."""
    return images.resize_images(decoded_images(spark, base_dir), KEYS)


def center_crop_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """The central 224x224 square of each decoded image."""
    return images.center_crop_images(decoded_images(spark, base_dir), ["photo_id", "label"])


def normalize_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centre-cropped images as normalised channel-first float tensors."""
    cropped = images.center_crop_images(decoded_images(spark, base_dir), ["photo_id", "label"])
    return images.normalize_images(cropped, ["photo_id", "label"])


def random_resized_crop(spark: SparkSession, base_dir: str, epoch: int = 1) -> DataFrame:
    return images.random_resized_crop(_train_epoch(spark, base_dir, epoch, "crop"), ["epoch", *KEYS])


def random_flip(spark: SparkSession, base_dir: str, epoch: int = 1) -> DataFrame:
    return images.random_flip(_train_epoch(spark, base_dir, epoch, "flip"), ["epoch", *KEYS])


def random_rotation(spark: SparkSession, base_dir: str, epoch: int = 1) -> DataFrame:
    return images.random_rotation(_train_epoch(spark, base_dir, epoch, "rotate"), ["epoch", *KEYS])


def color_jitter(spark: SparkSession, base_dir: str, epoch: int = 1) -> DataFrame:
    return images.color_jitter(_train_epoch(spark, base_dir, epoch, "jitter"), ["epoch", *KEYS])


def eval_image_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation and test images resized, centre-cropped and normalised in one stage."""
    return images.eval_tensors(decoded_images(spark, base_dir, "val", "test"), KEYS)


def train_image_augment(spark: SparkSession, base_dir: str, epoch: int = 1) -> DataFrame:
    """One epoch of augmented, normalised training tensors."""
    return images.train_tensors(_train_epoch(spark, base_dir, epoch), ["epoch", *KEYS])


def embed_images(spark: SparkSession, base_dir: str, make_predict_fn=None) -> DataFrame:
    """Embedding per prepared photo from its evaluation tensor.

    ``make_predict_fn`` supplies the network (for example
    ``pixelfold.operators.embed.onnx_model(path)``); without one the
    weight-free colour-layout descriptor is used.
    """
    tensors = images.eval_tensors(decoded_images(spark, base_dir), KEYS)
    out = run_embedding(tensors, make_predict_fn or colour_layout())
    return out.select(*KEYS, "embedding")


# ---- classifier on the exported image statistics ------------------------

FEATURE_COLUMNS = list(dataset.FEATURE_STATS)


def classifier_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared rows with their own image statistics and class weight."""
    rows = split_rows(spark, base_dir, extra=tuple(FEATURE_COLUMNS))
    weighted = dataset.attach_class_weights(rows, dataset.class_weights(rows))
    return weighted.select("photo_id", "label", "split", "weight", *[F.col(c).cast("double") for c in FEATURE_COLUMNS])


_fit_lock = threading.Lock()
_fitted: dict = {}


def fitted_classifier(spark: SparkSession, base_dir: str, refresh: bool = False):
    """Fit (once per session and state of the tables) and save the classifier.

    Returns ``(rows, model, folder)``: the prepared rows with features and
    weights, the fitted model, and the folder holding ``rows``, the saved
    ``classifier`` (model and class list) and the candidate ``history``.
    """
    key = (spark.sparkContext.applicationId, base_dir, table_state(spark, base_dir, "photo_features", "photo_files"))
    with _fit_lock:
        if refresh or key not in _fitted:
            out = fresh_dir(spark, "classifier")
            classifier_rows(spark, base_dir).write.parquet(f"{out}/rows")
            rows = spark.read.parquet(f"{out}/rows")
            model, history = classify.fit_classifier(rows, FEATURE_COLUMNS)
            classify.save_model(spark, model, f"{out}/classifier")
            history.write.json(f"{out}/history")
            _fitted[key] = (model, out)
        model, out = _fitted[key]
    return spark.read.parquet(f"{out}/rows"), model, out


def train_photo_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit on train rows with class weights, pick by validation F1, predict the test split.

    The fitted model (with its class list) and the per-candidate history are
    written under one output folder (see ``fitted_classifier``).
    """
    rows, model, _ = fitted_classifier(spark, base_dir)
    test = rows.filter(F.col("split") == "test")
    return classify.predict(model, test).select("photo_id", "label", "prediction", "probability")


def model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the fitted classifier, reload it, and predict the test split with both.

    ``same`` tells whether the reloaded model gives the same prediction and
    probabilities; ``classes`` is the class map read back with the model.
    """
    rows, model, out = fitted_classifier(spark, base_dir)
    reloaded, classes = classify.load_model(spark, f"{out}/classifier")
    test = rows.filter(F.col("split") == "test")
    first = classify.predict(model, test).select(
        *test.columns,
        F.col("prediction").alias("first_prediction"),
        F.col("probability").alias("first_probability"),
    )
    both = classify.predict(reloaded, first)
    return both.select(
        "photo_id",
        "label",
        F.col("first_prediction").alias("prediction"),
        F.col("prediction").alias("reloaded_prediction"),
        (
            (F.col("first_prediction") == F.col("prediction"))
            & (F.col("first_probability") == F.col("probability"))
        ).alias("same"),
        F.array(*[F.lit(c) for c in classes]).alias("classes"),
    )


def label_photo_collection(spark: SparkSession, base_dir: str) -> DataFrame:
    """One of the six classes for every photo without a usable label, written as a table keyed by photo_id.

    The classifier learns from all labelled rows. Where a photo has several rows, one of them is used.
    """
    out = fresh_dir(spark, "photo-labels")
    features = read_features(spark, table_path(base_dir, "photo_features"))
    statistics = [F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS]
    known = dataset.known_labels(features, tuple(FEATURE_COLUMNS)).withColumns({"seed": F.lit(0), "split": F.lit("train")})
    weighted = dataset.attach_class_weights(known, dataset.class_weights(known)).select("label", "weight", *statistics)
    model = classify.fit_all(weighted, FEATURE_COLUMNS)
    unlabelled = features.join(known.select("photo_id"), "photo_id", "left_anti")
    photos = unlabelled.groupBy("photo_id").agg(F.max(F.struct(*statistics)).alias("s")).select("photo_id", "s.*")
    classify.predict(model, photos).select("photo_id", "prediction", "probability").write.parquet(out)
    return spark.read.parquet(out)
