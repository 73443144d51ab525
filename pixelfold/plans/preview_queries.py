"""Jobs on preview images as runnable queries: functions of (spark, tables folder)."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.operators import classify, dataset, metrics, previews, similar
from pixelfold.plans.dataset_queries import DEFAULT_SEED
from pixelfold.session import fresh_dir, read_table, table_path, write_tables
from pixelfold.sources.features import read_features


def build_photo_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Image statistics of every photo, measured from its preview and written as a table keyed by photo_id."""
    out = fresh_dir(spark, "photo-statistics")
    previews.photo_statistics(read_table(spark, base_dir, "photo_previews")).write.parquet(out)
    return spark.read.parquet(out)


def find_near_duplicate_photos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of photos that show the same picture although their files differ."""
    return previews.near_duplicates(read_table(spark, base_dir, "photo_previews"))


def find_similar_photos(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten pictures that look most like each one, for search by example."""
    return similar.similar_photos(read_table(spark, base_dir, "photo_previews"))


def labelled_previews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows whose photo has a preview, with their split; repeated rows stay."""
    labelled = dataset.known_labels(read_features(spark, table_path(base_dir, "photo_features")))
    shown = labelled.join(read_table(spark, base_dir, "photo_previews").select("photo_id"), "photo_id", "left_semi")
    return dataset.stratified_split(shown, (DEFAULT_SEED,))


def audit_split_leakage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pictures with rows in more than one of train, val and test, by the bytes of their previews; only hashes are shuffled."""
    hashed = read_table(spark, base_dir, "photo_previews").select("photo_id", F.sha2("content", 256).alias("content_sha256"))
    rows = labelled_previews(spark, base_dir).join(hashed, "photo_id")
    counts = [F.count_if(F.col("split") == name).alias(name) for name in ("train", "val", "test")]
    found = rows.groupBy("content_sha256").agg(F.countDistinct("photo_id").alias("n_photos"), F.countDistinct("label").alias("n_labels"), *counts)
    return found.where("int(train > 0) + int(val > 0) + int(test > 0) > 1")


def train_preview_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn the six classes from preview pixels alone and predict the test split.

    One output folder gets the model with its class list, the history of all
    candidates, and the test split's classification report and confusion matrix.
    """
    out = fresh_dir(spark, "preview-classifier")
    rows = labelled_previews(spark, base_dir)
    rows = dataset.attach_class_weights(rows, dataset.class_weights(rows))
    looks = previews.looks(read_table(spark, base_dir, "photo_previews"))
    rows.join(looks, "photo_id").select("photo_id", "label", "split", "weight", "look").write.parquet(f"{out}/rows")
    prepared = spark.read.parquet(f"{out}/rows").withColumn("look", array_to_vector("look"))
    model, history = classify.fit_classifier(prepared, "look", reg_params=(0.003, 0.01, 0.03, 0.1))
    classify.save_model(spark, model, f"{out}/classifier")
    classify.predict(model, prepared.where("split = 'test'")).select("photo_id", "label", "prediction", "probability", "weight").write.parquet(f"{out}/predictions")
    predicted = spark.read.parquet(f"{out}/predictions")
    scored = classify.scored_for_metrics(predicted, "test")
    write_tables(
        {
            f"{out}/history": history,
            f"{out}/report": metrics.classification_report(scored),
            f"{out}/confusion": metrics.confusion_matrix(scored),
        },
        "json",
    )
    return predicted.drop("weight")
