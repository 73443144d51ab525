"""Exact ranking, stratified splits, class weights and batches."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pixelfold.operators import dataset, metrics
from pixelfold.operators.ranking import exact_rank


def test_exact_rank_matches_brute_force_with_a_hot_group(spark):
    # One group holds most rows; ranks must equal a single-window row_number.
    rows = [(0 if i % 10 < 7 else i % 3 + 1, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, id long").withColumn("k", F.md5(F.col("id").cast("string")))
    ranked = exact_rank(df.repartition(7), ["g"], "k", ["id"], prefix_len=2)
    brute = df.withColumn("want", F.row_number().over(Window.partitionBy("g").orderBy("k", "id")))
    joined = ranked.join(brute, ["g", "id"])
    assert joined.filter(F.col("_rank") != F.col("want")).count() == 0
    assert joined.count() == 3000
    sizes = {r.g: r._group_n for r in ranked.select("g", "_group_n").distinct().collect()}
    assert sizes[0] == 2100


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def test_split_of_one_class_of_25(spark):
    verified = spark.createDataFrame([(i, "food", 5) for i in range(25)], "photo_id long, semantic_bucket string, label int")
    split = dataset.stratified_split(verified, seeds=(42,))
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 20, "val": 2, "test": 3}
    order = sorted(range(25), key=lambda i: (md5(f"42:{i}"), i))
    got = {r.photo_id: r.split for r in split.collect()}
    assert [got[i] for i in order] == ["train"] * 20 + ["val"] * 2 + ["test"] * 3


def test_split_does_not_depend_on_partitioning(spark):
    rows = [(i, "animals" if i % 3 else "food", 3 if i % 3 else 5) for i in range(500)]
    verified = spark.createDataFrame(rows, "photo_id long, semantic_bucket string, label int")
    a = dataset.stratified_split(verified.repartition(1))
    b = dataset.stratified_split(verified.repartition(9, "photo_id"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_tiny_classes_are_allowed(spark):
    verified = spark.createDataFrame([(1, "food", 5), (2, "animals", 3), (3, "animals", 3)], "photo_id long, semantic_bucket string, label int")
    got = {r.photo_id: r.split for r in dataset.stratified_split(verified).collect()}
    assert got[1] == "train"
    assert sorted(got[i] for i in (2, 3)) == ["train", "train"]


def test_class_weights_hand_case(spark):
    rows = [(i, 42, 0, "train") for i in range(6)] + [(10 + i, 42, 1, "train") for i in range(3)] + [
        (20 + i, 42, 2, "train") for i in range(3)
    ]
    split = spark.createDataFrame(rows, "photo_id long, seed int, label int, split string")
    w = {r.label: r.weight for r in dataset.class_weights(split).collect()}
    assert w == pytest.approx({0: 1 / 3, 1: 2 / 3, 2: 2 / 3, 3: 2.0, 4: 2.0, 5: 2.0})


def test_known_labels_are_exact(spark):
    feats = spark.createDataFrame(
        [(1, "food"), (2, "Food"), (3, "food "), (4, None), (5, "other"), (6, "travel_event\t"), (1, "food")],
        "photo_id long, semantic_bucket string",
    )
    got = sorted((r.photo_id, r.label) for r in dataset.known_labels(feats).collect())
    assert got == [(1, 5), (1, 5)]


def test_verify_images_fails_when_nothing_survives(spark):
    labelled = spark.createDataFrame([(1, "food", 5)], "photo_id long, semantic_bucket string, label int")
    listing = spark.createDataFrame([("hdfs://h/photos/im/sub/im1.jpg",)], "path string")
    with pytest.raises(dataset.NoLabelledImagesError):
        dataset.verify_images(labelled, listing, "hdfs://h/photos/im")
    listing = spark.createDataFrame([("hdfs://h/photos/im/im1.jpg",)], "path string")
    assert dataset.verify_images(labelled, listing, "hdfs://h/photos/im").count() == 1


def test_batches_cover_each_epoch_once(spark):
    rows = [(i, 42, i % 6, "train") for i in range(70)] + [(100, 42, 0, "val")]
    split = spark.createDataFrame(rows, "photo_id long, seed int, label int, split string")
    b = dataset.training_batches(split, epochs=3, batch_size=32)
    sizes = sorted((r.epoch, r.batch, r["count"]) for r in b.groupBy("epoch", "batch").count().collect())
    assert sizes == [(e, k, n) for e in (1, 2, 3) for k, n in ((0, 32), (1, 32), (2, 6))]
    first = sorted(range(70), key=lambda i: (md5(f"42:1:{i}"), i))[:32]
    assert sorted(r.photo_id for r in b.filter("epoch = 1 AND batch = 0").collect()) == sorted(first)


def scored(spark, labels, preds):
    rows = [(1, 1, "val", l, p, 1.0, 0.0, p == l) for l, p in zip(labels, preds)]
    return spark.createDataFrame(
        rows, "run_id long, epoch int, split string, label int, prediction int, weight double, loss double, correct boolean"
    )


def test_accuracy_and_weighted_f1_hand_case(spark):
    m = metrics.split_metrics(scored(spark, [0, 0, 1, 2], [0, 1, 1, 1])).first()
    assert m.accuracy == 0.5
    assert m.f1_weighted == pytest.approx(11 / 24)


def test_report_and_confusion_are_complete(spark):
    s = scored(spark, [0, 0, 1, 2], [0, 1, 1, None])
    cm = metrics.confusion_matrix(s)
    assert cm.count() == 36 and cm.agg(F.sum("n")).first()[0] == 3
    report = {r.row: r for r in metrics.classification_report(s).collect()}
    assert report["accuracy"].f1 == 0.5 and report["accuracy"].support == 4
    assert report["food"].precision == 0.0 and report["food"].support == 0
    assert report["urban_street"].recall == 0.0 and report["urban_street"].support == 1
    assert report["macro avg"].support == 4


def test_best_epoch_takes_the_earliest_maximum(spark):
    hist = spark.createDataFrame(
        [(1, 1, 0.4), (1, 2, 0.7), (1, 3, 0.7), (2, 1, float("nan")), (2, 2, 0.0), (3, 1, None)],
        "run_id long, epoch int, val_f1 double",
    )
    got = sorted(tuple(r) for r in metrics.best_epoch(hist).collect())
    assert got == [(1, 2, 0.7)]


def test_loss_and_prediction_from_logits(spark):
    scores = spark.createDataFrame(
        [
            (1, 1, 10, [0.0, 2.0, 2.0, 0.0, 0.0, 0.0], 1),
            (1, 1, 11, [0.0, float("nan"), 0.0, 0.0, 0.0, 0.0], 1),
            (1, 1, 10, [9.0, 0.0, 0.0, 0.0, 0.0, 0.0], 0),
        ],
        "run_id long, epoch int, photo_id long, logits array<float>, logged_at int",
    ).withColumn("logged_at", F.timestamp_seconds("logged_at"))
    pred = {r.photo_id: r for r in metrics.predict_labels(scores).collect()}
    assert pred[10].prediction == 1 and pred[10].predicted_class == "portrait_people"
    assert pred[10].probability == pytest.approx(np.exp(2) / (4 + 2 * np.exp(2)))
    assert pred[11].prediction is None and pred[11].probability is None
    runs = spark.createDataFrame([(1, 42)], "run_id long, seed int")
    prepared = spark.createDataFrame(
        [(42, 10, 2, "val", 2.0), (42, 11, 0, "val", 1.0)], "seed int, photo_id long, label int, split string, weight double"
    )
    rows = {r.photo_id: r for r in metrics.scored_rows(scores, runs, prepared).collect()}
    assert rows[10].loss == pytest.approx(np.log(4 + 2 * np.exp(2)) - 2.0)
    assert rows[10].correct is False
    assert np.isnan(rows[11].loss) and rows[11].correct is False



def test_batch_mean_loss_differs_from_global_mean(spark):
    rows = [(1, 1, "train", 0, 1.0, 1.0, 0), (1, 1, "train", 0, 3.0, 1.0, 0), (1, 1, "train", 1, 10.0, 2.0, 1)]
    s = spark.createDataFrame(rows, "run_id long, epoch int, split string, label int, loss double, weight double, batch int")
    got = metrics.batch_mean_loss(s).first()
    assert got.n == 3 and got.loss == pytest.approx((2.0 * 2 + 10.0 * 1) / 3)


def test_image_name_truncates_to_a_whole_number(spark):
    from pixelfold.functions.labels import image_name

    df = spark.createDataFrame([(7.0,), (12.9,)], "p double")
    assert [r[0] for r in df.select(image_name(F.col("p"))).collect()] == ["im7.jpg", "im12.jpg"]


def test_feature_csv_is_read_by_column_name(spark, scratch):
    import os

    from pixelfold.sources.features import read_features

    path = os.path.join(scratch, "features.csv")
    with open(path, "w") as fh:
        fh.write("extra,semantic_bucket,brightness,photo_id\n")
        fh.write("x,food,0.5,7\n")
        fh.write("y,animals,oops,\n")
        fh.write("z,Food,0.25,8\n")
    quarantine = os.path.join(scratch, "quarantine")
    rows = read_features(spark, path, fmt="csv", quarantine=quarantine).collect()
    got = sorted((r.photo_id, r.semantic_bucket, r.brightness, r.n_faces) for r in rows)
    assert got == [(7, "food", 0.5, None), (8, "Food", 0.25, None)]
    assert spark.read.parquet(quarantine).count() == 1
