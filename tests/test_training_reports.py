"""Training reports: epochs without prepared photos, and the files written beside the results."""

from pixelfold.operators import metrics
from pixelfold.plans import training_queries as tq
from tests.conftest import data


def test_history_keeps_epochs_without_prepared_photos(spark):
    scores = spark.createDataFrame(
        [("r", 1, "a", [1.0, 0.0, 0.0, 0.0, 0.0, 0.0], 1), ("r", 2, "gone", [1.0, 0.0, 0.0, 0.0, 0.0, 0.0], 1)],
        "run_id string, epoch int, photo_id string, logits array<double>, logged_at long",
    )
    runs = spark.createDataFrame([("r", 7)], "run_id string, seed int")
    prepared = spark.createDataFrame([(7, "a", 0, "train", 1.0)], "seed int, photo_id string, label int, split string, weight double")
    history = metrics.training_history(metrics.scored_rows(scores, runs, prepared), scores)
    found = {r.epoch: r for r in history.collect()}
    assert found[1].train_acc == 1.0 and found[1].val_loss is None
    assert tuple(found[2])[2:] == (None,) * 5


def test_reports_are_written_to_the_named_folder(spark, tmp_path):
    history = tq.report_training_history(spark, data("sf0.001"), f"{tmp_path}/history")
    assert spark.read.json(f"{tmp_path}/history").count() == history.count() > 0
    summary = tq.evaluate_photo_classifier(spark, data("sf0.01"), f"{tmp_path}/evaluation")
    runs = summary.count()
    assert spark.read.json(f"{tmp_path}/evaluation/summary").count() == runs > 0
    assert spark.read.json(f"{tmp_path}/evaluation/confusion_matrix").count() == 36 * runs
    assert spark.read.json(f"{tmp_path}/evaluation/classification_report").count() == 9 * runs
