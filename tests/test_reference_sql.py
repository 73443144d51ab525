"""Queries whose results SQL can state, checked against DuckDB over the same tables."""

import os

import pytest

from pixelfold.plans import catalog_queries as cq
from pixelfold.plans import dataset_queries as dq
from pixelfold.plans import training_queries as tq
from pixelfold.streaming import uploads
from tests.compare import assert_same
from tests.conftest import data

CASES = [
    (cq.scan_image_files, cq.SCAN_IMAGE_FILES_SQL),
    (cq.photo_file_names, cq.PHOTO_FILE_NAMES_SQL),
    (cq.folder_inventory, cq.FOLDER_INVENTORY_SQL),
    (cq.folder_upload_activity, cq.FOLDER_UPLOAD_ACTIVITY_SQL),
    (dq.read_photo_features, dq.READ_PHOTO_FEATURES_SQL),
    (dq.known_label_features, dq.KNOWN_LABEL_FEATURES_SQL),
    (dq.class_distribution, dq.CLASS_DISTRIBUTION_SQL),
    (dq.verify_labelled_images, dq.VERIFY_LABELLED_IMAGES_SQL),
    (dq.stratified_split, dq.STRATIFIED_SPLIT_SQL),
    (dq.class_weights, dq.CLASS_WEIGHTS_SQL),
    (dq.attach_class_weights, dq.ATTACH_CLASS_WEIGHTS_SQL),
    (dq.preparation_funnel, dq.PREPARATION_FUNNEL_SQL),
    (dq.class_balance_by_split, dq.CLASS_BALANCE_BY_SPLIT_SQL),
    (dq.training_batches, dq.TRAINING_BATCHES_SQL),
    (dq.attach_images_to_labels, dq.ATTACH_IMAGES_TO_LABELS_SQL),
    (dq.prepare_classifier_dataset, dq.STRATIFIED_SPLIT_SQL),
    (tq.predict_photo_labels, tq.PREDICT_PHOTO_LABELS_SQL),
    (tq.weighted_loss, tq.WEIGHTED_LOSS_SQL),
    (tq.prediction_accuracy, tq.PREDICTION_ACCURACY_SQL),
    (tq.weighted_f1, tq.WEIGHTED_F1_SQL),
    (tq.confusion_matrix, tq.CONFUSION_MATRIX_SQL),
    (tq.classification_report, tq.CLASSIFICATION_REPORT_SQL),
    (tq.report_training_history, tq.REPORT_TRAINING_HISTORY_SQL),
    (tq.best_epoch, tq.BEST_EPOCH_SQL),
    (uploads.uploads_per_day_stream, uploads.UPLOADS_PER_DAY_SQL),
]

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, query, sql, folder):
    base = data(folder)
    assert_same(query(spark, base), base, sql)
