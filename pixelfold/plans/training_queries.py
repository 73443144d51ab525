"""Training and evaluation reports from logged classifier scores, as runnable queries.

A run's scores are judged against the dataset prepared with that run's
seed: each scored photo takes its label and split from the stratified split
under the run's seed, and its loss weight from that split's class weights.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.operators import dataset, metrics
from pixelfold.plans.dataset_queries import PREPARED_SQL_CTES, split_rows
from pixelfold.session import fresh_dir, read_table, table_path, table_state, write_tables
from pixelfold.sources.features import read_features


def _runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "training_runs")


def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "photo_scores")


def run_seeds(runs: DataFrame) -> list:
    """The distinct split seeds of the training runs (one value per seed, not per row)."""
    return sorted(r.seed for r in runs.select("seed").distinct().collect())


_prepared_lock = threading.Lock()
_prepared_built: dict = {}


def weighted_prepared(spark: SparkSession, base_dir: str, seeds, refresh: bool = False) -> DataFrame:
    """Prepared rows for every seed, each with the class weight of its seed's train split.

    Written once per session, seed set and state of the tables under the work
    folder, so the many reports over the same runs share one preparation.
    """
    key = (spark.sparkContext.applicationId, base_dir, tuple(seeds), table_state(spark, base_dir, "photo_features", "photo_files"))
    with _prepared_lock:
        path = None if refresh else _prepared_built.get(key)
        if path is None:
            rows = split_rows(spark, base_dir, seeds=seeds)
            path = fresh_dir(spark, "prepared")
            dataset.attach_class_weights(rows, dataset.class_weights(rows)).write.parquet(path)
            _prepared_built[key] = path
    return spark.read.parquet(path)


def scored(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = _runs(spark, base_dir)
    prepared = weighted_prepared(spark, base_dir, run_seeds(runs))
    return metrics.scored_rows(_scores(spark, base_dir), runs, prepared)


def predict_photo_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.predict_labels(_scores(spark, base_dir))


def weighted_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.split_metrics(scored(spark, base_dir)).select(*metrics.GROUP, "n", "loss")


def prediction_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.split_metrics(scored(spark, base_dir)).select(*metrics.GROUP, "n", "accuracy")


def weighted_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.split_metrics(scored(spark, base_dir)).select(*metrics.GROUP, "n", "f1_weighted")


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.confusion_matrix(scored(spark, base_dir))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.classification_report(scored(spark, base_dir))


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.training_history(scored(spark, base_dir), _scores(spark, base_dir))


def report_training_history(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-epoch history of every run; also written as JSON lines, one folder per run.

    ``output_dir`` names a new folder for the files; by default they go to one under the work folder.
    """
    history = _history(spark, base_dir)
    history.write.partitionBy("run_id").json(output_dir or fresh_dir(spark, "history"))
    return history


def best_epoch(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.best_epoch(_history(spark, base_dir))


def evaluate_photo_classifier(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run reports at each run's best epoch; the summary, test classification report and
    confusion matrix are written as JSON under ``output_dir``, by default a new folder under the work folder."""
    out = output_dir or fresh_dir(spark, "evaluation")
    scored(spark, base_dir).write.parquet(f"{out}/scored")
    rows = spark.read.parquet(f"{out}/scored")
    split_m = metrics.split_metrics(rows)
    best = metrics.best_epoch(metrics.training_history(rows, _scores(spark, base_dir)))
    summary = metrics.run_summary(best, split_m, _runs(spark, base_dir))
    summary.write.json(f"{out}/summary")
    summary = spark.read.schema(summary.schema).json(f"{out}/summary")
    at_best = best.select("run_id", F.col("best_epoch").alias("epoch"))
    test_rows = rows.filter(F.col("split") == "test").join(at_best, ["run_id", "epoch"], "left_semi")
    write_tables(
        {
            f"{out}/classification_report": metrics.classification_report(test_rows),
            f"{out}/confusion_matrix": metrics.confusion_matrix(test_rows),
        },
        fmt="json",
    )
    return summary


def suspect_photo_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled photos whose label most training runs disagree with, for review."""
    labelled = dataset.known_labels(read_features(spark, table_path(base_dir, "photo_features")))
    return metrics.suspect_labels(predict_photo_labels(spark, base_dir), best_epoch(spark, base_dir), labelled)


# ---- reference SQL (DuckDB, over the raw tables) ------------------------



# Latest score per (run, epoch, photo) with its arg-max prediction, then the
# prepared rows of the run's seed with class weight, loss and correctness.
SCORED_SQL_CTES = PREPARED_SQL_CTES.format(seeds="SELECT DISTINCT seed FROM training_runs") + """,
latest AS (
  SELECT run_id, epoch, photo_id, CAST(arg_max(logits, logged_at) AS DOUBLE[]) AS z
  FROM photo_scores GROUP BY run_id, epoch, photo_id
),
predicted AS (
  SELECT run_id, epoch, photo_id, z,
         len(list_filter(z, lambda x: isnan(x))) > 0 AS has_nan,
         list_max(z) AS top
  FROM latest
),
scored AS (
  SELECT p.run_id, p.epoch, p.photo_id, r.label, r.split, w.weight,
         CASE WHEN NOT p.has_nan THEN CAST(list_position(p.z, p.top) - 1 AS INTEGER) END AS prediction,
         CASE WHEN p.has_nan THEN CAST('nan' AS DOUBLE)
              ELSE p.top + ln(list_sum(list_transform(p.z, lambda x: exp(x - p.top)))) - p.z[r.label + 1] END AS loss
  FROM predicted p
  JOIN training_runs t ON t.run_id = p.run_id
  JOIN prepared r ON r.seed = t.seed AND r.photo_id = p.photo_id
  JOIN weights w ON w.seed = t.seed AND w.label = r.label
),
per_class AS (
  SELECT s.run_id, s.epoch, s.split, c.c,
         count(*) FILTER (WHERE s.label = c.c) AS support,
         count(*) FILTER (WHERE s.prediction = c.c) AS predicted,
         count(*) FILTER (WHERE s.label = c.c AND s.prediction = c.c) AS hits
  FROM scored s CROSS JOIN (SELECT CAST(range AS INTEGER) AS c FROM range(6)) c
  GROUP BY s.run_id, s.epoch, s.split, c.c
),
class_scores AS (
  SELECT *,
         CASE WHEN predicted > 0 THEN hits / predicted ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN hits / support ELSE 0.0 END AS recall
  FROM per_class
),
class_f1 AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
  FROM class_scores
),
split_metrics AS (
  SELECT s.run_id, s.epoch, s.split, count(*) AS n,
         sum(s.weight * s.loss) / sum(s.weight) AS loss,
         count(*) FILTER (WHERE s.prediction = s.label) / count(*) AS accuracy,
         (SELECT sum(f.support * f.f1) FROM class_f1 f
           WHERE f.run_id = s.run_id AND f.epoch = s.epoch AND f.split = s.split) / count(*) AS f1_weighted
  FROM scored s GROUP BY s.run_id, s.epoch, s.split
),
history AS (
  SELECT run_id, epoch,
         max(loss) FILTER (WHERE split = 'train') AS train_loss,
         max(accuracy) FILTER (WHERE split = 'train') AS train_acc,
         max(loss) FILTER (WHERE split = 'val') AS val_loss,
         max(accuracy) FILTER (WHERE split = 'val') AS val_acc,
         max(f1_weighted) FILTER (WHERE split = 'val') AS val_f1
  FROM (SELECT DISTINCT run_id, epoch FROM photo_scores) LEFT JOIN split_metrics USING (run_id, epoch)
  GROUP BY run_id, epoch
)"""

PREDICT_PHOTO_LABELS_SQL = """
WITH latest AS (
  SELECT run_id, epoch, photo_id, CAST(arg_max(logits, logged_at) AS DOUBLE[]) AS z
  FROM photo_scores GROUP BY run_id, epoch, photo_id
),
p AS (
  SELECT *, len(list_filter(z, lambda x: isnan(x))) > 0 AS has_nan, list_max(z) AS top FROM latest
)
SELECT run_id, epoch, photo_id,
       CASE WHEN NOT has_nan THEN CAST(list_position(z, top) - 1 AS INTEGER) END AS prediction,
       CASE WHEN NOT has_nan THEN ['landscape_nature', 'portrait_people', 'urban_street', 'animals',
                                   'travel_event', 'food'][list_position(z, top)] END AS predicted_class,
       CASE WHEN NOT has_nan THEN 1.0 / list_sum(list_transform(z, lambda x: exp(x - top))) END AS probability
FROM p"""

WEIGHTED_LOSS_SQL = f"WITH {SCORED_SQL_CTES} SELECT run_id, epoch, split, n, loss FROM split_metrics"

PREDICTION_ACCURACY_SQL = f"WITH {SCORED_SQL_CTES} SELECT run_id, epoch, split, n, accuracy FROM split_metrics"

WEIGHTED_F1_SQL = f"WITH {SCORED_SQL_CTES} SELECT run_id, epoch, split, n, f1_weighted FROM split_metrics"

CONFUSION_MATRIX_SQL = f"""WITH {SCORED_SQL_CTES},
groups AS (SELECT DISTINCT run_id, epoch, split FROM scored),
pairs AS (SELECT CAST(a.range AS INTEGER) AS actual, CAST(p.range AS INTEGER) AS predicted
          FROM range(6) a, range(6) p)
SELECT g.run_id, g.epoch, g.split, pr.actual, pr.predicted,
       (SELECT count(*) FROM scored s WHERE s.run_id = g.run_id AND s.epoch = g.epoch AND s.split = g.split
          AND s.label = pr.actual AND s.prediction = pr.predicted) AS n
FROM groups g, pairs pr"""

CLASSIFICATION_REPORT_SQL = f"""WITH {SCORED_SQL_CTES}
SELECT run_id, epoch, split,
       ['landscape_nature', 'portrait_people', 'urban_street', 'animals', 'travel_event', 'food'][c + 1] AS row,
       round(precision, 4) AS precision, round(recall, 4) AS recall, round(f1, 4) AS f1, support
FROM class_f1
UNION ALL
SELECT run_id, epoch, split, 'accuracy', NULL, NULL, round(accuracy, 4), n FROM split_metrics
UNION ALL
SELECT f.run_id, f.epoch, f.split, 'macro avg', round(avg(f.precision), 4), round(avg(f.recall), 4),
       round(avg(f.f1), 4), CAST(sum(f.support) AS BIGINT)
FROM class_f1 f GROUP BY f.run_id, f.epoch, f.split
UNION ALL
SELECT f.run_id, f.epoch, f.split, 'weighted avg', round(sum(f.support * f.precision) / sum(f.support), 4),
       round(sum(f.support * f.recall) / sum(f.support), 4), round(sum(f.support * f.f1) / sum(f.support), 4),
       CAST(sum(f.support) AS BIGINT)
FROM class_f1 f GROUP BY f.run_id, f.epoch, f.split"""

REPORT_TRAINING_HISTORY_SQL = f"WITH {SCORED_SQL_CTES} SELECT * FROM history"

BEST_EPOCH_SQL = f"""WITH {SCORED_SQL_CTES},
usable AS (SELECT * FROM history WHERE val_f1 > 0 AND NOT isnan(val_f1)),
best AS (SELECT run_id, max(val_f1) AS best_val_f1 FROM usable GROUP BY run_id)
SELECT b.run_id, CAST(min(u.epoch) AS INTEGER) AS best_epoch, b.best_val_f1
FROM best b JOIN usable u ON u.run_id = b.run_id AND u.val_f1 = b.best_val_f1
GROUP BY b.run_id, b.best_val_f1"""
