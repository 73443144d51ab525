"""Train, save, reload and apply the six-class photo classifier with MLlib.

Training is a distributed MLlib fit on the training split, each row weighted
by its class weight (inverse class frequency). A small set of candidate
regularisation strengths is fitted; the validation split picks the one with
the best support-weighted F1. The saved model is an MLlib ``PipelineModel``
plus a one-row table holding the class names in index order.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.functions.labels import CLASSES
from pixelfold.operators import metrics

# Candidate L2 strengths tried on the validation split, weakest first.
REG_PARAMS = (0.0, 0.001, 0.01, 0.1)


def _pipeline(features: list | str, reg_param: float) -> Pipeline:
    """Scaling and regression on number columns, in which nulls become the mean, or on one vector column."""
    if isinstance(features, str):
        assembled, raw = [], features
    else:
        imputed = [f"{c}_filled" for c in features]
        imputer = Imputer(inputCols=features, outputCols=imputed, strategy="mean")
        assembled, raw = [imputer, VectorAssembler(inputCols=imputed, outputCol="raw_features")], "raw_features"
    return Pipeline(
        stages=[
            *assembled,
            StandardScaler(inputCol=raw, outputCol="features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="features",
                labelCol="label",
                weightCol="weight",
                family="multinomial",
                regParam=reg_param,
                maxIter=100,
                tol=1e-6,
            ),
        ]
    )


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predicted class index and class probabilities (summing to 1) for each row."""
    scored = model.transform(rows)
    return scored.withColumn("prediction", F.col("prediction").cast("int")).withColumn(
        "probability", vector_to_array("probability")
    )


def scored_for_metrics(predictions: DataFrame, split: str) -> DataFrame:
    return predictions.select(
        F.lit(0).cast("long").alias("run_id"),
        F.lit(0).alias("epoch"),
        F.lit(split).alias("split"),
        "label",
        "prediction",
        "weight",
        F.lit(0.0).alias("loss"),
        (F.col("prediction") == F.col("label")).alias("correct"),
    )


def _fit_candidate(train: DataFrame, val: DataFrame, feature_cols: list | str, reg: float):
    model = _pipeline(feature_cols, reg).fit(train)
    val_metrics = metrics.split_metrics(scored_for_metrics(predict(model, val), "val")).first()
    train_metrics = metrics.split_metrics(scored_for_metrics(predict(model, train), "train")).first()
    return model, (
        float(reg),
        train_metrics["accuracy"] if train_metrics else None,
        val_metrics["accuracy"] if val_metrics else None,
        val_metrics["f1_weighted"] if val_metrics else None,
    )


def fit_classifier(prepared: DataFrame, feature_cols: list | str, reg_params=REG_PARAMS, parallelism: int = 4):
    """Fit candidates on train rows, choose by validation weighted F1.

    ``prepared`` holds ``label``, ``split``, ``weight`` and the feature columns (or one vector column, by name).
    Candidates are fitted concurrently (``parallelism`` Spark jobs at a time),
    as MLlib's tuning classes do. The fit is deterministic, so the same input
    gives the same model. Returns ``(best_model, history)`` where
    history has one row per candidate; ties go to the earlier candidate.
    """
    from concurrent.futures import ThreadPoolExecutor

    train = prepared.filter(F.col("split") == "train").cache()
    val = prepared.filter(F.col("split") == "val").cache()
    spark = prepared.sparkSession
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fitted = list(pool.map(lambda reg: _fit_candidate(train, val, feature_cols, reg), reg_params))
    train.unpersist()
    val.unpersist()
    best = None
    for model, (_, _, _, val_f1) in fitted:
        score = -1.0 if val_f1 is None else val_f1
        if best is None or score > best[0]:
            best = (score, model)
    history = spark.createDataFrame(
        [(k + 1, *row) for k, (_, row) in enumerate(fitted)],
        "candidate int, reg_param double, train_acc double, val_acc double, val_f1 double",
    )
    return best[1], history


def fit_all(rows: DataFrame, feature_cols: list | str, reg_param: float = 0.001) -> PipelineModel:
    """Fit one classifier on all rows (``label``, ``weight`` and the feature columns), for use on photos without a label."""
    return _pipeline(feature_cols, reg_param).fit(rows)


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save the pipeline with its class names in index order."""
    model.write().save(f"{path}/model")
    spark.createDataFrame([(CLASSES,)], "classes array<string>").write.json(f"{path}/classes")


def load_model(spark: SparkSession, path: str):
    """Reload a saved classifier; returns ``(model, classes)``."""
    classes = spark.read.json(f"{path}/classes").first()["classes"]
    return PipelineModel.load(f"{path}/model"), list(classes)
