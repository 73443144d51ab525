"""Scoring logged logits: predictions, class-weighted loss, accuracy, F1, confusion, reports.

Per-row math (arg-max, log-sum-exp, softmax) uses Spark's higher-order array
functions, so it runs inside generated code. Every per-group metric is built
from one aggregation of conditional counts per class, computed partially on
each partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold.functions.labels import CLASSES, NUM_CLASSES, decode_label

GROUP = ["run_id", "epoch", "split"]


def latest_scores(scores: DataFrame) -> DataFrame:
    """One score row per (run_id, epoch, photo_id): the one logged last.

    Rows equal in those keys and ``logged_at`` are copies, so the pick is
    deterministic; a re-logged epoch after a restart replaces the earlier one.
    """
    return scores.groupBy("run_id", "epoch", "photo_id").agg(
        F.max_by("logits", "logged_at").alias("logits")
    )


def _as_double(logits: Column) -> Column:
    return F.transform(logits, lambda x: x.cast("double"))


def _score_columns(logits: Column) -> dict:
    z = _as_double(logits)
    has_nan = F.exists(z, lambda x: F.isnan(x))
    top = F.array_max(z)
    exp_sum = F.aggregate(z, F.lit(0.0), lambda acc, x: acc + F.exp(x - top))
    return {
        "z": z,
        "has_nan": has_nan,
        "prediction": F.when(~has_nan, (F.array_position(z, top) - 1).cast("int")),
        "log_sum_exp": top + F.log(exp_sum),
        "probability": F.when(~has_nan, 1.0 / exp_sum),
    }


def predict_labels(scores: DataFrame) -> DataFrame:
    """Arg-max class (lowest index on ties) and its softmax probability; NaN logits give nulls."""
    latest = latest_scores(scores)
    s = _score_columns(F.col("logits"))
    return latest.select(
        "run_id",
        "epoch",
        "photo_id",
        s["prediction"].alias("prediction"),
        decode_label(s["prediction"]).alias("predicted_class"),
        s["probability"].alias("probability"),
    )


def scored_rows(scores: DataFrame, runs: DataFrame, prepared: DataFrame) -> DataFrame:
    """Prepared rows of each run's seed that have a score for (run, epoch), with loss and correctness.

    ``prepared`` holds ``seed, photo_id, label, split, weight``. The loss of a
    row is ``ln(sum_j exp(z_j)) - z_label``; NaN logits give NaN loss and count
    as mispredicted.
    """
    latest = latest_scores(scores).join(runs.select("run_id", "seed"), "run_id")
    joined = latest.join(prepared, ["seed", "photo_id"])
    s = _score_columns(F.col("logits"))
    z_label = F.get(s["z"], F.col("label"))
    loss = F.when(s["has_nan"], F.lit(float("nan"))).otherwise(s["log_sum_exp"] - z_label)
    return joined.select(
        "run_id",
        "epoch",
        "photo_id",
        "label",
        "split",
        "weight",
        s["prediction"].alias("prediction"),
        loss.alias("loss"),
        (F.coalesce(s["prediction"] == F.col("label"), F.lit(False))).alias("correct"),
    )


def _class_count_aggs() -> list:
    aggs = []
    for c in range(NUM_CLASSES):
        aggs += [
            F.count_if(F.col("label") == c).alias(f"support_{c}"),
            F.count_if(F.col("prediction") == c).alias(f"predicted_{c}"),
            F.count_if((F.col("label") == c) & (F.col("prediction") == c)).alias(f"hits_{c}"),
        ]
    return aggs


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def _class_scores(c: int) -> tuple:
    hits = F.col(f"hits_{c}").cast("double")
    precision = _safe_ratio(hits, F.col(f"predicted_{c}"))
    recall = _safe_ratio(hits, F.col(f"support_{c}"))
    f1 = _safe_ratio(2 * precision * recall, precision + recall)
    return precision, recall, f1, F.col(f"support_{c}")


def group_counts(scored: DataFrame, group: list | None = None) -> DataFrame:
    """Per group: n, weighted loss sums, correct count and per-class support/predicted/hits."""
    group = group or GROUP
    return scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("weight") * F.col("loss")).alias("_wloss"),
        F.sum("weight").alias("_w"),
        F.count_if("correct").alias("_correct"),
        *_class_count_aggs(),
    )


def weighted_f1_column() -> Column:
    total = None
    for c in range(NUM_CLASSES):
        _, _, f1, support = _class_scores(c)
        term = support * f1
        total = term if total is None else total + term
    return _safe_ratio(total, F.col("n"))


def split_metrics(scored: DataFrame) -> DataFrame:
    """n, loss, accuracy and weighted F1 per (run_id, epoch, split)."""
    counts = group_counts(scored)
    return counts.select(
        *GROUP,
        "n",
        (F.col("_wloss") / F.col("_w")).alias("loss"),
        (F.col("_correct") / F.col("n")).alias("accuracy"),
        weighted_f1_column().alias("f1_weighted"),
    )


def batch_mean_loss(scored: DataFrame, batch_col: str = "batch") -> DataFrame:
    """Class-weighted loss as a training loop reports it: each batch's weighted mean,
    then the mean over batches weighted by batch size, per (run_id, epoch, split)."""
    per_batch = scored.groupBy(*GROUP, batch_col).agg(
        (F.sum(F.col("weight") * F.col("loss")) / F.sum("weight")).alias("_mean"),
        F.count(F.lit(1)).alias("_size"),
    )
    return per_batch.groupBy(*GROUP).agg(
        F.sum("_size").alias("n"),
        (F.sum(F.col("_mean") * F.col("_size")) / F.sum("_size")).alias("loss"),
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """All 36 (actual, predicted) counts per group, zeros included; null predictions not counted."""
    cells = [
        F.count_if((F.col("label") == a) & (F.col("prediction") == p)).alias(f"cell_{a}_{p}")
        for a in range(NUM_CLASSES)
        for p in range(NUM_CLASSES)
    ]
    wide = scored.groupBy(*GROUP).agg(*cells)
    long = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"cell_{a}_{p}").alias("n"))
            for a in range(NUM_CLASSES)
            for p in range(NUM_CLASSES)
        ]
    )
    return wide.select(*GROUP, F.explode(long).alias("c")).select(
        *GROUP,
        F.col("c.actual").alias("actual"),
        F.col("c.predicted").alias("predicted"),
        F.col("c.n").cast("long").alias("n"),
    )


def classification_report(scored: DataFrame, digits: int = 4) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted rows."""
    counts = group_counts(scored)
    rows = []
    per_class = [_class_scores(c) for c in range(NUM_CLASSES)]
    for c, (p, r, f, s) in enumerate(per_class):
        rows.append(_report_row(CLASSES[c], p, r, f, s))
    n = F.col("n")
    accuracy = F.col("_correct") / n
    rows.append(_report_row("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), accuracy, n))
    macro = [sum_cols([x[k] for x in per_class]) / NUM_CLASSES for k in range(3)]
    rows.append(_report_row("macro avg", *macro, n))
    weighted = [_safe_ratio(sum_cols([x[k] * x[3] for x in per_class]), n) for k in range(3)]
    rows.append(_report_row("weighted avg", *weighted, n))
    return counts.select(*GROUP, F.explode(F.array(*rows)).alias("r")).select(
        *GROUP,
        F.col("r.row").alias("row"),
        F.round("r.precision", digits).alias("precision"),
        F.round("r.recall", digits).alias("recall"),
        F.round("r.f1", digits).alias("f1"),
        F.col("r.support").cast("long").alias("support"),
    )


def sum_cols(cols: list) -> Column:
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def _report_row(name: str, precision: Column, recall: Column, f1: Column, support: Column) -> Column:
    return F.struct(
        F.lit(name).alias("row"),
        precision.cast("double").alias("precision"),
        recall.cast("double").alias("recall"),
        f1.cast("double").alias("f1"),
        support.cast("long").alias("support"),
    )


def training_history(scored: DataFrame, scores: DataFrame) -> DataFrame:
    """Per (run_id, epoch) of ``scores``: train loss and accuracy; validation loss, accuracy and weighted F1.

    ``scored`` holds those scores that belong to prepared photos; a split without any has nulls.
    """
    m = split_metrics(scored)

    def pick(split: str, col: str) -> Column:
        return F.max(F.when(F.col("split") == split, F.col(col))).alias(f"{split}_{col}")

    hist = m.groupBy("run_id", "epoch").agg(
        pick("train", "loss"), pick("train", "accuracy"),
        pick("val", "loss"), pick("val", "accuracy"), pick("val", "f1_weighted"),
    )
    return scores.select("run_id", "epoch").distinct().join(hist, ["run_id", "epoch"], "left").select(
        "run_id",
        "epoch",
        F.col("train_loss"),
        F.col("train_accuracy").alias("train_acc"),
        F.col("val_loss"),
        F.col("val_accuracy").alias("val_acc"),
        F.col("val_f1_weighted").alias("val_f1"),
    )


def best_epoch(history: DataFrame) -> DataFrame:
    """Each run's earliest epoch with the highest validation F1 above zero (NaN and null excluded)."""
    usable = history.filter(F.col("val_f1").isNotNull() & ~F.isnan("val_f1") & (F.col("val_f1") > 0))
    best = usable.groupBy("run_id").agg(F.min(F.struct((-F.col("val_f1")).alias("neg_f1"), F.col("epoch"))).alias("b"))
    return best.select(
        "run_id",
        F.col("b.epoch").cast("int").alias("best_epoch"),
        (-F.col("b.neg_f1")).alias("best_val_f1"),
    )


def run_summary(best: DataFrame, metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """One report row per run with a best epoch: test metrics at that epoch and the run's settings."""
    test = metrics.filter(F.col("split") == "test").select(
        "run_id",
        F.col("epoch").alias("best_epoch"),
        F.col("accuracy").alias("test_accuracy"),
        F.col("f1_weighted").alias("test_f1_weighted"),
        F.col("loss").alias("test_loss"),
    )
    minutes = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 60_000_000.0
    return (
        best.join(test, ["run_id", "best_epoch"], "left")
        .join(runs, "run_id")
        .select(
            "run_id",
            "test_accuracy",
            "test_f1_weighted",
            "test_loss",
            "best_epoch",
            "best_val_f1",
            F.col("epochs").alias("total_epochs"),
            "model",
            F.lit(NUM_CLASSES).alias("num_classes"),
            F.array(*[F.lit(c) for c in CLASSES]).alias("classes"),
            F.round(minutes, 1).alias("training_time_minutes"),
            F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp"),
        )
    )


def suspect_labels(predictions: DataFrame, best: DataFrame, labelled: DataFrame) -> DataFrame:
    """Labelled photos that most runs, each at its best epoch, take for another class.

    ``labelled`` has photo_id and label; a photo with two labels is judged under
    each. ``suggested`` is the class with most votes against the label, the lowest on ties.
    """
    at_best = best.select("run_id", F.col("best_epoch").alias("epoch"))
    votes = predictions.join(at_best, ["run_id", "epoch"]).where("prediction is not null").select("photo_id", "prediction", "probability")
    judged = labelled.select("photo_id", "label").distinct().join(votes, "photo_id")
    by_class = judged.groupBy("photo_id", "label", "prediction").agg(F.count("*").alias("n"), F.avg("probability").alias("probability"))
    against = F.col("prediction") != F.col("label")
    most = F.max(F.when(against, F.struct("n", (-F.col("prediction")).alias("negated"), "probability")))
    found = by_class.groupBy("photo_id", "label").agg(F.sum("n").alias("n_runs"), F.sum(F.when(against, F.col("n")).otherwise(0)).alias("n_against"), most.alias("most"))
    return found.where("2 * n_against > n_runs").select("photo_id", "label", "n_runs", "n_against", (-F.col("most.negated")).alias("suggested"), "most.probability")
