"""Pixel kernels, image jobs, embeddings and the classifier round trip."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import types as T
from pixelfold.operators import classify
from pixelfold.operators.embed import embed_images
from tests import imagegen


def random_pixels(h, w, seed=0):
    return np.random.default_rng(seed).integers(0, 256, size=(h, w, 3), dtype=np.uint8)


def image_files(spark):
    good = random_pixels(30, 40, 3)
    rows = [
        (1, 0, "train", imagegen.png(good)),
        (2, 5, "val", None),
        (3, 2, "test", imagegen.png(good)[:50]),
        (4, 1, "train", imagegen.jpeg(10, 10)),
    ]
    return spark.createDataFrame(rows, "photo_id long, label int, split string, content binary"), good


def test_classifier_round_trip(spark, scratch):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(600):
        label = i % 6
        x = rng.normal(label, 0.3, size=2).tolist()
        split = "train" if i % 10 < 8 else ("val" if i % 10 == 8 else "test")
        rows.append((i, label, split, 1.0, x[0], None if i % 37 == 0 else x[1]))
    df = spark.createDataFrame(rows, "photo_id long, label int, split string, weight double, a double, b double")
    model, history = classify.fit_classifier(df, ["a", "b"], reg_params=(0.0, 0.01))
    assert history.count() == 2
    classify.save_model(spark, model, scratch + "/model")
    reloaded, classes = classify.load_model(spark, scratch + "/model")
    assert classes[0] == "landscape_nature" and len(classes) == 6
    test = df.filter("split = 'test'")
    a = {r.photo_id: (r.prediction, r.probability) for r in classify.predict(model, test).collect()}
    b = {r.photo_id: (r.prediction, r.probability) for r in classify.predict(reloaded, test).collect()}
    assert a == b
    for pred, prob in a.values():
        assert sum(prob) == pytest.approx(1.0, abs=1e-6) and int(np.argmax(prob)) == pred
    accuracy = np.mean([a[i][0] == i % 6 for i in a])
    assert accuracy > 0.9


class TaskOf:
    """Stands in for an image table and gives the function that a job runs in its tasks."""

    schema = T.StructType([T.StructField("photo_id", T.LongType())])

    def select(self, *columns):
        return self

    def mapInArrow(self, run, schema):
        return run


def image_batch(side, n=40):
    data = np.zeros((side, side, 3), np.uint8).tobytes()
    return pa.RecordBatch.from_pydict({"photo_id": list(range(n)), "height": [side] * n, "width": [side] * n, "data": [data] * n})


def assert_few_at_a_time(run, batch):
    """Results come in order, in batches of a few megabytes each."""
    ids = []
    for out in run(iter([batch])):
        assert out.nbytes < 16 << 20
        ids += out.column("photo_id").to_pylist()
    assert ids == batch.column("photo_id").to_pylist()
