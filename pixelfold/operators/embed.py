"""Image embeddings as batch inference over a tensor table.

``embed_images`` runs a caller-supplied network through
``pyspark.ml.functions.predict_batch_udf``: each Python worker builds the
network once and feeds it fixed-size batches of normalised tensors. An ONNX
model file (run with onnxruntime) is the usual network; ``colour_layout``
is a weight-free descriptor for collections without a trained network.
"""

from __future__ import annotations

import numpy as np
from pyspark import SparkFiles
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TENSOR_SHAPE = [3 * 224 * 224]


def embed_images(tensors: DataFrame, make_predict_fn, batch_size: int = 32, column: str = "tensor") -> DataFrame:
    """Add ``embedding`` (array<float>) computed by the network that ``make_predict_fn`` builds."""
    embed = predict_batch_udf(
        make_predict_fn,
        return_type=T.ArrayType(T.FloatType()),
        batch_size=batch_size,
        input_tensor_shapes=[TENSOR_SHAPE],
    )
    return tensors.withColumn("embedding", embed(F.col(column)))


def onnx_model(path: str, input_name: str | None = None, output_name: str | None = None):
    """``make_predict_fn`` for an ONNX image network taking N x 3 x 224 x 224 float input.

    The file, from any storage that Spark reads, is sent to every executor once.
    """
    SparkSession.active().sparkContext.addFile(path)
    name = path.rstrip("/").rsplit("/", 1)[-1]

    def make():
        import onnxruntime as ort

        options = ort.SessionOptions()
        # Spark runs one task per core.
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        session = ort.InferenceSession(SparkFiles.get(name), options, providers=["CPUExecutionProvider"])
        inp = input_name or session.get_inputs()[0].name
        out = output_name or session.get_outputs()[0].name

        def predict(batch: np.ndarray) -> np.ndarray:
            x = batch.reshape(-1, 3, 224, 224).astype(np.float32)
            y = session.run([out], {inp: x})[0]
            return y.reshape(len(x), -1).astype(np.float32)

        return predict

    return make


def colour_layout(grid: int = 4):
    """``make_predict_fn`` of a weight-free descriptor: per-channel mean and spread on a grid.

    Gives ``3 * grid * grid * 2`` values per image: for each channel and each
    cell of a ``grid`` x ``grid`` layout, the mean and standard deviation of
    the normalised values.
    """

    def make():
        def predict(batch: np.ndarray) -> np.ndarray:
            x = batch.reshape(-1, 3, grid, 224 // grid, grid, 224 // grid)
            means = x.mean(axis=(3, 5)).reshape(len(x), -1)
            spreads = x.std(axis=(3, 5)).reshape(len(x), -1)
            return np.concatenate([means, spreads], axis=1).astype(np.float32)

        return predict

    return make
