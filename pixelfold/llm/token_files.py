"""Token id files: frequency-ranked ids in one or two bytes, with the lengths in separate control bytes.

A file set is a Parquet folder. Each row is a block of whole documents in
ascending doc_id order:

- ``part``, ``before``: the block's place; parts follow each other, and ``before`` counts the part's token ids before the block
- ``doc_ids``, ``counts``: each document's id and number of token ids
- ``codebook``: the block's distinct token ids from most to least frequent, as 16-bit integers
- ``control``: one bit per token id, lowest bit first: 0 for one data byte, 1 for two
- ``data``: each token id's rank in the codebook, low byte first
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.llm import bpe

BLOCK_TOKENS = 1 << 21
# Data bytes of the eight ids that each control byte describes.
LENGTHS = 1 + np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(codebook, control bytes, data bytes) of a block's ids."""
    seen = np.bincount(ids, minlength=1)
    codebook = np.argsort(-seen, kind="stable")[: np.count_nonzero(seen)].astype(np.uint16)
    rank = np.zeros(len(seen), np.uint16)
    rank[codebook] = np.arange(len(codebook))
    values = rank[ids]
    both = values.view(np.uint8).reshape(-1, 2) if values.dtype.byteorder != ">" else values.byteswap().view(np.uint8).reshape(-1, 2)
    wide = values > 255
    used = np.ones(both.shape, bool)
    used[:, 1] = wide
    return codebook.tobytes(), np.packbits(wide, bitorder="little").tobytes(), both[used].tobytes()


def unpack(codebook: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The n ids of a block, by table lookup."""
    length = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    at = np.cumsum(length, dtype=np.int64) - length
    values = np.frombuffer(data + b"\0", np.uint8).astype(np.uint16)
    rank = values[at] + np.where(length == 2, values[at + 1] << 8, 0).astype(np.uint16)
    return np.frombuffer(codebook, np.uint16)[rank]


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = 0, block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode every document and write the file set to the new folder ``path``.

    Each document's ids are followed by ``end_id``. A null text is empty. A block
    ends with the document that brings it to ``block_tokens`` ids.
    Documents with a null doc_id come first, and ones with the same doc_id in
    the order of a hash of their text. Other columns are not written.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(bpe.read_definition(vocabulary))

    def encode(batches):
        tokens = bpe.load(definition.value)
        part, before, doc_ids, found, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block():
            parts = pack(np.concatenate(found))
            row = {"part": part, "before": before, "doc_ids": doc_ids, "counts": [len(x) for x in found]}
            columns = [pa.array([v], t) for v, t in zip(row.values(), (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())))]
            return pa.RecordBatch.from_arrays([*columns, *(pa.array([x], pa.binary()) for x in parts)], [*row, "codebook", "control", "data"])

        for batch in batches:
            ids = batch.column(0).to_pylist()
            for row, own in tokens.encode(batch.column(1)):
                doc_ids.append(ids[row])
                found.append(np.append(own, np.uint16(end_id)))
                size += len(own) + 1
                if size >= block_tokens:
                    yield block()
                    before, doc_ids, found, size = before + size, [], [], 0
        if found:
            yield block()

    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("h"))
        .repartitionByRange(files, "doc_id", "h")
        .sortWithinPartitions("doc_id", "h")
        .select("doc_id", "text")
    )
    schema = "part int, before long, doc_ids array<long>, counts array<long>, codebook binary, control binary, data binary"
    in_order.mapInArrow(encode, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file set: one row per document with doc_id, start, n_tokens and ids.

    ``start`` counts the token ids of all documents before this one. ``ids``
    holds little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    # One number per part, of which there are as many as the writer had tasks.
    own = F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)
    sizes = blocks.groupBy("part").agg(F.sum(own).alias("n")).orderBy("part").collect()
    begins = dict(zip((r.part for r in sizes), accumulate((r.n for r in sizes), initial=0)))

    def decode(batches):
        for batch in batches:
            for part, before, doc_ids, counts, codebook, control, data in zip(*(c.to_pylist() for c in batch.columns)):
                ends = np.cumsum(counts)
                ids = unpack(codebook, control, data, int(ends[-1])).astype("<u4")
                raw, cuts = ids.tobytes(), [0, *(4 * ends).tolist()]
                texts = [raw[i:j] for i, j in zip(cuts[:-1], cuts[1:])]
                start = begins[part] + before + ends - np.array(counts)
                columns = [pa.array(doc_ids, pa.int64()), pa.array(start), pa.array(counts, pa.int64()), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    columns = ("part", "before", "doc_ids", "counts", "codebook", "control", "data")
    return blocks.select(*columns).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
