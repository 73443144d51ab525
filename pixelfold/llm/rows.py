"""Rows of a corpus: per-text results beside the given columns, and keys that survive null and repeated ids."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


# Rows whose results are held at once; Spark's own batches have up to 10,000.
SLICE_ROWS = 1024


def sliced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, SLICE_ROWS at most in a batch."""
    return (b.slice(i, SLICE_ROWS) for b in batches for i in range(0, len(b), SLICE_ROWS))


def annotate(
    docs: DataFrame,
    fields: str,
    compute: Callable[..., list[pa.Array]],
    keep: Iterable[str] | None = None,
    inputs: tuple[str, ...] = ("text",),
) -> DataFrame:
    """Add columns computed from the input columns (``text``), one Arrow batch at a time.

    ``keep`` names the given columns to return (all by default). A new column
    takes the place of a given one with the same name, whatever its case.
    """
    new = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    schema = StructType([StructField(f.name, f.dataType, True) for f in docs.select(*map(quoted, kept)).schema] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            columns = [*batch.columns[len(inputs) :], *compute(*batch.columns[: len(inputs)])]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in schema])

    given = [quoted(c).alias(f"i{i}") for i, c in enumerate(inputs)] + [quoted(c).alias(f"c{i}") for i, c in enumerate(kept)]
    return docs.select(*given).mapInArrow(run, schema)


def quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def row_key() -> Column:
    """16 bytes that name a row by its doc_id and text; rows equal in both share their results."""
    return F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), F.lit(" "), F.coalesce("text", F.lit("")))))


def with_columns(docs: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """Join results back by ``row_key``: given columns first, new ones in place of those with their names."""
    new = [c for c in found.columns if c != key]
    taken = {c.lower() for c in new}
    old = [c for c in docs.columns if c.lower() not in taken]
    packed = docs.select(row_key().alias("_k"), *(quoted(c).alias(f"_c{i}") for i, c in enumerate(old)))
    joined = packed.join(found.select(F.col(key).alias("_k"), *(quoted(c).alias(f"_n{i}") for i, c in enumerate(new))), "_k", "left")
    return joined.select(*(F.col(f"_c{i}").alias(c) for i, c in enumerate(old)), *(F.col(f"_n{i}").alias(c) for i, c in enumerate(new)))


def keeping_columns(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply an operator that uses ``doc_id`` and ``text``; all given columns come back, whatever their names."""
    names = {c: c if c in ("doc_id", "text") else f"c{i}" for i, c in enumerate(docs.columns)}
    done = operator(docs.select(*(quoted(c).alias(name) for c, name in names.items())))
    return done.select(*(F.col(name).alias(c) for c, name in names.items()))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Documents joined with at most ``max_rows`` of their labels, those with the smallest hash of doc_id.

    Labels without a value or without a document are left out first. The sample of
    labels is small enough to be sent to every task, so no text is shuffled.
    """
    usable = labels.dropna().join(docs.select("doc_id"), "doc_id", "left_semi")
    return docs.join(F.broadcast(usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)), "doc_id")
