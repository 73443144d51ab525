"""Two Bloom filters over a corpus: hashes seen once, and hashes seen again.

Tasks send the filter positions that their rows hit, four bytes each, split by
segment of the filter; the segments are merged in parallel. The second filter
comes back as one bit array of a fixed size. It never misses a repeat, and
lets through more single hashes the fuller it is.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SEGMENTS = 64


def repeat_filter(column: DataFrame, hashes: Callable[[pa.Array], list[np.ndarray]], bits: int) -> np.ndarray:
    """Packed bits of the second filter over ``hashes(values)`` of a one-column table; ``bits`` is a power of two."""
    width = bits // SEGMENTS

    def positions(batches):
        for batch in batches:
            for found in hashes(batch.column(0)):
                at, n = np.unique(found % np.uint64(bits), return_counts=True)
                cuts = np.searchsorted(at, (np.arange(SEGMENTS + 1) * width).astype(np.uint64))
                rows = []
                for s, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])):
                    own = (at[i:j] - np.uint64(s * width)).astype(np.uint32)
                    rows.append((s, own.tobytes(), own[n[i:j] > 1].tobytes()))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, ["s", "seen", "again"])

    def merge(batches):
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for s, seen, again in zip(*(c.to_pylist() for c in batch.columns)):
                once, twice = filters.setdefault(s, (np.zeros(width, bool), np.zeros(width, bool)))
                at = np.frombuffer(seen, np.uint32)
                twice[at[once[at]]] = True
                twice[np.frombuffer(again, np.uint32)] = True
                once[at] = True
        for s, (_, twice) in filters.items():
            yield pa.RecordBatch.from_pydict({"s": pa.array([s], pa.int32()), "bits": [np.packbits(twice, bitorder="little").tobytes()]})

    merged = column.mapInArrow(positions, "s int, seen binary, again binary").repartition("s").mapInArrow(merge, "s int, bits binary")
    out = np.zeros((SEGMENTS, width // 8), np.uint8)
    for r in merged.collect():
        out[r.s] = np.frombuffer(r.bits, np.uint8)
    return out.ravel()


def suspected(filter_bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Indices of the hashes that the filter takes for repeats."""
    at = hashes % np.uint64(8 * len(filter_bits))
    return np.flatnonzero(filter_bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1)
