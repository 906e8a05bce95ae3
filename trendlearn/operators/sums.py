"""Distributed summation of fixed-size matrices over a DataFrame."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendlearn.functions.vectors import slice_batches

_CHUNK_SCHEMA = "stripe bigint, entries binary"
_CHUNK_ENTRIES = 4096


def sum_matrices(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Return the sum of ``batch_fn(batch)`` over all Arrow batches of ``df``.

    Each task computes a partial sum and splits it into chunks. The chunks are reduced across the
    cluster, so the driver collects a single matrix regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in slice_batches(batches):
            total += batch_fn(batch)
        offsets = range(0, total.size, _CHUNK_ENTRIES)
        chunks = {
            offset: total.ravel()[offset : offset + _CHUNK_ENTRIES]
            for offset in offsets
        }
        yield _serialize_chunks(
            {offset: chunk for offset, chunk in chunks.items() if chunk.any()}
        )

    partial_sums = df.mapInArrow(sum_partition, _CHUNK_SCHEMA)
    totals = (
        partial_sums.repartition("stripe")
        .mapInArrow(_sum_chunks, _CHUNK_SCHEMA)
        .toArrow()
    )
    result = np.zeros(shape)
    for offset, chunk in _deserialize_chunks(totals):
        result.ravel()[offset : offset + len(chunk)] = chunk
    return result


def _sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for offset, chunk in _deserialize_chunks(batch):
            totals[offset] = totals.get(offset, 0) + chunk
    yield _serialize_chunks(totals)


def _deserialize_chunks(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray]]:
    return zip(
        rows["stripe"].to_pylist(), map(np.frombuffer, rows["entries"].to_pylist())
    )


def _serialize_chunks(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
    entries = pa.array([chunk.tobytes() for chunk in chunks.values()], pa.binary())
    return pa.record_batch(
        {"stripe": pa.array(list(chunks), pa.int64()), "entries": entries}
    )
