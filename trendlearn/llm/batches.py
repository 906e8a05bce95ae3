"""Helpers for processing Arrow text batches in chunks of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 2**20
CHUNK_ROWS = 2048


def iter_chunks(texts: pa.Array, scale: int = 1) -> Iterator[slice]:
    """Yield consecutive row slices within ``scale`` times the chunk limits.

    Texts are never split, so an oversized text gets its own chunk.
    """
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop_by_bytes = (
            int(np.searchsorted(offsets, offsets[start] + scale * CHUNK_BYTES, "right"))
            - 1
        )
        stop = min(max(stop_by_bytes, start + 1), start + scale * CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``kernel`` to chunks of texts and any additional columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            kernel(*(column[chunk] for column in columns))
            for chunk in iter_chunks(columns[0])
        ]
        return pa.concat_arrays(results)

    # The kernels are deterministic; the flag stops Catalyst from re-evaluating them in filters.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their boundary offsets."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from ``data``, delimited by consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), max(len(offsets) - 1, 0), buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def to_list_array(
    row_indices: np.ndarray, row_count: int, values: pa.Array
) -> pa.ListArray:
    """Group ``values`` into one list per row. ``row_indices`` must be in ascending order."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
