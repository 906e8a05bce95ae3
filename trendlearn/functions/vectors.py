"""Feature vector columns and their conversion to and from NumPy inside Spark tasks.

A vector column is either a numeric array or *packed*: one binary value per vector, with one byte
per element when that is lossless and one double per element otherwise. Packed images are 4 to 8
times smaller in caches and shuffles, and are transferred to Python in bulk rather than per value.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Process Spark's batches in slices, because images grow eightfold when cast to doubles.
MAX_BATCH_ROWS = 1024


def is_complete(vector: Column, width: int) -> Column:
    """Check whether an array has exactly ``width`` elements and contains no nulls."""
    # For an absent value, ``array_contains`` returns null if the array has nulls and false if not.
    # Unlike ``exists``, it supports codegen. The fallback is only needed if the array contains -1.
    fast_check = F.array_contains(vector, -1).eqNullSafe(False)
    fallback_check = F.array_contains(F.array_remove(vector, -1), -1).isNotNull()
    return (F.size(vector) == width) & (fast_check | fallback_check)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-width vectors, packed or not, to the rows of a float64 matrix."""
    return to_native_dtype_matrix(vectors).astype(np.float64, copy=False)


def to_native_dtype_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a matrix of their storage dtype (uint8 if all rows are byte-packed)."""
    if len(vectors) == 0:
        return np.empty((0, 0))
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if not is_packed_type(vectors.type):
        return (
            vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        )
    is_uint8 = pc.starts_with(vectors, "B").to_numpy(zero_copy_only=False)
    if is_uint8.all() or not is_uint8.any():
        return _view_packed_as_matrix(vectors)
    matrix = np.vstack(
        [
            _view_packed_as_matrix(vectors.filter(~is_uint8)),
            _view_packed_as_matrix(vectors.filter(is_uint8)),
        ]
    )
    return matrix[is_uint8.argsort(kind="stable").argsort()]


def _view_packed_as_matrix(vectors: pa.Array) -> np.ndarray:
    """Interpret packed vectors that share one type code as a matrix."""
    first_vector = vectors[0].as_py()
    payload = pc.binary_replace_slice(vectors, 0, 1, "").buffers()[2]
    values = np.frombuffer(
        payload[: len(vectors) * (len(first_vector) - 1)], chr(first_vector[0])
    )
    return values.reshape(len(vectors), -1)


def get_packed_buffer(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the packed vectors' data buffer and each vector's byte length."""
    _, offsets_buffer, data_buffer = vectors.buffers()
    dtype = np.int64 if pa.types.is_large_binary(vectors.type) else np.int32
    offsets = np.frombuffer(offsets_buffer, dtype, vectors.offset + len(vectors) + 1)[
        vectors.offset :
    ]
    return np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def is_packed_type(arrow_type: pa.DataType) -> bool:
    """Check whether an Arrow type represents packed vectors."""
    return pa.types.is_binary(arrow_type) or pa.types.is_large_binary(arrow_type)


class PackedRows:
    """A lazy, matrix-like view of selected ``rows`` of packed vectors that share one type code."""

    def __init__(self, stored: np.ndarray, rows: np.ndarray) -> None:
        self.stored = stored
        self.rows = rows
        self.dtype = np.dtype(chr(stored[0, 0]))
        self.shape = (len(rows), (stored.shape[1] - 1) // self.dtype.itemsize)

    def __len__(self) -> int:
        return len(self.rows)

    def __getitem__(self, index: slice | np.ndarray) -> np.ndarray:
        return self.stored[self.rows[index], 1:].view(self.dtype)


def to_arrays(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an array column. Masked elements become nulls."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def to_packed(matrix: np.ndarray) -> pa.Array:
    """Pack each row of a float64 matrix as a NumPy type code followed by the elements."""
    uint8_matrix = matrix.clip(0, 255).astype(np.uint8)
    is_lossless = (uint8_matrix == matrix).all(axis=1)
    packed = pa.concat_arrays(
        [
            _pack_with_type_code(matrix[~is_lossless]),
            _pack_with_type_code(uint8_matrix[is_lossless]),
        ]
    )
    return packed.take(is_lossless.argsort(kind="stable").argsort())


def _pack_with_type_code(matrix: np.ndarray) -> pa.Array:
    type_codes = np.full((len(matrix), 1), ord(matrix.dtype.char), np.uint8)
    rows = np.hstack([type_codes, np.ascontiguousarray(matrix).view(np.uint8)])
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(rows.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(rows), buffers)


def scatter(values: pa.Array, filter_mask: pa.BooleanArray) -> pa.Array:
    """Scatter ``values`` to the positions where ``filter_mask`` is true, with nulls elsewhere."""
    mask = filter_mask.to_numpy(zero_copy_only=False)
    return values.take(pa.array(mask.cumsum() - 1, mask=~mask))


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int = MAX_BATCH_ROWS
) -> Iterator[pa.RecordBatch]:
    """Yield zero-copy slices of at most ``max_rows`` rows from each batch."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def map_batches(
    df: DataFrame,
    batch_fn: Callable,
    columns_ddl: str,
    drop: str = "",
    max_rows: int = MAX_BATCH_ROWS,
) -> DataFrame:
    """Add or replace columns, computed in batches of at most ``max_rows`` rows.

    ``batch_fn`` takes a record batch and returns one array per column in ``columns_ddl``.
    The column named by ``drop`` is not sent back to the JVM. Unlike with a UDF, the result is
    computed only once, even when downstream filters reference it.
    """
    new_fields = StructType.fromDDL(columns_ddl).fields
    new_names = [field.name for field in new_fields]
    passthrough_fields = [
        field for field in df.schema if field.name not in (*new_names, drop)
    ]
    passthrough_names = [field.name for field in passthrough_fields]

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_rows):
            columns = [*batch.select(passthrough_names).columns, *batch_fn(batch)]
            yield pa.record_batch(columns, names=passthrough_names + new_names)

    return df.mapInArrow(add_columns, StructType(passthrough_fields + new_fields))


def _is_packed(df: DataFrame) -> bool:
    return dict(df.dtypes)["features"] == "binary"


def pack_features(df: DataFrame) -> DataFrame:
    """Pack the ``features`` column if it is not already packed."""
    if _is_packed(df):
        return df
    return map_batches(
        df, lambda batch: [to_packed(to_matrix(batch["features"]))], "features binary"
    )


def unpack_features(df: DataFrame, as_smallint: bool = False) -> DataFrame:
    """Convert packed ``features`` to arrays of doubles, or of smallints if ``as_smallint``."""
    if not _is_packed(df):
        return df
    dtype, sql_type = (np.int16, "smallint") if as_smallint else (np.float64, "double")

    def unpack(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            to_arrays(
                to_native_dtype_matrix(batch["features"]).astype(dtype, copy=False)
            )
        ]

    return map_batches(df, unpack, f"features array<{sql_type}>")


class VectorStats(NamedTuple):
    """Size statistics for a set of vectors. All fields are 0 for an empty set."""

    count: int
    width: int
    stored_bytes: int


def compute_vector_stats(df: DataFrame) -> VectorStats:
    """Compute the count, maximum width and total byte size of the vectors in ``features``."""
    if _is_packed(df):
        item_size = F.when(F.substring("features", 1, 1) == F.lit(b"B"), 1).otherwise(8)
        width = (F.length("features") - 1) / item_size
    else:
        item_size, width = F.lit(8), F.size("features")
    stats = df.agg(F.count("*"), F.max(width), F.sum(width * item_size)).first()
    return VectorStats(*(int(value or 0) for value in stats))


def most_common_width(df: DataFrame, width: Column) -> int | None:
    """Return the mode of ``width`` (the smallest on ties), or None if ``df`` is empty."""
    return df.agg(F.mode(width, deterministic=True)).first()[0]
