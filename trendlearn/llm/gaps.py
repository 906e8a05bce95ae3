"""Delta and varint encoding for ascending lists of 64-bit ids.

Each delta is stored as seven bits per byte, least significant first. The high bit marks its last byte.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendlearn.llm.batches import lengths_to_offsets, concat_ranges

_LAST_BYTE_FLAG = 0x80
_VARINT_LIMITS = np.array([128**length for length in range(1, 10)], np.uint64)


def pack_ids(ids: np.ndarray, list_starts: np.ndarray) -> pa.Array:
    """Split the flat ``ids`` array at ``list_starts`` and encode each list as one binary value."""
    ids = ids.view(np.uint64)
    deltas = np.diff(ids, prepend=np.uint64(0))
    deltas[list_starts] = ids[list_starts]
    lengths = np.searchsorted(_VARINT_LIMITS, deltas, "right") + 1
    varint_offsets = lengths_to_offsets(lengths)
    data = (np.repeat(deltas, lengths) >> _varint_shifts(lengths)).astype(
        np.uint8
    ) % _LAST_BYTE_FLAG
    data[varint_offsets[1:] - 1] |= _LAST_BYTE_FLAG
    list_offsets = varint_offsets[np.append(list_starts, len(ids))].astype(np.int32)
    buffers = [None, pa.py_buffer(list_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(list_starts), buffers)


def unpack_ids(packed_lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode ``packed_lists`` into a single flat array of ids."""
    data = np.frombuffer(b"".join(packed_lists.to_pylist()), np.uint8)
    list_offsets = lengths_to_offsets(pc.binary_length(packed_lists).to_numpy())
    varint_ends = np.flatnonzero(data >= _LAST_BYTE_FLAG) + 1
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        data % _LAST_BYTE_FLAG << _varint_shifts(np.diff(varint_ends, prepend=0)),
        out=prefix_sums[1:],
    )
    counts = np.diff(np.searchsorted(varint_ends, list_offsets, "right"))
    return (
        prefix_sums[varint_ends] - np.repeat(prefix_sums[list_offsets[:-1]], counts)
    ).view(np.int64)


def _varint_shifts(lengths: np.ndarray) -> np.ndarray:
    return 7 * concat_ranges(0, lengths).view(np.uint64)
