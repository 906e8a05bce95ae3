"""Pack token ids into training sequences using best-fit decreasing (Ding et al., 2024).

Documents are hash-partitioned into parts of bounded size. Each task tokenises a part, splits only
documents that exceed the sequence length, packs the segments, and writes three NumPy files:

- ``input_ids``: the matrix of sequences, padded with the end-of-text id.
- ``cu_seqlens``: cumulative segment lengths over the flattened matrix, in the format expected by
  variable-length attention. Padding counts as a segment, so every sequence ends on a boundary.
- ``position_resets``: one bit per token in ``numpy.packbits`` format, set where positions restart.
"""

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlearn import folders
from trendlearn.llm.batches import concat_ranges
from trendlearn.llm.corpus import group_round_robin, valid_text
from trendlearn.llm.files import open_to_publish, open_reader
from trendlearn.llm.repeats import (
    collapse_duplicates,
    estimate_partitions_and_skew,
    expand_duplicates,
)
from trendlearn.llm.tokens import encode_texts, token_id_dtype, load_encoding

PART_TEXT_BYTES = 16 * 2**20

_SEGMENTS_SCHEMA = (
    "doc_id long, piece int, part int, sequence int, start int, length int"
)


class PackedPart(NamedTuple):
    """Training inputs for one part. ``position_ids`` has the same shape as ``input_ids``."""

    input_ids: np.ndarray
    cu_seqlens: np.ndarray
    position_ids: np.ndarray


class CapacityTree:
    """A segment tree over remaining capacities for best-fit lookups in logarithmic time."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.largest = [0] * (2 * self.leaves)

    def mark(self, remaining: int, available: bool) -> None:
        """Record whether any sequence has exactly ``remaining`` capacity left."""
        largest = self.largest
        node = self.leaves + remaining
        largest[node] = remaining if available else 0
        while node := node // 2:
            child_max = max(largest[2 * node], largest[2 * node + 1])
            if largest[node] == child_max:
                break
            largest[node] = child_max

    def tightest(self, size: int) -> int | None:
        """Return the smallest available capacity that fits ``size``, or None."""
        largest, node = self.largest, 1
        if largest[node] < size:
            return None
        while node < self.leaves:
            node = 2 * node + (largest[2 * node] < size)
        return largest[node]


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each size (1 to ``capacity``) a sequence and start offset. Ties keep input order."""
    tree = CapacityTree(capacity)
    sequences_by_capacity = defaultdict(list)
    num_sequences = 0
    sequences = np.empty(len(sizes), np.int32)
    starts = np.empty(len(sizes), np.int32)
    order = np.argsort(-sizes, kind="stable")
    for index, size in zip(order.tolist(), sizes[order].tolist()):
        remaining = tree.tightest(size)
        if remaining is None:
            sequence = num_sequences
            remaining = capacity
            num_sequences = num_sequences + 1
        else:
            sequence = sequences_by_capacity[remaining].pop()
            tree.mark(remaining, bool(sequences_by_capacity[remaining]))
        sequences[index], starts[index] = sequence, capacity - remaining
        sequences_by_capacity[remaining - size].append(sequence)
        tree.mark(remaining - size, True)
    return sequences, starts


def write_packed_tokens(
    docs: DataFrame,
    folder: str,
    sequence_length: int = 2048,
    ranks_path: str | None = None,
    part_bytes: int = PART_TEXT_BYTES,
) -> DataFrame:
    """Tokenise and pack ``docs`` into a new ``folder`` and return the segment index.

    The index is written last, to ``segments``, and maps each ``piece`` of each ``doc_id`` to its
    ``part``, ``sequence``, ``start`` and ``length``. Concatenating a document's pieces gives all
    its token ids plus one end-of-text id, and every piece but the last fills a sequence. Output
    files are independent of input order and partitioning. Each part holds about ``part_bytes`` of
    text; larger parts produce fewer files but need more memory per task.

    Null and empty texts encode to a single end-of-text id. Duplicate rows and rows with a null id
    are packed normally, and are spread across parts if they would exceed the part size. Other
    columns are ignored, and empty input produces no parts.
    """
    if sequence_length < 1:
        raise ValueError("a sequence needs at least one place")
    spark = docs.sparkSession
    folder = folders.qualify_path(spark, folder)
    if folders.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    encoding = spark.sparkContext.broadcast(load_encoding(ranks_path))

    def pack(part: pa.Table) -> pa.Table:
        return _pack_part(part, encoding.value, sequence_length, folder)

    texts = docs.select(F.col("doc_id").cast("long"), valid_text())
    num_parts, is_skewed = estimate_partitions_and_skew(docs, part_bytes)
    if is_skewed:
        texts = expand_duplicates(collapse_duplicates(texts), num_parts)
    part_id = F.pmod(F.xxhash64(*texts.columns), F.lit(num_parts)).cast("int")
    grouped = group_round_robin(texts.withColumn("part", part_id), "part", num_parts)
    grouped.applyInArrow(pack, _SEGMENTS_SCHEMA).write.parquet(f"{folder}/segments")
    return spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{folder}/segments")


def load_part(folder: str, part_id: int) -> PackedPart:
    """Load one part and decode its position reset bits into position ids."""

    def load_array(name: str) -> np.ndarray:
        with open_reader(_part_file_path(folder, part_id, name)) as stream:
            return np.load(pa.BufferReader(stream.read()))

    input_ids = load_array("input_ids")
    indices = np.arange(input_ids.shape[1])
    resets = np.unpackbits(load_array("position_resets"), axis=1, count=len(indices))
    position_ids = indices - np.maximum.accumulate(resets * indices, axis=1)
    return PackedPart(input_ids, load_array("cu_seqlens"), position_ids)


def _part_file_path(folder: str, part_id: int, name: str) -> str:
    return f"{folder}/part-{part_id:07d}.{name}.npy"


def _pack_part(
    docs: pa.Table, encoding: tiktoken.Encoding, seq_len: int, folder: str
) -> pa.Table:
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    token_ids, offsets = encode_texts(encoding, docs["text"].combine_chunks())
    token_ids = np.insert(token_ids, offsets[1:], encoding.eot_token)
    offsets = offsets + np.arange(len(offsets))

    piece_counts = -(-np.diff(offsets) // seq_len)
    rows = np.repeat(np.arange(len(docs)), piece_counts)
    pieces = concat_ranges(0, piece_counts)
    src_starts = offsets[rows] + pieces * seq_len
    lengths = np.minimum(offsets[rows + 1] - src_starts, seq_len)
    sequences, starts = best_fit_decreasing(lengths, seq_len)

    input_ids = np.full(
        (sequences.max() + 1, seq_len), encoding.eot_token, token_id_dtype(encoding)
    )
    for sequence, start, src_start, length in zip(
        sequences, starts, src_starts, lengths
    ):
        input_ids[sequence, start : start + length] = token_ids[
            src_start : src_start + length
        ]
    flat_starts = sequences * seq_len + starts
    boundaries = np.unique(
        np.concatenate([flat_starts, flat_starts + lengths, [input_ids.size]])
    )
    resets = np.zeros(input_ids.shape, bool)
    resets.flat[boundaries[:-1]] = True

    for name, array in {
        "input_ids": input_ids,
        "cu_seqlens": boundaries.astype("<i4"),
        "position_resets": np.packbits(resets, axis=1),
    }.items():
        with open_to_publish(
            _part_file_path(folder, docs["part"][0].as_py(), name)
        ) as stream:
            np.save(stream, array)
    return pa.table(
        {
            "doc_id": docs["doc_id"].take(rows),
            "piece": pieces.astype(np.int32),
            "part": docs["part"].take(rows),
            "sequence": sequences,
            "start": starts,
            "length": lengths.astype(np.int32),
        }
    )
