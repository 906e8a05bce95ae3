"""Distributed loss and gradient computation for a multilayer perceptron.

Spark ML caches eight bytes per pixel for each fit and multiplies matrices in the JVM. Here all fits
share one cache of *blocks*: a few hundred rows in their native dtype, with all-zero columns
dropped. Matrix products within a block use float32, and sums across blocks use float64.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from trendlearn.functions.vectors import (
    VectorStats,
    slice_batches,
    pack_features,
    to_native_dtype_matrix,
)
from trendlearn.runtime import checkpoint

_BLOCK_ROWS = 512
_BLOCK_SCHEMA = "labels binary, columns binary, entries binary, entry_type string"
_MAX_PARTITION_VALUES = 2**26
# The partition count is a multiple of this value, which is divisible by many common core counts.
_PARTITION_STEP = 12
_TOTALS_PER_TASK = 32
# Partition totals are rounded to multiples of this so their sum is independent of reduce order.
_QUANTIZATION_STEP = 2.0**-20

Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def unpack_layers(weights: np.ndarray, sizes: Sequence[int]) -> list[np.ndarray]:
    """Return one weight view per layer in Spark ML's layout: a row per input, then a bias row."""
    shapes = [
        (n_inputs + 1, n_outputs) for n_inputs, n_outputs in zip(sizes, sizes[1:])
    ]
    flat_layers = np.split(weights, np.prod(shapes, axis=1).cumsum()[:-1])
    return [layer.reshape(shape) for layer, shape in zip(flat_layers, shapes)]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


@contextmanager
def cached_stacks(train: DataFrame, extent: VectorStats) -> Iterator[RDD]:
    """Yield ``train`` as a cached RDD of blocks, with deterministic partitioning and row order."""
    partition_multiplier = math.ceil(
        extent.count * extent.width / _MAX_PARTITION_VALUES / _PARTITION_STEP
    )
    packed = pack_features(
        train.select("image_id", train["label"].cast("int"), "features")
    )
    # Sort by label: single-class blocks have more all-zero columns than mixed blocks.
    partitioned = packed.repartition(partition_multiplier * _PARTITION_STEP, "image_id")
    partitioned = partitioned.sortWithinPartitions("label", "image_id")
    blocks = checkpoint(partitioned.mapInArrow(_pack_blocks, _BLOCK_SCHEMA)).rdd.map(
        _unpack_block
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield blocks
    finally:
        blocks.unpersist()


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _BLOCK_ROWS):
        matrix = to_native_dtype_matrix(batch["features"])
        nonzero_cols = np.flatnonzero(matrix.any(axis=0)).astype(np.int32)
        block = {
            "labels": [batch["label"].to_numpy().tobytes()],
            "columns": [nonzero_cols.tobytes()],
            "entries": [matrix.take(nonzero_cols, axis=1).tobytes()],
            "entry_type": [matrix.dtype.char],
        }
        yield pa.record_batch(block)


def _unpack_block(row: Row) -> Block:
    labels, nonzero_cols = (
        np.frombuffer(row[name], np.uint32) for name in ("labels", "columns")
    )
    entries = np.frombuffer(row["entries"], row["entry_type"])
    return labels, nonzero_cols, entries.reshape(len(labels), len(nonzero_cols))


def loss_and_gradient(
    stacks: RDD, sizes: Sequence[int], weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the mean cross-entropy loss and its gradient in a single pass over all rows."""
    weights_f32 = weights.astype(np.float32)

    def aggregate_partition(blocks: Iterator[Block]) -> Iterator[np.ndarray]:
        total = np.zeros(2 + len(weights_f32))
        layers = unpack_layers(weights_f32, sizes)
        gradients = unpack_layers(total[2:], sizes)
        for block in blocks:
            total[:2] += len(block[0]), _backpropagate(block, layers, gradients)
        yield np.rint(total / _QUANTIZATION_STEP) * _QUANTIZATION_STEP

    depth = max(1, math.ceil(math.log(stacks.getNumPartitions(), _TOTALS_PER_TASK)))
    total = stacks.mapPartitions(aggregate_partition).treeReduce(np.add, depth)
    return total[1] / total[0], total[2:] / total[0]


def _backpropagate(
    block: Block, layers: list[np.ndarray], gradients: list[np.ndarray]
) -> float:
    """Accumulate a block's gradients into ``gradients`` in place and return its total loss."""
    (labels, nonzero_cols, entries), (hidden_layer, output_layer) = block, layers
    inputs = entries.astype(np.float32)
    target_indices = (np.arange(len(labels)), labels)
    hidden = sigmoid(inputs @ hidden_layer[nonzero_cols] + hidden_layer[-1])
    logits = (hidden @ output_layer[:-1] + output_layer[-1]).astype(np.float64)
    logits -= logits.max(axis=1, keepdims=True)
    exp_logits = np.exp(logits)
    exp_sum = exp_logits.sum(axis=1, keepdims=True)

    output_errors = (exp_logits / exp_sum).astype(np.float32)
    output_errors[target_indices] -= 1
    hidden_errors = (output_errors @ output_layer[:-1].T) * hidden * (1 - hidden)
    gradients[0][nonzero_cols] += inputs.T @ hidden_errors
    gradients[0][-1] += hidden_errors.sum(axis=0)
    gradients[1][:-1] += hidden.T @ output_errors
    gradients[1][-1] += output_errors.sum(axis=0)
    return np.log(exp_sum).sum() - logits[target_indices].sum()
