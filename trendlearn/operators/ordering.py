"""Skew-tolerant row numbers, lagged values, ordered series and medians.

A window function processes a whole group in one task. Here rows are range-partitioned by their keys
*and* sort columns, which splits a large group across consecutive partitions. Each partition is
processed independently, and only one summary row per group and partition crosses the boundaries.

Keys must not be null, and the sort order must be unique within a group.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlearn.operators.skew import find_hot_keys
from trendlearn.runtime import checkpoint


def _range_partition(df: DataFrame, order_cols: Sequence[Column | str]) -> DataFrame:
    """Sort and add the partition ID (``_slice``) and a monotonically increasing ID (``_serial``).

    Range boundaries are sampled, so the checkpoint ensures every consumer sees the same ones.
    """
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return checkpoint(df.orderBy(*order_cols).withColumns(id_cols))


def _range_partition_hot_keys(
    df: DataFrame, hot_keys: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition hot-key rows, checkpointing them first because a sort scans them twice."""
    return _range_partition(
        checkpoint(df.join(hot_keys, hot_keys.columns, "left_semi")),
        [*hot_keys.columns, *order_cols],
    )


def _partition_offsets(
    partitioned: DataFrame, keys: Sequence[str], size_agg: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute the ``_size`` and starting offset (``_before``) for each group and partition."""
    partition_stats = partitioned.groupBy(*keys, "_slice").agg(
        size_agg.alias("_size"), *extra_aggs
    )
    cumulative_size = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_slice"))
    return partition_stats.withColumn("_before", cumulative_size - F.col("_size"))


def with_global_row_number(
    df: DataFrame, order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, a 1-based global row number ordered by ``order_cols``."""
    partitioned = _range_partition(df, order_cols)
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(F.min("_serial"), F.count("*")).collect()
    )
    first_positions = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, first_serial, _), first_position in zip(
        partition_stats, first_positions
    ):
        offsets[partition_id] = first_position - first_serial
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col("_slice")]
    return partitioned.select(
        *df.columns, (F.col("_serial") + offset).alias("position")
    )


def with_group_row_number(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``position``, a 1-based row number within each group ordered by ``order_cols``."""
    partitioned = _range_partition(df, [*keys, *order_cols])
    offsets = _partition_offsets(
        partitioned, keys, F.count("*"), F.min("_serial").alias("_first")
    )
    position = F.col("_before") + F.col("_serial") - F.col("_first") + 1
    return partitioned.join(offsets, [*keys, "_slice"]).select(
        *df.columns, position.alias("position")
    )


def with_previous_value(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the per-group row number (``position``) and the lag of ``value_col`` (``previous``).

    Values must not be null. Intended for skewed data with many small groups and a few very large
    ones: only hot keys are range-partitioned.
    """
    keys = list(keys)

    def with_position_and_lag(
        input_df: DataFrame, partition_cols: list[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        position = F.row_number().over(window).cast("bigint")
        return input_df.withColumns(
            {"position": position, "previous": F.lag(value_col).over(window)}
        )

    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return with_position_and_lag(df, keys)
    partitioned = _range_partition_hot_keys(df, hot_keys, order_cols)
    offsets = _partition_offsets(
        partitioned, keys, F.count("*"), F.max_by(value_col, "_serial").alias("_last")
    )
    previous_partition_value = F.lag("_last").over(
        Window.partitionBy(*keys).orderBy("_slice")
    )
    # Safe to broadcast: ranges are contiguous, so there are at most (hot keys + partitions) rows.
    boundaries = F.broadcast(offsets.withColumn("_carried", previous_partition_value))
    combined = df.join(hot_keys, keys, "left_anti").unionByName(
        partitioned, allowMissingColumns=True
    )
    return (
        with_position_and_lag(combined, [*keys, "_slice"])
        .join(boundaries, [*keys, "_slice"], "left")
        .select(
            *df.columns,
            (F.zeroifnull("_before") + F.col("position")).alias("position"),
            F.coalesce("previous", "_carried").alias("previous"),
        )
    )


def _collect_sorted(order_col: str, value_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]


def collect_series(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Collect each group's values into a ``series`` array ordered by ``order_col``.

    Hot keys are sorted and collected per partition, so the final task only concatenates sorted
    arrays. Each row must still fit Spark's 2 GB limit; ``collect_series_chunks`` avoids this.
    """
    keys = list(keys)
    series = _collect_sorted(order_col, value_col).alias("series")
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.groupBy(*keys).agg(series)
    partitioned = _range_partition_hot_keys(df, hot_keys, [order_col])
    partial_series = partitioned.groupBy(*keys, "_slice").agg(series)
    hot_series = partial_series.groupBy(*keys).agg(
        F.flatten(_collect_sorted("_slice", "series")).alias("series")
    )
    return (
        df.join(hot_keys, keys, "left_anti")
        .groupBy(*keys)
        .agg(series)
        .unionByName(hot_series)
    )


def collect_series_chunks(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, chunk_size: int
) -> DataFrame:
    """Collect each group's ``series`` in chunks of at most ``chunk_size`` values.

    Returns one row per chunk, with its 1-based index in ``piece``.
    """
    chunk_index = F.floor((F.col("position") - 1) / chunk_size) + 1
    numbered = with_previous_value(df, keys, [order_col], value_col).withColumn(
        "piece", chunk_index
    )
    return numbered.groupBy(*keys, "piece").agg(
        _collect_sorted(order_col, value_col).alias("series")
    )


def value_distribution(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct values with a count (``weight``) and median flag (``middle``).

    Group the result by ``keys`` and aggregate with ``median(value_col)`` for the exact median.
    Spark's built-in ``median`` holds all of a group's distinct values in one task's memory.
    """
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("weight"))
    partitioned = _range_partition(value_counts, [*keys, value_col])
    total_weight = F.sum("_size").over(Window.partitionBy(*keys))
    offsets = _partition_offsets(partitioned, keys, F.sum("weight")).withColumn(
        "_total", total_weight
    )
    local_cumulative_weight = F.sum("weight").over(
        Window.partitionBy(*keys, "_slice").orderBy(value_col)
    )
    cumulative_weight = F.col("_before") + local_cumulative_weight
    is_middle = F.col("_total").between(
        2 * (cumulative_weight - F.col("weight")), 2 * cumulative_weight
    )
    joined = partitioned.join(offsets, [*keys, "_slice"])
    return joined.select(*keys, value_col, "weight", is_middle.alias("middle"))


def median(value_col: str) -> Column:
    """Aggregate ``value_distribution`` to its middle value, or the mean of the middle two."""
    return F.avg(F.when(F.col("middle"), F.col(value_col)))


def mean(value_col: str) -> Column:
    """Aggregate ``value_distribution`` to the mean of the original rows."""
    return F.sum(F.col(value_col) * F.col("weight")) / F.sum("weight")
