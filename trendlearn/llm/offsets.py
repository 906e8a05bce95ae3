"""Running totals within arbitrarily large groups, and salting of hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlearn.operators.ordering import with_group_row_number
from trendlearn.runtime import checkpoint

MAX_ROWS_PER_KEY = 2**16


def with_offset(
    df: DataFrame,
    group_col: str,
    bucket: Column,
    order: Sequence[Column | str],
    size: Column,
) -> DataFrame:
    """Add ``offset``, the total ``size`` of a group's preceding rows by ``bucket`` and ``order``.

    ``bucket`` subdivides each group. One window sums within a bucket and another over the bucket
    totals, so with sqrt(n) buckets for a group of n rows, each window partition has about sqrt(n)
    rows. ``df`` is read twice, and ``group_col`` must not contain nulls.
    """
    df = df.withColumn("run", bucket)
    bucket_totals = df.groupBy(group_col, "run").agg(F.sum(size).alias("run_size"))
    running_total = F.sum("run_size").over(Window.partitionBy(group_col).orderBy("run"))
    starts = bucket_totals.select(
        group_col, "run", (running_total - F.col("run_size")).alias("run_start")
    )
    bucket_window = (
        Window.partitionBy(group_col, "run")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = F.col("run_start") + F.sum(size).over(bucket_window) - size
    return (
        df.join(starts, [group_col, "run"])
        .withColumn("offset", offset)
        .drop("run", "run_start")
    )


def salt_hot_keys(df: DataFrame) -> DataFrame:
    """Salt the 64-bit ``key`` column so that at most ``MAX_ROWS_PER_KEY`` rows share a value.

    Each row with a hot key gets its own key, salted with its row number. Input partitioning only
    affects the order of identical rows, which are interchangeable.
    """
    key_counts = df.groupBy("key").count()
    hot_keys = checkpoint(
        key_counts.where(F.col("count") > MAX_ROWS_PER_KEY).select("key")
    )
    if hot_keys.count() == 0:
        return df
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    sort_cols = {"content": row_hash, "serial": F.monotonically_increasing_id()}
    hot_rows = checkpoint(df.join(hot_keys, "key", "left_semi").withColumns(sort_cols))
    numbered = with_group_row_number(hot_rows, ["key"], ["content", "serial"])
    salted = numbered.withColumn("key", F.xxhash64("key", "position")).select(
        df.columns
    )
    return df.join(hot_keys, "key", "left_anti").unionByName(checkpoint(salted))
