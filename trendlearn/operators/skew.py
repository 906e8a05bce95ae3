"""Hot key detection and skew-aware joins."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 20_000
BROADCAST_BYTES = 32 * 2**20


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return keys exceeding ``HOT_KEY_ROWS`` rows with a broadcast hint, or ``None`` if none do.

    Only the ``MAX_HOT_KEYS`` most frequent keys are returned. Any other key accounts for less than
    ``1 / MAX_HOT_KEYS`` of the table, and callers process all its rows as for a regular key.
    """
    key_counts = df.groupBy(*keys).count().where(F.col("count") > HOT_KEY_ROWS)
    hot_keys = (
        key_counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).select(*keys).toArrow()
    )
    return (
        F.broadcast(df.sparkSession.createDataFrame(hot_keys))
        if len(hot_keys)
        else None
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame of string and fixed-width columns to check it fits ``BROADCAST_BYTES``."""
    string_bytes = (
        F.octet_length(name) for name, dtype in df.dtypes if dtype == "string"
    )
    row_bytes = sum(map(F.zeroifnull, string_bytes), F.lit(16 * len(df.columns)))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a skew-aware inner, left or semi join with a ``lookup`` that has one row per key.

    The lookup is broadcast if its measured size is small enough. Otherwise regular keys use a
    shuffle join, while hot keys use a broadcast join against only their matching lookup rows.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.join(lookup, keys, how)
    hot_lookup = F.broadcast(lookup.join(hot_keys, keys, "left_semi"))
    non_hot_df = df.join(hot_keys, keys, "left_anti").join(lookup, keys, how)
    return non_hot_df.unionByName(
        df.join(hot_keys, keys, "left_semi").join(hot_lookup, keys, how)
    )


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side step and shuffles all copies of a row to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
