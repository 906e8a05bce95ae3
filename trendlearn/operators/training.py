"""Data preparation for Spark ML training and inference."""

import math
from collections.abc import Callable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlearn.functions.vectors import compute_vector_stats, unpack_features
from trendlearn.runtime import checkpoint

SEED = 1000
# Small datasets use up to this many partitions, each large enough to justify the task overhead.
# Large datasets use enough to keep each partition (rows times width) small enough to cache.
_SMALL_SET_PARTITIONS = 8
_MIN_PARTITION_ROWS = 512
_MAX_PARTITION_VALUES = 2**22


def as_ml_vectors(df: DataFrame) -> DataFrame:
    """Convert a packed or unpacked ``features`` column to Spark ML vectors."""
    return unpack_features(df).withColumn("features", array_to_vector("features"))


def repartition_deterministically(
    df: DataFrame, key: str, count: int, width: int
) -> DataFrame:
    """Hash-partition by a unique ``key`` and sort by it within each partition.

    The partition count depends only on the row ``count`` and feature ``width``. A seeded fit thus
    sees the same input regardless of storage layout, other rows in the source or core count.
    """
    min_partitions = min(_SMALL_SET_PARTITIONS, math.ceil(count / _MIN_PARTITION_ROWS))
    n_partitions = max(min_partitions, math.ceil(count * width / _MAX_PARTITION_VALUES))
    return df.repartition(n_partitions, key).sortWithinPartitions(key)


def prepare_training_data(train: DataFrame) -> tuple[DataFrame, int]:
    """Return ``label, features``, deterministically partitioned by ``image_id``, and the width.

    The data is checkpointed at two bytes per pixel. This lets multiple fits reuse it and truncates
    the lineage, so the query plan is not serialized with each of a fit's thousands of tasks.
    """
    count, width, stored_bytes = compute_vector_stats(train)
    if count == 0:
        raise ValueError("there are no labelled training images to learn from")
    partitioned = repartition_deterministically(train, "image_id", count, width).select(
        "label", "features"
    )
    return (
        as_ml_vectors(
            checkpoint(unpack_features(partitioned, stored_bytes == count * width))
        ),
        width,
    )


def predict_null_safe(
    predict: Callable[[DataFrame], DataFrame], df: DataFrame, width: int
) -> DataFrame:
    """Apply ``predict`` in one pass, nulling the columns it adds where ``features`` is null."""
    features = F.coalesce("features", F.array_repeat(F.lit(0.0), width))
    filled = df.withColumns({"readable": F.isnotnull("features"), "features": features})
    scored = predict(filled)
    output_cols = [name for name in scored.columns if name not in filled.columns]
    masked_cols = {name: F.when(F.col("readable"), F.col(name)) for name in output_cols}
    return scored.withColumns(masked_cols).drop("readable")
