"""Load digit images and labels as rows of ``image_id, split, features`` and ``label``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.functions.vectors import is_complete, pack_features
from trendlearn.images import CLASSES, PIXELS, SPLITS
from trendlearn.runtime import ensure_parallelism
from trendlearn.sources.tables import read_table


def filter_complete_images(images: DataFrame) -> DataFrame:
    """Keep rows with no missing pixels and rename ``pixels`` to ``features``."""
    complete = images.where(is_complete(F.col("pixels"), PIXELS))
    return complete.withColumnRenamed("pixels", "features")


def load_images(
    spark: SparkSession, data_dir: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Load the complete images for the given splits."""
    images = ensure_parallelism(read_table(spark, data_dir, "digit_images"), "image_id")
    return filter_complete_images(images.where(F.col("split").isin(*splits)))


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated ``image_id, label`` rows whose label is a valid digit."""
    labels = read_table(spark, data_dir, "digit_labels")
    return labels.where(F.col("label").between(0, CLASSES - 1)).distinct()


def load_labelled(
    spark: SparkSession,
    data_dir: str,
    splits: Sequence[str] = SPLITS,
    pack: bool = False,
) -> DataFrame:
    """Load the complete, labelled images for the given splits.

    If ``pack`` is set, pixels are packed before the join, so it shuffles one byte per pixel.
    """
    images = load_images(spark, data_dir, splits)
    return (pack_features(images) if pack else images).join(
        load_labels(spark, data_dir), "image_id"
    )


def load_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete probe (query) images, renaming ``probe_id`` to ``image_id``."""
    probes = filter_complete_images(read_table(spark, data_dir, "probe_images"))
    return probes.withColumnRenamed("probe_id", "image_id")
