"""Shared definitions for the digit dataset: image size, classes and train/test splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIXELS = 28 * 28
CLASSES = 10
SPLITS = ("train", "test")
TRAIN_ONLY = ("train",)


def train_split(images_df: DataFrame) -> DataFrame:
    """Return the ``train`` split, used to fit models."""
    return images_df.where(F.col("split") == "train")


def held_out_split(images_df: DataFrame) -> DataFrame:
    """Return the ``test`` split, used to evaluate models."""
    return images_df.where(F.col("split") == "test")
