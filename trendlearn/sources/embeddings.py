"""Prepare labelled embeddings of any width as rows of ``image_id, split, label, features``."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlearn.functions.vectors import most_common_width
from trendlearn.images import train_split
from trendlearn.runtime import checkpoint

log = logging.getLogger(__name__)

HELD_OUT_EVERY = 5


def filter_valid_embeddings(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """Return valid ``vec_id, embedding, label`` rows as classifier input, with the vector width.

    Every fifth id goes to the test split. A valid row has a label, only finite values, and the
    most common width among such training rows. The number of dropped rows is logged.
    """
    all_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    split = F.when(F.col("vec_id") % HELD_OUT_EVERY == 0, "test").otherwise("train")
    candidates = embeddings.where(
        F.isnotnull("label") & (F.size("embedding") > 0) & all_finite
    ).select(
        F.col("vec_id").alias("image_id"),
        split.alias("split"),
        "label",
        F.col("embedding").alias("features"),
    )
    width = most_common_width(train_split(candidates), F.size("features")) or 1
    valid_embeddings = checkpoint(candidates.where(F.size("features") == width))
    if num_dropped := embeddings.count() - valid_embeddings.count():
        log.warning(
            "dropped %d rows without a label or without %d finite values",
            num_dropped,
            width,
        )
    return valid_embeddings, width
