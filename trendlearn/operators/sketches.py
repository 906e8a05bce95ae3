"""Estimates from fixed-size mergeable sketches, for logs too large to shuffle by video."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlearn.operators.countries import pair_country_summaries

# Base-2 logarithms of the sketch sizes. The standard errors are about 0.8% and 0.4%.
HLL_SIZE = 14
THETA_SIZE = 16
# A quantile's rank error is at most the number of values divided by this.
QUANTILE_ACCURACY = 10_000


def estimate_distinct_videos(appearances: DataFrame) -> DataFrame:
    """Count appearances and estimate distinct videos per country and category.

    Each row also includes the estimated distinct videos for the whole country.
    """
    sketches = appearances.groupBy("country", "category").agg(
        F.count("*").alias("appearances"),
        F.hll_sketch_agg("video_id", HLL_SIZE).alias("sketch"),
    )
    country_sketch = F.hll_union_agg("sketch").over(Window.partitionBy("country"))
    return sketches.select(
        "country",
        "category",
        "appearances",
        F.hll_sketch_estimate("sketch").alias("videos"),
        F.hll_sketch_estimate(country_sketch).alias("country_videos"),
    )


def country_sketches(appearances: DataFrame) -> DataFrame:
    """Build a theta ``sketch`` of video ids per country, each at most about 0.5 MB."""
    sketch = F.theta_sketch_agg("video_id", THETA_SIZE)
    return appearances.groupBy("country").agg(sketch.alias("sketch"))


def estimate_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate video union and intersection sizes per country pair from ``country_sketches``."""
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", THETA_SIZE)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return pair_country_summaries(sketches).select(
        "country_a",
        "country_b",
        union_size.alias("either_videos"),
        F.least(intersection_size, union_size).alias("shared_videos"),
    )


def growth_quantiles(ratios: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate percentiles of ``pct`` per country; each is an observed value."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("pct", fractions, QUANTILE_ACCURACY)
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), quantiles)
    return (
        ratios.groupBy("country")
        .agg(F.count("*").alias("videos"), by_percentile.alias("quantiles"))
        .select("country", "videos", F.explode("quantiles").alias("percentile", "pct"))
        .select("country", "percentile", "videos", "pct")
    )


def frequent_videos(appearances: DataFrame, share: float) -> DataFrame:
    """Return all videos with at least ``share`` of appearances, and none below half that share.

    A frequent-items sketch with m counters has an error below 4 / m of the row count. It is sized
    for an error of ``share / 4``, and the filter threshold is midway between the two bounds.
    """
    top_k = math.ceil(2 / share)
    n_counters = math.ceil(16 / share)
    top_items = F.call_function(
        "approx_top_k", F.col("video_id"), F.lit(top_k), F.lit(n_counters)
    )
    return (
        appearances.agg(top_items.alias("top"), F.count("*").alias("total_rows"))
        .select(F.inline("top").alias("video_id", "appearances"), "total_rows")
        .where(F.col("appearances") >= 0.75 * share * F.col("total_rows"))
    )
