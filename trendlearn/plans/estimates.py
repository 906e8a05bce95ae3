"""Approximate aggregation jobs that accept a small, known error to avoid shuffling the log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trendlearn.operators import sketches
from trendlearn.operators.growth import growth_ratios
from trendlearn.runtime import resolve_output_folder
from trendlearn.sources.sinks import write_table
from trendlearn.sources.tables import read_table
from trendlearn.sources.trending import clean_appearances, load_appearances


def approx_distinct_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct video counts per country and category, and per country."""
    return sketches.estimate_distinct_videos(
        load_appearances(spark, data_dir, "category")
    )


def approx_country_overlap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one theta sketch per country and estimate the video overlap of each country pair."""
    sketch_df = sketches.country_sketches(load_appearances(spark, data_dir))
    saved_df = write_table(
        sketch_df, resolve_output_folder(spark, output, "country-sketches")
    )
    return sketches.estimate_overlap(saved_df)


def approx_growth_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate growth percentiles per country, to help choose a surge threshold."""
    ratios = growth_ratios(load_appearances(spark, data_dir, "views"))
    return sketches.growth_quantiles(ratios, percentiles)


def approx_frequent_videos(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: videos that appear often enough to skew the overlap metrics."""
    appearances = clean_appearances(
        read_table(spark, data_dir, "trending_log"), ["video_id"]
    )
    return sketches.frequent_videos(appearances, share)
