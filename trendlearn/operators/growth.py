"""View growth metrics for videos on a country's trending chart.

Inputs are cleaned appearances with ``row_id, video_id, country, views``. A *run* is all appearances
of one video in one country. Growth is the ratio ``later / earlier * 100``: it is 100 for unchanged
views and undefined when the earlier count is 0. A *surge* is growth strictly above a threshold
after rounding to two decimals. Arrival order is ``row_id`` order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlearn.functions.numbers import percent, rounded_percent, two_decimals
from trendlearn.functions.times import day_of
from trendlearn.operators.ordering import (
    collect_series_chunks,
    collect_series,
    mean,
    median,
    value_distribution,
    with_previous_value,
)

RUN_KEYS = ["country", "video_id"]
# Reversed for sorting: Spark compares a prefix of the first column, and video IDs rarely tie on it.
RUN_KEYS_VIDEO_FIRST = RUN_KEYS[::-1]
SURGE_THRESHOLD_PCT = 1000


def initial_run_growth(
    appearances: DataFrame, order_col: str = "row_id", within: Sequence[str] = ()
) -> DataFrame:
    """Return the first row of each run with its growth to the second row.

    The output has ``first_views, second_views, pct`` and ``second_<order_col>``. Second-row values
    are null for single-row runs. Spark also applies the two-row limit map-side, so each task
    shuffles at most two rows per run, regardless of run length.
    """
    run_window = Window.partitionBy(*RUN_KEYS_VIDEO_FIRST, *within).orderBy(order_col)
    lead_cols = {
        f"second_{name}": F.lead(name).over(run_window) for name in ("views", order_col)
    }
    return (
        appearances.withColumn("place", F.row_number().over(run_window))
        .where(F.col("place") <= 2)
        .withColumns(lead_cols)
        .where(F.col("place") == 1)
        .drop("place")
        .withColumnRenamed("views", "first_views")
        .withColumn("pct", rounded_percent("second_views", "first_views"))
    )


def first_second_views(appearances: DataFrame) -> DataFrame:
    """Return ``first_views, second_views, pct`` for each multi-row run, using arrival order."""
    multi_row_runs = initial_run_growth(appearances).where(
        F.col("second_views").isNotNull()
    )
    return multi_row_runs.select(*RUN_KEYS, "first_views", "second_views", "pct")


def growth_ratios(appearances: DataFrame) -> DataFrame:
    """Return the ``initial_run_growth`` rows with a non-null ``pct``."""
    has_ratio = F.col("second_views").isNotNull() & (F.col("first_views") != 0)
    return initial_run_growth(appearances).where(has_ratio)


def surges(appearances: DataFrame, threshold: float = SURGE_THRESHOLD_PCT) -> DataFrame:
    """Return the runs that surge between their first two rows in arrival order."""
    return first_second_views(appearances).where(F.col("pct") > threshold)


def report_order(as_text: bool = False) -> list[Column]:
    """Return the report sort order: country, growth descending, video ID.

    With ``as_text``, growth is compared lexicographically, so 2400.00 ranks above 15000.00.
    """
    pct = two_decimals(F.col("pct")) if as_text else F.col("pct")
    return [F.asc("country"), pct.desc(), F.asc("video_id")]


def surges_by_chart_time(
    appearances: DataFrame, threshold: float = SURGE_THRESHOLD_PCT
) -> DataFrame:
    """Return the runs that surge between their two earliest ``trending_at`` timestamps.

    Rows with the same timestamp are deduplicated, keeping the first to arrive.
    """
    deduplicated = appearances.groupBy(*RUN_KEYS, "trending_at").agg(
        F.min_by("views", "row_id").alias("views")
    )
    surging_runs = initial_run_growth(deduplicated, "trending_at").where(
        F.col("pct") > threshold
    )
    return surging_runs.select(
        *RUN_KEYS,
        F.col("trending_at").alias("first_at"),
        F.col("second_trending_at").alias("second_at"),
        "first_views",
        "second_views",
        "pct",
    )


def consecutive_surges(
    appearances: DataFrame, threshold: float = SURGE_THRESHOLD_PCT
) -> DataFrame:
    """Return appearances that surge relative to the previous one by chart time, then arrival."""
    lagged = with_previous_value(
        appearances, RUN_KEYS_VIDEO_FIRST, ["trending_at", "row_id"], "views"
    )
    return lagged.select(
        "row_id",
        *RUN_KEYS,
        F.col("position").alias("appearance"),
        F.col("previous").alias("previous_views"),
        "views",
        rounded_percent("views", "previous").alias("pct"),
    ).where(F.col("pct") > threshold)


def view_series(appearances: DataFrame) -> DataFrame:
    """Collect each multi-row run's views in arrival order and count the decreases."""
    series = F.col("series")
    decreases = F.filter(series, lambda views, i: views < F.get(series, i - 1))
    return (
        collect_series(appearances, RUN_KEYS_VIDEO_FIRST, "row_id", "views")
        .where(F.size(series) > 1)
        .select(
            *RUN_KEYS,
            F.size(series).cast("bigint").alias("appearances"),
            series,
            F.size(decreases).cast("bigint").alias("falls"),
        )
    )


def view_series_pieces(appearances: DataFrame, chunk_size: int) -> DataFrame:
    """Collect each run's views in arrival order into numbered chunks of at most ``chunk_size``."""
    chunks = collect_series_chunks(
        appearances, RUN_KEYS_VIDEO_FIRST, "row_id", "views", chunk_size
    )
    return chunks.select(*RUN_KEYS, "piece", "series")


def fastest_growing(appearances: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` runs by growth for each country and initial category."""
    rank_window = Window.partitionBy("country", "category").orderBy(
        F.desc("pct"), "video_id"
    )
    ranked = growth_ratios(appearances).select(
        "country",
        "category",
        F.row_number().over(rank_window).alias("rank"),
        "video_id",
        "pct",
    )
    return ranked.where(F.col("rank") <= top_n)


def growth_by_category(
    appearances: DataFrame, threshold: float = SURGE_THRESHOLD_PCT
) -> DataFrame:
    """Compute run and surge counts and median and max growth per country and initial category."""
    keys = ["country", "category"]
    surge_weight = F.when(F.col("pct") > threshold, F.col("weight")).otherwise(0)
    return (
        value_distribution(growth_ratios(appearances), keys, "pct")
        .groupBy(*keys)
        .agg(
            F.sum("weight").alias("videos"),
            F.sum(surge_weight).alias("surges"),
            median("pct").alias("median_pct"),
            F.max("pct").alias("max_pct"),
        )
    )


def threshold_sweep(appearances: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Count the runs above each threshold per country, excluding runs with undefined growth."""
    threshold_counts = (
        F.struct(
            F.lit(threshold).alias("threshold"),
            F.count_if(F.col("pct") > threshold).alias("n_above"),
        )
        for threshold in thresholds
    )
    return (
        growth_ratios(appearances)
        .groupBy("country")
        .agg(F.count("*").alias("videos"), F.array(*threshold_counts).alias("tallies"))
        .select("country", "videos", F.inline("tallies"))
        .select("country", "threshold", "videos", "n_above")
        .withColumn("share_pct", percent("n_above", "videos"))
    )


def growth_by_days_trending(appearances: DataFrame) -> DataFrame:
    """Compute median growth relative to a run's first day, per country and day offset.

    Uses the maximum view count for each day. Runs with 0 views on their first day are excluded.
    """
    daily = appearances.groupBy(*RUN_KEYS, day_of("trending_at").alias("day")).agg(
        F.max("views").alias("views")
    )
    run_window = Window.partitionBy(*RUN_KEYS_VIDEO_FIRST).orderBy("day")
    relative_growth = daily.select(
        "country",
        F.datediff("day", F.first("day").over(run_window)).alias("day_offset"),
        percent("views", F.first("views").over(run_window)).alias("pct"),
    ).where(F.col("pct").isNotNull())
    keys = ["country", "day_offset"]
    return (
        value_distribution(relative_growth, keys, "pct")
        .groupBy(*keys)
        .agg(F.sum("weight").alias("videos"), median("pct").alias("median_pct"))
    )


def surge_crossover(
    appearances: DataFrame, threshold: float = SURGE_THRESHOLD_PCT
) -> DataFrame:
    """Count each country's surging and non-surging videos that also trend in another country."""
    return (
        initial_run_growth(appearances)
        .withColumn("abroad", F.count("*").over(Window.partitionBy("video_id")) > 1)
        .where(F.col("pct").isNotNull())
        .groupBy("country", (F.col("pct") > threshold).alias("surged"))
        .agg(F.count("*").alias("videos"), F.count_if("abroad").alias("abroad_videos"))
        .withColumn("abroad_pct", percent("abroad_videos", "videos"))
    )


def surge_trending_duration(
    appearances: DataFrame, threshold: float = SURGE_THRESHOLD_PCT
) -> DataFrame:
    """Compute mean and median days trending for surging and non-surging runs, per country."""
    day_counts = appearances.groupBy(*RUN_KEYS_VIDEO_FIRST).agg(
        F.count_distinct(day_of("trending_at")).alias("days")
    )
    runs = growth_ratios(appearances).withColumn("surged", F.col("pct") > threshold)
    keys = ["country", "surged"]
    return (
        value_distribution(runs.join(day_counts, RUN_KEYS_VIDEO_FIRST), keys, "days")
        .groupBy(*keys)
        .agg(
            F.sum("weight").alias("videos"),
            mean("days").alias("mean_days"),
            median("days").alias("median_days"),
        )
    )


def trending_streaks(appearances: DataFrame) -> DataFrame:
    """Split each run into streaks of consecutive trending days, with entry and exit views.

    Rows are aggregated by day first, so each window partition has at most one row per day.
    """
    observation = F.struct("trending_at", "row_id", "views")
    daily = appearances.groupBy(
        *RUN_KEYS_VIDEO_FIRST, day_of("trending_at").alias("day")
    ).agg(
        F.min(observation)["views"].alias("opening"),
        F.max(observation)["views"].alias("closing"),
    )
    run_window = Window.partitionBy(*RUN_KEYS_VIDEO_FIRST).orderBy("day")
    cumulative_gaps = F.count_if(F.col("days_away") > 0).over(run_window)
    return (
        daily.withColumn(
            "days_away", F.datediff("day", F.lag("day").over(run_window)) - 1
        )
        .withColumn("run_number", (cumulative_gaps + 1).cast("int"))
        .groupBy(*RUN_KEYS, "run_number")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.min_by("days_away", "day").alias("days_away"),
            F.min_by("opening", "day").alias("entry_views"),
            F.max_by("closing", "day").alias("exit_views"),
        )
        .withColumn("views_gained", F.try_subtract("exit_views", "entry_views"))
    )
