"""Per-country trending chart statistics and cross-country video spread.

Inputs are cleaned appearances. Every function first aggregates them to one row per video and
country (or category), so arrays collected per video are bounded by the number of charts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlearn.functions.numbers import percent
from trendlearn.functions.times import hours_between
from trendlearn.operators.ordering import mean, median, value_distribution
from trendlearn.runtime import checkpoint


def cross_join_countries(summary: DataFrame) -> DataFrame:
    """Cross join each summary row with every other ``country_a``, added as ``country_b``."""
    all_countries = summary.agg(F.collect_set("country_a")).scalar()
    return (
        summary.withColumn("everyone", all_countries)
        .select(*summary.columns, F.explode("everyone").alias("country_b"))
        .where(F.col("country_a") != F.col("country_b"))
    )


def pair_country_summaries(summary: DataFrame) -> DataFrame:
    """Self-join a per-``country`` summary into unordered pairs, with columns suffixed _a and _b."""
    summary_a, summary_b = (
        summary.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in summary.columns}
        )
        for suffix in "ab"
    )
    pairs = cross_join_countries(summary_a).where(
        F.col("country_a") < F.col("country_b")
    )
    return pairs.join(summary_b, "country_b")


def category_profile(appearances: DataFrame) -> DataFrame:
    """Compute appearance, video and repeat video counts and chart share by country and category."""
    country_total = F.sum("appearances").over(Window.partitionBy("country"))
    return (
        appearances.groupBy("country", "category", "video_id")
        .count()
        .groupBy("country", "category")
        .agg(
            F.sum("count").alias("appearances"),
            F.count("*").alias("videos"),
            F.count_if(F.col("count") > 1).alias("repeat_videos"),
        )
        .withColumn("share_pct", percent("appearances", country_total))
    )


def exclusive_videos(appearances: DataFrame) -> DataFrame:
    """Count single-country videos and their appearances per country and category."""
    by_video = Window.partitionBy("video_id")
    exclusive_count = F.when(F.col("exclusive"), F.col("count")).otherwise(0)
    return (
        appearances.groupBy("country", "category", "video_id")
        .count()
        .withColumn(
            "exclusive",
            F.min("country").over(by_video) == F.max("country").over(by_video),
        )
        .groupBy("country", "category")
        .agg(
            F.count("*").alias("videos"),
            F.count_if("exclusive").alias("exclusive_videos"),
            F.sum(exclusive_count).alias("exclusive_appearances"),
        )
        .withColumn("exclusive_pct", percent("exclusive_videos", "videos"))
    )


def chart_similarity(appearances: DataFrame) -> DataFrame:
    """Compute distinct and shared video counts and the Jaccard index for each country pair.

    Videos are pre-aggregated by the set of countries they trended in before each set is
    exploded into pairs.
    """
    country_set_counts = (
        appearances.select("video_id", "country")
        .distinct()
        .groupBy("video_id")
        .agg(F.sort_array(F.collect_list("country")).alias("charts"))
        .groupBy("charts")
        .count()
    )
    shared_counts = checkpoint(
        country_set_counts.withColumn("country_a", F.explode("charts"))
        .withColumn("country_b", F.explode("charts"))
        .where(F.col("country_a") <= F.col("country_b"))
        .groupBy("country_a", "country_b")
        .agg(F.sum("count").alias("shared_videos"))
    )
    country_totals = shared_counts.where(
        F.col("country_a") == F.col("country_b")
    ).select(
        F.col("country_a").alias("country"), F.col("shared_videos").alias("videos")
    )
    union_size = F.col("videos_a") + F.col("videos_b") - F.col("shared_videos")
    return (
        pair_country_summaries(country_totals)
        .join(shared_counts, ["country_a", "country_b"], "left")
        .fillna(0, ["shared_videos"])
        .withColumn("jaccard", F.col("shared_videos") / union_size)
    )


def _country_sequences(appearances: DataFrame) -> DataFrame:
    """Return multi-country videos with ``route``, a sorted array of (start, country) structs."""
    return (
        appearances.groupBy("video_id", "country")
        .agg(F.min("trending_at").alias("start"), F.count("*").alias("appearances"))
        .groupBy("video_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "country"))).alias("route"),
            F.sum("appearances").alias("appearances"),
        )
        .where(F.size("route") > 1)
    )


def country_reach(appearances: DataFrame) -> DataFrame:
    """Return each multi-country video's countries by first appearance, and its time to spread."""
    start_times = F.col("route.start")
    return _country_sequences(appearances).select(
        "video_id",
        F.size("route").alias("n_countries"),
        F.col("route.country").alias("countries"),
        "appearances",
        hours_between(F.array_min(start_times), F.array_max(start_times)).alias(
            "spread_hours"
        ),
    )


def chart_lags(appearances: DataFrame) -> DataFrame:
    """Count videos that trend in ``country_a`` before ``country_b``, with mean and median lag."""
    later_entries = F.slice("route", F.col("stop") + 2, F.size("route"))
    lags = (
        _country_sequences(appearances)
        .select("route", F.posexplode("route").alias("stop", "leader"))
        .select("leader", F.explode(later_entries).alias("follower"))
        .where(F.col("leader.start") < F.col("follower.start"))
        .select(
            F.col("leader.country").alias("country_a"),
            F.col("follower.country").alias("country_b"),
            hours_between(F.col("leader.start"), F.col("follower.start")).alias(
                "hours"
            ),
        )
    )
    pair_keys = ["country_a", "country_b"]
    return (
        value_distribution(lags, pair_keys, "hours")
        .groupBy(*pair_keys)
        .agg(
            F.sum("weight").alias("videos"),
            mean("hours").alias("mean_hours"),
            median("hours").alias("median_hours"),
        )
    )
