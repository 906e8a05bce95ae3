"""Per-category overlap between the videos trending in country A and country B.

Inputs are cleaned appearances with ``video_id, category, country``. An appearance in B is *matched*
if its video appears in A under any category; it counts under its own category. Appearances are
pre-aggregated before shuffling by video, so each video is reduced to one row per category
regardless of how often it trended.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlearn.functions.numbers import rounded_percent
from trendlearn.operators.countries import cross_join_countries
from trendlearn.operators.skew import join_lookup
from trendlearn.runtime import checkpoint


def validate_country_pair(country_a: str, country_b: str) -> None:
    """Raise ``ValueError`` unless the country codes are non-empty and distinct."""
    if not country_a or not country_b:
        raise ValueError("two country codes are needed")
    if country_a == country_b:
        raise ValueError(f"cannot compare {country_a} with itself")


def _filter_country_pair(
    appearances: DataFrame, country_a: str, country_b: str
) -> DataFrame:
    """Filter appearances to the two countries and flag rows from A with ``in_a``."""
    validate_country_pair(country_a, country_b)
    filtered = appearances.where(F.col("country").isin(country_a, country_b))
    return filtered.withColumn("in_a", F.col("country") == country_a)


def video_counts(
    appearances: DataFrame,
    country_a: str,
    country_b: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count appearances per video and category in each country, as ``rows_a`` and ``rows_b``."""
    return (
        _filter_country_pair(appearances, country_a, country_b)
        .groupBy(*group_cols, "video_id", "category")
        .agg(
            F.count_if("in_a").alias("rows_a"),
            F.count_if(~F.col("in_a")).alias("rows_b"),
        )
    )


def category_totals(counts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Sum ``video_counts`` into ``total_a`` and ``matched_b`` per category."""
    appears_in_a = F.max("rows_a").over(Window.partitionBy(*within, "video_id")) > 0
    matched_count = F.when(appears_in_a, F.col("rows_b")).otherwise(0)
    partial_totals = counts.withColumns(
        {"total_a": F.col("rows_a"), "matched_b": matched_count}
    )
    return merge_partial_totals(partial_totals, within)


def merge_partial_totals(
    partial_totals: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum partial ``total_a`` and ``matched_b`` values per category."""
    return partial_totals.groupBy(*group_cols, "category").agg(
        F.sum("total_a").alias("total_a"), F.sum("matched_b").alias("matched_b")
    )


def with_overlap_pct(totals: DataFrame) -> DataFrame:
    """Keep the categories that occur in A and add ``pct``, which can exceed 100."""
    pct = rounded_percent("matched_b", "total_a")
    return totals.where(F.col("total_a") > 0).withColumn("pct", pct)


def category_overlap(
    appearances: DataFrame,
    country_a: str,
    country_b: str,
    distinct: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute the overlap between two countries as ``category, total_a, matched_b, pct``.

    With ``distinct``, a video counts once per category and country. With ``within``, the result
    is also grouped by those columns and videos match only within the same group.
    """
    counts = video_counts(appearances, country_a, country_b, within)
    if distinct:
        capped_counts = {name: F.least(name, F.lit(1)) for name in ("rows_a", "rows_b")}
        counts = counts.withColumns(capped_counts)
    return with_overlap_pct(category_totals(counts, within))


def overlap_increments(
    appearances: DataFrame, country_a: str, country_b: str, period_col: str
) -> DataFrame:
    """Compute per-period increments to each category's cumulative ``total_a`` and ``matched_b``.

    An appearance in B is attributed to its own period or the period in which its video first
    appears in A, whichever is later.
    """
    counts = video_counts(appearances, country_a, country_b, [period_col])
    period_in_a = F.when(F.col("rows_a") > 0, F.col(period_col))
    with_first_period = counts.withColumn(
        "reached_a", F.min(period_in_a).over(Window.partitionBy("video_id"))
    )
    partial_totals = with_first_period.where(F.col("reached_a").isNotNull()).select(
        F.greatest(period_col, "reached_a").alias(period_col),
        "category",
        F.col("rows_a").alias("total_a"),
        F.col("rows_b").alias("matched_b"),
    )
    return merge_partial_totals(partial_totals, [period_col])


def all_pairs_overlap(appearances: DataFrame) -> DataFrame:
    """Compute ``category_overlap`` for every ordered country pair in one pass over the input."""
    counts = appearances.groupBy("video_id", "country", "category").count()
    video_countries = F.collect_set("country").over(Window.partitionBy("video_id"))
    matched = checkpoint(
        counts.withColumn("charts", video_countries)
        .withColumn("country_a", F.explode("charts"))
        .groupBy("country_a", F.col("country").alias("country_b"), "category")
        .agg(F.sum("count").alias("matched_b"))
    )
    # A country matches all of its own appearances, so those rows are the totals.
    totals = matched.where(F.col("country_a") == F.col("country_b")).select(
        "country_a", "category", F.col("matched_b").alias("total_a")
    )
    pairs = cross_join_countries(totals)
    joined = pairs.join(matched, ["country_a", "country_b", "category"], "left")
    return with_overlap_pct(joined.fillna(0, ["matched_b"]))


def matched_appearances(
    appearances: DataFrame, country_a: str, country_b: str
) -> DataFrame:
    """Return the source rows of the overlap metrics: all rows in A, and each match in B once."""
    validate_country_pair(country_a, country_b)
    rows_a = appearances.where(F.col("country") == country_a)
    rows_b = appearances.where(F.col("country") == country_b)
    videos_a = checkpoint(rows_a.select("video_id").distinct())
    return rows_a.unionByName(join_lookup(rows_b, videos_a, ["video_id"], "left_semi"))


def category_mismatch(
    appearances: DataFrame, country_a: str, country_b: str
) -> DataFrame:
    """Count matched appearances by their category in B and their video's first category in A."""
    counts = (
        _filter_country_pair(appearances, country_a, country_b)
        .groupBy("video_id", "category")
        .agg(
            F.min(F.when(F.col("in_a"), F.col("row_id"))).alias("first_in_a"),
            F.count_if(~F.col("in_a")).alias("rows_b"),
        )
    )
    category_a = F.min_by("category", "first_in_a").over(Window.partitionBy("video_id"))
    return (
        counts.withColumn("category_a", category_a)
        .where(F.col("category_a").isNotNull() & (F.col("rows_b") > 0))
        .groupBy("category_a", F.col("category").alias("category_b"))
        .agg(F.sum("rows_b").alias("matched_b"), F.count("*").alias("videos"))
        .withColumn("differs", F.col("category_a") != F.col("category_b"))
    )
