"""Jobs that compare trending charts across countries."""

from pyspark.sql import DataFrame, SparkSession

from trendlearn.functions.reports import OVERLAP_LINE, render
from trendlearn.functions.times import month_of
from trendlearn.operators import countries, overlap
from trendlearn.runtime import checkpoint, resolve_output_folder
from trendlearn.sources.sinks import write_lines_in_folders, write_lines_in_parts
from trendlearn.sources.trending import (
    parse_appearances,
    prefilter_lines,
    load_appearances,
    load_trending_lines,
)

COUNTRIES = ("US", "GB")
REPORT_FILES = 3

CountryPair = tuple[str, str]


def write_overlap_report(lines: DataFrame, output: str, pair: CountryPair) -> DataFrame:
    """Write the overlap report from raw CSV lines as three text files, each sorted by category."""
    appearances = parse_appearances(
        prefilter_lines(lines, pair), ["video_id", "category", "country"]
    )
    metrics = overlap.category_overlap(appearances, *pair)
    report = checkpoint(
        metrics.withColumn("line", render(OVERLAP_LINE, country_b=pair[1]))
    )
    write_lines_in_parts(report, output, "category", REPORT_FILES)
    return report


def category_overlap_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pair: CountryPair = COUNTRIES,
) -> DataFrame:
    """Read raw CSV and write a report of per-category overlap between two countries' charts."""
    output = resolve_output_folder(spark, output, "overlap-report")
    return write_overlap_report(load_trending_lines(spark, data_dir), output, pair)


def category_overlap(
    spark: SparkSession, data_dir: str, pair: CountryPair = COUNTRIES
) -> DataFrame:
    """Compute per-category overlap metrics from the trending log, without writing a report."""
    appearances = load_appearances(spark, data_dir, "category", countries=pair)
    return overlap.category_overlap(appearances, *pair)


def category_overlap_distinct(
    spark: SparkSession, data_dir: str, pair: CountryPair = COUNTRIES
) -> DataFrame:
    """Compute per-category overlap on distinct videos, so long-trending videos do not dominate."""
    appearances = load_appearances(spark, data_dir, "category", countries=pair)
    return overlap.category_overlap(appearances, *pair, distinct=True)


def category_overlap_monthly(
    spark: SparkSession, data_dir: str, pair: CountryPair = COUNTRIES
) -> DataFrame:
    """Compute overlap per category and calendar month, matching videos only within a month."""
    appearances = load_appearances(
        spark, data_dir, "category", "trending_at", countries=pair
    )
    appearances_with_month = appearances.withColumn("month", month_of("trending_at"))
    return overlap.category_overlap(appearances_with_month, *pair, within=["month"])


def category_overlap_all_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the overlap report for every ordered pair of countries, one folder per pair."""
    metrics = overlap.all_pairs_overlap(load_appearances(spark, data_dir, "category"))
    report = checkpoint(metrics.withColumn("line", render(OVERLAP_LINE)))
    output = resolve_output_folder(spark, output, "overlap-reports")
    write_lines_in_folders(report, output, ["country_a", "country_b"], "category")
    return report


def country_pair_rows(
    spark: SparkSession, data_dir: str, pair: CountryPair = COUNTRIES
) -> DataFrame:
    """Return the appearances counted in the overlap report, for row-level reconciliation."""
    appearances = load_appearances(spark, data_dir, "category", countries=pair)
    matched_rows = overlap.matched_appearances(appearances, *pair)
    return matched_rows.select("row_id", "video_id", "category", "country")


def category_mismatch(
    spark: SparkSession, data_dir: str, pair: CountryPair = COUNTRIES
) -> DataFrame:
    """Compare the categories two countries assign to the same videos and flag mismatches."""
    appearances = load_appearances(spark, data_dir, "category", countries=pair)
    return overlap.category_mismatch(appearances, *pair)


def category_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appearances, distinct videos and repeat-trending videos per country and category."""
    return countries.category_profile(load_appearances(spark, data_dir, "category"))


def country_exclusive_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each country's videos that trend in no other country, by category."""
    return countries.exclusive_videos(load_appearances(spark, data_dir, "category"))


def country_overlap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of distinct trending videos for each pair of countries."""
    return countries.chart_similarity(load_appearances(spark, data_dir))


def video_country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return videos that trend in multiple countries, with countries in first-appearance order."""
    return countries.country_reach(load_appearances(spark, data_dir, "trending_at"))


def cross_country_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag in hours between shared videos' first appearances, per country pair."""
    return countries.chart_lags(load_appearances(spark, data_dir, "trending_at"))
