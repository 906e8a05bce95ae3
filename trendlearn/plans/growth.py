"""Jobs that measure view growth for trending videos."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.functions.reports import GROWTH_LINE, render
from trendlearn.operators import growth
from trendlearn.operators.growth import SURGE_THRESHOLD_PCT
from trendlearn.operators.ordering import with_global_row_number
from trendlearn.runtime import resolve_output_folder
from trendlearn.sources.sinks import write_ordered_lines
from trendlearn.sources.trending import (
    parse_appearances,
    load_appearances,
    load_trending_lines,
    read_growth_report,
)

THRESHOLDS = (100, 200, 500, 1000, 2000, 5000, 10000)


def write_growth_report(
    appearances: DataFrame,
    output: str,
    threshold: float = SURGE_THRESHOLD_PCT,
    text_order: bool = False,
) -> DataFrame:
    """Write surges to text files, sorted by the returned ``position`` when read in filename order."""
    ranked = with_global_row_number(
        growth.surges(appearances, threshold), growth.report_order(text_order)
    )
    report = ranked.withColumn("line", render(GROWTH_LINE))
    write_ordered_lines(report, output, ["position"])
    return report


def write_growth_report_from_csv(
    lines: DataFrame,
    output: str,
    threshold: float = SURGE_THRESHOLD_PCT,
    text_order: bool = False,
) -> DataFrame:
    """Run ``write_growth_report`` on raw CSV lines, using line order as appearance order."""
    appearances = parse_appearances(lines, ["video_id", "views", "country"])
    return write_growth_report(appearances, output, threshold, text_order)


def view_growth_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = SURGE_THRESHOLD_PCT,
) -> DataFrame:
    """Read raw CSV and write a sorted report of surges between first and second appearances."""
    output = resolve_output_folder(spark, output, "growth-report")
    return write_growth_report_from_csv(
        load_trending_lines(spark, data_dir), output, threshold
    )


def view_growth(
    spark: SparkSession, data_dir: str, threshold: float = SURGE_THRESHOLD_PCT
) -> DataFrame:
    """Return surges between first and second appearances in the log, without writing a report."""
    return growth.surges(load_appearances(spark, data_dir, "views"), threshold)


def growth_report_text_order(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = SURGE_THRESHOLD_PCT,
) -> DataFrame:
    """Write the growth report with percentages sorted lexicographically.

    This allows comparison with existing reports saved in that order.
    """
    appearances = load_appearances(spark, data_dir, "views")
    output = resolve_output_folder(spark, output, "growth-report")
    report = write_growth_report(appearances, output, threshold, text_order=True)
    return report.select("position", "country", "video_id", "line")


def growth_report_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all growth ratios as report text, then read the files back as a typed DataFrame.

    Rows whose ``country`` or ``video_id`` contains a semicolon or line break are dropped because
    the line format cannot represent them.
    """
    output = resolve_output_folder(spark, output, "growth-ratios")
    ratios = growth.growth_ratios(load_appearances(spark, data_dir, "views"))
    printable_ratios = ratios.where(~F.concat("country", "video_id").rlike(r"[;\r\n]"))
    printable_ratios.select(render(GROWTH_LINE)).write.text(output)
    return read_growth_report(spark, output)


def first_second_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two view counts and their ratio for each video that reappears on a chart."""
    return growth.first_second_views(load_appearances(spark, data_dir, "views"))


def view_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full view count series for each video that reappears on a chart."""
    return growth.view_series(load_appearances(spark, data_dir, "views"))


def view_series_pieces(
    spark: SparkSession, data_dir: str, length: int = 100
) -> DataFrame:
    """Split each video's view count series into bounded-size chunks, to scale to large logs."""
    return growth.view_series_pieces(load_appearances(spark, data_dir, "views"), length)


def view_growth_by_time(
    spark: SparkSession, data_dir: str, threshold: float = SURGE_THRESHOLD_PCT
) -> DataFrame:
    """Detect surges by event time, so late or duplicate rows cause no missed or false surges."""
    appearances = load_appearances(spark, data_dir, "views", "trending_at")
    return growth.surges_by_chart_time(appearances, threshold)


def view_growth_steps(
    spark: SparkSession, data_dir: str, threshold: float = SURGE_THRESHOLD_PCT
) -> DataFrame:
    """Detect surges between any two consecutive appearances, to catch videos that surge later."""
    appearances = load_appearances(spark, data_dir, "views", "trending_at")
    return growth.consecutive_surges(appearances, threshold)


def top_growth_per_category(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the ``count`` fastest-growing videos per country and category."""
    return growth.fastest_growing(
        load_appearances(spark, data_dir, "category", "views"), count
    )


def growth_by_category(
    spark: SparkSession, data_dir: str, threshold: float = SURGE_THRESHOLD_PCT
) -> DataFrame:
    """Compute median growth, maximum growth and surge count per country and category."""
    appearances = load_appearances(spark, data_dir, "category", "views")
    return growth.growth_by_category(appearances, threshold)


def growth_threshold_sweep(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Count the videos above each growth threshold per country."""
    return growth.threshold_sweep(
        load_appearances(spark, data_dir, "views"), thresholds
    )


def growth_by_days_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median views relative to a video's first trending day, per country and day offset."""
    return growth.growth_by_days_trending(
        load_appearances(spark, data_dir, "views", "trending_at")
    )


def surge_crossover(
    spark: SparkSession, data_dir: str, threshold: float = SURGE_THRESHOLD_PCT
) -> DataFrame:
    """Compare how often each country's surging and non-surging videos also trend elsewhere."""
    return growth.surge_crossover(load_appearances(spark, data_dir, "views"), threshold)


def surge_staying_power(
    spark: SparkSession, data_dir: str, threshold: float = SURGE_THRESHOLD_PCT
) -> DataFrame:
    """Compare the trending duration of surging and non-surging videos per country."""
    appearances = load_appearances(spark, data_dir, "views", "trending_at")
    return growth.surge_trending_duration(appearances, threshold)


def chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's consecutive-day streaks on a chart, showing re-entries and views gained."""
    return growth.trending_streaks(
        load_appearances(spark, data_dir, "views", "trending_at")
    )
