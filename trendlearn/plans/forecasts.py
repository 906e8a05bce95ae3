"""Jobs that train models on the trending log to forecast outcomes for new videos."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.functions.times import day_of
from trendlearn.operators import crossover
from trendlearn.plans.trees import write_accuracy_report
from trendlearn.runtime import checkpoint, resolve_output_folder
from trendlearn.sources.trending import load_appearances


def crossover_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_test_day: str = "2024-05-01",
) -> DataFrame:
    """Predict from a video's first appearance whether it will also trend in another country.

    The model is trained on videos that first appeared before ``first_test_day``.
    """
    is_train = day_of("trending_at") < date.fromisoformat(first_test_day)
    split = F.when(is_train, "train").otherwise("test").alias("split")
    videos = crossover.first_appearances(
        load_appearances(spark, data_dir, "category", "views", "trending_at")
    )
    videos = checkpoint(
        videos.select("video_id", "category", "country", "views", split, "abroad")
    )
    forecast = crossover.predict_crossover(videos)
    report_path = f"{resolve_output_folder(spark, output, 'crossover-forecast')}/report"
    write_accuracy_report(forecast.withColumnRenamed("abroad", "label"), report_path)
    return forecast
