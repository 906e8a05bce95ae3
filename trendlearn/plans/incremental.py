"""Jobs that incrementally update a persisted result.

Each job processes new input and returns the cumulative result. Rerun it with the same
``output`` to resume after a stop or to process newly arrived files.

Late data is never dropped, regardless of its event time or file date.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from trendlearn.images import TRAIN_ONLY
from trendlearn.operators.growth import SURGE_THRESHOLD_PCT
from trendlearn.plans.knn import KNN_DIMENSION, KNN_NEIGHBOURS
from trendlearn.plans.overlap import COUNTRIES, CountryPair
from trendlearn.runtime import resolve_output_folder
from trendlearn.sources.digits import load_labelled, load_labels
from trendlearn.sources.tables import read_table, stream_table
from trendlearn.streaming.daily_counts import DailyCounts
from trendlearn.streaming.ingest import TrendingIngest
from trendlearn.streaming.models import (
    StreamingPCA,
    StreamingKnnClassifier,
    TreeMonitor,
)
from trendlearn.streaming.overlap import StreamingOverlap, OverlapSnapshots
from trendlearn.streaming.shared_videos import SharedVideos
from trendlearn.streaming.video_state import StreamingSurges, VideoStates


def stream_trending_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest incoming trending CSV lines exactly once and return counts per file."""
    job = TrendingIngest(spark, resolve_output_folder(spark, output, "trending-ingest"))
    return job.catch_up(stream_table(spark, data_dir, "trending_lines"))


def stream_category_overlap(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pair: CountryPair = COUNTRIES,
) -> DataFrame:
    """Update the per-category overlap between two countries as appearances arrive."""
    job = StreamingOverlap(
        spark, resolve_output_folder(spark, output, "live-overlap"), pair
    )
    return job.catch_up(stream_table(spark, data_dir, "trending_log"))


def stream_view_growth(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = SURGE_THRESHOLD_PCT,
) -> DataFrame:
    """Maintain a list of surging videos, correcting it when rows arrive out of order."""
    job = StreamingSurges(
        spark, resolve_output_folder(spark, output, "live-surges"), threshold
    )
    return job.catch_up(stream_table(spark, data_dir, "trending_log"))


def stream_shared_videos(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pair: CountryPair = COUNTRIES,
) -> DataFrame:
    """Flag a video's appearances in the second country within 24 hours after one in the first."""
    job = SharedVideos(
        spark, resolve_output_folder(spark, output, "shared-videos"), pair
    )
    return job.catch_up(stream_table(spark, data_dir, "trending_log"))


def stream_daily_category_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain deduplicated daily counts per country and category, including late data."""
    job = DailyCounts(spark, resolve_output_folder(spark, output, "daily-counts"))
    return job.catch_up(stream_table(spark, data_dir, "trending_log"))


def video_state_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the log month by month into a state table keyed by country and video."""
    states = VideoStates(spark, resolve_output_folder(spark, output, "video-states"))
    states.apply_new_files(data_dir)
    return states.result()


def category_overlap_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pair: CountryPair = COUNTRIES,
    redo: Collection[str] = (),
) -> DataFrame:
    """Publish a cumulative overlap snapshot for each month.

    Months affected by late data or listed in ``redo`` are recomputed.
    """
    snapshots = OverlapSnapshots(
        spark, resolve_output_folder(spark, output, "overlap-editions"), pair
    )
    snapshots.refresh(read_table(spark, data_dir, "trending_log"), redo)
    return snapshots.result()


def stream_pca_variance(
    spark: SparkSession, data_dir: str, output: str | None = None, dimension: int = 28
) -> DataFrame:
    """Update the principal components and their variances as training images arrive."""
    job = StreamingPCA(
        spark, resolve_output_folder(spark, output, "live-components"), dimension
    )
    return job.catch_up(stream_table(spark, data_dir, "digit_images"))


def stream_knn_classify(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dimension: int = KNN_DIMENSION,
    k: int = KNN_NEIGHBOURS,
) -> DataFrame:
    """Classify incoming test images by their nearest neighbours in the training set."""
    train = load_labelled(spark, data_dir, TRAIN_ONLY, pack=True)
    job = StreamingKnnClassifier(
        spark, resolve_output_folder(spark, output, "live-knn"), train, dimension, k
    )
    return job.catch_up(stream_table(spark, data_dir, "digit_images"))


def stream_model_confusion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a confusion matrix for a fitted decision tree on incoming labelled images."""
    train = load_labelled(spark, data_dir, TRAIN_ONLY, pack=True)
    output = resolve_output_folder(spark, output, "tree-monitor")
    job = TreeMonitor(spark, output, train, load_labels(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "digit_images"))
