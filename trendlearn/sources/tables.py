"""Schemas and readers for a data folder, with one ``<table>.parquet`` file or folder per table."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from trendlearn.folders import qualify_path

# Limit the input per micro-batch so that a large backlog is processed incrementally.
MAX_BATCH_BYTES = 64 * 2**30
# By default, a stream skips files over a week older than its newest file, which can drop backfills.
_MAX_FILE_AGE = "365000d"

SCHEMAS = {
    "trending_lines": "line_id bigint, file_name string, line string",
    "trending_log": (
        "row_id bigint, video_id string, trending_at timestamp_ntz, title string, channel string, "
        "category_id bigint, category string, published_at timestamp_ntz, tags string, "
        "views bigint, likes bigint, dislikes bigint, comment_count bigint, thumbnail_url string, "
        "comments_off boolean, ratings_off boolean, removed boolean, description string, "
        "country string"
    ),
    "pixel_lines": "line_id bigint, split string, line string",
    "label_lines": "line_id bigint, split string, line string",
    "digit_images": "image_id bigint, split string, pixels array<int>",
    "digit_labels": "image_id bigint, label int",
    "probe_images": "probe_id bigint, pixels array<int>",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List a table's files as ``file`` (the suffix after the table path) and ``length`` (bytes)."""
    base_path = table_path(data_dir, name)
    listing = spark.read.format("binaryFile").load(_escape_glob(base_path))
    path_suffix = F.substr("path", F.lit(len(qualify_path(spark, base_path)) + 1))
    return listing.select(path_suffix.alias("file"), "length")


def read_files(
    spark: SparkSession, data_dir: str, name: str, files: Sequence[str]
) -> DataFrame:
    """Read the given ``files`` of a table, as listed by ``table_files``."""
    paths = (_escape_glob(table_path(data_dir, name) + file) for file in files)
    return spark.read.schema(SCHEMAS[name]).parquet(*paths)


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that reads each file once, regardless of arrival time or age."""
    return spark.readStream.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge=_MAX_FILE_AGE
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, including files that arrive later."""
    # The file stream source rejects a path to a single file but accepts a glob that matches one.
    pattern = f"{_escape_glob(str(data_dir))}/{{{name}.parquet}}"
    return file_stream(spark).schema(SCHEMAS[name]).parquet(pattern)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)
