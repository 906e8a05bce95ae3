"""Read raw text files into DataFrames with line ids that preserve the original order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.runtime import checkpoint
from trendlearn.sources.tables import file_stream

LINE_ID_TYPE = "struct<file: string, split_start: bigint, counter: bigint>"


def _with_file_metadata(raw_lines: DataFrame) -> DataFrame:
    input_split = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )
    return raw_lines.select(
        input_split.alias("line_id"),
        "_metadata.file_name",
        F.col("value").alias("line"),
    )


def with_line_counter(lines: DataFrame) -> DataFrame:
    """Add ``counter`` to ``line_id``. The lines must still have their original partitioning."""
    line_id = F.col("line_id").withField("counter", F.col("counter"))
    lines = lines.withColumn("counter", F.monotonically_increasing_id())
    return lines.withColumn("line_id", line_id).drop("counter")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob as rows of ``line_id, file_name, line``.

    ``line_id`` orders lines by file path, then by position in the file. Spark does not keep a
    file's input splits together or in order, so the id is a struct of the file path, the split's
    byte offset, and a counter that increases monotonically within the split.
    """
    return with_line_counter(_with_file_metadata(spark.read.text(path)))


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from files as they arrive.

    Streams do not support ``monotonically_increasing_id``, so apply ``with_line_counter`` to each
    micro-batch.
    """
    return _with_file_metadata(file_stream(spark).text(folder))


def read_split_lines(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """Read training and test files into one DataFrame of ``line_id, split, line``.

    The lines are checkpointed because ``line_id`` is later used as a join key, and two scans of
    the same file may produce different input splits.
    """
    train, test = (
        read_lines(spark, path).select("line_id", F.lit(split).alias("split"), "line")
        for split, path in (("train", train_path), ("test", test_path))
    )
    return checkpoint(train.unionByName(test))
