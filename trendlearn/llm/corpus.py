"""Shared helpers for corpus operators: tables, word patterns, document keys and partitioning."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from trendlearn.sources.tables import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Per-row overhead on top of the text, so rows with empty text still count towards partition size.
ROW_OVERHEAD_BYTES = 64
MAX_TASKS = 200_000


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``benchmark`` or ``pages`` table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def text_or_empty(text_col: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(text_col), F.lit(""))


def valid_text() -> Column:
    """Return ``text`` with nulls and invalid UTF-8 replaced, so Python can decode it."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def document_key() -> Column:
    """Build a compact, non-null join key from ``doc_id`` and a hash of ``text``."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")).alias(
        "identity"
    )


def row_struct() -> Column:
    """Nest all columns in a ``row`` struct to avoid name collisions with an operator's columns."""
    return F.struct("*").alias("row")


def estimate_row_bytes() -> Column:
    """Estimate a row's size as the byte length of its ``text`` plus a fixed overhead."""
    return F.octet_length(text_or_empty()) + F.lit(ROW_OVERHEAD_BYTES).cast("long")


def num_partitions_for_bytes(total_bytes: int | None, partition_bytes: int) -> int:
    """Return the number of partitions needed to hold ``total_bytes``, with a minimum of one."""
    return max(1, -(-(total_bytes or 0) // partition_bytes))


def estimate_num_partitions(df: DataFrame, partition_bytes: int) -> int:
    """Estimate how many partitions of ``partition_bytes`` are needed for the texts in ``df``."""
    return num_partitions_for_bytes(
        df.agg(F.sum(estimate_row_bytes())).first()[0], partition_bytes
    )


def group_round_robin(
    df: DataFrame, partition_col: str, num_partitions: int
) -> GroupedData:
    """Group by ``partition_col`` and assign the groups to tasks round-robin.

    ``partition_col`` holds an ID below ``num_partitions``. Hash partitioning so few large groups
    would cause skew, giving some tasks several groups and others none.
    """
    return df.repartitionById(min(num_partitions, MAX_TASKS), partition_col).groupBy(
        partition_col
    )
