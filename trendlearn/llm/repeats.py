"""Handle skew from rows whose duplicates alone would overload a task.

Hash partitioning on content cannot separate identical rows. They are collapsed into one row with
a count, which Spark aggregates before the shuffle, and later expanded across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlearn.llm.corpus import (
    MAX_TASKS,
    num_partitions_for_bytes,
    estimate_row_bytes,
)


def estimate_partitions_and_skew(docs: DataFrame, part_bytes: int) -> tuple[int, bool]:
    """Return the partition count and whether any duplicated id (or null) exceeds ``part_bytes``."""
    id_stats = docs.groupBy("doc_id").agg(
        F.sum(estimate_row_bytes()).alias("bytes"), F.count("*").alias("n")
    )
    is_hot_key = (F.col("n") > 1) & (F.col("bytes") > part_bytes)
    total_bytes, is_skewed = id_stats.agg(F.sum("bytes"), F.bool_or(is_hot_key)).first()
    return num_partitions_for_bytes(total_bytes, part_bytes), bool(is_skewed)


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in ``copies``."""
    return df.groupBy(df.columns).agg(F.count("*").alias("copies"))


def expand_duplicates(collapsed: DataFrame, num_partitions: int) -> DataFrame:
    """Repeat each row ``copies`` times, replacing that column with a zero-based ``copy`` index.

    Copies are generated in chunks of about ``sqrt(copies)``, spread across ``num_partitions``.
    """
    columns = [name for name in collapsed.columns if name != "copies"]
    copies = F.col("copies")
    start = F.col("first_copy")
    step = F.ceil(F.sqrt("copies"))
    chunks = collapsed.withColumn(
        "first_copy", F.explode(F.sequence(F.lit(0), copies - 1, step))
    )
    repartitioned = chunks.repartition(min(num_partitions, MAX_TASKS), *columns, start)
    copy_indices = F.sequence(start, F.least(start + step, copies) - 1)
    return repartitioned.select(*columns, F.explode(copy_indices).alias("copy"))
