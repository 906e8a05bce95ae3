"""Writers for tables and text reports. All fail if the output path already exists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlearn.folders import create_empty_file, list_names


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``frame`` as Parquet and return the stored table."""
    frame.write.partitionBy(*partition_by).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema).parquet(path).select(frame.columns)
    )


def write_with_quarantine(
    frame: DataFrame,
    path: str,
    good: Column,
    loaded: Sequence[str],
    quarantined: Sequence[str],
) -> DataFrame:
    """Write every row to one of two ``status`` partitions and return the valid rows.

    Rows matching ``good`` go to ``status=loaded`` with the ``loaded`` columns, the rest to
    ``status=quarantined`` with the ``quarantined`` columns; the remaining columns are null.
    This is a single write, so the input is parsed once and both partitions are committed together.
    """
    shared_columns = [name for name in loaded if name in quarantined]
    routed = frame.select(
        *shared_columns,
        *(
            F.when(good, F.col(name)).alias(name)
            for name in loaded
            if name not in shared_columns
        ),
        *(
            F.when(~good, F.col(name)).alias(name)
            for name in quarantined
            if name not in shared_columns
        ),
        F.when(good, "loaded").otherwise("quarantined").alias("status"),
    )
    return (
        write_table(routed, path, ["status"])
        .where(F.col("status") == "loaded")
        .select(*loaded)
    )


def write_ordered_lines(
    report: DataFrame, path: str, order_by: Sequence[Column | str]
) -> None:
    """Write the ``line`` column as text files, sorted by ``order_by`` when read in name order."""
    report.orderBy(*order_by).select("line").write.text(path)


def write_lines_in_parts(
    report: DataFrame, path: str, key: str, num_partitions: int
) -> None:
    """Write the ``line`` column as exactly ``num_partitions`` files, each sorted by ``key``."""
    spark = report.sparkSession
    report.repartition(num_partitions, key).sortWithinPartitions(key).select(
        "line"
    ).write.text(path)
    # Spark skips the part files for empty partitions.
    written_ids = {
        int(name.partition("-")[0]) for name in list_names(spark, path, "part-")
    }
    for partition_id in set(range(num_partitions)) - written_ids:
        create_empty_file(spark, f"{path}/part-{partition_id:05d}-empty.txt")


def write_lines_in_folders(
    report: DataFrame, path: str, partition_by: Sequence[str], key: str
) -> None:
    """Write the ``line`` column as text, partitioned by ``partition_by`` and sorted by ``key``."""
    # File creation dominates the cost, so parallelise the write even when the output is small.
    parallelism = report.sparkSession.sparkContext.defaultParallelism
    sorted_report = report.repartition(parallelism, *partition_by).sortWithinPartitions(
        *partition_by, key
    )
    sorted_report.select(*partition_by, "line").write.partitionBy(*partition_by).text(
        path
    )
