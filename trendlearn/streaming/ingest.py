"""Streaming ingestion of raw trending CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.runtime import cached
from trendlearn.sources.text_files import LINE_ID_TYPE, with_line_counter
from trendlearn.sources.trending import RECORD_SCHEMA, parse_records
from trendlearn.sources.versioned import VersionedTable
from trendlearn.streaming.job import StreamJob


class TrendingIngest(StreamJob):
    """Parses ``line_id, file_name, line`` rows and appends each to ``loaded`` or ``quarantine``.

    The result has per-file statistics: loaded and rejected line counts, and the maximum views
    among loaded rows.
    """

    line_id_type = "bigint"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        line_id_ddl = f"line_id {self.line_id_type}"
        record_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in RECORD_SCHEMA.items()
        )
        self.loaded = VersionedTable(
            spark, f"{folder}/loaded", f"{line_id_ddl}, {record_ddl}"
        )
        self.quarantine = VersionedTable(
            spark,
            f"{folder}/quarantine",
            f"{line_id_ddl}, file_name string, reason string, line string",
        )
        self.tallies = VersionedTable(
            spark,
            f"{folder}/tallies",
            "file_name string, loaded bigint, rejected bigint, max_views bigint",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = parse_records(stream_df).withColumn("good", F.isnull("reason"))
        return parsed_df.withColumn("line", F.when(~F.col("good"), F.col("line")))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("good")
        with cached(batch_df):
            self.loaded.write(batch_df.where(is_valid), batch_id)
            self.quarantine.write(batch_df.where(~is_valid), batch_id)
            file_stats_df = batch_df.groupBy("file_name").agg(
                F.count_if(is_valid).alias("loaded"),
                F.count_if(~is_valid).alias("rejected"),
                F.max(F.when(is_valid, F.col("views"))).alias("max_views"),
            )
            self.tallies.write(file_stats_df, batch_id)

    def has_applied(self, batch_id: int) -> bool:
        return self.tallies.has(batch_id)

    def result(self) -> DataFrame:
        return (
            self.tallies.appended()
            .groupBy("file_name")
            .agg(
                F.sum("loaded").alias("loaded"),
                F.sum("rejected").alias("rejected"),
                F.max("max_views").alias("max_views"),
            )
        )


class CsvFolderIngest(TrendingIngest):
    """A ``TrendingIngest`` for CSV files read directly with ``stream_lines``."""

    line_id_type = LINE_ID_TYPE

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(with_line_counter(batch_df), batch_id)
