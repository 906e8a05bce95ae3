"""Deduplicated daily counts per country and category, including late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.functions.times import day_of
from trendlearn.operators.skew import deduplicate_within_batches
from trendlearn.runtime import cached
from trendlearn.sources.trending import clean_appearances
from trendlearn.sources.versioned import KeyedTable, bucket_by_week
from trendlearn.streaming.job import StreamJob

_GROUP_KEYS = ["trending_day", "country", "category"]
_SCHEMA = "trending_day date, country string, category string, appearances bigint, videos bigint"


class DailyCounts(StreamJob):
    """Counts distinct appearances and distinct videos per day, country and category.

    No watermark is set because late rows must never be dropped. Streaming state therefore grows
    with the number of distinct rows, and is stored off-heap in RocksDB unless the session
    configures another state store.
    """

    output_mode = "update"
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.counts = KeyedTable(
            spark,
            f"{folder}/counts",
            _SCHEMA,
            _GROUP_KEYS,
            bucket_by_week("trending_day"),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Streaming does not support distinct aggregations. Emit each row with and without its
        # timestamp, so a single deduplication leaves one row per appearance and one per video.
        exploded_df = (
            clean_appearances(
                stream_df, ["video_id", "category", "country", "trending_at"]
            )
            .withColumn("trending_day", day_of("trending_at"))
            .withColumn("moment", F.explode(F.array("trending_at", F.lit(None))))
            .select(*_GROUP_KEYS, "video_id", "moment")
        )
        return (
            deduplicate_within_batches(exploded_df)
            .dropDuplicates()
            .groupBy(*_GROUP_KEYS)
            .agg(
                F.count("moment").alias("appearances"),
                F.count_if(F.isnull("moment")).alias("videos"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.counts.upsert(batch_df, batch_id)

    def has_applied(self, batch_id: int) -> bool:
        return self.counts.has(batch_id)

    def result(self) -> DataFrame:
        return self.counts.current()
