"""Detection of videos that trend in one country within 24 hours after trending in another."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.functions.times import day_of
from trendlearn.operators.overlap import validate_country_pair
from trendlearn.operators.skew import join_lookup
from trendlearn.runtime import cached, checkpoint
from trendlearn.sources.trending import clean_appearances
from trendlearn.sources.versioned import KeyedTable, VersionedTable, bucket_by_week
from trendlearn.streaming.job import StreamJob

_VIDEO_DAY_KEYS = ["video_id", "day"]
_ROW_SCHEMA = "row_id bigint, video_id string, trending_at timestamp_ntz"
_COVERAGE_SCHEMA = (
    "video_id string, day date, covered_from timestamp_ntz, covered_until timestamp_ntz"
)


def _coverage_intervals(country_a_df: DataFrame) -> DataFrame:
    """Split the 24-hour window after each row at midnight, then merge per video and day."""
    event_time = F.col("trending_at")
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    same_day = (F.col("day"), event_time, null_timestamp)
    next_day = (
        F.date_add("day", 1),
        null_timestamp,
        event_time + F.lit(timedelta(days=1)),
    )
    intervals = F.stack(F.lit(2), *same_day, *next_day).alias(
        "day", "covered_from", "covered_until"
    )
    return _merge_intervals(country_a_df.select("video_id", intervals))


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    return intervals_df.groupBy(*_VIDEO_DAY_KEYS).agg(
        F.min("covered_from").alias("covered_from"),
        F.max("covered_until").alias("covered_until"),
    )


class SharedVideos(StreamJob):
    """Appends each country B row once if its video trended in A within the preceding 24 hours.

    Rows may arrive in any order and arbitrarily late. Country A rows are aggregated to two bounds
    per video and day: the day is covered up to ``covered_until`` and from ``covered_from`` onward.
    Each B row therefore joins to a single coverage row instead of every appearance in A. Unmatched
    rows are buffered in a table and re-evaluated when coverage for their video and day changes.
    """

    def __init__(
        self, spark: SparkSession, folder: str, country_pair: tuple[str, str]
    ) -> None:
        super().__init__(spark, folder)
        validate_country_pair(*country_pair)
        self.pair = country_pair
        self.matches = VersionedTable(spark, f"{folder}/matches", _ROW_SCHEMA)
        self.waiting = KeyedTable(
            spark,
            f"{folder}/waiting",
            f"{_ROW_SCHEMA}, day date",
            ["row_id"],
            bucket_by_week("day"),
        )
        self.cover = KeyedTable(
            spark,
            f"{folder}/cover",
            _COVERAGE_SCHEMA,
            _VIDEO_DAY_KEYS,
            bucket_by_week("day"),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        appearances_df = clean_appearances(
            stream_df, ["video_id", "country", "trending_at"], self.pair
        )
        return appearances_df.withColumn("day", day_of("trending_at"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            country_a_df, country_b_df = (
                batch_df.where(F.col("country") == country).drop("country")
                for country in self.pair
            )
            new_coverage_df = checkpoint(_coverage_intervals(country_a_df))
            changed_keys_df = new_coverage_df.select(_VIDEO_DAY_KEYS)
            lookup_keys_df = changed_keys_df.union(
                country_b_df.select(_VIDEO_DAY_KEYS)
            ).distinct()
            coverage_df = checkpoint(
                _merge_intervals(
                    self.cover.current(lookup_keys_df).unionByName(new_coverage_df)
                )
            )

            buffered_df = self.waiting.current(changed_keys_df).withColumn(
                "waited", F.lit(True)
            )
            candidates_df = buffered_df.unionByName(
                country_b_df.withColumn("waited", F.lit(False))
            )
            event_time = F.col("trending_at")
            is_covered = (event_time >= F.col("covered_from")) | (
                event_time <= F.col("covered_until")
            )
            joined_df = join_lookup(candidates_df, coverage_df, _VIDEO_DAY_KEYS, "left")
            flagged_df = checkpoint(
                joined_df.withColumn("covered", is_covered.eqNullSafe(True))
            )

        self.matches.write(flagged_df.where("covered"), batch_id)
        # Buffer new unmatched rows, and delete buffered rows that now match.
        buffer_updates_df = flagged_df.where(F.col("covered") == F.col("waited"))
        self.waiting.upsert(
            buffer_updates_df.withColumnRenamed("covered", "withdrawn"), batch_id
        )
        self.cover.upsert(coverage_df, batch_id)

    def has_applied(self, batch_id: int) -> bool:
        return self.cover.has(batch_id)

    def result(self) -> DataFrame:
        return self.matches.appended()
