"""Category overlap between two countries, updated per batch or published as monthly snapshots."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.folders import list_names
from trendlearn.functions.times import month_of
from trendlearn.operators import overlap
from trendlearn.runtime import checkpoint
from trendlearn.sources.trending import clean_appearances
from trendlearn.sources.versioned import KeyedTable, VersionedTable, bucket_by_hash
from trendlearn.streaming.job import StreamJob

_FIELDS = ["video_id", "category", "country"]
_TOTALS_SCHEMA = "category string, total_a bigint, matched_b bigint"
_SNAPSHOT_SCHEMA = f"month string, {_TOTALS_SCHEMA}, pct double"


class StreamingOverlap(StreamJob):
    """Maintains the cumulative overlap per category, regardless of row arrival order.

    The state holds counts per video and category. Each batch retracts its videos' previous
    contributions from the totals and adds the updated ones; other videos are unaffected.
    """

    def __init__(
        self, spark: SparkSession, folder: str, country_pair: tuple[str, str]
    ) -> None:
        super().__init__(spark, folder)
        overlap.validate_country_pair(*country_pair)
        self.pair = country_pair
        self.totals = VersionedTable(spark, f"{folder}/totals", _TOTALS_SCHEMA)
        self.videos = KeyedTable(
            spark,
            f"{folder}/videos",
            "video_id string, category string, rows_a bigint, rows_b bigint",
            keys=["video_id", "category"],
            bucket=bucket_by_hash("video_id"),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return clean_appearances(stream_df, _FIELDS, self.pair)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts_df = checkpoint(overlap.video_counts(batch_df, *self.pair))
        previous_df = checkpoint(
            self.videos.current(matching=batch_counts_df.select("video_id").distinct())
        )
        updated_df = (
            previous_df.unionByName(batch_counts_df)
            .groupBy(*self.videos.keys)
            .agg(F.sum("rows_a").alias("rows_a"), F.sum("rows_b").alias("rows_b"))
        )
        retractions_df = overlap.category_totals(previous_df).withColumns(
            {name: -F.col(name) for name in ("total_a", "matched_b")}
        )
        delta_df = overlap.category_totals(updated_df).unionByName(retractions_df)
        self.totals.write(
            overlap.merge_partial_totals(self.totals.latest().unionByName(delta_df)),
            batch_id,
        )
        self.videos.upsert(updated_df, batch_id)

    def has_applied(self, batch_id: int) -> bool:
        return self.videos.has(batch_id)

    def result(self) -> DataFrame:
        return overlap.with_overlap_pct(self.totals.latest())


class OverlapSnapshots:
    """Monthly snapshots of the cumulative overlap report, each stored in its own directory."""

    def __init__(
        self, spark: SparkSession, folder: str, country_pair: tuple[str, str]
    ) -> None:
        overlap.validate_country_pair(*country_pair)
        self.spark = spark
        self.folder = folder
        self.pair = country_pair

    def refresh(
        self, log_df: DataFrame, force_months: Collection[str] = ()
    ) -> list[str]:
        """Write snapshots that are missing, stale or listed in ``force_months``.

        Return the months written, in order. A snapshot is stale when late-arriving rows have
        changed its values. All snapshots are computed from a single aggregation of the log.
        """
        appearances_df = clean_appearances(log_df, [*_FIELDS, "trending_at"])
        with_month_df = appearances_df.withColumn("month", month_of("trending_at"))
        months = sorted(
            row["month"] for row in with_month_df.select("month").distinct().collect()
        )
        if not months:
            return []
        increments_df = overlap.overlap_increments(with_month_df, *self.pair, "month")
        snapshot_month = F.explode(
            F.filter(F.lit(months), lambda month: month >= F.col("month"))
        )
        totals_df = overlap.merge_partial_totals(
            increments_df.withColumn("month", snapshot_month), ["month"]
        )
        reports_df = checkpoint(overlap.with_overlap_pct(totals_df))
        stored_df = self.result()

        diff_df = reports_df.exceptAll(stored_df).union(stored_df.exceptAll(reports_df))
        stale_months = {
            row["month"] for row in diff_df.select("month").distinct().collect()
        } | {*force_months}
        months_to_write = [
            month
            for month in months
            if month in stale_months or not self._edition(month).versions
        ]
        for month in months_to_write:
            snapshot = self._edition(month)
            snapshot.write(
                reports_df.where(F.col("month") == month), batch=len(snapshot.versions)
            )
        return months_to_write

    def result(self) -> DataFrame:
        """Return the latest version of each monthly snapshot."""
        snapshots = map(self._edition, list_names(self.spark, self.folder, "edition-"))
        latest_paths = [
            snapshot.folder(snapshot.versions[-1])
            for snapshot in snapshots
            if snapshot.versions
        ]
        reader = self.spark.read.schema(_SNAPSHOT_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*latest_paths)

    def _edition(self, month: str) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/edition-{month}", _SNAPSHOT_SCHEMA
        )
