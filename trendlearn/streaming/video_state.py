"""Persisted state for each video's trending run per country, and streaming surge detection.

Both store a run's first two observations (``row_id`` and views, ordered by ``row_id``) in the
``opening`` column. Merging them is order-independent, so rows can arrive out of order without
reprocessing earlier batches.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.folders import list_names
from trendlearn.functions.numbers import rounded_percent
from trendlearn.functions.times import month_of
from trendlearn.operators.growth import (
    RUN_KEYS,
    RUN_KEYS_VIDEO_FIRST,
    SURGE_THRESHOLD_PCT,
    initial_run_growth,
)
from trendlearn.runtime import checkpoint, resolve_output_folder
from trendlearn.sources.sinks import write_table
from trendlearn.sources.tables import read_files, table_files, table_path
from trendlearn.sources.trending import clean_appearances
from trendlearn.sources.versioned import KeyedTable, VersionedTable, bucket_by_hash
from trendlearn.streaming.job import StreamJob

# Batch suffix for rows without a trending timestamp. Written last in every delivery, even if empty.
UNDATED = "undated"

_LOG = "trending_log"
_FIELDS = [*RUN_KEYS, "views"]
_RUN_KEY_SCHEMA = "country string, video_id string"
_OBSERVATION_TYPE = "struct<row_id: bigint, views: bigint>"
_FIRST_OBSERVATIONS_SCHEMA = f"{_RUN_KEY_SCHEMA}, opening array<{_OBSERVATION_TYPE}>"
_STATE_SCHEMA = f"{_FIRST_OBSERVATIONS_SCHEMA}, appearances bigint, latest {_OBSERVATION_TYPE}, peak_views bigint"
_SURGE_SCHEMA = (
    f"{_RUN_KEY_SCHEMA}, first_views bigint, second_views bigint, pct double"
)


def _run_table(spark: SparkSession, path: str, schema: str) -> KeyedTable:
    return KeyedTable(
        spark, path, schema, RUN_KEYS_VIDEO_FIRST, bucket_by_hash("video_id")
    )


def _observation_struct(row_id: Column, views: Column) -> Column:
    return F.struct(row_id.alias("row_id"), views.alias("views"))


def _first_observations(
    appearances_df: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    first = _observation_struct(F.col("row_id"), F.col("first_views"))
    second = _observation_struct(F.col("second_row_id"), F.col("second_views"))
    first_two = F.when(F.isnull("second_row_id"), F.array(first)).otherwise(
        F.array(first, second)
    )
    return initial_run_growth(appearances_df, within=extra_keys).select(
        *RUN_KEYS, *extra_keys, first_two.alias("opening")
    )


def _aggregate_run_state(
    appearances_df: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the given appearances into a partial state for each run."""
    keys = [*RUN_KEYS_VIDEO_FIRST, *extra_keys]
    totals_df = appearances_df.groupBy(*keys).agg(
        F.count("*").alias("appearances"),
        _observation_struct(F.max("row_id"), F.max_by("views", "row_id")).alias(
            "latest"
        ),
        F.max("views").alias("peak_views"),
    )
    return totals_df.join(_first_observations(appearances_df, extra_keys), keys)


def _merge_stored_state(updates_df: DataFrame, table: KeyedTable) -> DataFrame:
    """Join each run's stored state as the ``known`` struct and merge the ``opening`` arrays."""
    stored_df = table.current(matching=updates_df.select(*RUN_KEYS)).select(
        *RUN_KEYS, F.struct("*").alias("known")
    )
    observations = F.concat("opening", F.coalesce("known.opening", F.array()))
    first_two = F.slice(F.sort_array(observations), 1, 2)
    return updates_df.join(stored_df, RUN_KEYS_VIDEO_FIRST, "left").withColumn(
        "opening", first_two
    )


def _first_second_view_columns(observations_column: str) -> list[Column]:
    names = ("first_views", "second_views")
    return [
        F.get(observations_column, i)["views"].alias(name)
        for i, name in enumerate(names)
    ]


class VideoStates:
    """Tracks each run's first two and latest observations by ``row_id``, row count and peak views."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = _run_table(spark, f"{path}/states", _STATE_SCHEMA)
        self.deliveries = VersionedTable(
            spark, f"{path}/deliveries", "file string, length bigint"
        )

    def apply(self, log_df: DataFrame, batch_id: int | str) -> None:
        """Merge a batch of log rows into the table, unless ``batch_id`` is already committed."""
        if not self.table.has(batch_id):
            self._merge(
                checkpoint(_aggregate_run_state(clean_appearances(log_df, _FIELDS))),
                batch_id,
            )

    def apply_new_files(self, data_dir: str) -> None:
        """Ingest the unprocessed log files in ``data_dir`` as one incremental load (a *delivery*).

        The file manifest is written first. Rows are then merged in chronological monthly batches,
        with undated rows last, so late rows for a processed month form a batch in a later delivery.
        Files may be added or removed, but a size change after ingestion raises ``ValueError``.
        """
        delivery_id = len(self.deliveries.versions)
        if delivery_id and not self.table.has(f"{delivery_id}-{UNDATED}"):
            pending_files = [row["file"] for row in self.deliveries.latest().collect()]
            self._deliver(
                read_files(self.spark, data_dir, _LOG, pending_files), delivery_id
            )

        ingested_sizes = (
            dict(self.deliveries.appended().collect()) if delivery_id else {}
        )
        current_sizes = dict(table_files(self.spark, data_dir, _LOG).collect())
        for file in current_sizes.keys() & ingested_sizes.keys():
            if current_sizes[file] != ingested_sizes[file]:
                raise ValueError(
                    f"{table_path(data_dir, _LOG)}{file} changed after it was applied"
                )
        if new_files := sorted(current_sizes.keys() - ingested_sizes.keys()):
            manifest = pa.table(
                {
                    "file": new_files,
                    "length": [current_sizes[file] for file in new_files],
                }
            )
            self.deliveries.write(
                self.spark.createDataFrame(manifest).coalesce(1), delivery_id + 1
            )
            self._deliver(
                read_files(self.spark, data_dir, _LOG, new_files), delivery_id + 1
            )

    def result(self) -> DataFrame:
        """Return each run's appearance count and its first, second, last and peak views."""
        last_views = F.col("latest.views").alias("last_views")
        return self.table.current().select(
            *RUN_KEYS,
            "appearances",
            *_first_second_view_columns("opening"),
            last_views,
            "peak_views",
        )

    def _deliver(self, log_df: DataFrame, delivery_id: int) -> None:
        """Aggregate a delivery's pending batches together, then merge them sequentially."""
        batch_id_expr = F.concat(
            F.lit(f"{delivery_id}-"),
            F.coalesce(month_of("trending_at"), F.lit(UNDATED)),
        )
        pending_df = log_df.withColumn("batch", batch_id_expr).where(
            ~batch_id_expr.isin(self.table.batches())
        )
        appearances_df = clean_appearances(pending_df, _FIELDS, carried=["batch"])
        path = resolve_output_folder(self.spark, None, "batch-summaries")
        summaries_df = write_table(
            _aggregate_run_state(appearances_df, ["batch"]), path, ["batch"]
        )
        for batch_id in sorted(
            {*list_names(self.spark, path, "batch="), f"{delivery_id}-{UNDATED}"}
        ):
            self._merge(summaries_df.where(F.col("batch") == batch_id), batch_id)

    def _merge(self, updates_df: DataFrame, batch_id: int | str) -> None:
        merge_exprs = {
            "appearances": F.col("appearances") + F.zeroifnull("known.appearances"),
            "latest": F.greatest("latest", "known.latest"),
            "peak_views": F.greatest("peak_views", "known.peak_views"),
        }
        self.table.upsert(
            _merge_stored_state(updates_df, self.table).withColumns(merge_exprs),
            batch_id,
        )


class StreamingSurges(StreamJob):
    """Tracks runs whose views grow by over ``threshold`` percent between their first two rows.

    If an earlier row arrives out of order, a previously reported surge is updated or retracted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = SURGE_THRESHOLD_PCT
    ) -> None:
        super().__init__(spark, folder)
        self.threshold = threshold
        self.surges = _run_table(spark, f"{folder}/surges", _SURGE_SCHEMA)
        self.openings = _run_table(
            spark, f"{folder}/openings", _FIRST_OBSERVATIONS_SCHEMA
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return clean_appearances(stream_df, _FIELDS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        merged_df = _merge_stored_state(
            checkpoint(_first_observations(batch_df)), self.openings
        )
        changed_df = checkpoint(
            merged_df.where(~F.col("opening").eqNullSafe(F.col("known.opening")))
        )

        prev_first_views, prev_second_views = _first_second_view_columns(
            "known.opening"
        )
        was_surge = (
            rounded_percent(prev_second_views, prev_first_views) > self.threshold
        )
        surge_updates_df = (
            changed_df.select(
                *RUN_KEYS,
                *_first_second_view_columns("opening"),
                was_surge.alias("was_listed"),
            )
            .withColumn("pct", rounded_percent("second_views", "first_views"))
            .withColumn("withdrawn", F.isnull("pct") | (F.col("pct") <= self.threshold))
            .where(~F.col("withdrawn") | F.col("was_listed"))
        )
        self.surges.upsert(surge_updates_df, batch_id)
        self.openings.upsert(changed_df, batch_id)

    def has_applied(self, batch_id: int) -> bool:
        return self.openings.has(batch_id)

    def result(self) -> DataFrame:
        return self.surges.current()
