"""Versioned Parquet tables with exactly-once batch writes for incremental jobs.

Each batch is committed atomically to an immutable ``version=<number>-<batch>`` directory.
Batches that are already committed are skipped, so replaying one after a crash is idempotent.
Concurrent writers are not supported.
"""

from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlearn.folders import list_names, write_atomically
from trendlearn.operators.skew import fits_broadcast, join_lookup
from trendlearn.runtime import with_defaults

# Each bucket gets a full snapshot at this version interval, which bounds the versions a read scans.
# The storage layout depends on both constants; changing either requires rebuilding existing tables.
FULL_VERSION_EVERY = 16
HASH_BUCKETS = 16

# Creating one file per bucket dominates small writes, so stop AQE coalescing them into one task.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"
}


class VersionedTable:
    """A table with one version per batch: ``appended`` reads all, ``latest`` only the last."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.versions = list_names(spark, path, "version=")

    def batches(self) -> list[str]:
        """Return the committed batch IDs in write order."""
        return [version.partition("-")[2] for version in self.versions]

    def has(self, batch: int | str) -> bool:
        """Return whether ``batch`` has been committed."""
        return str(batch) in self.batches()

    def write(
        self, df: DataFrame, batch: int | str, partition_by: Sequence[str] = ()
    ) -> None:
        """Write ``df`` as the next version, unless ``batch`` is already committed."""
        if not self.has(batch):
            version = f"{len(self.versions):09d}-{batch}"
            writer = df.select(self.columns).write.partitionBy(*partition_by)
            write_atomically(self.spark, self.folder(version), writer.parquet)
            self.versions.append(version)

    def appended(self) -> DataFrame:
        """Return the rows of all versions."""
        return self.read(self.versions).drop("version")

    def latest(self) -> DataFrame:
        """Return the rows of the latest version, or an empty DataFrame if there is none."""
        return self.read(self.versions[-1:]).drop("version")

    def read(self, versions: Sequence[str]) -> DataFrame:
        """Read the given versions, including the ``version`` partition column."""
        schema = f"{self.schema}, version string"
        if not versions:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, versions))

    def folder(self, version: str) -> str:
        """Return the directory path for ``version``."""
        return f"{self.path}/version={version}"


def bucket_by_hash(column: str) -> Column:
    """Return a hash bucket expression, for tables whose batches update random keys."""
    return F.pmod(F.xxhash64(column), F.lit(HASH_BUCKETS))


def bucket_by_week(date_column: str) -> Column:
    """Return a weekly bucket expression, for tables whose batches mostly update recent dates."""
    return F.floor(F.unix_date(date_column) / 7)


class KeyedTable:
    """A merge-on-read table with one row per key, where each batch writes only changed rows.

    Rows are partitioned by ``bucket``, an integer derived from columns that are immutable for a
    given key. A batch reads and compacts only the buckets it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        bucket: Column,
    ) -> None:
        self.changes = VersionedTable(
            spark, path, f"{schema}, withdrawn boolean, bucket bigint"
        )
        self.keys, self.bucket, self.columns = (
            list(keys),
            bucket,
            self.changes.columns[:-2],
        )
        self._versions_of = defaultdict(list)
        for version in self.changes.versions:
            self._note_buckets(version)

    def batches(self) -> list[str]:
        """Return the committed batch IDs in write order."""
        return self.changes.batches()

    def has(self, batch: int | str) -> bool:
        """Return whether ``batch`` has been committed."""
        return self.changes.has(batch)

    def current(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by a semi join with ``matching``.

        ``matching`` must have distinct rows and only columns that are immutable for a given key,
        including those that determine the bucket. The filter runs before the shuffle, so a small
        batch does not shuffle a large table.
        """
        if matching is None:
            return self._read(self._versions_of)
        return self._read(self._touched(self._versions_of, matching), matching)

    def upsert(self, df: DataFrame, batch: int | str) -> None:
        """Upsert ``df`` by key. A row with ``withdrawn`` set to true deletes its key."""
        if self.has(batch):
            return
        if "withdrawn" not in df.columns:
            df = df.withColumn("withdrawn", F.lit(False))
        due_buckets = [
            bucket
            for bucket, versions in self._versions_of.items()
            if len(versions) % FULL_VERSION_EVERY == 0
        ]
        if buckets_to_compact := self._touched(due_buckets, df):
            unchanged_df = self._read(buckets_to_compact).join(
                df, self.keys, "left_anti"
            )
            unchanged_df = unchanged_df.withColumn("withdrawn", F.lit(False))
            df = unchanged_df.unionByName(df.select(unchanged_df.columns))
        bucketed_df = df.select(*self.columns, "withdrawn", self.bucket.alias("bucket"))
        with with_defaults(df.sparkSession, _PARALLEL_WRITE_SETTINGS):
            self.changes.write(
                bucketed_df.hint("rebalance", "bucket"), batch, ["bucket"]
            )
        self._note_buckets(self.changes.versions[-1])

    def _note_buckets(self, version: str) -> None:
        for name in list_names(self.changes.spark, self.changes.folder(version), ""):
            if name.startswith("part-"):
                raise ValueError(
                    f"{self.changes.path} has no buckets; start in a new folder"
                )
            if name.startswith("bucket="):
                self._versions_of[int(name.removeprefix("bucket="))].append(version)

    def _touched(self, buckets: Collection[int], df: DataFrame) -> list[int]:
        bucket_rows = df.select(self.bucket).distinct().collect() if buckets else []
        return [bucket for (bucket,) in bucket_rows if bucket in buckets]

    def _read(
        self, buckets: Collection[int], matching: DataFrame | None = None
    ) -> DataFrame:
        partitions = []
        for bucket in buckets:
            versions = self._versions_of[bucket]
            snapshot_index = (
                (len(versions) - 1) // FULL_VERSION_EVERY * FULL_VERSION_EVERY
            )
            partitions += [
                f"{version}/bucket={bucket}" for version in versions[snapshot_index:]
            ]
        df = self.changes.read(partitions)
        if partitions and matching is not None:
            df = self._agreeing(df, matching)
        if len(partitions) > len(buckets):
            row_num = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("version"))
            )
            df = df.withColumn("age", row_num).where(F.col("age") == 1)
        return df.where(~F.col("withdrawn")).select(self.columns)

    def _agreeing(self, df: DataFrame, matching: DataFrame) -> DataFrame:
        """Semi join with ``matching``. Keys match few rows, so only non-key joins handle skew."""
        if not set(matching.columns) <= set(self.keys):
            return join_lookup(df, matching, matching.columns, "left_semi")
        lookup_df = F.broadcast(matching) if fits_broadcast(matching) else matching
        return df.join(lookup_df, matching.columns, "left_semi")
