"""Base class for streaming jobs with checkpoint recovery and exactly-once batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendlearn.runtime import with_defaults


class StreamJob(ABC):
    """Incrementally updates tables in ``folder``, resuming from any checkpoint stored there.

    After a crash, Spark replays the last micro-batch. Table writes are idempotent per batch, and
    ``apply`` must write the state table it reads from last, so that replaying a partially applied
    batch sees the state from before that batch.
    """

    output_mode = "append"
    defaults: dict[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def has_applied(self, batch_id: int) -> bool:
        """Return whether ``apply`` completed for this batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the latest batch."""

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the query with an optional trigger, such as ``processingTime="1 minute"``."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._apply_once)
        )
        # A query copies the session config when it starts.
        with with_defaults(self.spark, self.defaults):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that arrived since the last run, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.has_applied(batch_id):
            # Spark commits its operator state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.apply(batch_df, batch_id)
