"""Run a streaming query in micro-batches, with its checkpoint stored alongside its output tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reqsieve.sources.tables import read_table, stream_table
from reqsieve.storage.releases import Releases
from reqsieve.storage.workspace import resolve_output_folder, scratch_scope


@dataclass(frozen=True)
class TriggerSettings:
    """Micro-batch size and trigger interval. Without an ``interval``, the query processes available data and stops."""

    files_per_batch: int | None = 1_000
    interval: str | None = None


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's input and output locations. Reusing an ``out_dir`` resumes the job from its checkpoint."""

    spark: SparkSession
    data_dir: str
    out_dir: str
    pace: TriggerSettings = TriggerSettings()

    @classmethod
    def named(
        cls,
        name: str,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        trigger: TriggerSettings,
    ) -> "StreamJob":
        """Create a job that writes to ``out_dir``, or to a new folder on shared storage if none is given."""
        return cls(
            spark, data_dir, resolve_output_folder(spark, name, out_dir), trigger
        )

    def releases(self, table: str) -> Releases:
        """Return the release store for one of the job's output tables."""
        return Releases(self.spark, self.out_dir).nested(table)

    def read(self, table: str) -> DataFrame:
        """Read the current contents of an input table as a batch DataFrame."""
        return read_table(self.spark, self.data_dir, table)

    def stream(self, table: str) -> DataFrame:
        """Read an input table as a file stream."""
        return stream_table(self.spark, self.data_dir, table, self.pace.files_per_batch)

    def follow(
        self, stream: DataFrame, handler: Callable[[str, DataFrame], object]
    ) -> None:
        """Call ``handler(batch_id, batch_df)`` for each micro-batch, cleaning up its scratch tables afterwards."""

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            with scratch_scope(self.spark):
                handler(f"batch-{batch_no}", batch_df)

        trigger = (
            {"processingTime": self.pace.interval}
            if self.pace.interval
            else {"availableNow": True}
        )
        (
            stream.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.out_dir}/checkpoint")
            .trigger(**trigger)
            .start()
            .awaitTermination()
        )

    def follow_stateful(
        self, stream: DataFrame, handler: Callable[[str, DataFrame], object]
    ) -> None:
        """Run ``follow`` on a stateful stream, where each micro-batch must be fully evaluated exactly once."""

        def materialize_and_process(batch_id: str, batch_df: DataFrame) -> None:
            try:
                # State only advances when a batch is evaluated, so force this even for a batch replayed after a crash.
                batch_df.persist().count()
                handler(batch_id, batch_df)
            finally:
                batch_df.unpersist()

        self.follow(stream, materialize_and_process)
