"""Base class for streams with a file source, checkpointing and idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from commensa.scratch import scratch_scope
from commensa.sources.paths import join_path

BYTES_PER_BATCH = 64 << 30


class FileStream(ABC):
    """Streams Parquet files from an input directory and incrementally updates the tables under ``folder``.

    Rows can arrive weeks late, so state is kept in these tables, where it can grow without using executor memory.
    Each micro-batch commits exactly once to each table. When Spark replays a batch after a restart, any table whose
    commit count exceeds the batch ID already contains that batch and is skipped. A batch reads only the existing
    rows that match its keys, and cleans up its intermediate tables when it finishes.
    """

    schema: ClassVar[StructType]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, str(folder)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the persisted tables with one micro-batch of ``prepare`` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current state from the persisted tables."""

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        bytes_per_batch: int = BYTES_PER_BATCH,
    ) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every ``interval`` or, if unset, process available files and stop."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", bytes_per_batch)
        return (
            self.prepare(reader.schema(self.schema).parquet(str(input_dir)))
            .writeStream.option(
                "checkpointLocation", join_path(self.folder, "checkpoint")
            )
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self._apply_and_clear)
            .start()
        )

    def catch_up(self, input_dir: str, bytes_per_batch: int = BYTES_PER_BATCH) -> None:
        """Process all files that have arrived since the last run, blocking until done."""
        self.start(input_dir, bytes_per_batch=bytes_per_batch).awaitTermination()

    def _apply_and_clear(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, batch_id)
