"""Base class and deduplication helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output in one directory and resumes from it on restart."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir

    def start(self, source_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query. `trigger_options` go to `DataStreamWriter.trigger`, e.g. `processingTime="1 minute"`."""
        writer = (
            self.transform(source_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return `result()`."""
        self.start(source_df, availableNow=True).awaitTermination()
        return self.result()

    def transform(self, source_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, including any stateful operators."""
        return source_df

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""


def get_first_occurrences(source_df: DataFrame, column: str) -> DataFrame:
    """Emit each distinct non-null value of `column` once, in the micro-batch where it first appears."""
    return deduplicate_within_partitions(
        source_df.select(column).dropna()
    ).dropDuplicates()


def deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch of a partition, without a shuffle.

    Stateful operators shuffle every row, so a hot key would otherwise overload the task that holds its state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
