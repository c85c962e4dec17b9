"""Micro-batch execution of checkpointed streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gustline.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming query with a given checkpoint location and trigger.

    Attributes:
        checkpoint: The checkpoint directory, on shared storage. It is tied to the stream's output
            tables: a later run with the same directory resumes where this one stopped.
        interval: The processing-time trigger interval, such as '1 minute'. If set, the query runs
            until stopped. Otherwise it processes all available data and terminates.
    """

    checkpoint: str
    interval: str | None = None

    def run(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Call `write_batch` with each micro-batch and its ID. Failed batches replay on restart.

        Args:
            output_mode: 'update' or 'complete' for aggregations. In these modes each batch is
                materialized and read back in the caller's session, because Spark disables adaptive
                query execution in the streaming session.
        """

        @scratch_scope()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            write_batch(
                (
                    batch_df
                    if output_mode == "append"
                    else materialize(batch_df, stream_df.sparkSession)
                ),
                batch_id,
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            process_batch
        )
        query = writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def read_parquet_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory as a stream. Schema inference needs at least one existing file."""
    schema = spark.read.parquet(path, recursiveFileLookup=True).schema
    # By default, Spark skips files that are more than a week older than the newest one.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path, recursiveFileLookup=True)
