"""Start and stop streaming queries so that restarts cause neither data loss nor duplicates."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postlane.sources.sinks import LoadId
from postlane.sources.tables import StateTable


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger configuration for a streaming query.

    Without an ``interval``, the query stops after processing all available data. With one, such as "1 minute",
    it runs until stopped; "0 seconds" starts each micro-batch as soon as the previous one finishes.
    """

    checkpoint: str
    interval: str | None = None

    def stage(self, name: str) -> "StreamRun":
        """Return a copy with its own checkpoint subdirectory, for one stage of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def memory(self, spark: SparkSession) -> StateTable:
        """Return the table that holds state between micro-batches. It shares the checkpoint's lifecycle."""
        return StateTable(spark, f"{self.checkpoint}/memory")

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def for_each_increment(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, LoadId], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch and its load ID.

        An error stops the query. On restart, the micro-batch is replayed with the same load ID,
        which lets sinks skip writes they have already committed.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so a query with a fresh checkpoint is a new writer.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            write_batch(
                batch_df, LoadId(f"stream {query_id or self.checkpoint}", batch_id)
            )

        return self.start(
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the rest."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
