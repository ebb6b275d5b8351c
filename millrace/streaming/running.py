"""Helpers for running streaming queries that resume from their checkpoints."""

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from millrace.workspace import Workspace

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings. By default, streams process the available data and stop.

    A micro-batch is limited to ``files_per_batch`` if set, otherwise to ``bytes_per_batch``, so a
    failure in a large backlog causes little reprocessing. If ``every`` is set, for example to
    ``"30 seconds"``, streams keep running at that trigger interval after catching up.
    """

    files_per_batch: int | None = None
    every: str | None = None
    bytes_per_batch: int = 64 * 2**30

    @property
    def file_limit(self) -> dict[str, int]:
        """The reader option that limits the micro-batch size of a file source."""
        if self.files_per_batch:
            return {"maxFilesPerTrigger": self.files_per_batch}
        return {"maxBytesPerTrigger": self.bytes_per_batch}


AVAILABLE_NOW = Pace()


def foreach_batch_writer(
    stream_df: DataFrame, handler: BatchHandler
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch and its label.

    After a failure, Spark replays the last batch with the same label, which lets a table skip it.
    The label includes the query id because batch ids restart for each new query.
    """
    return stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: handler(
            batch_df, f"{get_stream_id(batch_df)}-{batch_id}"
        )
    )


def get_stream_id(batch_df: DataFrame) -> str:
    """Return the current micro-batch's query id, which is stable for the life of its checkpoint."""
    return batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def run_streams(
    workspace: Workspace,
    writers: Mapping[str, DataStreamWriter],
    options: Pace = AVAILABLE_NOW,
) -> None:
    """Run the named streams sequentially, each from its checkpoint until it has caught up.

    List a stream that maintains a lookup table before the streams that read it. If ``options`` has
    a trigger interval, all streams then run concurrently until one stops or fails.
    """
    for name, writer in writers.items():
        writer.option("checkpointLocation", workspace.position(name))
        writer.trigger(availableNow=True).start().awaitTermination()
    if options.every is None:
        return
    queries = [
        writer.trigger(processingTime=options.every).start()
        for writer in writers.values()
    ]
    try:
        while all(query.isActive for query in queries):
            time.sleep(1)
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        query.awaitTermination()
