"""Start streaming queries with checkpoints stored alongside their output tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstone.session import overridden
from tillstone.sources.catalog import Schema

# On a mounted disk, the default checkpoint file manager spawns a process for every file rename.
_MOUNTED_DISK_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    schema: Schema,
    table: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume the streaming query that writes to ``table``.

    ``process_batch`` must be idempotent, because the last micro-batch may be replayed.
    With a trigger interval in ``every``, such as '5 minutes', the query keeps running. Otherwise it
    processes all available data and stops.
    """
    writer = stream_df.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with overridden(
        schema.spark,
        _MOUNTED_DISK_CHECKPOINT_CONF if schema.folder.uri.startswith("file:") else {},
    ):
        return writer.start(checkpointLocation=schema.folder.path(f"_progress/{table}"))
