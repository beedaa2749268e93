"""Runner for streaming queries that write to merged tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

FILES_PER_BATCH = 1_000


def run_stream(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    follow: bool,
) -> None:
    """Call `process_batch` with each micro-batch's new or updated rows and its batch ID.

    A restart replays the in-flight batch from the previous state, so `process_batch` must be
    idempotent. Upserts of current values and `MergedTable.accumulate` both are.
    """
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    if not follow:
        writer = writer.trigger(availableNow=True)
    query = writer.foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
