"""Run a streaming query as a scheduled job."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillcast.sources.outputs import OutputFolder


def process_new_input(
    stream_df: DataFrame,
    outputs: OutputFolder,
    name: str,
    handle_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all input that arrived since the last run with ``handle_batch``, then stop.

    The checkpoint is stored in the output folder alongside the tables it tracks. After a failure, Spark replays
    the uncommitted micro-batch with the same batch number and rows, so ``handle_batch`` must be idempotent.
    """
    query = (
        stream_df.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", outputs.location(f"{name}_progress"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
