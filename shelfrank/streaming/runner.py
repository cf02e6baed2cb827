"""Run streaming queries that write to tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfrank.sources.store import Store
from shelfrank.staging import RollingStage, staging_scope

BatchHandler = Callable[[DataFrame, str], object]


def run_stream(
    stream_df: DataFrame,
    name: str,
    target_store: Store,
    handler: BatchHandler,
    poll_seconds: int | None,
) -> None:
    """Call ``handler`` with each micro-batch of new or updated rows and a label that is stable across replays.

    The checkpoint is stored with the tables so that they share a lifecycle. Each batch is staged first.
    This commits the streaming state even if the handler skips a replay, and lets the handler read the batch
    repeatedly with adaptive query execution, which Spark disables inside a stateful stream.
    """
    spark = stream_df.sparkSession
    checkpoint_dir = target_store.folder / "_progress" / name

    def process_batch(batch: DataFrame, batch_id: int | str) -> None:
        with staging_scope(spark):
            handler(RollingStage(spark).advance(batch), f"{name}_{batch_id}")

    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", str(checkpoint_dir))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not (checkpoint_dir / "offsets").names():
        # No files have arrived yet. Process an empty batch to initialize the table schemas.
        process_batch(spark.createDataFrame([], stream_df.schema), "empty")
