"""Helper for starting a streaming query with a ``foreachBatch`` sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from deedflow.storage.paths import child


def start_foreach_batch(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[str, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch(label, batch_df)`` for each micro-batch, resuming from the checkpoint in ``folder``.

    With a trigger ``interval`` such as ``"5 minutes"``, the query runs until stopped. Otherwise it
    processes all available data and terminates, which suits a scheduled job.
    """
    return (
        stream.writeStream.option("checkpointLocation", child(folder, "_checkpoint"))
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(f"batch_{batch_id}", batch_df)
        )
        .trigger(**{"processingTime": interval} if interval else {"availableNow": True})
        .start()
    )
