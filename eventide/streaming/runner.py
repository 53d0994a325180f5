"""Running a stream to the end of its available input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_available(stream: DataFrame, checkpoint: str,
                  handler: Callable[[DataFrame, int], None] | None = None,
                  output_mode: str = "append") -> None:
    """Process everything available now through ``handler``, then stop.

    The checkpoint records which input has been committed, so running again
    with the same checkpoint resumes after the last finished batch: nothing is
    lost and a finished batch is not applied twice.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
