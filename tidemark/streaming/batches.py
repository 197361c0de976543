"""Running an action on every processing-time micro-batch of the log stream."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.stream import read_log_stream
from tidemark.streaming.runs import StopRequest, await_end


class _Ended(RuntimeError):
    """Keeps a batch from starting once the run is over."""


def run_micro_batches(
    spark: SparkSession,
    source: str,
    action: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    batch_seconds: int = 5,
    max_files_per_trigger: int | None = None,
    stop: StopRequest | None = None,
    timeout_seconds: float | None = None,
) -> int:
    """Streams ``source`` with a ``batch_seconds`` processing-time trigger and calls
    ``action(batch, batch_id)`` per batch.

    Without ``stop`` the run ends once everything the source held is processed; with
    it, files that arrive later are read too, until the request is made.  Either way the
    current batch is finished first, also after ``timeout_seconds``.  Returns the number of
    batches that ran.
    """
    ran, closed, in_batch = [0], threading.Event(), threading.Lock()

    def counted(batch: DataFrame, batch_id: int) -> None:
        with in_batch:
            if closed.is_set():
                raise _Ended
            action(batch, batch_id)
            ran[0] += 1

    query = (
        read_log_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(counted)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{batch_seconds} seconds")
        .start()
    )
    try:
        await_end(query, stop or StopRequest(), until_caught_up=stop is None, timeout_seconds=timeout_seconds)
        with in_batch:
            closed.set()
    except StreamingQueryException as e:
        if _Ended.__name__ not in str(e):
            raise
    finally:
        query.stop()
    return ran[0]
