"""tidemark: resumable processing of partitioned, offset-addressed message logs on Spark.

Find each partition's bounds, reconcile a consumer group's saved positions
with what the log still holds, read and decode records from those positions
in batch or micro-batch mode, and commit progress after each batch so a
restart continues where it stopped (at-least-once delivery).

Main entry points: :mod:`tidemark.plans.jobs` and :mod:`tidemark.plans.streaming_jobs`
(ready-to-run jobs over a folder of tables), :class:`CommitStore` (the offset
store), :class:`ResumableConsumer` (the streaming consumer) and the column
functions in :mod:`tidemark.functions`.
"""

from tidemark.operators.commits import CommitStore, PositionsTable
from tidemark.schemas import COORD, KEY, SCOPE, STORE_KEY, Scope
from tidemark.sources.tables import Tables
from tidemark.streaming.consumer import ResumableConsumer

__all__ = [
    "COORD",
    "KEY",
    "SCOPE",
    "STORE_KEY",
    "CommitStore",
    "PositionsTable",
    "ResumableConsumer",
    "Scope",
    "Tables",
]
