"""Bounded consumer runs: resolve, fix the batch's ranges, output, then commit.

The ranges are fixed first from an offsets-only aggregate, and the records
are then read for exactly those ranges.  Records appended to the log in
between fall past ``until`` and wait for the next run, so a batch never
commits past what it output.  Output always precedes the commit, so a crash
between the two repeats records but never loses them (at-least-once).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.bounds import log_bounds
from tidemark.operators.commits import CommitStore
from tidemark.operators.joins import snapshot
from tidemark.operators.positions import check_topics, resolve_starts
from tidemark.operators.ranges import batch_ranges
from tidemark.operators.records import dedupe_log, read_ranges, record_lines, select_topics, with_places, write_lines
from tidemark.schemas import COORD, KEY, Scope


def subscribed_bounds(log: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Live bounds of the subscribed topics' partitions."""
    return log_bounds(select_topics(log.select(*COORD), topics))


def resolve(log: DataFrame, store: CommitStore, scope: Scope, topics: Sequence[str],
            bounds: DataFrame | None = None, known: DataFrame | None = None) -> DataFrame:
    """Start positions of ``scope`` on the live subscribed partitions, as a snapshot.

    Raises when a subscribed topic is unknown (:func:`check_topics`).
    """
    if bounds is None:
        b = subscribed_bounds(log, topics)
    else:
        b = bounds.where(F.col("topic").isin(list(topics)))
    starts = snapshot(resolve_starts(b, store.positions(scope, topics)))
    check_topics(starts, topics, known)
    return starts


def has_unread(log: DataFrame, starts: DataFrame, log_bounds_known: bool = False) -> bool:
    """Whether a record lies at or past its partition's start.

    Bounds taken from the log itself (``log_bounds_known``) answer that alone.  Those from brokers
    may be older than the log or count offsets without a record, so the log is then read up to
    the first unread record.
    """
    if log_bounds_known:
        return not starts.where("start_offset < latest_offset").isEmpty()
    return not read_ranges(log.select(*COORD), starts, from_col="start_offset", until_col=None).isEmpty()


def plan_ranges(log: DataFrame, starts: DataFrame) -> DataFrame:
    """``[from, until)`` and record count per started partition, idle ones included."""
    offsets = read_ranges(log.select(*COORD), starts, from_col="start_offset", until_col=None)
    return snapshot(batch_ranges(starts, offsets))


def read_batch(log: DataFrame, ranges: DataFrame, has_copies: bool = True) -> DataFrame:
    """The batch's records, one per coordinate."""
    return dedupe_log(read_ranges(with_places(log), ranges)) if has_copies else read_ranges(log, ranges)


@dataclass
class BatchRun:
    starts: DataFrame
    ranges: DataFrame
    record_count: int
    commits: DataFrame


def consume_batch(log: DataFrame, store: CommitStore, scope: Scope, topics: Sequence[str],
                  lines_path: str, bounds: DataFrame | None = None, known: DataFrame | None = None) -> BatchRun:
    """One bounded batch from the resolved starts to the current end.

    Writes the ``(topic,message)`` lines (skipped when the batch is empty),
    then commits every range's ``until_offset``, idle partitions included.
    A group that has caught up commits without counting anything in the log.
    """
    starts = resolve(log, store, scope, topics, bounds, known)
    ranges = plan_ranges(log, starts) if has_unread(log, starts, bounds is None) else snapshot(batch_ranges(starts, log.limit(0)))
    total, rows, n = ranges.agg(
        F.coalesce(F.sum("record_count"), F.lit(0)), F.coalesce(F.sum("rows"), F.lit(0)), F.count(F.lit(1))
    ).first()
    if total > 0:
        write_lines(record_lines(read_batch(log, ranges, rows > total)), lines_path, mode="append")
    commits = store.append_positions(scope, ranges, offset_col="until_offset", row_count=n)
    return BatchRun(starts, ranges, int(total), commits)


def ranges_columns(ranges: DataFrame) -> DataFrame:
    return ranges.select(*KEY, "from_offset", "until_offset", "record_count")
