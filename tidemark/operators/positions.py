"""Saved positions and the start-position rule.

A key of the offset store is ``(namespace, root_path, group_id, topic,
partition_id)``.  Its current position is the ``next_offset`` of its commit
with the greatest ``commit_id`` -- the newest write, not the largest offset,
so rewinds and repairs are honoured.  Commits with a null ``next_offset``
(created, never filled) never decide a position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.offsets import ORPHAN, clamp_start, clamp_status
from tidemark.operators.bounds import broker_bounds
from tidemark.schemas import KEY, SCOPE, STORE_KEY, Scope


def stored_positions(commits: DataFrame) -> DataFrame:
    """Current position of every key in every scope, with the winning commit's
    ``commit_id`` and ``committed_at``.

    One hash aggregate with map-side combine: a key holding millions of
    commits still ships one partial row per task.
    """
    return (
        commits.where(F.col("next_offset").isNotNull())
        .groupBy(*STORE_KEY)
        .agg(
            F.max_by("next_offset", "commit_id").alias("next_offset"),
            F.max("commit_id").alias("commit_id"),
            F.max_by("committed_at", "commit_id").alias("committed_at"),
        )
    )


def winning_commits(commits: DataFrame) -> DataFrame:
    """The whole commit row that decides each key's position, unchanged."""
    winners = stored_positions(commits).select("commit_id")
    return commits.join(winners, "commit_id", "left_semi")


def scope_positions(commits: DataFrame, scope: Scope, topics: Sequence[str] | None = None) -> DataFrame:
    """One group's saved positions for its subscribed topics: ``topic, partition_id, next_offset``.

    The scope and topic filters are literals, so they reach the scan.
    """
    c = commits.where(scope.predicate())
    if topics is not None:
        c = c.where(F.col("topic").isin(list(topics)))
    return stored_positions(c).select(*KEY, "next_offset")


def resolve_starts(bounds: DataFrame, stored: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clamp saved positions into live bounds.

    ``bounds``: ``topic, partition_id, earliest_offset, latest_offset`` (+ ``keep``),
    the live partitions; ``stored``: ``topic, partition_id, next_offset`` (+ ``keep``).
    Returns one row per live partition (a left join from the bounds, so new
    partitions are added and stale saved ones dropped) with ``stored_offset``,
    ``start_offset`` and ``status``.
    """
    on = [*keep, *KEY]
    s = stored.select(*on, F.col("next_offset").alias("stored_offset"))
    return bounds.join(s, on, "left").select(
        *on,
        "earliest_offset",
        "latest_offset",
        "stored_offset",
        clamp_start("stored_offset", "earliest_offset", "latest_offset").alias("start_offset"),
        clamp_status("stored_offset", "earliest_offset", "latest_offset").alias("status"),
    )


def offset_report(bounds: DataFrame, stored: DataFrame) -> DataFrame:
    """Bounds, saved and resolved positions side by side, plus saved positions
    whose partition is not live (``orphan``), and ``pending = latest - start``."""
    s = stored.select(*KEY, F.col("next_offset").alias("stored_offset"))
    j = bounds.join(s, KEY, "full")
    live = F.col("earliest_offset").isNotNull()
    start = clamp_start("stored_offset", "earliest_offset", "latest_offset")
    return j.select(
        *KEY,
        "earliest_offset",
        "latest_offset",
        "stored_offset",
        F.when(live, start).alias("start_offset"),
        F.when(live, F.col("latest_offset") - start).alias("pending"),
        F.when(live, clamp_status("stored_offset", "earliest_offset", "latest_offset"))
        .otherwise(F.lit(ORPHAN))
        .alias("status"),
    )


def scoped_stored_on_live(commits: DataFrame, bounds: DataFrame) -> DataFrame:
    """Every stored key on a live partition, any scope, with its bounds, start and status."""
    stored = stored_positions(commits).select(*STORE_KEY, F.col("next_offset").alias("stored_offset"))
    return stored.join(bounds, KEY).select(
        *SCOPE,
        *KEY,
        "stored_offset",
        "earliest_offset",
        "latest_offset",
        clamp_start("stored_offset", "earliest_offset", "latest_offset").alias("start_offset"),
        clamp_status("stored_offset", "earliest_offset", "latest_offset").alias("status"),
    )


def check_topics(starts: DataFrame, topics: Sequence[str], known: DataFrame | None = None) -> None:
    """Raise if a subscribed topic has neither a start nor a row in ``known``.

    A consumer can't be assigned a topic that doesn't exist.  One that the brokers know
    (``known``, with a column ``topic``) may be empty, and the others are read.
    """
    found = starts.select("topic")
    if known is not None:
        found = found.union(known.select("topic").where(F.col("topic").isin(list(topics))))
    found = {r.topic for r in found.distinct().collect()}
    missing = [t for t in topics if t not in found]
    if missing:
        raise LookupError(f"no partition of subscribed topics {missing}")


def polled_bounds(partition_meta: DataFrame, commits: DataFrame, scope: Scope) -> DataFrame:
    """The brokers' newest bounds, for resuming ``scope`` without reading the log.

    A position saved after the last poll shows that the log has grown since; the end is
    then at least that position, so an old poll doesn't move a group back.
    """
    saved = stored_positions(commits.where(scope.predicate())).select(*KEY, F.col("next_offset").alias("_saved"), F.col("committed_at").alias("_at"))
    end = F.when(F.col("_at") > F.col("snapshot_at"), F.greatest("log_end_offset", "_saved")).otherwise(F.col("log_end_offset"))
    return broker_bounds(partition_meta).join(saved, KEY, "left").select(
        *KEY, F.col("log_start_offset").alias("earliest_offset"), end.alias("latest_offset")
    )
