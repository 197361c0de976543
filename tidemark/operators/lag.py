"""Consumer lag and the health of saved positions, across every scope.

All of these start from two small aggregates -- live bounds from the log
and current positions from the store -- joined on the partition key.  Only
the exact record counts touch the log's offsets again, through prefix
counts, so many scopes on one partition do not repeat its records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.audits import distinct_coordinates
from tidemark.operators.joins import DEFAULT_BROADCAST_ROWS, snapshot
from tidemark.operators.bounds import log_bounds
from tidemark.operators.ordered import DEFAULT_BLOCK, count_below
from tidemark.operators.positions import scoped_stored_on_live, stored_positions
from tidemark.schemas import KEY, SCOPE, STORE_KEY


def consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Every stored key on a live partition: stored, start and latest offsets, and
    ``lag = latest - start``."""
    s = scoped_stored_on_live(commits, log_bounds(log))
    return s.select(
        *STORE_KEY,
        "stored_offset",
        "start_offset",
        "latest_offset",
        (F.col("latest_offset") - F.col("start_offset")).alias("lag"),
    )


def topic_lag_summary(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Per scope and topic: stored keys on live partitions, total and largest lag."""
    return (
        consumer_lag(log, commits)
        .groupBy(*SCOPE, "topic")
        .agg(
            F.count(F.lit(1)).alias("partitions"),
            F.sum("lag").cast("long").alias("total_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def retention_loss(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Stored positions below the earliest retained offset, and offsets a resume skips."""
    s = scoped_stored_on_live(commits, log_bounds(log))
    return s.where(F.col("stored_offset") < F.col("earliest_offset")).select(
        *STORE_KEY,
        "stored_offset",
        "earliest_offset",
        (F.col("earliest_offset") - F.col("stored_offset")).alias("skipped_offsets"),
    )


def ahead_positions(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Stored positions past the end of the log, which a resume pulls back."""
    s = scoped_stored_on_live(commits, log_bounds(log))
    return s.where(F.col("stored_offset") > F.col("latest_offset")).select(
        *STORE_KEY,
        "stored_offset",
        "latest_offset",
        (F.col("stored_offset") - F.col("latest_offset")).alias("ahead_by"),
    )


def orphan_positions(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Stored positions whose partition holds no records (a resume drops them)."""
    live = log.select(*KEY).distinct()
    return (
        stored_positions(commits)
        .join(live, KEY, "left_anti")
        .select(*STORE_KEY, "next_offset")
    )


def top_lagging(log: DataFrame, commits: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stored keys that would resume furthest behind, ranked 1..n.

    A top-k: each task keeps its best ``n`` before the final merge.
    """
    lag = consumer_lag(log, commits)
    order = [F.col("lag").desc(), *[F.col(c).asc() for c in STORE_KEY]]
    top = lag.orderBy(*order).limit(n)
    # At most n rows remain, so the ranking window is tiny.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), *STORE_KEY, "lag"
    )


def backlog_record_counts(log: DataFrame, commits: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Exact records each stored key would still read, beside ``pending = latest - start``.

    ``records = total(partition) - below(start)`` from prefix counts over the
    partition's distinct offsets.
    """
    # Written once, as bounds, totals and prefix counts all need them.
    offsets = snapshot(distinct_coordinates(log), "offsets")
    starts = scoped_stored_on_live(commits, log_bounds(offsets))
    totals = offsets.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_total"))
    ranks = count_below(
        offsets, starts.select(*KEY, F.col("start_offset").alias("point")), block_size=block_size
    )
    return (
        starts.join(ranks.withColumnRenamed("point", "start_offset"), [*KEY, "start_offset"])
        .join(totals, KEY)
        .select(
            *STORE_KEY,
            (F.col("latest_offset") - F.col("start_offset")).alias("pending"),
            (F.col("_total") - F.col("below")).cast("long").alias("records"),
        )
    )


def approx_backlog_records(
    log: DataFrame, commits: DataFrame, segment_counts: DataFrame | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Unread records per scope, for lag dashboards over very large logs.

    Built on a per-segment summary (``segment_counts``, the shape of
    :func:`tidemark.operators.audits.segment_ranges`; pass a maintained one so
    the log is not summarized again): segments wholly at or past a key's start
    contribute their record counts, and only the one segment that straddles
    the start is read, for its records at or past the start.  Segments are
    immutable, so a kept summary makes the estimate cost one pass over the
    straddling segments.  Segments missing from the summary are added from the log.
    """
    from tidemark.operators.audits import segment_ranges

    columns = [*KEY, "segment_base", "first_offset", "until_offset", "record_count"]
    if segment_counts is None:
        seg = segment_ranges(log).select(*columns)
    else:
        # Segments written since the summary was made are counted from the log.
        later = log.join(segment_counts.select(*KEY, "segment_base"), [*KEY, "segment_base"], "left_anti")
        seg = segment_counts.select(*columns).union(segment_ranges(later).select(*columns))
    seg = snapshot(seg, "segments")
    bounds = seg.groupBy(*KEY).agg(F.min("first_offset").alias("earliest_offset"), F.max("until_offset").alias("latest_offset"))
    starts = scoped_stored_on_live(commits, bounds).select(*SCOPE, *KEY, "start_offset")
    j = starts.join(seg, KEY)
    whole = (
        j.where(F.col("first_offset") >= F.col("start_offset"))
        .groupBy(*SCOPE)
        .agg(F.sum("record_count").alias("_whole"))
    )
    straddle = snapshot(
        j.where((F.col("first_offset") < F.col("start_offset")) & (F.col("start_offset") < F.col("until_offset")))
        .select(*SCOPE, *KEY, "segment_base", "start_offset"),
        "straddling-segments",
    )
    n = straddle.limit(max_broadcast_rows + 1).count()
    side = F.broadcast(straddle) if n <= max_broadcast_rows else straddle
    partial = (
        log.select(*KEY, "segment_base", "log_offset")
        .join(side, [*KEY, "segment_base"])
        .where(F.col("log_offset") >= F.col("start_offset"))
        .select(*SCOPE, *KEY, "log_offset")
        .distinct()
        .groupBy(*SCOPE)
        .agg(F.count(F.lit(1)).alias("_part"))
    )
    scopes = starts.select(*SCOPE).distinct()
    return (
        scopes.join(whole, SCOPE, "left")
        .join(partial, SCOPE, "left")
        .select(
            *SCOPE,
            (F.coalesce("_whole", F.lit(0)) + F.coalesce("_part", F.lit(0))).cast("double").alias("backlog_estimate"),
        )
    )
