"""Audits of the log and of the commit history.

Ordered per-key logic (previous commit, next present offset) goes through
:mod:`tidemark.operators.ordered`, so a key or partition holding a third of
all rows is still split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import is_wellformed_utf8
from tidemark.operators.joins import snapshot
from tidemark.operators.ordered import DEFAULT_BLOCK, count_below, running_max_before, with_previous
from tidemark.schemas import COORD, KEY, SCOPE, STORE_KEY


def distinct_coordinates(log: DataFrame) -> DataFrame:
    """``topic, partition_id, log_offset`` once per record (export copies collapsed)."""
    return log.select(*COORD).distinct()


def duplicate_coordinates(log: DataFrame) -> DataFrame:
    """Coordinates held by two or more rows, with the number of ``copies``."""
    return (
        log.groupBy(*COORD)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def offset_gaps(log: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Maximal runs of absent offsets between a partition's first and last offset:
    ``gap_from`` (first absent), ``gap_until`` (next present), ``missing``."""
    prev = with_previous(snapshot(distinct_coordinates(log), "offsets"), KEY, "log_offset", block_size=block_size)
    return prev.where(F.col("log_offset") - F.col("prev_log_offset") > 1).select(
        *KEY,
        (F.col("prev_log_offset") + 1).alias("gap_from"),
        F.col("log_offset").alias("gap_until"),
        (F.col("log_offset") - F.col("prev_log_offset") - 1).alias("missing"),
    )


def segment_ranges(log: DataFrame) -> DataFrame:
    """Per segment file: offset range, distinct records and producer-time range.

    Copies share their segment (a coordinate's rows are identical), so distinct
    offsets per segment count records; ``record_ts`` is not assumed ordered.
    """
    return log.groupBy(*KEY, "segment_base").agg(
        F.min("log_offset").alias("first_offset"),
        (F.max("log_offset") + 1).alias("until_offset"),
        F.count_distinct("log_offset").cast("long").alias("record_count"),
        F.min("record_ts").alias("min_ts"),
        F.max("record_ts").alias("max_ts"),
    )


def segment_overlaps(log: DataFrame) -> DataFrame:
    """Segments with records that were exported more than once: where the repeated
    stretch begins (``first_offset``) and ends (``until_offset``), how many ``records``
    it repeats and how many ``surplus_rows`` that adds to the log.  A record in
    several segments counts for the newest."""
    copied = log.groupBy(*COORD).agg(F.count(F.lit(1)).alias("n"), F.max("segment_base").alias("segment_base")).where("n > 1")
    return copied.groupBy(*KEY, "segment_base").agg(
        F.min("log_offset").alias("first_offset"),
        (F.max("log_offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("n") - 1).alias("surplus_rows"),
    )


def late_records(log: DataFrame, lateness_seconds: int = 3600, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Records whose producer time lies more than ``lateness_seconds`` behind the
    latest producer time of earlier offsets in the same partition: the records an
    event-time window with that watermark delay would drop as late.

    ``late_by_seconds`` is how far behind that high-water mark the record is.
    Records with a null ``record_ts`` are never late.  Copies count once.
    """
    recs = log.select(*COORD, "record_ts").dropDuplicates(COORD)
    marked = running_max_before(recs, KEY, "log_offset", "record_ts", "high_water_ts", block_size=block_size)
    behind = F.unix_micros("high_water_ts") - F.unix_micros("record_ts")
    return marked.where(behind > F.lit(lateness_seconds * 1_000_000)).select(
        *COORD, "record_ts", "high_water_ts", (behind / F.lit(1_000_000)).alias("late_by_seconds")
    )


def decode_failures(log: DataFrame) -> DataFrame:
    """Per partition, records whose value or key bytes are not well-formed UTF-8."""
    flagged = (
        log.select(
            *COORD,
            (~is_wellformed_utf8("record_value")).alias("bad_value"),
            (~is_wellformed_utf8("record_key")).alias("bad_key"),
        )
        .where(F.col("bad_value") | F.col("bad_key"))
        .dropDuplicates(COORD)
    )
    return flagged.groupBy(*KEY).agg(
        F.count_if("bad_value").cast("long").alias("bad_values"),
        F.count_if("bad_key").cast("long").alias("bad_keys"),
    )


def _filled_commits_with_previous(commits: DataFrame, block_size: int) -> DataFrame:
    filled = commits.where(F.col("next_offset").isNotNull())
    return with_previous(filled, STORE_KEY, "commit_id", ["next_offset"], block_size=block_size)


def commit_rewinds(commits: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Commits whose ``next_offset`` is below the key's previous filled commit."""
    p = _filled_commits_with_previous(commits, block_size)
    return p.where(F.col("next_offset") < F.col("prev_next_offset")).select(
        "commit_id",
        *STORE_KEY,
        F.col("prev_next_offset").alias("previous_offset"),
        "next_offset",
        (F.col("prev_next_offset") - F.col("next_offset")).alias("rewind"),
    )


def commit_intervals(commits: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Forward moves of each key: ``commit_id, topic, partition_id, from_offset, until_offset``."""
    p = _filled_commits_with_previous(commits, block_size)
    return p.where(F.col("next_offset") > F.col("prev_next_offset")).select(
        "commit_id",
        *KEY,
        F.col("prev_next_offset").alias("from_offset"),
        F.col("next_offset").alias("until_offset"),
    )


def count_in_ranges(
    log: DataFrame, ranges: DataFrame, id_cols: list[str], block_size: int = DEFAULT_BLOCK
) -> DataFrame:
    """Distinct records of ``[from_offset, until_offset)`` for any number of ranges
    per partition, as ``records``; ``ranges`` carries ``id_cols`` to tell them apart.

    Uses prefix counts (``below(until) - below(from)``), so the cost is one pass
    over the partitions' distinct offsets whatever the number of ranges.
    """
    # Ranges and ranks are small next to the log; materializing each once keeps
    # the later joins from re-deriving them in every branch.
    r = snapshot(ranges.select(*id_cols, *KEY, "from_offset", "until_offset"), "ranges")
    points = r.select(*KEY, F.col("from_offset").alias("point")).unionByName(
        r.select(*KEY, F.col("until_offset").alias("point"))
    )
    live = r.select(*KEY).distinct()
    offsets = distinct_coordinates(log.join(live, KEY, "left_semi"))
    ranks = snapshot(count_below(offsets, points, block_size=block_size), "ranks")
    lo = ranks.select(*KEY, F.col("point").alias("from_offset"), F.col("below").alias("_lo"))
    hi = ranks.select(*KEY, F.col("point").alias("until_offset"), F.col("below").alias("_hi"))
    return (
        r.join(lo, [*KEY, "from_offset"], "left")
        .join(hi, [*KEY, "until_offset"], "left")
        .select(
            *id_cols,
            *KEY,
            "from_offset",
            "until_offset",
            (F.coalesce("_hi", F.lit(0)) - F.coalesce("_lo", F.lit(0))).cast("long").alias("records"),
        )
    )


def commit_lag_history(
    commits: DataFrame, partition_meta: DataFrame, block_seconds: int = 3600
) -> DataFrame:
    """For each filled commit, the newest broker poll at or before ``committed_at``
    on its partition, and ``lag = log_end_offset - next_offset``.

    An as-of join without a window over a whole partition: time is cut into
    ``block_seconds`` blocks; within a block, polls and commits are ordered
    together and the latest poll is carried forward; each block starts from
    the last poll of the partition's latest earlier block, found on a small
    per-block summary.  A hot partition's commits spread over its blocks.
    """
    def blk(c: str):
        return F.floor(F.unix_micros(F.col(c)) / F.lit(block_seconds * 1_000_000))

    polls = partition_meta.select(*KEY, "snapshot_at", "log_end_offset").distinct().withColumn("_b", blk("snapshot_at"))
    c = (
        commits.where(F.col("next_offset").isNotNull())
        .select("commit_id", *KEY, "next_offset", F.col("committed_at").alias("_t"))
        .withColumn("_b", blk("_t"))
    )
    # Last poll of every block that has polls, and every block that has commits.
    poll_last = polls.groupBy(*KEY, "_b").agg(
        F.max("snapshot_at").alias("snapshot_at"),
        F.max_by("log_end_offset", "snapshot_at").alias("log_end_offset"),
    )
    blocks = poll_last.unionByName(
        c.select(*KEY, "_b").distinct().select(
            *KEY, "_b", F.lit(None).cast("timestamp").alias("snapshot_at"), F.lit(None).cast("long").alias("log_end_offset")
        )
    )
    wb = Window.partitionBy(*KEY).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried_in = (
        blocks.groupBy(*KEY, "_b")
        .agg(F.max("snapshot_at").alias("snapshot_at"), F.max_by("log_end_offset", "snapshot_at").alias("log_end_offset"))
        .select(
            *KEY,
            "_b",
            F.last("snapshot_at", ignorenulls=True).over(wb).alias("snapshot_at"),
            F.last("log_end_offset", ignorenulls=True).over(wb).alias("log_end_offset"),
        )
        .where(F.col("snapshot_at").isNotNull())
    )

    def rows(df, kind, t, commit_id, next_offset, snap, end):
        return df.select(*KEY, "_b", t.alias("_t"), F.lit(kind).alias("_kind"), commit_id.alias("commit_id"),
                         next_offset.alias("next_offset"), snap.alias("snapshot_at"), end.alias("log_end_offset"))

    none_l, none_t = F.lit(None).cast("long"), F.lit(None).cast("timestamp")
    events = (
        rows(carried_in, 0, F.col("snapshot_at"), none_l, none_l, F.col("snapshot_at"), F.col("log_end_offset"))
        .unionByName(rows(polls, 1, F.col("snapshot_at"), none_l, none_l, F.col("snapshot_at"), F.col("log_end_offset")))
        .unionByName(rows(c, 2, F.col("_t"), F.col("commit_id"), F.col("next_offset"), none_t, none_l))
    )
    # The carried-in poll, then polls, sort ahead of commits at the same instant: "at or before".
    w = (
        Window.partitionBy(*KEY, "_b")
        .orderBy("_t", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = events.select(
        "_kind",
        "commit_id",
        "next_offset",
        F.last("snapshot_at", ignorenulls=True).over(w).alias("snapshot_at"),
        F.last("log_end_offset", ignorenulls=True).over(w).alias("log_end_offset"),
    )
    return carried.where((F.col("_kind") == 2) & F.col("snapshot_at").isNotNull()).select(
        "commit_id",
        "snapshot_at",
        "log_end_offset",
        (F.col("log_end_offset") - F.col("next_offset")).alias("lag"),
    )


def group_activity(commits: DataFrame) -> DataFrame:
    """Per scope: commit rows, distinct partitions, first and last commit time and id."""
    parts = commits.select(*SCOPE, *KEY).distinct().groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("partitions")
    )
    totals = commits.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("commits"),
        F.min("committed_at").alias("first_commit_at"),
        F.max("committed_at").alias("last_commit_at"),
        F.max("commit_id").alias("last_commit_id"),
    )
    return totals.join(parts, SCOPE).select(
        *SCOPE, "commits", "partitions", "first_commit_at", "last_commit_at", "last_commit_id"
    )
