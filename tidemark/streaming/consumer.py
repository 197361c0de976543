"""The resumable consumer on Structured Streaming.

Flow of one run:

1. Look up which offsets each segment file holds.  An index keeps this, so only
   files that are new since the last run are read for it, and only their keys.
2. Resolve each live subscribed partition's start from the commit store
   (newest commit, clamped into the log's bounds) and snapshot it, so
   later commits cannot feed back.
3. Commit the starts once, so idle partitions and repaired expired or ahead
   positions are saved even if no batch ever arrives.
4. Stream the list of segment files in micro-batches and open those that reach past
   their partition's start, also if old files are many.
5. Per batch: fix each partition's ``[from, until)`` range and distinct
   record count; write the output; only then commit every range's ``until``,
   idle ones too.

A segment may be exported again while the consumer runs.  Records below a partition's
running position are looked up in the files this run has read: copies are skipped, and a
record that was in none of them stops the run, since its place has been passed.

The commit store is the only authority on progress: every run uses a new
stream checkpoint, so a restart resumes from the newest commits and a crash
between output and commit repeats that batch (at-least-once).
"""

from __future__ import annotations

import logging
import posixpath
import threading
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.commits import CommitStore
from tidemark.operators.growing import path_exists
from tidemark.operators.joins import DEFAULT_BROADCAST_ROWS, snapshot
from tidemark.operators.positions import check_topics, resolve_starts
from tidemark.operators.records import dedupe_log, from_starts, with_places
from tidemark.schemas import COORD, KEY, Scope
from tidemark.sources.segments import SegmentIndex, entry_bounds, files_in_reach, read_files
from tidemark.sources.stream import read_file_stream
from tidemark.streaming.runs import StopRequest, await_end

Sink = Callable[[DataFrame, str, int], None]

log = logging.getLogger(__name__)


class OutOfOrderRecord(RuntimeError):
    """A record that was never read arrived below its partition's running position."""


class _StopAfterCommit(RuntimeError):
    """Ends a run cleanly before the next batch does any work."""


@dataclass
class RunReport:
    run_id: str
    batches: int
    outcome: str  # "finished", "stopped" or "timed_out"


@dataclass
class _Run:
    """What a run carries from batch to batch."""

    run_id: str
    positions: DataFrame  # start_offset and position of each partition
    partitions: int
    past_starts: Column
    files: DataFrame | None  # known files and whether they hold unread records
    before_commit: Callable[[int], None] | None
    batches: int = 0
    closed: threading.Event = field(default_factory=threading.Event)


class ResumableConsumer:
    """At-least-once consumer of a log for one scope and subscription.

    ``source`` is the folder (or file) of log segments, or a
    function that takes the resolved starts and returns a streaming DataFrame in
    the log schema (for example :func:`tidemark.sources.kafka.read_kafka_stream`);
    such a source needs ``bounds`` (the brokers' bounds), since it cannot be
    scanned in batch; ``topics`` names the subscribed topics, or is None for all that hold
    records; ``known_topics`` (a column ``topic``) names topics that exist
    even if they hold no records yet;
    ``store`` holds the commits; ``sink`` receives each batch's records;
    ``work`` is a folder in shared storage for stream checkpoints, the
    per-batch range log and the index of segment files, which the group keeps between runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | Callable[[DataFrame], DataFrame],
        store: CommitStore,
        scope: Scope,
        topics: Sequence[str] | None,
        sink: Sink,
        work: str,
        *,
        batch_seconds: int = 5,
        max_files_per_trigger: int | None = None,
        bounds: DataFrame | None = None,
        known_topics: DataFrame | None = None,
        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
        cache_batches: bool = False,
    ):
        if topics is not None and not topics:
            raise ValueError("the topic list is empty")
        if callable(source) and bounds is None:
            raise ValueError("a stream-factory source needs explicit bounds")
        self.spark = spark
        self.source = source
        self.store = store
        self.scope = scope
        self.topics = None if topics is None else list(dict.fromkeys(topics))
        self.sink = sink
        self.work = work
        self.batch_seconds = batch_seconds
        self.max_files_per_trigger = max_files_per_trigger
        self.bounds = bounds
        self.known_topics = known_topics
        self.max_broadcast_rows = max_broadcast_rows
        self.cache_batches = cache_batches
        self.batch_log = posixpath.join(work, "batch_ranges")
        self.index = None if callable(source) else SegmentIndex(spark, source, posixpath.join(work, "segment_index"))
        self.stop_request = StopRequest()
        self._entries: DataFrame | None = None
        self._batch = threading.Lock()

    def stop(self) -> None:
        """Ask a running :meth:`run` to end after the current batch's commit.

        Safe to call from another thread or a signal handler."""
        self.stop_request.make()

    # -- start positions ---------------------------------------------------

    def resolve(self) -> DataFrame:
        """Start positions as a snapshot; raises when a subscribed topic is unknown."""
        if self.index is not None:
            self._entries = self.index.refresh()
        b = self.bounds if self.bounds is not None else entry_bounds(self._entries)
        if self.topics is not None:
            b = b.where(F.col("topic").isin(self.topics))
        starts = snapshot(resolve_starts(b, self.store.positions(self.scope, self.topics)))
        if self.topics is not None:
            check_topics(starts, self.topics, self.known_topics)
        return starts

    # -- running -----------------------------------------------------------

    def run(
        self,
        starts: DataFrame | None = None,
        *,
        available_now: bool = True,
        until_caught_up: bool = True,
        stop_after_batches: int | None = None,
        before_commit: Callable[[int], None] | None = None,
        timeout_seconds: float | None = None,
    ) -> RunReport:
        """One run: resolve (unless :meth:`resolve`'s ``starts`` are given), commit the starts, stream.

        ``available_now`` processes what the source holds at start in rate-limited
        batches and stops; otherwise batches fire every ``batch_seconds``, until
        the stream has caught up with its source (``until_caught_up``) or until
        :meth:`stop` is called.  A run that is still going after ``timeout_seconds``
        ends after its current batch and reports ``timed_out``.  ``stop_after_batches`` ends the run
        cleanly after that many committed batches.  ``before_commit`` is called with the
        number of batches committed so far, between a batch's output and its commit; if
        it raises, the run fails and the next one repeats the batch.
        """
        run_id = "r" + uuid.uuid4().hex[:12]
        self.stop_request.clear()
        starts = starts if starts is not None else self.resolve()
        log.info("run %s of %s on %s: resolved starts, committing them", run_id, self.scope, self.topics or "all topics")
        n_starts = starts.count()
        self.store.append_positions(self.scope, starts, offset_col="start_offset", row_count=n_starts)
        positions = starts.select(*KEY, "start_offset", F.col("start_offset").alias("position"))
        known = None if self._entries is None else snapshot(files_in_reach(self._entries, starts, "start_offset"), "segment-files")
        state = _Run(run_id, positions, n_starts, from_starts(starts, "start_offset"), known, before_commit)

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            with self._batch:
                if state.closed.is_set() or (stop_after_batches is not None and state.batches >= stop_after_batches):
                    raise _StopAfterCommit(f"stopped after {state.batches} batches")
                records = batch if known is None else self._open_unread(batch, state)
                if records is not None:
                    self._process(records, batch_id, state)

        if callable(self.source):
            stream = self.source(starts).where(state.past_starts)
        else:
            stream = read_file_stream(self.spark, self.source, self.max_files_per_trigger)
        writer = (
            stream.writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", posixpath.join(self.work, f"stream-checkpoint-{run_id}"))
            .queryName(f"consumer-{self.scope.group_id}-{run_id}")
        )
        writer = (
            writer.trigger(availableNow=True)
            if available_now
            else writer.trigger(processingTime=f"{self.batch_seconds} seconds")
        )
        query = writer.start()
        try:
            outcome = await_end(query, self.stop_request, until_caught_up and not available_now, timeout_seconds)
            if outcome != "finished":
                with self._batch:  # held from a batch's start to its commit
                    state.closed.set()
        except StreamingQueryException as e:
            text = str(e)
            if "_StopAfterCommit" in text:
                return RunReport(run_id, state.batches, "stopped")
            raise
        finally:
            if query.isActive:
                query.stop()
        return RunReport(run_id, state.batches, outcome)

    def _open_unread(self, files: DataFrame, state: _Run) -> DataFrame | None:
        """The subscribed rows of a batch's files, without those that end before every start."""
        unread = files.join(state.files, "file", "left").where("needed is null or needed").select("file")
        names = sorted(r.file for r in unread.collect())
        if not names:
            return None
        return with_places(read_files(self.spark, self.source, names)).where(state.past_starts)

    def _process(self, batch: DataFrame, batch_id: int, state: _Run) -> None:
        began = time.perf_counter()
        side = F.broadcast(state.positions) if state.partitions <= self.max_broadcast_rows else state.positions
        batch = batch.join(side, KEY).where("log_offset >= start_offset")
        # By default two passes over the batch's input instead of caching it: the
        # ranges need only the key columns, and only the output pass reads payloads.
        if self.cache_batches:
            batch = batch.persist()
        try:
            self._process_batch(batch, batch_id, state, began)
        finally:
            if self.cache_batches:
                batch.unpersist()

    def _process_batch(self, batch: DataFrame, batch_id: int, state: _Run, began: float) -> None:
        has_files = "_file" in batch.columns
        new = F.col("log_offset") >= F.col("position")
        agg = batch.groupBy(*KEY).agg(
            (F.max("log_offset") + F.lit(1)).alias("_end"),
            F.count_distinct(F.when(new, F.col("log_offset"))).alias("_n"),
            F.count_if(new).alias("_rows"),
            F.count_if(~new).alias("_behind"),
            (F.collect_set("_file") if has_files else F.array().cast("array<string>")).alias("_files"),
        )
        # The batch's ranges are written once, as its entry in the batch log,
        # and read back as a snapshot for the guard, the commit and the next batch.
        entry = posixpath.join(self.batch_log, f"run_id={state.run_id}", f"batch_id={batch_id}")
        table = state.positions.join(agg, KEY, "left").select(
            *KEY,
            "start_offset",
            F.col("position").alias("from_offset"),
            F.greatest("_end", "position").alias("until_offset"),
            F.coalesce("_n", F.lit(0)).cast("long").alias("record_count"),
            F.coalesce("_rows", F.lit(0)).cast("long").alias("rows"),
            F.coalesce("_behind", F.lit(0)).cast("long").alias("rows_behind"),
            F.col("_files").alias("files"),
            F.current_timestamp().alias("logged_at"),
        )
        table.write.mode("overwrite").parquet(entry)
        ranges = self.spark.read.schema(table.schema).parquet(entry)
        total, rows, behind = ranges.agg(
            F.coalesce(F.sum("record_count"), F.lit(0)),
            F.coalesce(F.sum("rows"), F.lit(0)),
            F.coalesce(F.sum("rows_behind"), F.lit(0)),
        ).first()
        if behind:
            late = self._never_read(batch.where(~new).select(*COORD).distinct(), batch_id, state) if has_files else batch.where(~new)
            example = late.select(*COORD).first()
            if example is not None:
                raise OutOfOrderRecord(f"batch {batch_id} holds records that were never read below the running position, such as {tuple(example)}")
            log.info("run %s batch %d: skipping %d rows that were exported again", state.run_id, batch_id, behind)
        if total > 0:
            batch = batch.where(new).drop("start_offset", "position")
            if rows > total:
                # Only files hold copies; other sources have no places to tell them apart by.
                batch = dedupe_log(batch) if has_files else batch.dropDuplicates(COORD)
            self.sink(batch.drop("_file", "_row"), state.run_id, batch_id)
        if state.before_commit is not None:
            state.before_commit(state.batches)
        log.info(
            "run %s batch %d: %d records (%d rows) over %d partitions; committing ranges from %s",
            state.run_id, batch_id, total, rows, state.partitions, entry,
        )
        self.store.append_positions(self.scope, ranges, offset_col="until_offset", row_count=state.partitions)
        state.positions = ranges.select(*KEY, "start_offset", F.col("until_offset").alias("position"))
        state.batches += 1
        log.info("run %s batch %d committed in %.2f s", state.run_id, batch_id, time.perf_counter() - began)

    def _never_read(self, behind: DataFrame, batch_id: int, state: _Run) -> DataFrame:
        """The coordinates of ``behind`` that no earlier batch of this run held.

        Only the files that earlier batches read around these offsets are looked into.  Where
        such a file is gone by now, what lay in its batch's range counts as read.
        """
        behind = snapshot(behind, "behind")
        spans = behind.groupBy(*KEY).agg(F.min("log_offset").alias("_low"), F.max("log_offset").alias("_high"))
        earlier = self.batch_ranges().where((F.col("run_id") == state.run_id) & (F.col("batch_id") < batch_id))
        read = snapshot(
            earlier.join(spans, KEY).where("_low < until_offset and _high >= from_offset")
            .select(*KEY, "from_offset", "until_offset", F.explode("files").alias("file")), "read-before")
        names = [r.file for r in read.select("file").distinct().collect()]
        kept = [n for n in names if path_exists(self.spark, n)]
        if kept:
            behind = behind.join(read_files(self.spark, self.source, kept).select(*COORD), COORD, "left_anti")
        gone = read.where(~F.col("file").isin(kept)).drop("file").distinct()
        return behind.join(gone, [*(behind[k] == gone[k] for k in KEY), F.expr("log_offset >= from_offset and log_offset < until_offset")], "left_anti")

    def batch_ranges(self) -> DataFrame:
        """Every batch's ranges as logged before its commit, with ``run_id``,
        ``batch_id``, distinct ``record_count``, ``rows`` (copies included), ``rows_behind``
        (exported again and skipped), the ``files`` read and
        ``logged_at``, the time the batch's ranges were fixed."""
        return self.spark.read.parquet(self.batch_log)
