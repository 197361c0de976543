"""Streaming jobs: the resumable consumer run end to end over a log source.

``source`` is the folder of log segment files the stream reads (by default
the folder's ``log_records.parquet`` itself); commits start from the
folder's commit table and are appended under ``out``, which is what a restart
resumes from: give every run of a group the same one.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.commits import CommitStore
from tidemark.operators.growing import GrowingTable, path_exists
from tidemark.operators.positions import polled_bounds
from tidemark.operators.records import newest_per_key
from tidemark.operators.silence import ACTIVITY_SCHEMA, activity, join_activity, silences
from tidemark.plans.defaults import CLICK_ETL, CLICK_ETL_TOPICS, STREAMING_CONFIG_ID
from tidemark.plans.jobs import config_batch_seconds, config_settings
from tidemark.schemas import COORD, KEY, Scope
from tidemark.sources.kafka import read_kafka_stream
from tidemark.sources.tables import Tables
from tidemark.streaming.batches import run_micro_batches
from tidemark.streaming.consumer import ResumableConsumer, RunReport
from tidemark.streaming.runs import StopRequest
from tidemark.streaming.sinks import LANDED_SCHEMA, LINES_SCHEMA, RECORDS_SCHEMA, HourlyTraffic, LandingSink, LinesTableSink, RawRecordsSink


_SCHEMAS = {
    "lines": LINES_SCHEMA,
    "records": RECORDS_SCHEMA,
    "landed": LANDED_SCHEMA,
    "segments_read": "run_id string, topic string, partition_id int, segment_base long, first_unread long, record_count long",
}


def _consumer(spark: SparkSession, t: Tables, scope: Scope, topics: Sequence[str], out: str,
              source: str | Callable[[DataFrame], DataFrame] | None, raw: bool = False, **kw) -> ResumableConsumer:
    sink_path = posixpath.join(out, "records" if raw else "lines")
    return ResumableConsumer(
        spark,
        source or t.path("log_records"),
        CommitStore(spark, posixpath.join(out, "commits"), base=t.commits),
        scope,
        topics,
        RawRecordsSink(sink_path) if raw else LinesTableSink(sink_path),
        out,
        known_topics=t.partition_meta,
        **kw,
    )


def _written(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A run's output table; empty if there was nothing to read."""
    path, empty = posixpath.join(out, name), spark.createDataFrame([], _SCHEMAS[name])
    return spark.read.schema(empty.schema).parquet(path).select(*empty.columns) if path_exists(spark, path) else empty


def _checked(report: RunReport, *expected: str) -> RunReport:
    if report.outcome not in expected:
        raise RuntimeError(f"consumer run {report.run_id} ended {report.outcome}")
    return report


def resume_consume(spark: SparkSession, tables_dir: str, out: str, config_id: int = STREAMING_CONFIG_ID,
                   source: str | None = None, max_files_per_trigger: int | None = None, bounded: bool = False,
                   until_stopped: bool = False) -> DataFrame:
    """Streams one configured app from its resolved starts to the end of the source
    in processing-time micro-batches of the config's ``batch_seconds``, printing
    every record and committing after each batch; returns the printed
    ``(topic, message)`` pairs.  ``bounded`` runs the same batches back to back
    (``availableNow``) instead of on the clock.  A later run with the same ``out`` goes
    on where this one ended.  ``until_stopped`` keeps reading files
    that arrive later and ends after the current batch's commit on SIGTERM or SIGINT."""
    t = Tables(spark, tables_dir)
    scope, topics, _ = config_settings(t, config_id, validate=True)
    seconds = config_batch_seconds(t, config_id)
    c = _consumer(spark, t, scope, topics, out, source, max_files_per_trigger=max_files_per_trigger, batch_seconds=seconds)
    report = _run_until_stopped(c) if until_stopped else _checked(c.run(available_now=bounded), "finished")
    return _printed(spark, out, report)


def _run_until_stopped(c: ResumableConsumer) -> RunReport:
    c.stop_request.on_signals()
    return _checked(c.run(available_now=False, until_caught_up=False), "stopped")


def _printed(spark: SparkSession, out: str, report: RunReport) -> DataFrame:
    return _written(spark, out, "lines").where(F.col("run_id") == report.run_id).select("topic", "message")


def resume_on_long_log(spark: SparkSession, tables_dir: str, out: str, source: str, scope: Scope = CLICK_ETL,
                       topics: Sequence[str] = CLICK_ETL_TOPICS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Resumes a group on a log that keeps months of segments and reads it to its end.

    Only segments with unread records are opened.  Returns these, with the first record read
    of each and how many there were; a second run returns none."""
    t = Tables(spark, tables_dir)
    c = _consumer(spark, t, scope, topics, out, source, max_files_per_trigger=max_files_per_trigger)
    lines, read = c.sink, posixpath.join(out, "segments_read")

    def print_and_count(records: DataFrame, run_id: str, batch_id: int) -> None:
        lines(records, run_id, batch_id)
        records.groupBy(*KEY, "segment_base").agg(F.min("log_offset").alias("first_unread"), F.count(F.lit(1)).alias("record_count")).write.mode(
            "overwrite").parquet(posixpath.join(read, f"run_id={run_id}", f"batch_id={batch_id}"))

    c.sink = print_and_count
    report = _checked(c.run(), "finished")
    return _written(spark, out, "segments_read").where(F.col("run_id") == report.run_id).groupBy(*KEY, "segment_base").agg(
        F.min("first_unread").alias("first_unread"), F.sum("record_count").alias("record_count"))


def consume_from_brokers(spark: SparkSession, tables_dir: str, out: str, config_id: int = STREAMING_CONFIG_ID,
                         source_options: dict[str, str] | None = None) -> DataFrame:
    """Consumes one configured app's topics from its own brokers until SIGTERM or SIGINT,
    printing every record and committing after each batch (needs Spark's Kafka connector).

    Saved positions are clamped into the newest broker poll.  ``source_options`` go to the
    Kafka source, such as security settings or ``maxOffsetsPerTrigger``."""
    t = Tables(spark, tables_dir)
    scope, topics, _ = config_settings(t, config_id, validate=True)
    brokers = t.configs.where(F.col("config_id") == config_id).first().brokers
    store = CommitStore(spark, posixpath.join(out, "commits"), base=t.commits)
    c = _consumer(spark, t, scope, topics, out, read_kafka_stream(spark, brokers, source_options),
                  bounds=polled_bounds(t.partition_meta, store.history(), scope), batch_seconds=config_batch_seconds(t, config_id))
    return _printed(spark, out, _run_until_stopped(c))


def consumed_positions_after_run(spark: SparkSession, tables_dir: str, out: str, config_id: int = STREAMING_CONFIG_ID,
                                 source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The group's saved positions after streaming the source to its end."""
    t = Tables(spark, tables_dir)
    scope, topics, _ = config_settings(t, config_id, validate=True)
    c = _consumer(spark, t, scope, topics, out, source, max_files_per_trigger=max_files_per_trigger)
    _checked(c.run(), "finished")
    return c.store.positions(scope).select(*KEY, "next_offset")


class _PlannedFailure(RuntimeError):
    """Raised between a batch's output and its commit, to show that nothing is lost."""


def _fail_once(c: ResumableConsumer, in_batch: int) -> None:
    """A run that fails between the output and the commit of batch ``in_batch`` (from 0)."""

    def fail(committed: int) -> None:
        if committed == in_batch:
            raise _PlannedFailure

    try:
        c.run(before_commit=fail)
    except StreamingQueryException as e:
        if _PlannedFailure.__name__ not in str(e):
            raise
    else:
        raise RuntimeError(f"the log has no batch {in_batch} that could fail")


def run_summary(spark: SparkSession, out: str, run_ids: Sequence[str]) -> DataFrame:
    """Per run (numbered 1, 2, ... in ``run_ids`` order) and partition: records
    printed and the first and last offset, from the lines table under ``out``."""
    lines = _written(spark, out, "lines")
    run_no = F.lit(None).cast("int")
    for i, rid in reversed(list(enumerate(run_ids, start=1))):
        run_no = F.when(F.col("run_id") == F.lit(rid), F.lit(i)).otherwise(run_no)
    return lines.groupBy(run_no.alias("run"), *KEY).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
    )


def _deliveries(spark: SparkSession, out: str) -> DataFrame:
    lines = _written(spark, out, "lines")
    return lines.groupBy(*COORD).agg(F.count(F.lit(1)).cast("int").alias("deliveries"))


def resume_after_stop(spark: SparkSession, tables_dir: str, out: str, config_id: int = STREAMING_CONFIG_ID,
                      source: str | None = None, max_files_per_trigger: int | None = None, stop_after_batches: int = 2) -> DataFrame:
    """Stops a run cleanly after a committed batch, restarts from the commit table,
    and counts how often each record was printed over both runs."""
    t = Tables(spark, tables_dir)
    scope, topics, _ = config_settings(t, config_id, validate=True)
    c = _consumer(spark, t, scope, topics, out, source, max_files_per_trigger=max_files_per_trigger)
    _checked(c.run(stop_after_batches=stop_after_batches), "stopped", "finished")
    _checked(c.run(), "finished")
    return _deliveries(spark, out)


def resume_after_failure(spark: SparkSession, tables_dir: str, out: str, config_id: int = STREAMING_CONFIG_ID,
                         source: str | None = None, max_files_per_trigger: int | None = None, fail_in_batch: int = 1) -> DataFrame:
    """Fails one batch between its output and its commit, restarts from the commit
    table, and counts how often each record was printed over both runs."""
    t = Tables(spark, tables_dir)
    scope, topics, _ = config_settings(t, config_id, validate=True)
    c = _consumer(spark, t, scope, topics, out, source, max_files_per_trigger=max_files_per_trigger)
    _fail_once(c, fail_in_batch)
    _checked(c.run(), "finished")
    return _deliveries(spark, out)


def stream_from_offsets(spark: SparkSession, tables_dir: str, out: str, scope: Scope = CLICK_ETL,
                        topics: Sequence[str] = CLICK_ETL_TOPICS, source: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams several topics, each live partition from its own start, bytes undecoded."""
    t = Tables(spark, tables_dir)
    c = _consumer(spark, t, scope, topics, out, source, max_files_per_trigger=max_files_per_trigger, raw=True)
    _checked(c.run(), "finished")
    return _written(spark, out, "records").select(*COORD, "record_key", "record_value")


def stream_batch_ranges(spark: SparkSession, tables_dir: str, out: str, scope: Scope = CLICK_ETL,
                        topics: Sequence[str] = CLICK_ETL_TOPICS, source: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per micro-batch, each partition's ``[from, until)`` and record count as logged
    before the batch's commit."""
    t = Tables(spark, tables_dir)
    c = _consumer(spark, t, scope, topics, out, source, max_files_per_trigger=max_files_per_trigger)
    _checked(c.run(), "finished")
    return c.batch_ranges().select("batch_id", *KEY, "from_offset", "until_offset", "record_count")


def stream_lag_per_batch(spark: SparkSession, tables_dir: str, out: str, scope: Scope = CLICK_ETL,
                         topics: Sequence[str] = CLICK_ETL_TOPICS, source: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per micro-batch and partition, the lag left after the batch's commit: how far
    its committed position trails the log end known when the run started."""
    t = Tables(spark, tables_dir)
    c = _consumer(spark, t, scope, topics, out, source, max_files_per_trigger=max_files_per_trigger)
    starts = c.resolve()
    _checked(c.run(starts), "finished")
    return c.batch_ranges().join(starts.select(*KEY, "latest_offset"), KEY).select(
        "batch_id", *KEY, "until_offset", "latest_offset",
        (F.col("latest_offset") - F.col("until_offset")).alias("lag"),
    )


def _until(until_stopped: bool) -> StopRequest | None:
    return StopRequest().on_signals() if until_stopped else None


def micro_batches(spark: SparkSession, tables_dir: str, out: str, source: str | None = None, max_files_per_trigger: int | None = None,
                  batch_seconds: int = 5, until_stopped: bool = False) -> DataFrame:
    """Runs a per-batch action on 5-second processing-time batches of the log stream
    until it has caught up, or with ``until_stopped`` until SIGTERM or SIGINT: each batch's records, partitions and offset span per
    topic are appended to a table, which is returned."""
    t = Tables(spark, tables_dir)
    stats_path = posixpath.join(out, "batch_stats")

    def record_stats(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("topic").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(*KEY).alias("partitions"),
            F.min("log_offset").alias("min_offset"),
            F.max("log_offset").alias("max_offset"),
        ).select(F.lit(batch_id).cast("long").alias("batch_id"), "*").write.mode("append").parquet(stats_path)

    run_micro_batches(
        spark,
        source or t.path("log_records"),
        record_stats,
        posixpath.join(out, "stream-checkpoint"),
        batch_seconds=batch_seconds,
        max_files_per_trigger=max_files_per_trigger,
        stop=_until(until_stopped),
    )
    return spark.read.parquet(stats_path)


def _state_table(spark: SparkSession, out: str) -> GrowingTable:
    schema = "topic string, partition_id int, record_key binary, log_offset long, record_value binary, record_ts timestamp"
    return GrowingTable(spark, posixpath.join(out, "state"), schema, newest_per_key)


def topic_state(spark: SparkSession, out: str) -> DataFrame:
    """The current message of every key, as of the last batch that :func:`keep_topic_state`
    finished under ``out``; it can be read while the stream runs."""
    return newest_per_key(_state_table(spark, out).read()).where("record_value is not null")


def keep_topic_state(spark: SparkSession, tables_dir: str, out: str, source: str | None = None,
                     max_files_per_trigger: int | None = None, batch_seconds: int = 5, until_stopped: bool = False) -> DataFrame:
    """Keeps the current message of every key, as compacted topics are meant to be read.

    Each batch adds its newest record per key to a table that merges them into one state from time
    to time; :func:`topic_state` reads it.  A later run with the
    same ``out`` reads only files that are new since.  A repeated batch is added once, and
    tombstones stay in the table, so neither repeats nor the order of the
    batches alter the state."""
    state = _state_table(spark, out)
    run_micro_batches(spark, source or Tables(spark, tables_dir).path("log_records"), lambda batch, n: state.add(newest_per_key(batch), n + 1),
                      posixpath.join(out, "stream-checkpoint"), batch_seconds=batch_seconds, max_files_per_trigger=max_files_per_trigger,
                      stop=_until(until_stopped))
    return topic_state(spark, out)


def land_exactly_once(spark: SparkSession, tables_dir: str, out: str, source: str | None = None,
                      max_files_per_trigger: int | None = None, fail_in_batch: int | None = None) -> DataFrame:
    """Streams all topics into the table ``landed`` under ``out``, divided by topic and day,
    which holds each record exactly once even when a batch is delivered again.

    A later run with the same ``out`` adds what is new.  ``fail_in_batch`` rehearses a
    failure: a first run breaks off between that batch's rows and its commit."""
    scope = Scope("landing", "/offsets", "landing")
    store = CommitStore(spark, posixpath.join(out, "commits"))
    c = ResumableConsumer(spark, source or Tables(spark, tables_dir).path("log_records"), store, scope, None,
                          LandingSink(posixpath.join(out, "landed"), store, scope), out, max_files_per_trigger=max_files_per_trigger)
    if fail_in_batch is not None:
        _fail_once(c, fail_in_batch)
    _checked(c.run(), "finished")
    return _written(spark, out, "landed")


def hourly_topic_traffic(spark: SparkSession, tables_dir: str, out: str, source: str | None = None,
                         max_files_per_trigger: int | None = None, batch_seconds: int = 5, until_stopped: bool = False) -> DataFrame:
    """Records, tombstones and payload bytes per topic and UTC hour of production.

    Every record counts once, also if its segment is exported again or its batch repeated, and
    late records correct hours that were already reported.  A later run with the same
    ``out`` reads only what is new.  ``until_stopped`` keeps the sums current until SIGTERM or SIGINT."""
    traffic = HourlyTraffic(spark, posixpath.join(out, "hours"))
    c = ResumableConsumer(spark, source or Tables(spark, tables_dir).path("log_records"), traffic, Scope("traffic", "/offsets", "traffic"), None,
                          traffic, out, batch_seconds=batch_seconds, max_files_per_trigger=max_files_per_trigger)
    if until_stopped:
        _run_until_stopped(c)
    else:
        _checked(c.run(available_now=False), "finished")
    return traffic.totals()


def silent_devices(spark: SparkSession, tables_dir: str, out: str, source: str | None = None, topic: str = "device-telemetry",
                   silent_hours: int = 24, max_files_per_trigger: int | None = None, batch_seconds: int = 5, until_stopped: bool = False) -> DataFrame:
    """Watches a topic for keys that send nothing for more than ``silent_hours`` and lists each silence, those that go on included.

    When each key was active is kept under ``out``; a late record corrects silences already
    reported, and neither the order of arrival nor the batches alter the list.
    :func:`device_silences` gives it while the stream runs."""
    pause = silent_hours * 3_600_000_000
    active = _activity_table(spark, out, pause)
    run_micro_batches(spark, source or Tables(spark, tables_dir).path("log_records"),
                      lambda batch, n: active.add(activity(batch.where(F.col("topic") == topic), pause), n + 1),
                      posixpath.join(out, "stream-checkpoint"), batch_seconds=batch_seconds, max_files_per_trigger=max_files_per_trigger,
                      stop=_until(until_stopped))
    return device_silences(spark, out, silent_hours)


def _activity_table(spark: SparkSession, out: str, pause: int) -> GrowingTable:
    return GrowingTable(spark, posixpath.join(out, "activity"), ACTIVITY_SCHEMA, lambda rows: join_activity(rows, pause))


def device_silences(spark: SparkSession, out: str, silent_hours: int = 24) -> DataFrame:
    """The silences as of the last batch that :func:`silent_devices` finished under ``out``, with the same ``silent_hours``."""
    pause = silent_hours * 3_600_000_000
    return silences(_activity_table(spark, out, pause).read(), pause)
