"""The streaming consumer on segment files the tests write one after another."""

import datetime as dt
import glob
import posixpath
import threading
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.helpers import commits_df, log_df
from tidemark.operators.commits import CommitStore
from tidemark.operators.positions import polled_bounds
from tidemark.plans import streaming_jobs
from tidemark.schemas import COORD, PARTITION_META_SCHEMA, Scope
from tidemark.session import work_path
from tidemark.streaming.consumer import ResumableConsumer
from tidemark.streaming.sinks import LinesTableSink, TextLinesSink

G = Scope("app", "/offsets", "g1")


def _segments(spark, folder, segments):
    """Writes each segment as its own file, in the given order."""
    for i, rows in enumerate(segments):
        log_df(spark, rows).coalesce(1).write.parquet(posixpath.join(folder, f"seg-{i:03d}"))
    return posixpath.join(folder, "*")


def _consumer(spark, source, work, history=None, topics=("t",), sink=None):
    store = CommitStore(spark, posixpath.join(work, "commits"), base=history)
    sink = sink or LinesTableSink(posixpath.join(work, "lines"))
    return ResumableConsumer(spark, source, store, G, list(topics), sink, work, max_files_per_trigger=1)


def _three_segments():
    # Partition 0 has a gap and a duplicated row; partition 1 is idle after the first segment.
    return [
        [("t", 0, 10), ("t", 0, 11), ("t", 1, 5), ("t", 1, 6)],
        [("t", 0, 12), ("t", 0, 12), ("t", 0, 15)],
        [("t", 0, 16), ("t", 0, 17, b"a,b\n(c)")],
    ]


def _deliveries(spark, work):
    lines = spark.read.parquet(posixpath.join(work, "lines"))
    return {(r.topic, r.partition_id, r.log_offset): r.n for r in lines.groupBy(*COORD).agg(F.count("*").alias("n")).collect()}


def test_stop_and_resume_delivers_each_record_once(spark):
    work = work_path(spark, "consumer-stop")
    source = _segments(spark, posixpath.join(work, "log"), _three_segments())
    c = _consumer(spark, source, work)
    assert c.run(stop_after_batches=1).outcome == "stopped"
    assert c.run().outcome == "finished"
    d = _deliveries(spark, work)
    assert set(d.values()) == {1}
    assert sorted(d) == [("t", 0, o) for o in (10, 11, 12, 15, 16, 17)] + [("t", 1, 5), ("t", 1, 6)]
    pos = {r.partition_id: r.next_offset for r in c.store.positions(G).collect()}
    assert pos == {0: 18, 1: 7}
    assert c.run().outcome == "finished"
    assert set(_deliveries(spark, work).values()) == {1}


def test_failure_between_output_and_commit_repeats_only_that_batch(spark):
    work = work_path(spark, "consumer-fail")
    source = _segments(spark, posixpath.join(work, "log"), _three_segments())
    c = _consumer(spark, source, work)

    def fail(committed):
        if committed == 1:
            raise RuntimeError("made up for this test")

    with pytest.raises(StreamingQueryException, match="made up for this test"):
        c.run(before_commit=fail)
    assert c.run().outcome == "finished"
    d = _deliveries(spark, work)
    assert {k for k, v in d.items() if v == 2} == {("t", 0, 12), ("t", 0, 15)}
    assert len(d) == 8


def test_ranges_include_idle_partitions_and_count_records(spark):
    work = work_path(spark, "consumer-ranges")
    source = _segments(spark, posixpath.join(work, "log"), _three_segments())
    c = _consumer(spark, source, work)
    c.run()
    r = {(row.batch_id, row.partition_id): (row.from_offset, row.until_offset, row.record_count) for row in c.batch_ranges().collect()}
    assert r[(0, 0)] == (10, 12, 2) and r[(0, 1)] == (5, 7, 2)
    assert r[(1, 0)] == (12, 16, 2) and r[(1, 1)] == (7, 7, 0)
    assert r[(2, 0)] == (16, 18, 2) and r[(2, 1)] == (7, 7, 0)


def test_resume_clamps_saved_positions(spark):
    work = work_path(spark, "consumer-clamp")
    source = _segments(spark, posixpath.join(work, "log"), _three_segments())
    history = commits_df(spark, [
        (1, "app", "/offsets", "g1", "t", 0, 15),   # valid: resume at 15
        (2, "app", "/offsets", "g1", "t", 1, 99),   # ahead: pulled back to 7
        (3, "app", "/offsets", "g2", "t", 0, 0),    # another group
    ])
    c = _consumer(spark, source, work, history)
    c.run()
    assert sorted(_deliveries(spark, work)) == [("t", 0, 15), ("t", 0, 16), ("t", 0, 17)]
    pos = {r.partition_id: r.next_offset for r in c.store.positions(G).collect()}
    assert pos == {0: 18, 1: 7}


def test_out_of_order_segment_fails(spark):
    work = work_path(spark, "consumer-order")
    segs = _three_segments()
    source = _segments(spark, posixpath.join(work, "log"), [segs[0], segs[2], segs[1]])
    c = _consumer(spark, source, work)
    with pytest.raises(StreamingQueryException, match="OutOfOrderRecord"):
        c.run()


def test_new_partition_waits_for_restart(spark):
    work = work_path(spark, "consumer-new")
    folder = posixpath.join(work, "log")
    source = _segments(spark, folder, _three_segments()[:1])
    c = _consumer(spark, source, work)
    starts = c.resolve()
    log_df(spark, [("t", 2, 40), ("t", 2, 41)]).coalesce(1).write.parquet(posixpath.join(folder, "seg-new"))
    c.run(starts)
    assert ("t", 2, 40) not in _deliveries(spark, work)
    c.run()
    d = _deliveries(spark, work)
    assert d[("t", 2, 40)] == 1 and d[("t", 2, 41)] == 1


def test_unknown_topic_refuses_to_start(spark):
    work = work_path(spark, "consumer-unknown")
    source = _segments(spark, posixpath.join(work, "log"), _three_segments()[:1])
    c = _consumer(spark, source, work, topics=("t", "missing"))
    with pytest.raises(LookupError):
        c.run()


def test_text_sink_prints_lines(spark):
    work = work_path(spark, "consumer-text")
    source = _segments(spark, posixpath.join(work, "log"), [[("t", 0, 1, b"a,b"), ("t", 0, 2, None), ("t", 0, 3, b"")]])
    c = _consumer(spark, source, work, sink=TextLinesSink(posixpath.join(work, "text")))
    c.run()
    lines = sorted(r.value for r in spark.read.text(posixpath.join(work, "text", "*", "*")).collect())
    assert lines == ["(t,)", "(t,a,b)", "(t,null)"]


def test_processing_time_batches_until_caught_up(spark):
    work = work_path(spark, "consumer-clock")
    source = _segments(spark, posixpath.join(work, "log"), _three_segments()[:2])
    store = CommitStore(spark, posixpath.join(work, "commits"))
    c = ResumableConsumer(spark, source, store, G, ["t"], LinesTableSink(posixpath.join(work, "lines")), work,
                          batch_seconds=1, max_files_per_trigger=1)
    report = c.run(available_now=False)
    assert report.outcome == "finished" and report.batches == 2
    assert sorted(_deliveries(spark, work)) == [("t", 0, o) for o in (10, 11, 12, 15)] + [("t", 1, 5), ("t", 1, 6)]


def test_stream_factory_source_with_broker_bounds(spark):
    # Any streaming DataFrame in the log schema can feed the consumer; here a file stream.
    from tidemark.sources.stream import read_log_stream

    work = work_path(spark, "consumer-factory")
    source = _segments(spark, posixpath.join(work, "log"), _three_segments())
    bounds = spark.createDataFrame([("t", 0, 10, 18), ("t", 1, 5, 7), ("t", 3, 0, 0), ("other", 0, 0, 9)],
                                   "topic string, partition_id int, earliest_offset long, latest_offset long")
    store = CommitStore(spark, posixpath.join(work, "commits"))
    c = ResumableConsumer(spark, lambda starts: read_log_stream(spark, source, 1), store, G, ["t"],
                          LinesTableSink(posixpath.join(work, "lines")), work, bounds=bounds)
    assert c.run().outcome == "finished"
    assert len(_deliveries(spark, work)) == 8
    pos = {r.partition_id: r.next_offset for r in store.positions(G).collect()}
    assert pos == {0: 18, 1: 7, 3: 0}


def test_runs_until_stopped_and_reads_files_that_arrive_later(spark):
    work = work_path(spark, "consumer-stop")
    source = _segments(spark, posixpath.join(work, "log"), _three_segments()[:1])
    store = CommitStore(spark, posixpath.join(work, "commits"))
    c = ResumableConsumer(spark, source, store, G, ["t"], LinesTableSink(posixpath.join(work, "lines")), work, batch_seconds=1)
    reports = []
    run = threading.Thread(target=lambda: reports.append(c.run(available_now=False, until_caught_up=False)))
    run.start()

    def wait_for_batches(n):
        end = time.monotonic() + 90
        while store.positions(G).count() == 0 or len(glob.glob(posixpath.join(work, "batch_ranges", "*", "*", "_SUCCESS"))) < n:
            assert time.monotonic() < end and run.is_alive()
            time.sleep(0.5)

    wait_for_batches(1)
    log_df(spark, _three_segments()[1]).coalesce(1).write.parquet(posixpath.join(work, "log", "seg-later"))
    wait_for_batches(2)
    c.stop()
    run.join(60)
    assert [r.outcome for r in reports] == ["stopped"] and reports[0].batches == 2
    assert c.run().outcome == "finished"
    assert set(_deliveries(spark, work).values()) == {1}


def test_timeout_is_reported(spark):
    work = work_path(spark, "consumer-timeout")
    source = _segments(spark, posixpath.join(work, "log"), _three_segments())
    c = _consumer(spark, source, work)
    assert c.run(available_now=False, until_caught_up=False, timeout_seconds=1).outcome == "timed_out"


def test_a_known_topic_without_records_does_not_stop_the_others(spark):
    work = work_path(spark, "consumer-empty-topic")
    source = _segments(spark, posixpath.join(work, "log"), _three_segments())
    known = spark.createDataFrame([("t",), ("empty",)], "topic string")
    store = CommitStore(spark, posixpath.join(work, "commits"))
    c = ResumableConsumer(spark, source, store, G, ["t", "empty"], LinesTableSink(posixpath.join(work, "lines")), work, known_topics=known)
    assert c.run().outcome == "finished"
    assert len(_deliveries(spark, work)) == 8


def test_two_runs_on_one_folder_deliver_each_record_once(spark, data_dir):
    out = work_path(spark, "two-runs")
    folder = posixpath.join(data_dir, "sf0.001")
    assert streaming_jobs.resume_consume(spark, folder, out, bounded=True).count() > 0
    assert streaming_jobs.resume_consume(spark, folder, out, bounded=True).count() == 0
    assert set(_deliveries(spark, out).values()) == {1}


def test_an_old_poll_does_not_move_a_group_back(spark):
    at = lambda minute: dt.datetime(2026, 11, 2, 0, minute)
    meta = spark.createDataFrame([("t", p, at(5), 1, [1], [1], 0, 50) for p in (0, 1, 2)], PARTITION_META_SCHEMA)
    # Commit 9 is written after the poll, commit 3 before it.
    commits = commits_df(spark, [(9, "app", "/offsets", "g1", "t", 0, 70), (3, "app", "/offsets", "g1", "t", 1, 70)])
    got = {r.partition_id: r.latest_offset for r in polled_bounds(meta, commits, G).collect()}
    assert got == {0: 70, 1: 50, 2: 50}
