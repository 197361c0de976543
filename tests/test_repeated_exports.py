"""Consumers of a log whose segments are exported again, pile up or disappear."""

import glob
import os
import posixpath
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import log_df
from tidemark.operators.commits import CommitStore
from tidemark.operators.growing import GrowingTable, SecondWriter
from tidemark.schemas import Scope
from tidemark.session import work_path
from tidemark.sources import segments
from tidemark.streaming.consumer import ResumableConsumer
from tidemark.streaming.sinks import LinesTableSink

G = Scope("app", "/offsets", "g1")


def _export(spark, work, name, rows):
    log_df(spark, rows).coalesce(1).write.parquet(posixpath.join(work, "log", name))


def _consumer(spark, work, sink=None):
    return ResumableConsumer(spark, posixpath.join(work, "log", "*"), CommitStore(spark, posixpath.join(work, "commits")), G, None,
                             sink or LinesTableSink(posixpath.join(work, "lines")), work, max_files_per_trigger=1)


def _printed(spark, work):
    return sorted(r.log_offset for r in spark.read.parquet(posixpath.join(work, "lines")).collect())


def test_a_segment_exported_again_is_skipped(spark):
    work = work_path(spark, "again")
    _export(spark, work, "1", [("t", 0, 1), ("t", 0, 2)])
    _export(spark, work, "2", [("t", 0, 2), ("t", 0, 3)])
    _export(spark, work, "3", [("t", 0, 1), ("t", 0, 2)])
    c = _consumer(spark, work)
    assert c.run().batches == 3
    assert _printed(spark, work) == [1, 2, 3]
    _export(spark, work, "4", [("t", 0, 3), ("t", 0, 3), ("t", 0, 4)])
    c.run()
    assert _printed(spark, work) == [1, 2, 3, 4]


def test_a_late_record_that_was_never_read_stops_the_run(spark):
    work = work_path(spark, "late")
    _export(spark, work, "1", [("t", 0, 1), ("t", 0, 5)])
    _export(spark, work, "2", [("t", 0, 1), ("t", 0, 3), ("t", 0, 6)])
    with pytest.raises(StreamingQueryException, match="OutOfOrderRecord.*'t', 0, 3"):
        _consumer(spark, work).run()
    assert _printed(spark, work) == [1, 5]


def test_a_copy_whose_first_file_is_gone_counts_as_read(spark):
    work = work_path(spark, "gone")
    _export(spark, work, "1", [("t", 0, 1), ("t", 0, 2)])
    _export(spark, work, "2", [("t", 0, 3)])
    _export(spark, work, "3", [("t", 0, 1), ("t", 0, 4)])

    def retention(committed):
        if committed == 1:
            shutil.rmtree(posixpath.join(work, "log", "1"))

    _consumer(spark, work).run(before_commit=retention)
    assert _printed(spark, work) == [1, 2, 3, 4]


def test_a_restart_opens_only_files_with_unread_records(spark):
    work = work_path(spark, "restart")
    partitions = range(300)
    for n in range(3):
        log_df(spark, [("t", p, 10 * n + o) for p in partitions for o in range(2)]).repartition(4, "partition_id").write.parquet(posixpath.join(work, "log", str(n)))
    store = CommitStore(spark, posixpath.join(work, "commits"))
    # Every partition has read the first two exports; partition 7 still lacks one record of the second.
    store.append_positions(G, spark.createDataFrame([("t", p, 11 if p == 7 else 20) for p in partitions], "topic string, partition_id int, next_offset long"))
    opened = []

    class Sink:
        def __call__(self, records, run_id, batch_id):
            opened.append(sorted(os.path.relpath(f.removeprefix("file://"), posixpath.join(work, "log")).split("/")[0] for f in records.inputFiles() if "/log/" in f))

    c = ResumableConsumer(spark, posixpath.join(work, "log", "*"), store, G, ["t"], Sink(), work)
    c.run()
    assert opened == [["1", "2", "2", "2", "2"]]


def test_ranges_open_only_the_files_they_reach(spark):
    work = work_path(spark, "ranges")
    for n in range(4):
        rows = [("t", p, 10 * n + o) for p in range(300) for o in (0, 0, 1)]
        log_df(spark, rows).coalesce(1).write.parquet(posixpath.join(work, "log", str(n)))
    index = segments.SegmentIndex(spark, posixpath.join(work, "log", "*"), posixpath.join(work, "index"))
    ask = lambda rows: segments.read_indexed_ranges(index, spark.createDataFrame(rows, "topic string, partition_id int, from_offset long, until_offset long"))
    out = ask([("t", p, 11, 21) for p in range(299)] + [("t", 299, 5, 10), ("u", 0, 0, 99)])
    assert {os.path.basename(os.path.dirname(f)) for f in out.inputFiles() if "/log/" in f} == {"1", "2"}
    assert sorted((r.partition_id, r.log_offset) for r in out.collect()) == [(p, o) for p in range(299) for o in (11, 20)]
    assert ask([("t", 0, 90, 99)]).count() == 0


def test_an_index_reads_each_file_once(spark):
    work = work_path(spark, "index")
    _export(spark, work, "1", [("t", 0, 1), ("u", 3, 9)])
    index = segments.SegmentIndex(spark, posixpath.join(work, "log", "*"), posixpath.join(work, "index"))
    spans = lambda: sorted((r.topic, r.partition_id, r.first_offset, r.last_offset) for r in index.refresh().collect())
    assert spans() == [("t", 0, 1, 1), ("u", 3, 9, 9)]
    for part in glob.glob(posixpath.join(work, "log", "1", "*.parquet")):
        with open(part, "r+b") as f:  # made unreadable for the test: a second reading would fail
            f.write(b"0000")
            f.truncate(4)
    _export(spark, work, "2", [("t", 0, 2), ("t", 0, 7)])
    assert spans() == [("t", 0, 1, 1), ("t", 0, 2, 7), ("u", 3, 9, 9)]
    shutil.rmtree(posixpath.join(work, "log", "1"))
    assert spans() == [("t", 0, 2, 7)]


def test_a_growing_table_stays_in_few_folders(spark):
    path = work_path(spark, "growing")
    newest = lambda rows: rows.groupBy("k").agg({"v": "max"}).toDF("k", "v")
    table = GrowingTable(spark, path, "k string, v long", newest, merge_after=4)
    for n in range(14):
        table.add(spark.createDataFrame([("a", n), (f"b{n % 2}", n)], "k string, v long"), number=n + 1)
        table.add(spark.createDataFrame([("repeated", 99)], "k string, v long"), number=n + 1)
    assert {r.k: r.v for r in newest(table.read()).collect()} == {"a": 13, "b0": 12, "b1": 13}
    assert len(glob.glob(posixpath.join(path, "*", "_SUCCESS"))) <= 12
    second = GrowingTable(spark, path, "k string, v long", newest)
    second.add(spark.createDataFrame([("c", 1)], "k string, v long"))
    assert {r.k for r in table.read().collect()} == {"a", "b0", "b1", "c"}
    with pytest.raises(SecondWriter):
        table.add(spark.createDataFrame([("d", 1)], "k string, v long"))


def test_the_commit_store_keeps_one_commit_per_key(spark):
    store = CommitStore(spark, work_path(spark, "bounded-store"), merge_after=5)
    position = lambda n: spark.createDataFrame([("t", 0, n)], "topic string, partition_id int, next_offset long")
    for n in range(1, 18):
        store.append_positions(G, position(n), row_count=1)
    assert store.positions(G).first().next_offset == 17
    assert store.history().count() <= 6
    assert len(glob.glob(posixpath.join(store.path, "*", "_SUCCESS"))) <= 12
