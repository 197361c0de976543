"""Physical plans: pruning, pushdown, broadcast joins on the record path, no Python."""

import os


from tidemark.operators.bounds import log_bounds
from tidemark.operators.joins import snapshot
from tidemark.operators.records import read_ranges
from tidemark.plans import consume
from tidemark.plans.jobs import scope_positions
from tidemark.operators.positions import resolve_starts
from tidemark.schemas import Scope
from tidemark.sources.tables import Tables


def plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_bounds_scan_reads_three_columns(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    p = plan(log_bounds(t.log))
    assert "ReadSchema: struct<topic:string,partition_id:int,log_offset:bigint>" in p
    assert "record_value" not in p


def test_record_path_broadcasts_positions_and_pushes_filters(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    topics = ["clickstream", "orders.v1"]
    starts = snapshot(resolve_starts(consume.subscribed_bounds(t.log, topics),
                                     scope_positions(t.commits, Scope("stream-core", "/kc/offsets", "click-etl"), topics)))
    batch = read_ranges(t.log, starts, from_col="start_offset", until_col=None)
    p = plan(batch)
    assert "BroadcastHashJoin" in p
    assert "SortMergeJoin" not in p
    pushed = p.split("PushedFilters:")[1].split("\n")[0]
    assert all(f"EqualTo(topic,{t})" in pushed for t in topics)
    assert "GreaterThanOrEqual(log_offset," in p
    assert "Python" not in p and "ArrowEval" not in p


def test_no_python_in_any_job_plan(spark, data_dir):
    from tidemark.plans import jobs

    folder = os.path.join(data_dir, "sf0.01")
    for name in ["decode_records", "topic_messages", "decode_failures", "offset_gaps", "consumer_lag",
                 "backlog_record_counts", "commit_interval_records", "start_offsets_spec"]:
        p = plan(getattr(jobs, name)(spark, folder))
        assert "Python" not in p and "ArrowEval" not in p, name


def test_ordered_windows_over_records_are_blocked(spark, data_dir):
    """Every window is either per (key, block) over records or per key over the
    small per-block summary, ordered by block: a hot partition never lands in a
    single window group."""
    import re

    from tidemark.plans import jobs

    folder = os.path.join(data_dir, "sf0.01")
    for name in ["offset_gaps", "commit_rewinds", "late_records", "backlog_record_counts", "commit_lag_history"]:
        lines = plan(getattr(jobs, name)(spark, folder)).splitlines()
        windows = [lines[i + 2] for i, line in enumerate(lines) if re.match(r"\(\d+\) Window", line)]
        assert windows, name
        for args in windows:
            part, order = re.search(r"\], \[([^\]]*)\], \[([^\]]*)\]$", args).groups()
            names = {c.split("#")[0].strip() for c in (part + "," + order).split(",") if c.strip()}
            assert names & {"_block", "_b"}, (name, args[-200:])


def test_topic_partitioned_log_prunes_directories(spark):
    from tests.helpers import log_df
    from tidemark.operators.records import select_topics
    from tidemark.session import work_path
    from tidemark.sources.tables import read_log

    folder = work_path(spark, "partitioned-log")
    log_df(spark, [("a", 0, 1), ("b", 0, 2), ("c", 1, 3)]).write.partitionBy("topic").parquet(folder)
    log = read_log(spark, folder)
    df = select_topics(log, ["a", "c"])
    p = plan(df)
    assert "IN (a,c)" in p.split("PartitionFilters:")[1].split("\n")[0]
    assert sorted((r.topic, r.log_offset) for r in df.collect()) == [("a", 1), ("c", 3)]
    assert log.columns[:3] == ["topic", "partition_id", "log_offset"]


def test_bounds_of_a_divided_log_come_from_footers(spark):
    from tests.helpers import log_df
    from tidemark.session import work_path
    from tidemark.sources.segments import SegmentIndex, stored_bounds

    folder = work_path(spark, "divided-log")
    log_df(spark, [("a", 0, 1), ("a", 0, 9), ("a", 1, 4), ("b", 0, 7)]).write.partitionBy("topic", "partition_id").parquet(folder)
    bounds = stored_bounds(spark, folder)
    assert "PushedAggregation: [MIN(log_offset), MAX(log_offset)]" in plan(bounds)
    assert sorted(map(tuple, bounds.collect())) == [("a", 0, 1, 10), ("a", 1, 4, 5), ("b", 0, 7, 8)]
    index = SegmentIndex(spark, folder, work_path(spark, "divided-index"))
    assert {(r.topic, r.partition_id, r.first_offset, r.last_offset) for r in index.refresh().collect()} == {("a", 0, 1, 9), ("a", 1, 4, 4), ("b", 0, 7, 7)}
    log_df(spark, [("c", 0, 1)]).write.partitionBy("topic", "partition_id").mode("append").parquet(folder)
    assert {r.topic for r in index.refresh().collect()} == {"a", "b", "c"}
