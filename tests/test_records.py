"""Jobs without a SQL statement of their result, against brute force in Python."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.helpers import log_df
from tidemark.operators.records import dedupe_log
from tidemark.plans import jobs
from tidemark.session import work_path


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def records(folder):
    """One row per coordinate, read with pyarrow."""
    t = pq.read_table(os.path.join(folder, "log_records.parquet")).to_pylist()
    out = {}
    for r in t:
        out[(r["topic"], r["partition_id"], r["log_offset"])] = r
    return out


def text(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def test_decode_records(spark, folder, records):
    got = {(r.topic, r.partition_id, r.log_offset): (r.key_text, r.value_text) for r in jobs.decode_records(spark, folder).collect()}
    assert got == {k: (text(r["record_key"]), text(r["record_value"])) for k, r in records.items()}


def test_topic_messages_is_a_multiset(spark, folder, records):
    got = Counter((r.topic, r.message) for r in jobs.topic_messages(spark, folder).collect())
    assert got == Counter((k[0], text(r["record_value"])) for k, r in records.items())


def test_emit_records_lines(spark, folder, records):
    got = {(r.partition_id, r.log_offset): r.line for r in jobs.emit_records(spark, folder).collect()}
    want = {}
    for (t, p, o), r in records.items():
        if t == "orders.v1":
            m = text(r["record_value"])
            want[(p, o)] = f"(orders.v1,{'null' if m is None else m})"
    assert got == want


def test_decode_failures(spark, folder, records):
    def bad(b):
        if b is None:
            return False
        try:
            bytes(b).decode("utf-8")
            return False
        except UnicodeDecodeError:
            return True

    want = Counter()
    keys = Counter()
    for (t, p, _), r in records.items():
        want[(t, p)] += bad(r["record_value"])
        keys[(t, p)] += bad(r["record_key"])
    want_rows = {k: (want[k], keys[k]) for k in want if want[k] or keys[k]}
    got = {(r.topic, r.partition_id): (r.bad_values, r.bad_keys) for r in jobs.decode_failures(spark, folder).collect()}
    assert got == want_rows


def test_replay_from_midpoints(spark, folder, records):
    log = jobs.Tables(spark, folder).log
    from pyspark.sql import functions as F
    from tidemark.operators.bounds import log_bounds

    b = log_bounds(log.where(F.col("topic").isin("clickstream", "payments")))
    pos = b.select("topic", "partition_id", F.floor((F.col("earliest_offset") + F.col("latest_offset")) / 2).cast("long").alias("next_offset"))
    mid = {(r.topic, r.partition_id): r.next_offset for r in pos.collect()}
    got = {(r.topic, r.partition_id, r.log_offset): r.message for r in jobs.replay_from_positions(log, pos).collect()}
    want = {k: text(r["record_value"]) for k, r in records.items() if (k[0], k[1]) in mid and k[2] >= mid[(k[0], k[1])]}
    assert got == want


def test_approx_backlog_within_one_percent(spark, folder):
    exact = {}
    for r in jobs.backlog_record_counts(spark, folder).collect():
        k = (r.namespace, r.root_path, r.group_id)
        exact[k] = exact.get(k, 0) + r.records
    approx = {(r.namespace, r.root_path, r.group_id): r.backlog_estimate for r in jobs.approx_backlog_records(spark, folder).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        if v == 0:
            assert approx[k] == 0
        else:
            assert abs(approx[k] - v) <= 0.01 * v, (k, approx[k], v)


def test_emit_records_writes_its_text_folder(spark, folder, records):
    import posixpath

    from tidemark.session import work_path

    out = work_path(spark, "emit")
    lines = [r.line for r in jobs.emit_records(spark, folder, out=out).collect()]
    written = [r.value for r in spark.read.text(posixpath.join(out, "lines")).collect()]
    # A message with line breaks prints over several physical lines.
    assert sorted(written) == sorted(part for line in lines for part in line.split("\n"))


def test_backlog_estimate_from_a_kept_summary(spark, folder):
    import posixpath

    from tidemark.session import work_path

    out = work_path(spark, "kept-summary")
    jobs.keep_segment_summary(spark, folder, out=out)
    kept = {(r.namespace, r.root_path, r.group_id): r.backlog_estimate
            for r in jobs.approx_backlog_records(spark, folder, posixpath.join(out, "segments")).collect()}
    fresh = {(r.namespace, r.root_path, r.group_id): r.backlog_estimate
             for r in jobs.approx_backlog_records(spark, folder).collect()}
    assert kept == fresh and kept


@pytest.mark.parametrize("limit", [1 << 20, 300])
def test_copies_go_without_shuffling_payloads(spark, folder, records, limit):
    log = jobs.Tables(spark, folder).log
    # Several files, so that they can fall into several groups.
    path = work_path(spark, "log-files")
    log.repartition(6).write.parquet(path)
    clean = dedupe_log(spark.read.parquet(path), max_broadcast_bytes=limit)
    got = [(r.topic, r.partition_id, r.log_offset) for r in clean.select("topic", "partition_id", "log_offset").collect()]
    assert len(got) == len(set(got)) and set(got) == set(records)
    plan = clean._jdf.queryExecution().executedPlan().toString()
    scans = [x for x in plan.split("\n") if "FileScan" in x and "record_value" in x]
    # Each file is read once: by the only scan, or by the one whose range of paths it falls into.
    assert len(scans) == 1 if limit > 300 else len(scans) > 1
    assert not [x for x in plan.split("\n") if "Exchange" in x and ("record_value" in x or "hashpartitioning" in x)]


def test_all_copies_in_one_file_take_one_scan(spark):
    rows = [("t", 0, o // 2) for o in range(2000)]
    path = work_path(spark, "one-file")
    log_df(spark, rows).coalesce(1).write.parquet(path)
    clean = dedupe_log(spark.read.parquet(path), max_broadcast_bytes=1)
    assert sorted(r.log_offset for r in clean.select("log_offset").collect()) == list(range(1000))
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert len([x for x in plan.split("\n") if "FileScan" in x and "record_value" in x]) == 1
