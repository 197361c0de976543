"""Tables kept from the log's messages: current state per key, and typed orders."""

import os
from decimal import Decimal

import pytest

from tests.compare import assert_same, duck
from tests.helpers import log_df
from tidemark.operators.orders import parse_order
from tidemark.plans import jobs, streaming_jobs
from tidemark.plans import sql as reference
from tidemark.session import work_path


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_topic_state_matches_reference_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    state = streaming_jobs.keep_topic_state(spark, folder, work_path(spark, "state"), batch_seconds=1)
    assert_same(state, duck(folder), reference.load("keep_topic_state"))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_hourly_traffic_matches_reference_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    hours = streaming_jobs.hourly_topic_traffic(spark, folder, work_path(spark, "traffic"), batch_seconds=1)
    assert_same(hours, duck(folder), reference.load("hourly_topic_traffic"))


def test_late_records_correct_reported_hours(spark):
    source, out = work_path(spark, "traffic-log"), work_path(spark, "traffic")
    run = lambda: [tuple(r)[2:] for r in streaming_jobs.hourly_topic_traffic(spark, "", out, source + "/*", batch_seconds=1).collect()]
    log_df(spark, [("t", 0, 1, b"xy"), ("t", 0, 1, b"xy"), ("t", 0, 2, None)]).coalesce(1).write.parquet(source + "/1")
    assert run() == [(2, 1, 2)]
    log_df(spark, [("t", 0, 3, b"abc")]).coalesce(1).write.parquet(source + "/2")
    assert run() == [(3, 1, 5)]


def test_a_segment_exported_again_counts_once(spark):
    source, out = work_path(spark, "traffic-log"), work_path(spark, "traffic")
    log_df(spark, [("t", 0, 1), ("t", 0, 2)]).coalesce(1).write.parquet(source + "/1")
    log_df(spark, [("t", 0, 2), ("t", 0, 3)]).coalesce(1).write.parquet(source + "/2")
    hours = streaming_jobs.hourly_topic_traffic(spark, "", out, source + "/*", max_files_per_trigger=1, batch_seconds=1)
    assert [r.record_count for r in hours.collect()] == [3]
    landed = streaming_jobs.land_exactly_once(spark, "", work_path(spark, "landed"), source + "/*", max_files_per_trigger=1)
    assert sorted(r.log_offset for r in landed.collect()) == [1, 2, 3]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_landed_table_matches_reference_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    landed = streaming_jobs.land_exactly_once(spark, folder, work_path(spark, "landing"), fail_in_batch=0)
    assert_same(landed, duck(folder), reference.load("land_exactly_once"))


def test_a_repeated_batch_lands_once_however_it_is_cut(spark):
    source, out = work_path(spark, "landing-log"), work_path(spark, "landing")
    for i in range(3):
        log_df(spark, [("t", 0, 2 * i), ("t", 0, 2 * i + 1), ("t", 1, i)]).coalesce(1).write.parquet(f"{source}/{i}")
    offsets = lambda df: sorted((r.partition_id, r.log_offset) for r in df.collect())
    want = [(0, i) for i in range(6)] + [(1, i) for i in range(3)]
    with pytest.raises(RuntimeError):
        streaming_jobs.land_exactly_once(spark, "", out + "-short", source + "/*", fail_in_batch=3)
    assert offsets(streaming_jobs.land_exactly_once(spark, "", out, source + "/*", max_files_per_trigger=1, fail_in_batch=1)) == want
    assert offsets(streaming_jobs.land_exactly_once(spark, "", out, source + "/*")) == want


def test_a_later_run_brings_the_state_up_to_date(spark):
    # Made-up records: (topic, partition, offset, value, key).
    source, out = work_path(spark, "state-log"), work_path(spark, "state")
    run = lambda: {(r.partition_id, bytes(r.record_key)): bytes(r.record_value) for r in streaming_jobs.keep_topic_state(spark, "", out, source + "/*", batch_seconds=1).collect()}
    log_df(spark, [("t", 0, 1, b"x", b"a"), ("t", 0, 2, b"", b"b"), ("t", 1, 1, b"y", b"a"), ("t", 0, 3, b"z", None)]).coalesce(1).write.parquet(source + "/1")
    assert run() == {(0, b"a"): b"x", (0, b"b"): b"", (1, b"a"): b"y"}
    log_df(spark, [("t", 0, 4, None, b"a"), ("t", 0, 5, b"w", b"A")]).coalesce(1).write.parquet(source + "/2")
    assert run() == {(0, b"A"): b"w", (0, b"b"): b"", (1, b"a"): b"y"}


ORDER = '{"order": %s, "amount": %s, "status": "new ", "currency": "EUR"}'


@pytest.mark.parametrize(
    "text, want",
    [
        (ORDER % (7, "1.5"), (7, "new ", Decimal("1.50"), "EUR")),
        (ORDER % (-(2**63), "1e2"), (-(2**63), "new ", Decimal(100), "EUR")),
        (" " + ORDER % ('1, "order": 2', 3) + "\n", (2, "new ", Decimal(3), "EUR")),
        (ORDER % (7, "1.500"), (7, "new ", Decimal("1.50"), "EUR")),
        (ORDER % (7, "1.505"), None),
        (ORDER % (7, "1e16"), None),
        (ORDER % (7, "9999999999999999.99"), (7, "new ", Decimal("9999999999999999.99"), "EUR")),
        (ORDER % (7, "NaN"), None),
        (ORDER % (7, "true"), None),
        (ORDER % ("7.0", 1), None),
        (ORDER % (2**63, 1), None),
        (ORDER % (7, 1) + "x", None),
        ('{"Order": 7, "amount": 1, "status": "", "currency": ""}', None),
        ('{"order": 7, "amount": 1, "status": null, "currency": ""}', None),
        ('{"note": %s, ' % ("9" * 5000) + (ORDER % (7, 1))[1:], (7, "new ", Decimal(1), "EUR")),
        ('{"note": 1e99999999999999999999, ' + (ORDER % (7, 1))[1:], (7, "new ", Decimal(1), "EUR")),
        (ORDER % (7, "1e999999999"), None),
        (ORDER % (7, "1e-999999999"), None),
        ("[1]", None),
        ("", None),
    ],
)
def test_parse_order(text, want):
    assert parse_order(text.encode()) == want


def test_null_message_is_unreadable():
    assert parse_order(None) is None


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_orders_and_unreadable_records_add_up(spark, data_dir, name):
    folder, out = os.path.join(data_dir, name), work_path(spark, "orders")
    orders = {(r.partition_id, r.log_offset) for r in jobs.load_order_messages(spark, folder, out=out).collect()}
    rest = {(r.partition_id, r.log_offset) for r in spark.read.parquet(out + "/unreadable").collect()}
    log = jobs.Tables(spark, folder).log.where("topic = 'orders.v1'").select("partition_id", "log_offset").distinct()
    assert orders and not orders & rest and orders | rest == {tuple(r) for r in log.collect()}
