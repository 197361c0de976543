"""Jobs on whole topics, against plain Python or SQL over all rows."""

import datetime as dt
import json
import os
import zlib
from collections import defaultdict

import pytest

from tests.compare import assert_same, duck, rows_of
from tests.helpers import log_df
from tidemark.operators.commits import CommitStore
from tidemark.operators.messages import parked_payload, parse_profile
from tidemark.operators.positions import stored_positions
from tidemark.operators.silence import activity, join_activity, silences
from tidemark.plans import sql as reference
from tidemark.plans import streaming_jobs, topic_jobs
from tidemark.schemas import COMMIT_SCHEMA, SCOPE
from tidemark.session import work_path
from tidemark.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def topic_rows(spark, folder, topic):
    """One row per record, in partition and offset order."""
    rows = Tables(spark, folder).log.where(f"topic = '{topic}'").collect()
    return [r for _, r in sorted({(r.partition_id, r.log_offset): r for r in rows}.items())]


def as_bytes(value):
    return None if value is None else bytes(value)


def test_reprocess_reads_everything_since_and_commits(spark, folder):
    out = work_path(spark, "test-reprocess")
    ranges = topic_jobs.reprocess_since(spark, folder, out=out)
    assert assert_same(ranges, duck(folder), reference.load("reprocess_since")) > 0
    scope = topic_jobs.config_settings(Tables(spark, folder), 103)[0]
    after = CommitStore(spark, f"{out}/commits", base=Tables(spark, folder).commits).positions(scope)
    ends = {(r.topic, r.partition_id): r.until_offset for r in ranges.collect()}
    assert ends.items() <= {(r.topic, r.partition_id): r.next_offset for r in after.collect()}.items()
    # A message may hold line breaks, so there are at least as many lines as records.
    assert spark.read.text(f"{out}/lines").count() >= sum(r.record_count for r in ranges.collect())


def test_repartitioned_topic_keeps_order_and_positions(spark, folder):
    out = work_path(spark, "test-repartition")
    moves = sorted(topic_jobs.repartition_topic(spark, folder, out=out).collect())
    old = topic_rows(spark, folder, "device-telemetry")
    n = 2 * len({r.partition_id for r in old})
    assert [(m.partition_id, m.log_offset) for m in moves] == [(r.partition_id, r.log_offset) for r in old]
    new, last = defaultdict(list), {}
    for m, r in zip(moves, old):
        assert m.new_partition == (zlib.crc32(r.record_key) if r.record_key is not None else r.log_offset) % n
        assert m.new_offset > last.get((m.partition_id, m.new_partition), -1)
        last[m.partition_id, m.new_partition] = m.new_offset
        new[m.new_partition].append(m)
    assert all(sorted(m.new_offset for m in p) == list(range(len(p))) for p in new.values())

    written = {(r.old_partition, r.old_offset): r for r in spark.read.parquet(f"{out}/log_records").collect()}
    for r in old:
        w = written[r.partition_id, r.log_offset]
        assert (w.topic, as_bytes(w.record_key), as_bytes(w.record_value), w.record_ts) == (
            "device-telemetry.v2", as_bytes(r.record_key), as_bytes(r.record_value), r.record_ts)

    stored = stored_positions(Tables(spark, folder).commits.where("topic = 'device-telemetry'")).collect()
    read = defaultdict(dict)
    for r in stored:
        read[tuple(r[c] for c in SCOPE)][r.partition_id] = r.next_offset
    expected = {}
    for group, at in read.items():
        for p in range(n):
            unread = [m.new_offset for m in new[p] if m.log_offset >= at.get(m.partition_id, m.log_offset)]
            expected[(*group, p)] = min(unread, default=len(new[p]))
    commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{out}/commits/added-*").collect()
    assert {(*(r[c] for c in SCOPE), r.partition_id): r.next_offset for r in commits} == expected


def test_parked_orders_are_sent_once(spark, folder):
    out = work_path(spark, "test-redrive")
    sent = sorted(topic_jobs.redrive_dead_letters(spark, folder, out=out).collect())
    letters = topic_rows(spark, folder, "dlq.retry")
    payloads = {(r.partition_id, r.log_offset): parked_payload(r.record_value) for r in letters}
    assert [(r.partition_id, r.log_offset) for r in sent] == [place for place, found in payloads.items() if found]
    assert all(bytes(r.order_value) == payloads[r.partition_id, r.log_offset][0] for r in sent)
    others = spark.read.parquet(f"{out}/unsendable/added-*").collect()
    assert rows_of(others) == rows_of((r.partition_id, r.log_offset, r.record_value) for r in letters if not payloads[r.partition_id, r.log_offset])

    ends = {}
    for r in topic_rows(spark, folder, "orders.v1"):
        ends[r.partition_id] = r.log_offset + 1
    new, last, homes = defaultdict(list), {}, {}
    for r in sent:
        new[r.new_partition].append(r.new_offset)
        if r.record_key is not None:
            key = bytes(r.record_key)
            assert homes.setdefault(key, r.new_partition) == r.new_partition
            assert r.new_offset > last.get((r.partition_id, key), -1)
            last[r.partition_id, key] = r.new_offset
    assert all(sorted(offsets) == list(range(ends[p], ends[p] + len(offsets))) for p, offsets in new.items())
    assert topic_jobs.redrive_dead_letters(spark, folder, out=out).count() == 0


def test_redrive_that_failed_before_its_commit_sends_nothing_twice(spark, data_dir, monkeypatch):
    folder, out = os.path.join(data_dir, "sf0.001"), work_path(spark, "test-redrive-failure")

    def fail(*_, **__):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(CommitStore, "append_positions", fail)
        topic_jobs.redrive_dead_letters(spark, folder, out=out)
    assert topic_jobs.redrive_dead_letters(spark, folder, out=out).count() == 0
    places = spark.read.parquet(f"{out}/sent/added-*", f"{out}/unsendable/added-*").select("partition_id", "log_offset")
    assert places.count() == places.distinct().count() == len(topic_rows(spark, folder, "dlq.retry"))


def test_profile_history(spark, folder):
    out = work_path(spark, "test-history")
    got = topic_jobs.profile_history(spark, folder, out=out).collect()
    users, unreadable = defaultdict(list), 0
    for r in topic_rows(spark, folder, "user-profile"):
        if r.record_key is None:
            continue
        found = parse_profile(r.record_value)
        unreadable += found is None and r.record_value is not None
        if found or r.record_value is None:
            users[r.partition_id, bytes(r.record_key)].append((r.log_offset, found, r.record_ts))
    expected = []
    for user, events in users.items():
        now = None
        for offset, found, ts in events:
            if found == now:
                continue
            if now:
                expected[-1][3] = offset
            if found:
                expected.append([*user, offset, None, *found, ts])
            now = found
    assert rows_of(got) == rows_of(expected) and expected
    assert spark.read.parquet(f"{out}/unreadable").count() == unreadable


def test_silent_devices(spark, folder):
    got = streaming_jobs.silent_devices(spark, folder, work_path(spark, "test-silence"), batch_seconds=1)
    assert assert_same(got, duck(folder), reference.load("silent_devices")) > 0


def test_late_records_split_and_end_silences(spark):
    """Hours at which one device sends, in two arrivals; the pause is 24 hours."""
    hour, day = 3_600_000_000, 24 * 3_600_000_000

    def sent(*hours, key=b"a"):
        start = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
        return activity(spark.createDataFrame([(key, start + dt.timedelta(hours=h)) for h in hours], "record_key binary, record_ts timestamp"), day)

    def spans(stretches):
        start = int(dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
        rows = silences(stretches, day).selectExpr("unix_micros(silent_from)", "unix_micros(silent_until)").collect()
        return sorted([None if v is None else (v - start) // hour for v in r] for r in rows)

    first = sent(0, 24, 100, 200).union(sent(225, key=b"b"))
    assert spans(first) == [[24, 100], [100, 200], [200, None]]
    late = sent(50, 124, 148, 172, 196, 201)
    assert spans(first.union(late)) == spans(join_activity(late, day).union(first)) == [[24, 50], [50, 100]]
    assert spans(first.limit(0)) == []


@pytest.mark.parametrize("message, payload", [
    (b'{"payload": {"a": 10.50, "b": [1, {}]} , "x": 1}', b'{"a": 10.50, "b": [1, {}]}'),
    (b' {"p\\u0061yload":{ }}\n', b"{ }"),
    (b'{"payload": {"a": 1}, "payload": {"a": 2}}', b'{"a": 2}'),
    (b'{"payload": {"a": 1}, "payload": 2}', None),
    ('{"é": 1, "payload": {"ü": "\t"}}'.encode(), '{"ü": "\t"}'.encode()),
    (b'{"payload": {"a": NaN}}', None),
    (b'{"payload": {}} x', None),
    (b'{"payload": {},}', None),
    (b'[{"payload": {}}]', None),
    (b'{"payload": {"a": "\xff"}}', None),
    (b'{"x": ' + b"9" * 5000 + b', "payload": {}}', b"{}"),
    (b"", None), (b"{}", None), (b"{", None), (None, None),
])
def test_payload_is_cut_out_as_written(message, payload):
    assert parked_payload(message) == (payload and (payload,))


def test_profile_fields():
    assert parse_profile(json.dumps({"name": "Ä", "city": ""}).encode()) == ("Ä", "")
    assert parse_profile(b'{"name": "a\xff", "city": "\\ud800"}') == ("a�", "�")
    assert parse_profile(b'{"name": "a", "city": null}') is None


def test_topics_without_records(spark, tmp_path):
    log_df(spark, [("orders.v1", 0, 5)]).write.parquet(str(tmp_path / "log_records.parquet"))
    assert topic_jobs.redrive_dead_letters(spark, str(tmp_path)).count() == 0
    assert topic_jobs.profile_history(spark, str(tmp_path)).count() == 0
    with pytest.raises(LookupError):
        topic_jobs.repartition_topic(spark, str(tmp_path))
