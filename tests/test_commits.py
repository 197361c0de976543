import os

from tests.helpers import commits_df, log_df
from tidemark.operators.commits import CommitStore, PositionsTable, merge_positions, positions_of, split_unfilled
from tidemark.operators.positions import offset_report, resolve_starts, scope_positions, stored_positions, winning_commits
from tidemark.operators.bounds import log_bounds
from tidemark.schemas import Scope
from tidemark.session import work_path

G1 = Scope("app", "/offsets", "g1")


def _history(spark):
    return commits_df(spark, [
        (1, "app", "/offsets", "g1", "t", 0, 30),
        (2, "app", "/offsets", "g1", "t", 0, 20),     # a rewind: newest wins
        (3, "app", "/offsets", "g1", "t", 1, 5),
        (4, "app", "/offsets", "g1", "t", 1, None),   # created, never filled
        (5, "app", "/offsets", "g2", "t", 0, 99),     # another group
        (6, "other", "/offsets", "g1", "t", 0, 77),   # another namespace
        (7, "app", "/offsets", "g1", "t", 9, 7),      # orphan partition
        (8, "app", "/offsets", "g1", "u", 0, None),   # only null commits
    ])


def test_newest_commit_wins_and_nulls_never_decide(spark):
    got = {(r.topic, r.partition_id): r.next_offset for r in scope_positions(_history(spark), G1).collect()}
    assert got == {("t", 0): 20, ("t", 1): 5, ("t", 9): 7}


def test_store_append_ids_and_scope_isolation(spark):
    store = CommitStore(spark, work_path(spark, "store"), base=_history(spark))
    before_other = sorted(store.positions(Scope("app", "/offsets", "g2")).collect())
    rows = spark.createDataFrame([("t", 0, 25), ("t", 2, 3)], "topic string, partition_id int, next_offset long")
    appended = store.append_positions(G1, rows).collect()
    assert sorted(r.commit_id for r in appended) == [9, 10]
    got = {(r.topic, r.partition_id): r.next_offset for r in store.positions(G1).collect()}
    assert got == {("t", 0): 25, ("t", 1): 5, ("t", 2): 3, ("t", 9): 7}
    assert sorted(store.positions(Scope("app", "/offsets", "g2")).collect()) == before_other
    again = store.append_positions(G1, rows.limit(1)).collect()
    assert [r.commit_id for r in again] == [11]


def test_compaction_keeps_every_position(spark):
    h = _history(spark)
    store = CommitStore(spark, None, base=h)
    compacted = store.compact(work_path(spark, "compact"))
    assert sorted(stored_positions(compacted.history()).collect()) == sorted(stored_positions(h).collect())
    assert compacted.history().count() == winning_commits(h).count() == 5


def test_unfilled_split_changes_no_position(spark):
    h = _history(spark)
    clean, bad = split_unfilled(h)
    assert sorted(r.commit_id for r in bad.collect()) == [4, 8]
    assert sorted(stored_positions(clean).collect()) == sorted(stored_positions(h).collect())


def test_positions_table_versions_and_merge(spark):
    table = PositionsTable(spark, work_path(spark, "positions"))
    current = table.write(positions_of(_history(spark)))
    updates = spark.createDataFrame(
        [("app", "/offsets", "g1", "t", 0, 40), ("app", "/offsets", "g1", "t", 5, 1)],
        "namespace string, root_path string, group_id string, topic string, partition_id int, next_offset long",
    )
    merged = table.write(merge_positions(current, updates))
    assert table.versions() == [1, 2]
    got = {(r.namespace, r.group_id, r.topic, r.partition_id): r.next_offset for r in merged.collect()}
    assert got[("app", "g1", "t", 0)] == 40 and got[("app", "g1", "t", 5)] == 1
    assert got[("app", "g2", "t", 0)] == 99 and got[("other", "g1", "t", 0)] == 77
    assert len(got) == 6


def test_report_shows_every_status(spark):
    log = log_df(spark, [("t", 0, o) for o in range(10, 30)] + [("t", 1, o) for o in range(6, 9)]
                 + [("t", 2, 3)] + [("t", 3, 4), ("t", 3, 4)])
    stored = spark.createDataFrame([("t", 0, 20), ("t", 1, 2), ("t", 2, 50), ("t", 9, 1)],
                                   "topic string, partition_id int, next_offset long")
    rep = {r.partition_id: (r.status, r.start_offset, r.pending) for r in offset_report(log_bounds(log), stored).collect()}
    assert rep == {0: ("valid", 20, 10), 1: ("expired", 6, 3), 2: ("ahead", 4, 0), 3: ("missing", 4, 1), 9: ("orphan", None, None)}
    starts = resolve_starts(log_bounds(log), stored)
    assert starts.count() == 4


def test_consumer_refuses_invalid_configs(spark, data_dir):
    import pytest

    from tidemark.plans.configs import validate_consumer_configs
    from tidemark.plans.jobs import InvalidConfig, config_settings
    from tidemark.sources.tables import Tables

    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    checked = {r.config_id: r for r in validate_consumer_configs(t.configs, t.log, t.partition_meta).collect()}
    for cid, r in checked.items():
        if r.valid:
            config_settings(t, cid, validate=True)
        else:
            with pytest.raises(InvalidConfig, match=r.reason):
                config_settings(t, cid, validate=True)


def test_resolving_is_idempotent_and_scope_isolated(spark):
    from tidemark.plans.consume import resolve

    log = log_df(spark, [("t", 0, o) for o in range(10, 30)] + [("t", 1, o) for o in range(6, 9)] + [("t", 2, 40)])
    store = CommitStore(spark, work_path(spark, "idempotent"), base=_history(spark))
    first = {(r.partition_id): r.start_offset for r in resolve(log, store, G1, ["t"]).collect()}
    assert first == {0: 20, 1: 6, 2: 40}
    store.append_positions(G1, resolve(log, store, G1, ["t"]), offset_col="start_offset")
    again = {(r.partition_id): r.start_offset for r in resolve(log, store, G1, ["t"]).collect()}
    assert again == first
    other = spark.createDataFrame([("t", 0, 12), ("t", 2, 0)], "topic string, partition_id int, next_offset long")
    store.append_positions(Scope("app", "/offsets", "g2"), other)
    store.append_positions(Scope("app", "/other", "g1"), other)
    assert {(r.partition_id): r.start_offset for r in resolve(log, store, G1, ["t"]).collect()} == first


def test_bounded_batch_with_broker_bounds_commits_empty_partitions(spark):
    from tidemark.plans.consume import consume_batch

    log = log_df(spark, [("t", 0, o) for o in range(10, 14)] + [("t", 0, 12)] + [("t", 1, 7)])
    bounds = spark.createDataFrame([("t", 0, 10, 14), ("t", 1, 7, 8), ("t", 2, 5, 5), ("u", 0, 0, 3)],
                                   "topic string, partition_id int, earliest_offset long, latest_offset long")
    work = work_path(spark, "bounded-broker")
    store = CommitStore(spark, os.path.join(work, "commits"), base=_history(spark))
    run = consume_batch(log, store, G1, ["t"], os.path.join(work, "lines"), bounds=bounds)
    got = {r.partition_id: (r.from_offset, r.until_offset, r.record_count) for r in run.ranges.collect()}
    # Saved 20 on t/0 is past the end 14 (pulled back); t/1 saved 5 is expired; t/2 is empty.
    assert got == {0: (14, 14, 0), 1: (7, 8, 1), 2: (5, 5, 0)}
    assert run.record_count == 1
    lines = [r.value for r in spark.read.text(os.path.join(work, "lines")).collect()]
    assert lines == ["(t,v7)"]
    pos = {r.partition_id: r.next_offset for r in store.positions(G1, ["t"]).collect()}
    assert pos == {0: 14, 1: 8, 2: 5, 9: 7}
    # Caught up: nothing is printed, and the positions stay.
    for known in (bounds, None):
        again = consume_batch(log, store, G1, ["t"], os.path.join(work, "idle"), bounds=known)
        assert again.record_count == 0 and {r.until_offset - r.from_offset for r in again.ranges.collect()} == {0}
    assert not os.path.exists(os.path.join(work, "idle"))
    # The log has grown since the brokers were asked.
    grown = log.union(log_df(spark, [("t", 1, 8)]))
    assert consume_batch(grown, store, G1, ["t"], os.path.join(work, "grown"), bounds=bounds).record_count == 1


def test_second_catch_up_reads_nothing(spark, data_dir):
    from tidemark.plans import jobs

    folder = os.path.join(data_dir, "sf0.01")
    out = work_path(spark, "catch-up-twice")
    first = {(r.topic, r.partition_id): r for r in jobs.consume_catch_up(spark, folder, out=out).collect()}
    second = {(r.topic, r.partition_id): r for r in jobs.consume_catch_up(spark, folder, out=out).collect()}
    assert sum(r.record_count for r in first.values()) > 0
    assert set(second) == set(first)
    for k, r in second.items():
        assert r.record_count == 0 and r.from_offset == r.until_offset == first[k].until_offset


def test_commits_append_to_a_compacted_store(spark):
    h = _history(spark)
    compacted = CommitStore(spark, None, base=h).compact(work_path(spark, "compacted"))
    top = compacted.last_commit_id()
    assert top == 7
    rows = spark.createDataFrame([("t", 0, 3)], "topic string, partition_id int, next_offset long")
    added = compacted.append_positions(G1, rows).collect()
    assert [r.commit_id for r in added] == [top + 1]
    got = {(r.topic, r.partition_id): r.next_offset for r in compacted.positions(G1).collect()}
    assert got == {("t", 0): 3, ("t", 1): 5, ("t", 9): 7}
