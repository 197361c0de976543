"""Blocked ordered operators equal their plain-window forms."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.ordered import count_below, with_previous


def _offsets(seed, n=400):
    rnd = random.Random(seed)
    rows = set()
    for _ in range(n):
        # One hot key holds most rows, as a skewed log would.
        key = ("hot", 0) if rnd.random() < 0.6 else (rnd.choice(["a", "b"]), rnd.randint(0, 2))
        rows.add((*key, rnd.randint(0, 300)))
    return sorted(rows)


def test_with_previous_matches_lag(spark):
    rows = _offsets(1)
    df = spark.createDataFrame(rows, "topic string, partition_id int, log_offset long").withColumn(
        "v", F.col("log_offset") * 3
    )
    w = Window.partitionBy("topic", "partition_id").orderBy("log_offset")
    want = df.select("*", F.lag("log_offset").over(w).alias("prev_log_offset"), F.lag("v").over(w).alias("prev_v"))
    for block in (1, 7, 64, 1 << 20):
        got = with_previous(df, ["topic", "partition_id"], "log_offset", ["v"], block_size=block)
        assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())


def test_count_below_matches_brute_force(spark):
    rows = _offsets(2)
    rnd = random.Random(3)
    keys = sorted({(t, p) for t, p, _ in rows}) + [("absent", 9)]
    points = sorted({(t, p, rnd.randint(-5, 320)) for t, p in keys for _ in range(12)})
    offs = spark.createDataFrame(rows, "topic string, partition_id int, log_offset long")
    pts = spark.createDataFrame(points, "topic string, partition_id int, point long")
    for block in (1, 16, 1 << 20):
        got = {(r.topic, r.partition_id, r.point): r.below for r in count_below(offs, pts, block_size=block).collect()}
        for t, p, x in points:
            want = sum(1 for tt, pp, o in rows if tt == t and pp == p and o < x)
            assert got[(t, p, x)] == want


def test_commit_lag_history_blocks_agree(spark, data_dir):
    import os

    from tests.compare import assert_same, duck
    from tidemark.operators.audits import commit_lag_history
    from tidemark.plans import sql as reference
    from tidemark.sources.tables import Tables

    folder = os.path.join(data_dir, "sf0.01")
    t = Tables(spark, folder)
    con = duck(folder)
    for block in (60, 3600, 10**9):
        assert_same(commit_lag_history(t.commits, t.partition_meta, block_seconds=block), con,
                    reference.load("commit_lag_history"))


def test_running_max_before_matches_window(spark):
    from tidemark.operators.ordered import running_max_before

    rnd = random.Random(5)
    rows = [(t, p, o, None if rnd.random() < 0.1 else rnd.randint(0, 1000)) for t, p, o in _offsets(4)]
    df = spark.createDataFrame(rows, "topic string, partition_id int, log_offset long, v long")
    w = Window.partitionBy("topic", "partition_id").orderBy("log_offset").rowsBetween(Window.unboundedPreceding, -1)
    want = sorted(df.select("*", F.max("v").over(w).alias("max_before")).collect())
    for block in (1, 9, 1 << 20):
        got = running_max_before(df, ["topic", "partition_id"], "log_offset", "v", block_size=block)
        assert sorted(got.select(*df.columns, "max_before").collect()) == want
