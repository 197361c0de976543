"""Small tables built by tests; values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tidemark.schemas import COMMIT_SCHEMA, LOG_SCHEMA

T0 = dt.datetime(2026, 11, 2, 0, 0, 0)


def log_df(spark, rows):
    """rows: (topic, partition_id, log_offset[, value[, key[, segment_base]]])"""
    out = []
    for r in rows:
        topic, pid, off = r[0], r[1], r[2]
        value = r[3] if len(r) > 3 else f"v{off}".encode()
        key = r[4] if len(r) > 4 else None
        seg = r[5] if len(r) > 5 else 0
        out.append((topic, pid, off, key, value, T0 + dt.timedelta(seconds=off % 1000), seg))
    return spark.createDataFrame(out, LOG_SCHEMA)


def commits_df(spark, rows):
    """rows: (commit_id, namespace, root_path, group_id, topic, partition_id, next_offset)"""
    return spark.createDataFrame(
        [(*r, T0 + dt.timedelta(minutes=r[0])) for r in rows], COMMIT_SCHEMA
    )
