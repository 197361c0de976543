"""Explicit schemas and key column lists shared by every operator.

The data model is a partitioned, offset-addressed message log plus an
append-only table of saved consumer positions.  A position is always the
*next* offset to read, so ranges are half-open ``[from, until)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Identity of a log partition.
KEY = ["topic", "partition_id"]
# Identity of one record in the log.
COORD = ["topic", "partition_id", "log_offset"]
# Isolation scope of a consumer group's saved positions.
SCOPE = ["namespace", "root_path", "group_id"]
# Identity of one saved position.
STORE_KEY = SCOPE + KEY

LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition_id", T.IntegerType(), False),
        T.StructField("log_offset", T.LongType(), False),
        T.StructField("record_key", T.BinaryType(), True),
        T.StructField("record_value", T.BinaryType(), True),
        T.StructField("record_ts", T.TimestampType(), True),
        T.StructField("segment_base", T.LongType(), False),
    ]
)

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("commit_id", T.LongType(), False),
        T.StructField("namespace", T.StringType(), False),
        T.StructField("root_path", T.StringType(), False),
        T.StructField("group_id", T.StringType(), False),
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition_id", T.IntegerType(), False),
        T.StructField("next_offset", T.LongType(), True),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)

PARTITION_META_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition_id", T.IntegerType(), False),
        T.StructField("snapshot_at", T.TimestampType(), False),
        T.StructField("leader_id", T.IntegerType(), True),
        T.StructField("replicas", T.ArrayType(T.IntegerType()), False),
        T.StructField("isr", T.ArrayType(T.IntegerType()), False),
        T.StructField("log_start_offset", T.LongType(), False),
        T.StructField("log_end_offset", T.LongType(), False),
    ]
)

CONSUMER_CONFIG_SCHEMA = T.StructType(
    [
        T.StructField("config_id", T.LongType(), False),
        T.StructField("app_name", T.StringType(), False),
        T.StructField("namespace", T.StringType(), False),
        T.StructField("root_path", T.StringType(), False),
        T.StructField("group_id", T.StringType(), False),
        T.StructField("topics", T.StringType(), True),
        T.StructField("reset_policy", T.StringType(), True),
        T.StructField("brokers", T.StringType(), False),
        T.StructField("batch_seconds", T.IntegerType(), False),
    ]
)

POSITIONS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition_id", T.IntegerType(), False),
        T.StructField("next_offset", T.LongType(), True),
    ]
)

RANGES_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition_id", T.IntegerType(), False),
        T.StructField("from_offset", T.LongType(), False),
        T.StructField("until_offset", T.LongType(), False),
        T.StructField("record_count", T.LongType(), False),
    ]
)


@dataclass(frozen=True)
class Scope:
    """Where a consumer group's positions live: namespace, root path and group."""

    namespace: str
    root_path: str
    group_id: str

    def predicate(self, prefix: str = ""):
        from pyspark.sql import functions as F

        return (
            (F.col(prefix + "namespace") == F.lit(self.namespace))
            & (F.col(prefix + "root_path") == F.lit(self.root_path))
            & (F.col(prefix + "group_id") == F.lit(self.group_id))
        )
