"""Where each partition's log begins and ends, from the log or the brokers.

Bounds come from one grouped aggregate over three narrow columns, so the
scan reads no payload and each task ships one partial row per partition:
a hot partition costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import KEY


def log_bounds(log: DataFrame) -> DataFrame:
    """Live partitions with ``earliest_offset`` (least offset) and ``latest_offset``
    (greatest offset + 1, the next offset to be written).  Copies do not matter."""
    return log.groupBy(*KEY).agg(
        F.min("log_offset").alias("earliest_offset"),
        (F.max("log_offset") + F.lit(1)).alias("latest_offset"),
    )


def earliest_offsets(log: DataFrame) -> DataFrame:
    """First retained offset of each partition (the ``smallest`` reset)."""
    return log.groupBy(*KEY).agg(F.min("log_offset").alias("earliest_offset"))


def latest_offsets(log: DataFrame) -> DataFrame:
    """End of each partition: the next offset to be written (the ``largest`` reset)."""
    return log.groupBy(*KEY).agg((F.max("log_offset") + F.lit(1)).alias("latest_offset"))


def broker_bounds(partition_meta: DataFrame) -> DataFrame:
    """The newest poll of every partition the brokers know: ``snapshot_at``,
    ``log_start_offset``, ``log_end_offset`` and ``leader_id`` (null without a leader).

    Repeated poll rows are identical, so picking by greatest ``snapshot_at``
    is exact; ``max_by`` keeps this a hash aggregate.
    """
    return partition_meta.groupBy(*KEY).agg(
        F.max("snapshot_at").alias("snapshot_at"),
        F.max_by("log_start_offset", "snapshot_at").alias("log_start_offset"),
        F.max_by("log_end_offset", "snapshot_at").alias("log_end_offset"),
        F.max_by("leader_id", "snapshot_at").alias("leader_id"),
    )


def broker_start_bounds(partition_meta: DataFrame) -> DataFrame:
    """Broker bounds in the shape of :func:`log_bounds`, for clamping without a log scan."""
    return broker_bounds(partition_meta).select(
        *KEY,
        F.col("log_start_offset").alias("earliest_offset"),
        F.col("log_end_offset").alias("latest_offset"),
    )


def list_partitions(log: DataFrame, partition_meta: DataFrame) -> DataFrame:
    """Every partition known from the log, the brokers, or both, with where it was seen."""
    in_log = log.select(*KEY).distinct().withColumn("has_records", F.lit(True))
    in_meta = partition_meta.select(*KEY).distinct().withColumn("in_broker", F.lit(True))
    return in_log.join(in_meta, KEY, "full").select(
        *KEY,
        F.coalesce("has_records", F.lit(False)).alias("has_records"),
        F.coalesce("in_broker", F.lit(False)).alias("in_broker"),
    )


def known_topics(log: DataFrame, partition_meta: DataFrame) -> DataFrame:
    """Topic names with at least one partition in the log or the brokers' polls."""
    return log.select("topic").union(partition_meta.select("topic")).distinct()


def bounds_mismatch(log: DataFrame, partition_meta: DataFrame) -> DataFrame:
    """Log bounds beside the brokers' newest report, with their differences."""
    lb = log_bounds(log).select(
        *KEY, F.col("earliest_offset").alias("log_earliest"), F.col("latest_offset").alias("log_latest")
    )
    bb = broker_bounds(partition_meta).select(
        *KEY, F.col("log_start_offset").alias("broker_start"), F.col("log_end_offset").alias("broker_end")
    )
    return lb.join(bb, KEY, "full").select(
        *KEY,
        "log_earliest",
        "log_latest",
        "broker_start",
        "broker_end",
        (F.col("broker_start") - F.col("log_earliest")).alias("start_diff"),
        (F.col("broker_end") - F.col("log_latest")).alias("end_diff"),
    )
