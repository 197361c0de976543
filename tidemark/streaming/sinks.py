"""Outputs of a consumer batch.

A sink is called once per batch with the batch's records (one per
coordinate), the run id and the batch id, and must finish writing before it
returns: the consumer commits only afterwards.  Rows carry the run and
batch ids, so repeated deliveries after a crash stay visible.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import printed_line, utf8_text
from tidemark.operators.commits import CommitStore, path_exists
from tidemark.operators.growing import GrowingTable
from tidemark.operators.joins import bounded_broadcast, snapshot
from tidemark.operators.records import from_starts
from tidemark.schemas import COORD, KEY, Scope

_PLACE = "run_id string, batch_id long, topic string, partition_id int, log_offset long"
LINES_SCHEMA = f"{_PLACE}, message string, line string"
RECORDS_SCHEMA = f"{_PLACE}, record_key binary, record_value binary"
LANDED_SCHEMA = "topic string, partition_id int, log_offset long, record_key binary, record_value binary, record_ts timestamp, record_day date"


class LinesTableSink:
    """Prints each record as its ``(topic,message)`` line into a Parquet table,
    next to its coordinate and decoded message."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, records: DataFrame, run_id: str, batch_id: int) -> None:
        message = utf8_text("record_value")
        records.select(
            F.lit(run_id).alias("run_id"),
            F.lit(batch_id).cast("long").alias("batch_id"),
            *COORD,
            message.alias("message"),
            printed_line("topic", message).alias("line"),
        ).write.mode("append").parquet(self.path)


class TextLinesSink:
    """Prints each record's ``(topic,message)`` line to a text folder per batch.

    A retried batch overwrites its own folder, so Spark task retries do not
    duplicate lines; a restarted run writes under its new run id.
    """

    def __init__(self, path: str):
        self.path = path

    def __call__(self, records: DataFrame, run_id: str, batch_id: int) -> None:
        target = posixpath.join(self.path, f"run={run_id}", f"batch={batch_id}")
        records.select(printed_line("topic", utf8_text("record_value")).alias("line")).write.mode(
            "overwrite"
        ).text(target)


class RawRecordsSink:
    """Passes records through undecoded: coordinate, key and value bytes."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, records: DataFrame, run_id: str, batch_id: int) -> None:
        records.select(
            F.lit(run_id).alias("run_id"),
            F.lit(batch_id).cast("long").alias("batch_id"),
            *COORD,
            "record_key",
            "record_value",
        ).write.mode("append").parquet(self.path)


class LandingSink:
    """Adds records to a table divided by topic and UTC day, where each stands exactly once.

    What a failed run wrote but did not commit lies at or past the positions that the next
    run starts from.  Its coordinates are looked up once per run, and records that are
    already there are left out, wherever the new batches begin and end.
    """

    def __init__(self, path: str, store: CommitStore, scope: Scope):
        self.path, self.store, self.scope = path, store, scope
        self._run_id, self._landed = None, None

    def _uncommitted(self) -> DataFrame | None:
        spark = self.store.spark
        if not path_exists(spark, self.path):
            return None
        committed = snapshot(self.store.positions(self.scope).select(*KEY, "next_offset"), "committed")
        landed = spark.read.schema(LANDED_SCHEMA).parquet(self.path).where(from_starts(committed, "next_offset")).select(*COORD)
        return snapshot(landed.join(bounded_broadcast(committed), KEY).where("log_offset >= next_offset").select(*COORD), "landed")

    def __call__(self, records: DataFrame, run_id: str, batch_id: int) -> None:
        if run_id != self._run_id:
            self._run_id, self._landed = run_id, self._uncommitted()
        if self._landed is not None:
            records = records.join(bounded_broadcast(self._landed), COORD, "left_anti")
        day = F.expr("date_from_unix_date(cast(floor(unix_seconds(record_ts) / 86400) as int))")
        rows = records.select(*COORD, "record_key", "record_value", "record_ts", day.alias("record_day"))
        rows.write.mode("append").partitionBy("topic", "record_day").parquet(self.path)


class HourlyTraffic:
    """Records, tombstones and payload bytes per topic and UTC hour of production.

    It is a consumer's sink and its commit store in one: a batch's sums stand in the same row
    as the position they reach to.  A crash can't part the two, so every record is
    counted exactly once, however often its batch is repeated.
    """

    HOURS = "array<struct<hour_start: timestamp, record_count: long, tombstones: long, payload_bytes: long>>"
    SUMS = ("record_count", "tombstones", "payload_bytes")

    def __init__(self, spark: SparkSession, path: str):
        self._table = GrowingTable(spark, path, f"topic string, partition_id int, next_offset long, hours {self.HOURS}", self._merge)
        self._sums: DataFrame | None = None

    def __call__(self, records: DataFrame, run_id: str, batch_id: int) -> None:
        hour = F.expr("timestamp_seconds(floor(unix_seconds(record_ts) / 3600) * 3600)")
        size = F.octet_length("record_value")
        sums = records.groupBy(*KEY, hour.alias("hour_start")).agg(
            F.count(F.lit(1)).alias("record_count"), F.count_if(size.isNull()).alias("tombstones"), F.coalesce(F.sum(size), F.lit(0)).alias("payload_bytes"))
        self._sums = snapshot(self._per_partition(sums), "hours")

    def append_positions(self, scope: Scope, positions: DataFrame, offset_col: str = "next_offset", row_count: int | None = None) -> DataFrame:
        rows = positions.select(*KEY, F.col(offset_col).alias("next_offset"))
        rows = rows.withColumn("hours", F.lit(None)) if self._sums is None else rows.join(self._sums, KEY, "left")
        self._sums = None
        return self._table.add(rows.select(*KEY, "next_offset", F.col("hours").cast(self.HOURS).alias("hours")))

    def positions(self, scope: Scope | None = None, topics=None) -> DataFrame:
        """Where each partition's next batch begins."""
        self._sums = None  # of a batch that failed before its commit
        return self._table.read().groupBy(*KEY).agg(F.max("next_offset").alias("next_offset"))

    def totals(self) -> DataFrame:
        """Topic, ``hour_start`` (null for records without time) and sums over all committed batches."""
        return self._table.read().select("topic", F.inline("hours")).groupBy("topic", "hour_start").agg(*(F.sum(c).alias(c) for c in self.SUMS))

    @staticmethod
    def _per_partition(sums: DataFrame) -> DataFrame:
        return sums.groupBy(*KEY).agg(F.collect_list(F.struct("hour_start", *HourlyTraffic.SUMS)).alias("hours"))

    @classmethod
    def _merge(cls, rows: DataFrame) -> DataFrame:
        sums = rows.select(*KEY, F.inline("hours")).groupBy(*KEY, "hour_start").agg(*(F.sum(c).alias(c) for c in cls.SUMS))
        ends = rows.groupBy(*KEY).agg(F.max("next_offset").alias("next_offset"))
        return ends.join(cls._per_partition(sums), KEY, "left").select(*KEY, "next_offset", "hours")
