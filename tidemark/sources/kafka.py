"""Adapter to Spark's Kafka source: reader options from resolved positions, and
the Kafka row layout renamed to the log schema.

The Kafka connector is not bundled; these helpers only build options and
rename columns, so a deployment that has the connector can swap the Parquet
log for a live topic without touching the operators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def offsets_spec(positions: DataFrame, offset_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """``{"topic":{"partition":offset}}`` JSON per group (topics by code point,
    partitions numerically, no white space): the form of ``startingOffsets``."""
    g = list(group_cols)
    per_topic = positions.groupBy(*g, "topic").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("partition_id", offset_col)))).alias("_parts")
    )
    by_topic = F.array_sort(
        F.collect_list(F.struct("topic", "_parts")),
        lambda a, b: F.when(a["topic"] < b["topic"], -1).when(a["topic"] > b["topic"], 1).otherwise(0),
    )
    return per_topic.groupBy(*g).agg(F.to_json(F.map_from_entries(by_topic)).alias("spec"))


def assign_specs(positions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """``{"topic":[partitions]}`` JSON per group, topics by code point, partitions numerically."""
    g = list(group_cols)
    per_topic = positions.groupBy(*g, "topic").agg(F.array_sort(F.collect_set("partition_id")).alias("_p"))
    by_topic = F.array_sort(
        F.collect_list(F.struct("topic", "_p")),
        lambda a, b: F.when(a["topic"] < b["topic"], -1).when(a["topic"] > b["topic"], 1).otherwise(0),
    )
    return per_topic.groupBy(*g).agg(F.to_json(F.map_from_entries(by_topic)).alias("assign"))


def assign_spec(positions: DataFrame) -> str:
    """``{"topic":[partitions]}`` for the ``assign`` option (one small row)."""
    per_topic = positions.groupBy("topic").agg(F.array_sort(F.collect_set("partition_id")).alias("_p"))
    row = per_topic.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("topic", "_p"))))).first()
    return row[0] if row and row[0] else "{}"


def batch_options(brokers: str, ranges: DataFrame) -> dict[str, str]:
    """Options for ``spark.read.format("kafka")`` reading exactly ``[from, until)``."""
    start = offsets_spec(ranges, "from_offset").first()
    end = offsets_spec(ranges, "until_offset").first()
    return {
        "kafka.bootstrap.servers": brokers,
        "assign": assign_spec(ranges),
        "startingOffsets": start[0] if start else "{}",
        "endingOffsets": end[0] if end else "{}",
    }


def stream_options(brokers: str, starts: DataFrame, offset_col: str = "start_offset") -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` starting at resolved positions.

    ``assign`` fixes the partitions, so partitions created later wait for a
    restart, as with the file-based consumer.
    """
    spec = offsets_spec(starts, offset_col).first()
    return {
        "kafka.bootstrap.servers": brokers,
        "assign": assign_spec(starts),
        "startingOffsets": spec[0] if spec else "{}",
    }


def from_kafka(df: DataFrame) -> DataFrame:
    """Kafka source rows (``topic, partition, offset, key, value, timestamp``) in
    the log schema; ``segment_base`` is unknown and null."""
    return df.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("partition_id"),
        F.col("offset").cast("long").alias("log_offset"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
        F.col("timestamp").alias("record_ts"),
        F.lit(None).cast("long").alias("segment_base"),
    )


def read_kafka_ranges(spark: SparkSession, brokers: str, ranges: DataFrame) -> DataFrame:
    """A bounded Kafka read of ``ranges`` in the log schema (needs the connector)."""
    return from_kafka(spark.read.format("kafka").options(**batch_options(brokers, ranges)).load())


def read_kafka_stream(spark: SparkSession, brokers: str, options: dict[str, str] | None = None):
    """A stream factory for :class:`tidemark.streaming.consumer.ResumableConsumer`:
    given the resolved starts, the Kafka stream of exactly those partitions from
    those offsets, in the log schema (needs the connector).

    ``options`` go to the source as they are, such as ``kafka.security.protocol`` or
    ``maxOffsetsPerTrigger``; the brokers and starts can't be replaced by them.
    """

    def factory(starts: DataFrame) -> DataFrame:
        opts = {**(options or {}), **stream_options(brokers, starts)}
        return from_kafka(spark.readStream.format("kafka").options(**opts).load())

    return factory
