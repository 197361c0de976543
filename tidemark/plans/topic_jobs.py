"""Jobs that rework whole topics: reprocess, move to more partitions, send parked messages again, keep a history.

Like :mod:`tidemark.plans.jobs`, each reads the tables of a folder, writes under ``out`` and
returns what it did.  The given log and commit table are never changed: new log records
and commits go to ``out``.
"""

from __future__ import annotations

import posixpath
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.bounds import log_bounds
from tidemark.operators.commits import CommitStore
from tidemark.operators.growing import GrowingTable
from tidemark.operators.joins import bounded_broadcast, snapshot
from tidemark.operators.messages import parked_payload, parse_profile, with_fields
from tidemark.operators.ordered import with_previous
from tidemark.operators.positions import stored_positions
from tidemark.operators.records import dedupe_log, select_topics, with_places
from tidemark.operators.renumber import moved_positions, renumber
from tidemark.plans.consume import consume_batch, ranges_columns
from tidemark.plans.defaults import CATCH_UP_CONFIG_ID
from tidemark.plans.jobs import config_settings
from tidemark.schemas import COORD, KEY, SCOPE, Scope
from tidemark.session import work_path
from tidemark.sources.tables import Tables

EXAMPLE_INCIDENT = datetime(2026, 11, 6, tzinfo=timezone.utc)


def reprocess_since(spark: SparkSession, tables_dir: str, config_id: int = CATCH_UP_CONFIG_ID, since: datetime = EXAMPLE_INCIDENT,
                    out: str | None = None) -> DataFrame:
    """Sets a group back to the first record produced at or after ``since`` and reads on from there to the end.

    Producer times need not follow offsets: everything from that record on is read, so nothing
    produced since is left out.  The positions are set back before reading, so whoever resumes the
    group after a crash goes on with the reprocessing.  Returns each partition's range and records."""
    t = Tables(spark, tables_dir)
    scope, topics, _ = config_settings(t, config_id)
    out = out or work_path(spark, "reprocess_since")
    store = CommitStore(spark, posixpath.join(out, "commits"), base=t.commits)
    since_then = F.min(F.when(F.col("record_ts") >= F.lit(since), F.col("log_offset")))
    starts = select_topics(t.log, topics).groupBy(*KEY).agg(F.coalesce(since_then, F.max("log_offset") + 1).alias("next_offset"))
    store.append_positions(scope, snapshot(starts, "starts"))
    return ranges_columns(consume_batch(t.log, store, scope, topics, posixpath.join(out, "lines"), known=t.partition_meta).ranges)


def repartition_topic(spark: SparkSession, tables_dir: str, topic: str = "device-telemetry", new_topic: str = "device-telemetry.v2",
                      factor: int = 2, out: str | None = None) -> DataFrame:
    """Copies a topic to a new one with ``factor`` times as many partitions, and takes every group along.

    A key's records share a partition, chosen by CRC-32, and keep the order they had.  The new log
    is written to ``<out>/log_records``, and each group's positions are committed once it is
    complete.  Returns where each record went."""
    t = Tables(spark, tables_dir)
    out = out or work_path(spark, "repartition_topic")
    old = select_topics(t.log, [topic])
    bounds = snapshot(log_bounds(old), "bounds")
    partitions = factor * bounds.count()
    if not partitions:
        raise LookupError(f"topic {topic} has no records")
    spread = F.coalesce(F.crc32("record_key"), F.col("log_offset")) % partitions
    numbering = renumber(dedupe_log(old).withColumn("new_partition", spread.cast("int")), bounds)
    target = posixpath.join(out, "log_records")
    numbering.records.select(
        F.lit(new_topic).alias("topic"), F.col("new_partition").alias("partition_id"), F.col("new_offset").alias("log_offset"), "record_key",
        "record_value", "record_ts", F.expr("new_offset div 1000000 * 1000000").alias("segment_base"),
        F.col("partition_id").alias("old_partition"), F.col("log_offset").alias("old_offset"),
    ).write.parquet(target)
    moved = spark.read.parquet(target).select(F.col("old_partition").alias("partition_id"), F.col("old_offset").alias("log_offset"),
                                              F.col("partition_id").alias("new_partition"), F.col("log_offset").alias("new_offset"))
    positions = stored_positions(t.commits.where(F.col("topic") == topic)).select(*SCOPE, "partition_id", "next_offset")
    new = snapshot(moved_positions(positions, moved, numbering, partitions).withColumn("topic", F.lit(new_topic)), "new-positions")
    CommitStore(spark, posixpath.join(out, "commits"), base=t.commits).append(new)
    return moved


def redrive_dead_letters(spark: SparkSession, tables_dir: str, topic: str = "dlq.retry", target_topic: str = "orders.v1", out: str | None = None) -> DataFrame:
    """Sends the orders parked in ``topic`` back to ``target_topic``, unchanged to the last byte.

    They continue the target's partitions in ``<out>/sent``; letters without a whole order go to
    ``<out>/unsendable``.  A later run with the same ``out`` handles only new letters, also if the last
    one broke off before its commit.  Returns what this run sent."""
    t = Tables(spark, tables_dir)
    out = out or work_path(spark, "redrive_dead_letters")
    scope = Scope("redrive", "/offsets", topic)
    store = CommitStore(spark, posixpath.join(out, "commits"))
    place = "partition_id int, log_offset long"
    sent = GrowingTable(spark, posixpath.join(out, "sent"), f"{place}, record_key binary, order_value binary, new_partition int, new_offset long", lambda rows: rows)
    unsendable = GrowingTable(spark, posixpath.join(out, "unsendable"), f"{place}, record_value binary", lambda rows: rows)
    done = snapshot(store.positions(scope).select("partition_id", "next_offset"), "done")
    letters = with_places(select_topics(t.log, [topic])).join(bounded_broadcast(done), "partition_id", "left").where(
        "next_offset is null or log_offset >= next_offset").drop("next_offset")
    parsed = snapshot(with_fields(dedupe_log(letters).select(*COORD, "record_key", "record_value"), parked_payload, {"order_value": "binary"}), "letters")
    letter = ["partition_id", "log_offset"]
    unsendable.add(parsed.where("order_value is null").select(*letter, "record_value").join(unsendable.read().select(*letter), letter, "left_anti"))

    before = sent.read()
    ends = select_topics(t.log, [target_topic]).select("partition_id", "log_offset").unionByName(
        before.select(F.col("new_partition").alias("partition_id"), F.col("new_offset").alias("log_offset")))
    ends = snapshot(ends.groupBy("partition_id").agg((F.max("log_offset") + 1).alias("end")).withColumnRenamed("partition_id", "new_partition"), "ends")
    targets = sorted(r.new_partition for r in ends.select("new_partition").collect())
    if not targets:
        raise LookupError(f"topic {target_topic} has no partition with records")
    orders = parsed.where("order_value is not null").drop("record_value").join(before.select(*letter), letter, "left_anti")
    choice = F.coalesce(F.crc32("record_key"), F.col("log_offset")) % len(targets)
    orders = orders.withColumn("new_partition", F.get(F.lit(targets).cast("array<int>"), choice.cast("int")))
    bounds = snapshot(log_bounds(parsed), "bounds")
    numbered = renumber(orders, bounds).records.join(bounded_broadcast(ends), "new_partition")
    added = sent.add(numbered.select(*letter, "record_key", "order_value", "new_partition", (F.col("end") + F.col("new_offset")).alias("new_offset")))
    store.append_positions(scope, bounds, offset_col="latest_offset")
    return added


def profile_history(spark: SparkSession, tables_dir: str, topic: str = "user-profile", out: str | None = None) -> DataFrame:
    """Writes which name and city each user had, from which record until which, as the table ``history``.

    Repeated values make one version, and a tombstone ends it.  Messages without a readable name
    and city change nothing and go to ``<out>/unreadable`` with their place and unchanged bytes."""
    out = out or work_path(spark, "profile_history")
    changes = dedupe_log(select_topics(Tables(spark, tables_dir).log, [topic]).where("record_key is not null"))
    parsed = with_fields(changes.drop("topic", "segment_base"), parse_profile, {"name": "string", "city": "string"})
    parsed = snapshot(parsed.withColumn("record_value", F.expr("if(name is null, record_value, null)")), "profiles")
    unreadable = F.col("record_value").isNotNull()
    parsed.where(unreadable).select("partition_id", "log_offset", "record_value").write.parquet(posixpath.join(out, "unreadable"))

    # A tombstone has neither name nor city, so it differs from every profile but not from "nothing yet".
    user = ["partition_id", "record_key"]
    told = with_previous(parsed.where(~unreadable).drop("record_value"), user, "log_offset", ["name", "city"])
    turns = told.where("not (name <=> prev_name and city <=> prev_city)").select(*user, "log_offset", "name", "city", "record_ts")
    turns = with_previous(turns.withColumn("back", -F.col("log_offset")), user, "back")
    history = posixpath.join(out, "history")
    turns.where("name is not null").select(*user, F.col("log_offset").alias("from_offset"), (-F.col("prev_back")).alias("until_offset"),
                                           "name", "city", F.col("record_ts").alias("changed_at")).write.parquet(history)
    return spark.read.parquet(history)
