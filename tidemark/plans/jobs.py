"""Ready-to-run jobs over a folder holding the four tables.

Each job reads ``<tables_dir>/<table>.parquet`` and returns a DataFrame;
jobs that write (commits, compacted stores, quarantines, printed lines)
do so under ``out`` -- by default a new folder under the shared
``spark.checkpoint.dir`` -- and return what they wrote.  Scopes, topics and
config ids are parameters; the defaults name the example deployment in
:mod:`tidemark.plans.defaults`.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.offsets import clamp_start, clamp_status
from tidemark.functions.text import utf8_text
from tidemark.functions.topics import LARGEST, SMALLEST, parse_topics, reset_policy
from tidemark.operators import audits, bounds as bnd, lag as lag_ops, records as rec
from tidemark.operators import commits as store_ops
from tidemark.operators.commits import CommitStore, PositionsTable, positions_of, split_unfilled
from tidemark.operators.joins import bounded_broadcast, snapshot
from tidemark.operators.orders import parse_orders
from tidemark.operators.positions import offset_report as report_op
from tidemark.operators.positions import resolve_starts, scope_positions, stored_positions
from tidemark.operators.ranges import batch_count as batch_count_op
from tidemark.plans import configs as cfg
from tidemark.plans import consume
from tidemark.plans.defaults import (
    CATCH_UP_CONFIG_ID,
    CLICK_ETL,
    CLICK_ETL_TOPICS,
    EMIT_TOPIC,
    EXAMPLE_TOPIC_LIST,
    RESET_CONFIG_ID,
    TELEMETRY_REPLAY_GROUP,
    TELEMETRY_SINK,
)
from tidemark.schemas import COORD, KEY, STORE_KEY, Scope
from tidemark.session import work_path
from tidemark.sources.kafka import assign_specs, offsets_spec
from tidemark.sources.segments import SegmentIndex, read_indexed_ranges, stored_bounds
from tidemark.sources.tables import Tables


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or work_path(spark, name)


def _store(spark: SparkSession, t: Tables, out: str) -> CommitStore:
    """A commit store whose history starts from the folder's commit table;
    new commits go to ``<out>/commits``."""
    return CommitStore(spark, posixpath.join(out, "commits"), base=t.commits)


class InvalidConfig(ValueError):
    """A consumer config that must not start: no usable topic list, or unknown topics."""


def config_settings(t: Tables, config_id: int, validate: bool = False) -> tuple[Scope, list[str], str | None]:
    """Scope, parsed topics and raw reset policy of one config (a one-row lookup).

    With ``validate``, refuses a config whose topic list is empty or names a
    topic with no partition in the log or the brokers' polls, as
    :func:`tidemark.plans.configs.validate_consumer_configs` would set it apart.
    """
    row = t.configs.where(F.col("config_id") == F.lit(config_id)).first()
    if row is None:
        raise LookupError(f"no consumer config {config_id}")
    try:
        topics = parse_topics(row.topics)
    except ValueError as e:
        raise InvalidConfig(f"config {config_id}: no_topics") from e
    if validate:
        named = F.col("topic").isin(topics)
        known = t.log.select("topic").where(named).union(t.partition_meta.select("topic").where(named)).distinct()
        found = {r[0] for r in known.collect()}
        unknown = [n for n in topics if n not in found]
        if unknown:
            raise InvalidConfig(f"config {config_id}: unknown_topic {unknown}")
    return Scope(row.namespace, row.root_path, row.group_id), topics, row.reset_policy


def config_batch_seconds(t: Tables, config_id: int) -> int:
    """The micro-batch interval a config asks for."""
    row = t.configs.where(F.col("config_id") == F.lit(config_id)).select("batch_seconds").first()
    if row is None:
        raise LookupError(f"no consumer config {config_id}")
    return int(row[0])


# --- Bounds and partitions -------------------------------------------------


def earliest_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First retained offset of each partition in the log."""
    return stored_bounds(spark, Tables(spark, tables_dir).path("log_records")).select(*KEY, "earliest_offset")


def latest_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End of the log per partition: the next offset to be written."""
    return stored_bounds(spark, Tables(spark, tables_dir).path("log_records")).select(*KEY, "latest_offset")


def list_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partition seen in the log or the brokers' polls."""
    t = Tables(spark, tables_dir)
    return bnd.list_partitions(t.log, t.partition_meta)


def broker_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest broker-reported bounds and leader of every partition the brokers know."""
    return bnd.broker_bounds(Tables(spark, tables_dir).partition_meta).select(
        *KEY, "snapshot_at", "log_start_offset", "log_end_offset", "leader_id"
    )


def bounds_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log bounds beside the brokers' newest report."""
    t = Tables(spark, tables_dir)
    return bnd.bounds_mismatch(t.log, t.partition_meta)


# --- Saved positions and the start rule -------------------------------------


def stored_offsets(spark: SparkSession, tables_dir: str, scope: Scope = CLICK_ETL,
                   topics: Sequence[str] = CLICK_ETL_TOPICS) -> DataFrame:
    """One group's saved positions for its subscribed topics."""
    return scope_positions(Tables(spark, tables_dir).commits, scope, topics)


def all_scope_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current position of every key in the store, with the winning commit."""
    return stored_positions(Tables(spark, tables_dir).commits).select(
        *STORE_KEY, "next_offset", "commit_id", "committed_at"
    )


def resolve_start_offsets(spark: SparkSession, tables_dir: str, scope: Scope = CLICK_ETL,
                          topics: Sequence[str] = CLICK_ETL_TOPICS) -> DataFrame:
    """Start position of every live subscribed partition: saved, clamped, earliest if absent."""
    t = Tables(spark, tables_dir)
    b = consume.subscribed_bounds(t.log, topics)
    return resolve_starts(b, scope_positions(t.commits, scope, topics)).select(
        *KEY, F.col("start_offset").alias("next_offset")
    )


def resolve_start_offsets_broker(spark: SparkSession, tables_dir: str, scope: Scope = CLICK_ETL,
                                 topics: Sequence[str] = CLICK_ETL_TOPICS) -> DataFrame:
    """The start rule against the brokers' newest bounds instead of a log scan."""
    t = Tables(spark, tables_dir)
    b = bnd.broker_start_bounds(t.partition_meta).where(F.col("topic").isin(list(topics)))
    return resolve_starts(b, scope_positions(t.commits, scope, topics)).select(
        *KEY, F.col("start_offset").alias("next_offset")
    )


def offset_report(spark: SparkSession, tables_dir: str, scope: Scope = CLICK_ETL,
                  topics: Sequence[str] = CLICK_ETL_TOPICS) -> DataFrame:
    """Bounds, saved and resolved positions per partition with the clamp branch."""
    t = Tables(spark, tables_dir)
    return report_op(consume.subscribed_bounds(t.log, topics), scope_positions(t.commits, scope, topics))


def _config_live(t: Tables) -> DataFrame:
    """(config, scope, policy, live subscribed partition, bounds) for every config."""
    return cfg.config_topics(t.configs).join(bnd.log_bounds(t.log), "topic")


def resolve_all_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start position and clamp branch of every config's live subscribed partitions."""
    t = Tables(spark, tables_dir)
    stored = stored_positions(t.commits).select(*STORE_KEY, F.col("next_offset").alias("stored_offset"))
    j = _config_live(t).join(stored, STORE_KEY, "left")
    return j.select(
        "config_id",
        *KEY,
        clamp_start("stored_offset", "earliest_offset", "latest_offset").alias("start_offset"),
        clamp_status("stored_offset", "earliest_offset", "latest_offset").alias("status"),
    )


def _policy_start(policy_col: str = "_policy") -> F.Column:
    return (
        F.when(F.col(policy_col) == F.lit(SMALLEST), F.col("earliest_offset"))
        .when(F.col(policy_col) == F.lit(LARGEST), F.col("latest_offset"))
    )


def reset_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions given by each config's reset policy alone, ignoring saved ones."""
    t = Tables(spark, tables_dir)
    j = _config_live(t).withColumn("_policy", reset_policy("reset_policy")).where(F.col("_policy").isNotNull())
    return j.select("config_id", *KEY, _policy_start().alias("next_offset"))


def unassigned_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per config, live subscribed partitions its group never committed."""
    t = Tables(spark, tables_dir)
    stored = stored_positions(t.commits).select(*STORE_KEY)
    return _config_live(t).join(stored, STORE_KEY, "left_anti").select(
        "config_id", *KEY, "earliest_offset"
    )


def group_lag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per config and subscribed topic: live and never-committed partitions, pending offsets."""
    t = Tables(spark, tables_dir)
    stored = stored_positions(t.commits).select(*STORE_KEY, F.col("next_offset").alias("stored_offset"))
    j = _config_live(t).join(stored, STORE_KEY, "left")
    pending = F.col("latest_offset") - clamp_start("stored_offset", "earliest_offset", "latest_offset")
    return (
        j.select("config_id", "topic", "stored_offset", pending.alias("_pending"))
        .groupBy("config_id", "topic")
        .agg(
            F.count(F.lit(1)).alias("partitions"),
            F.count_if(F.col("stored_offset").isNull()).cast("long").alias("missing_partitions"),
            F.sum("_pending").cast("long").alias("pending_total"),
            F.max("_pending").cast("long").alias("pending_max"),
        )
    )


def start_offsets_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per config, start positions as the JSON a log stream source takes as starting
    offsets: ``{"topic":{"partition":offset}}``, topics by code point, partitions numerically."""
    t = Tables(spark, tables_dir)
    stored = stored_positions(t.commits).select(*STORE_KEY, F.col("next_offset").alias("stored_offset"))
    j = _config_live(t).join(stored, STORE_KEY, "left").select(
        "config_id", *KEY, clamp_start("stored_offset", "earliest_offset", "latest_offset").alias("s")
    )
    return offsets_spec(j, "s", ["config_id"])


def kafka_start_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per config with live subscribed partitions, the options a Kafka source needs
    to resume it: brokers, ``assign`` and ``startingOffsets`` (resolved starts)."""
    t = Tables(spark, tables_dir)
    stored = stored_positions(t.commits).select(*STORE_KEY, F.col("next_offset").alias("stored_offset"))
    starts = _config_live(t).join(stored, STORE_KEY, "left").select(
        "config_id", *KEY, clamp_start("stored_offset", "earliest_offset", "latest_offset").alias("s")
    )
    return (
        t.configs.select("config_id", "brokers")
        .join(assign_specs(starts, ["config_id"]), "config_id")
        .join(offsets_spec(starts, "s", ["config_id"]).withColumnRenamed("spec", "starting_offsets"), "config_id")
        .select("config_id", "brokers", "assign", "starting_offsets")
    )


def export_offset_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current positions as offset-store nodes: ``<root>/<group>/<topic>/<partition>`` -> decimal text."""
    s = stored_positions(Tables(spark, tables_dir).commits)
    return s.select(
        "namespace",
        F.concat_ws("/", "root_path", "group_id", "topic", F.col("partition_id").cast("string")).alias("node_path"),
        F.col("next_offset").cast("string").alias("node_value"),
    )


# --- Settings ---------------------------------------------------------------


def parse_topic_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each config's topic setting as a set of names."""
    return cfg.parse_topic_list(Tables(spark, tables_dir).configs)


def validate_consumer_configs(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Checks every config; writes the invalid ones with their reason to ``<out>/quarantine``."""
    t = Tables(spark, tables_dir)
    checked = snapshot(cfg.validate_consumer_configs(t.configs, t.log, t.partition_meta))
    target = _out(spark, out, "validate_consumer_configs")
    bad = t.configs.join(checked.where(~F.col("valid")).select("config_id", "reason"), "config_id")
    bad.write.mode("errorifexists").parquet(posixpath.join(target, "quarantine"))
    return checked


def unknown_subscribed_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribed names with no known partition (the consumer would fail to start)."""
    t = Tables(spark, tables_dir)
    return cfg.unknown_subscribed_topics(t.configs, t.log, t.partition_meta)


# --- Records ----------------------------------------------------------------


def select_topics(spark: SparkSession, tables_dir: str, topic_list: str = EXAMPLE_TOPIC_LIST) -> DataFrame:
    """Coordinates of the records of the topics named in a comma-separated list."""
    log = Tables(spark, tables_dir).log
    return rec.select_topics(log.select(*COORD), parse_topics(topic_list)).distinct()


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's key and value as text."""
    log = Tables(spark, tables_dir).log.select(*COORD, "record_key", "record_value")
    return rec.decode_records(rec.dedupe_log(log))


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record as ``(topic, message)``, duplicates at different offsets kept."""
    log = Tables(spark, tables_dir).log.select(*COORD, "record_value")
    return rec.topic_messages(rec.dedupe_log(log))


def emit_records(spark: SparkSession, tables_dir: str, topic: str = EMIT_TOPIC, out: str | None = None) -> DataFrame:
    """Prints one topic's records as ``(topic,message)`` lines to ``<out>/lines``."""
    log = Tables(spark, tables_dir).log.select(*COORD, "record_value")
    lines = rec.record_lines(rec.dedupe_log(rec.select_topics(log, [topic])))
    target = posixpath.join(_out(spark, out, "emit_records"), "lines")
    rec.write_lines(lines, target)
    return lines.select("partition_id", "log_offset", "line")


def load_order_messages(spark: SparkSession, tables_dir: str, topic: str = EMIT_TOPIC, out: str | None = None) -> DataFrame:
    """Writes the order topic's readable messages as a typed table, ``orders``, and returns it.

    The others go to ``unreadable`` with their place and unchanged bytes, so that both
    tables together hold every record of the topic."""
    target = _out(spark, out, "load_order_messages")
    parsed = snapshot(parse_orders(rec.dedupe_log(rec.select_topics(Tables(spark, tables_dir).log, [topic]))), "parsed-orders")
    parsed.where("order_id is null").select("partition_id", "log_offset", "record_value").write.parquet(posixpath.join(target, "unreadable"))
    orders = posixpath.join(target, "orders")
    parsed.where("order_id is not null").drop("record_value").write.parquet(orders)
    return spark.read.parquet(orders)


def segment_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments that repeat records, with the repeated stretch and its surplus rows."""
    return audits.segment_overlaps(Tables(spark, tables_dir).log)


def late_records(spark: SparkSession, tables_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    """Records more than ``lateness_seconds`` behind their partition's producer-time high-water mark."""
    return audits.late_records(Tables(spark, tables_dir).log, lateness_seconds)


def decode_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition, records whose key or value is not well-formed UTF-8."""
    return audits.decode_failures(Tables(spark, tables_dir).log)


def dedupe_log_records(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Writes the log with one row per coordinate and returns the written table."""
    t = Tables(spark, tables_dir)
    target = posixpath.join(_out(spark, out, "dedupe_log_records"), "log_records")
    rec.dedupe_log(t.log).write.mode("errorifexists").parquet(target)
    return spark.read.schema(t.log.schema).parquet(target)


def duplicate_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates exported more than once."""
    return audits.duplicate_coordinates(Tables(spark, tables_dir).log)


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of absent offsets inside each partition."""
    return audits.offset_gaps(Tables(spark, tables_dir).log)


def segment_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range, record count and time range of each segment file."""
    return audits.segment_ranges(Tables(spark, tables_dir).log)


def read_from_offsets(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records of caller-chosen ``[from_offset, until_offset)`` ranges, bytes unchanged."""
    return rec.dedupe_log(
        rec.read_ranges(rec.with_places(log.select(*COORD, "record_key", "record_value")), snapshot(ranges))
    ).select(*COORD, "record_key", "record_value")


def read_archived_ranges(spark: SparkSession, source: str, ranges: DataFrame, index: str) -> DataFrame:
    """Like :func:`read_from_offsets` on an archive of many segment files, of which only those
    that reach into a range are opened.

    ``index`` is the folder that keeps each file's offsets from one call to the next."""
    return read_indexed_ranges(SegmentIndex(spark, source, index), ranges).select(*COORD, "record_key", "record_value")


def replay_from_positions(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Records from caller-chosen positions (``next_offset``) to the end, decoded."""
    read = rec.read_ranges(rec.with_places(log.select(*COORD, "record_value")), snapshot(positions),
                           from_col="next_offset", until_col=None)
    return rec.dedupe_log(read).select(*COORD, utf8_text("record_value").alias("message"))


# --- Batches and commits ----------------------------------------------------


def batch_offset_ranges(spark: SparkSession, tables_dir: str, scope: Scope = CLICK_ETL,
                        topics: Sequence[str] = CLICK_ETL_TOPICS) -> DataFrame:
    """``[from, until)`` and record count per subscribed partition for one resumed batch."""
    t = Tables(spark, tables_dir)
    starts = snapshot(resolve_starts(consume.subscribed_bounds(t.log, topics), scope_positions(t.commits, scope, topics)))
    return consume.ranges_columns(consume.plan_ranges(t.log, starts))


def batch_count(spark: SparkSession, tables_dir: str, scope: Scope = CLICK_ETL,
                topics: Sequence[str] = CLICK_ETL_TOPICS, out: str | None = None) -> DataFrame:
    """Runs one resumed batch -- lines printed only when it holds records, commit
    always -- and returns its ``record_count``."""
    t = Tables(spark, tables_dir)
    target = _out(spark, out, "batch_count")
    run = consume.consume_batch(t.log, _store(spark, t, target), scope, topics, posixpath.join(target, "lines"), known=t.partition_meta)
    return batch_count_op(run.ranges)


def commit_offsets(spark: SparkSession, tables_dir: str, scope: Scope = CLICK_ETL,
                   topics: Sequence[str] = CLICK_ETL_TOPICS, out: str | None = None) -> DataFrame:
    """Outputs one resumed batch, then commits each range's ``until_offset``;
    returns the appended commits."""
    t = Tables(spark, tables_dir)
    target = _out(spark, out, "commit_offsets")
    run = consume.consume_batch(t.log, _store(spark, t, target), scope, topics, posixpath.join(target, "lines"), known=t.partition_meta)
    return run.commits.select(*STORE_KEY, "next_offset")


def consume_catch_up(spark: SparkSession, tables_dir: str, config_id: int = CATCH_UP_CONFIG_ID,
                     out: str | None = None) -> DataFrame:
    """A bounded run of one configured app from its resolved starts to the current end."""
    t = Tables(spark, tables_dir)
    scope, topics, _ = config_settings(t, config_id, validate=True)
    target = _out(spark, out, "consume_catch_up")
    run = consume.consume_batch(t.log, _store(spark, t, target), scope, topics, posixpath.join(target, "lines"), known=t.partition_meta)
    return consume.ranges_columns(run.ranges)


def commit_start_positions(spark: SparkSession, tables_dir: str, scope: Scope = CLICK_ETL,
                           topics: Sequence[str] = CLICK_ETL_TOPICS, out: str | None = None) -> DataFrame:
    """Commits the resolved starts once, before any batch; returns the appended commits."""
    t = Tables(spark, tables_dir)
    store = _store(spark, t, _out(spark, out, "commit_start_positions"))
    starts = consume.resolve(t.log, store, scope, topics, known=t.partition_meta)
    return store.append_positions(scope, starts, offset_col="start_offset").select(*STORE_KEY, "next_offset")


def merge_positions(spark: SparkSession, tables_dir: str, scope: Scope = CLICK_ETL,
                    topics: Sequence[str] = CLICK_ETL_TOPICS, out: str | None = None) -> DataFrame:
    """Upserts one batch's ranges into a one-row-per-key positions table and
    returns the new version of the table."""
    t = Tables(spark, tables_dir)
    table = PositionsTable(spark, posixpath.join(_out(spark, out, "merge_positions"), "positions"))
    current = table.write(positions_of(t.commits))
    starts = snapshot(resolve_starts(consume.subscribed_bounds(t.log, topics), scope_positions(t.commits, scope, topics)))
    ranges = consume.plan_ranges(t.log, starts)
    updates = ranges.select(
        F.lit(scope.namespace).alias("namespace"),
        F.lit(scope.root_path).alias("root_path"),
        F.lit(scope.group_id).alias("group_id"),
        *KEY,
        F.col("until_offset").alias("next_offset"),
    )
    return table.write(store_ops.merge_positions(current, updates))


def compact_commits(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Rewrites the history as the deciding commit of each key, as a new store."""
    t = Tables(spark, tables_dir)
    target = posixpath.join(_out(spark, out, "compact_commits"), "commits")
    return CommitStore(spark, None, base=t.commits).compact(target).history()


def reset_group_offsets(spark: SparkSession, tables_dir: str, config_id: int = RESET_CONFIG_ID,
                        out: str | None = None) -> DataFrame:
    """Commits earliest or latest, per the config's reset policy, on every live
    subscribed partition; an unusable policy commits nothing."""
    t = Tables(spark, tables_dir)
    scope, topics, policy = config_settings(t, config_id)
    store = _store(spark, t, _out(spark, out, "reset_group_offsets"))
    p = (policy or "").lower()
    b = consume.subscribed_bounds(t.log, topics)
    if p == SMALLEST:
        rows = b.select(*KEY, F.col("earliest_offset").alias("next_offset"))
    elif p == LARGEST:
        rows = b.select(*KEY, F.col("latest_offset").alias("next_offset"))
    else:
        rows = b.select(*KEY, F.col("earliest_offset").alias("next_offset")).limit(0)
    return store.append_positions(scope, snapshot(rows)).select(*STORE_KEY, "next_offset")


def copy_group_offsets(spark: SparkSession, tables_dir: str, source: Scope = TELEMETRY_SINK,
                       target_group: str = TELEMETRY_REPLAY_GROUP, out: str | None = None) -> DataFrame:
    """Gives ``target_group`` (same namespace and root) the source group's current
    positions, unclamped; returns the appended commits."""
    t = Tables(spark, tables_dir)
    store = _store(spark, t, _out(spark, out, "copy_group_offsets"))
    target = Scope(source.namespace, source.root_path, target_group)
    positions = snapshot(store.positions(source))
    return store.append_positions(target, positions).select(*STORE_KEY, "next_offset")


def purge_orphan_positions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Writes the positions table without keys of partitions unknown to both the log
    and the brokers, and returns the removed keys."""
    t = Tables(spark, tables_dir)
    known = t.log.select(*KEY).union(t.partition_meta.select(*KEY)).distinct()
    positions = snapshot(positions_of(t.commits))
    orphans = positions.join(known, KEY, "left_anti")
    kept = positions.join(known, KEY, "left_semi")
    PositionsTable(spark, posixpath.join(_out(spark, out, "purge_orphan_positions"), "positions")).write(kept)
    return orphans.select(*STORE_KEY, "next_offset")


def validate_offset_commits(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Sets apart commits with no ``next_offset``: writes ``clean`` and ``quarantine``
    tables and returns the quarantined rows."""
    t = Tables(spark, tables_dir)
    target = _out(spark, out, "validate_offset_commits")
    clean, bad = split_unfilled(t.commits)
    clean.write.mode("errorifexists").parquet(posixpath.join(target, "clean"))
    bad.write.mode("errorifexists").parquet(posixpath.join(target, "quarantine"))
    return spark.read.schema(t.commits.schema).parquet(posixpath.join(target, "quarantine")).select(
        "commit_id", *STORE_KEY, "committed_at"
    )


def reset_and_consume(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Starts every config at earliest or latest per its reset policy and reads to
    the end, printing each record; returns per partition the start and records read."""
    t = Tables(spark, tables_dir)
    starts = snapshot(
        _config_live(t)
        .withColumn("_policy", reset_policy("reset_policy"))
        .where(F.col("_policy").isNotNull())
        .select("config_id", *KEY, "_policy", _policy_start().alias("from_offset"))
    )
    side = bounded_broadcast(starts.drop("_policy"))
    topics = sorted(r[0] for r in starts.select("topic").distinct().collect())
    log = rec.dedupe_log(t.log.select(*COORD, "record_value").where(F.col("topic").isin(topics)))
    records = log.join(side, KEY).where(F.col("log_offset") >= F.col("from_offset"))
    target = posixpath.join(_out(spark, out, "reset_and_consume"), "lines")
    rec.write_lines(rec.record_lines(records), target)
    # One count per partition serves all configs: each reads all of it or nothing.
    totals = t.log.where(F.col("topic").isin(topics)).groupBy(*KEY).agg(F.count_distinct("log_offset").alias("_n"))
    return starts.join(totals, KEY, "left").select(
        "config_id", *KEY, "from_offset", F.when(F.col("_policy") == SMALLEST, F.col("_n")).otherwise(0).cast("long").alias("record_count")
    )


# --- Audits and lag -----------------------------------------------------------


def commit_rewinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a key's position backwards."""
    return audits.commit_rewinds(Tables(spark, tables_dir).commits)


def commit_interval_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records acknowledged by each forward commit since the key's previous one."""
    t = Tables(spark, tables_dir)
    intervals = audits.commit_intervals(t.commits)
    return audits.count_in_ranges(t.log, intervals, ["commit_id"]).select(
        "commit_id", "from_offset", "until_offset", "records"
    )


def commit_lag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag at each commit against the brokers' last reported end before it."""
    t = Tables(spark, tables_dir)
    return audits.commit_lag_history(t.commits, t.partition_meta)


def group_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scope: commits, partitions, first and last commit."""
    return audits.group_activity(Tables(spark, tables_dir).commits)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far behind the end every stored key on a live partition would resume."""
    t = Tables(spark, tables_dir)
    return lag_ops.consumer_lag(t.log, t.commits)


def topic_lag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scope and topic: stored keys on live partitions, total and largest lag."""
    t = Tables(spark, tables_dir)
    return lag_ops.topic_lag_summary(t.log, t.commits)


def retention_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored positions overtaken by retention."""
    t = Tables(spark, tables_dir)
    return lag_ops.retention_loss(t.log, t.commits)


def ahead_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored positions beyond the end of the log."""
    t = Tables(spark, tables_dir)
    return lag_ops.ahead_positions(t.log, t.commits)


def orphan_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored positions of partitions with no records."""
    t = Tables(spark, tables_dir)
    return lag_ops.orphan_positions(t.log, t.commits)


def top_lagging_partitions(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` stored keys furthest behind the end of the log."""
    t = Tables(spark, tables_dir)
    return lag_ops.top_lagging(t.log, t.commits, n)


def backlog_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact records each stored key would still read, beside the offset difference."""
    t = Tables(spark, tables_dir)
    return lag_ops.backlog_record_counts(t.log, t.commits)


def keep_segment_summary(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Writes the per-segment summary (:func:`segment_ranges`) as a table to keep
    beside the log, and returns it.  Segments are immutable, so a kept summary
    only needs the new segments' rows appended."""
    target = posixpath.join(_out(spark, out, "segment_summary"), "segments")
    audits.segment_ranges(Tables(spark, tables_dir).log).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def approx_backlog_records(spark: SparkSession, tables_dir: str, segment_summary: str | None = None) -> DataFrame:
    """Unread records per scope from per-segment summaries plus the segments that
    straddle each start; ``segment_summary`` is the path of a kept summary."""
    t = Tables(spark, tables_dir)
    kept = spark.read.parquet(segment_summary) if segment_summary else None
    return lag_ops.approx_backlog_records(t.log, t.commits, kept)
