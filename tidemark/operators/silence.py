"""When senders were active, and the silences between.

Activity is kept as stretches of time without a long pause.  Joining stretches gives the same
whatever order they come in, so late records mend silences that were already reported.
Times are microseconds since 1970.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACTIVITY_SCHEMA = "record_key binary, active_from long, active_until long"


def activity(records: DataFrame, pause: int) -> DataFrame:
    """Stretches in which each key sent; records without key or time are left out.

    Records in one slot of ``pause`` microseconds can't be further apart than that, so each task
    sends at most one row per key and slot, however often a key occurs.
    """
    sent = records.where("record_key is not null and record_ts is not null").select("record_key", F.unix_micros("record_ts").alias("at"))
    return sent.groupBy("record_key", F.floor(F.col("at") / pause).alias("slot")).agg(
        F.min("at").alias("active_from"), F.max("at").alias("active_until")).drop("slot")


def join_activity(stretches: DataFrame, pause: int) -> DataFrame:
    """Joins the stretches of a key that overlap or are at most ``pause`` apart."""
    in_order = Window.partitionBy("record_key").orderBy("active_from", "active_until")
    before = F.max("active_until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("active_from") - before > pause, F.lit(True)).cast("int")
    runs = stretches.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("record_key", "_run").agg(F.min("active_from").alias("active_from"), F.max("active_until").alias("active_until")).drop("_run")


def silences(stretches: DataFrame, pause: int) -> DataFrame:
    """Pauses longer than ``pause``; ``silent_until`` is null for one that lasts to the latest time of any key."""
    latest = stretches.agg(F.max("active_until")).first()[0]
    again = F.lead("active_from").over(Window.partitionBy("record_key").orderBy("active_from"))
    ends = join_activity(stretches, pause).withColumn("again", again)
    return ends.where(F.col("again").isNotNull() | (F.lit(latest) - F.col("active_until") > pause)).select(
        "record_key", F.timestamp_micros("active_until").alias("silent_from"), F.timestamp_micros("again").alias("silent_until"))
