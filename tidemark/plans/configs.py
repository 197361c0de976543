"""Consumer application settings: topic lists, reset policies, validation.

The settings table is small (one row per application), but every function
here is an ordinary DataFrame plan so it composes with the log-side
aggregates without collecting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.topics import reset_policy, topic_set
from tidemark.operators.bounds import known_topics
from tidemark.schemas import SCOPE


def config_topics(configs: DataFrame) -> DataFrame:
    """One row per (config, subscribed name) with the config's scope and raw policy.

    Null or blank settings give the config no rows.
    """
    return configs.select(
        "config_id", *SCOPE, "reset_policy", F.explode(topic_set("topics")).alias("topic")
    )


def parse_topic_list(configs: DataFrame) -> DataFrame:
    """``config_id, topic`` for every name in each config's topic setting."""
    return config_topics(configs).select("config_id", "topic")


def validate_consumer_configs(configs: DataFrame, log: DataFrame, partition_meta: DataFrame) -> DataFrame:
    """Per config: ``valid``, ``reason`` (``no_topics`` or ``unknown_topic``),
    ``topic_count`` and the ``effective_policy`` that will apply."""
    known = known_topics(log, partition_meta).withColumn("_known", F.lit(True))
    per_topic = config_topics(configs).join(known, "topic", "left")
    summary = per_topic.groupBy("config_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(F.col("_known").isNull(), 1).otherwise(0)).alias("_unknown"),
    )
    j = configs.select("config_id", "reset_policy").join(summary, "config_id", "left")
    reason = F.when(F.coalesce("_n", F.lit(0)) == 0, F.lit("no_topics")).when(
        F.col("_unknown") > 0, F.lit("unknown_topic")
    )
    return j.select(
        "config_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.coalesce("_n", F.lit(0)).cast("int").alias("topic_count"),
        reset_policy("reset_policy").alias("effective_policy"),
    )


def unknown_subscribed_topics(configs: DataFrame, log: DataFrame, partition_meta: DataFrame) -> DataFrame:
    """Subscribed names with no known partition in the log or the brokers' polls."""
    known = known_topics(log, partition_meta)
    return parse_topic_list(configs).join(known, "topic", "left_anti").select("config_id", "topic")
