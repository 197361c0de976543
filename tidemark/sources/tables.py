"""Batch readers for the four tables, always with an explicit schema.

Reading with a fixed schema avoids inference jobs and keeps the scan's
``ReadSchema`` minimal once Catalyst prunes columns.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import (
    COMMIT_SCHEMA,
    CONSUMER_CONFIG_SCHEMA,
    LOG_SCHEMA,
    PARTITION_META_SCHEMA,
)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The message log: one row per exported record (copies possible).

    A log stored partitioned by ``topic`` (``topic=<name>/`` folders) reads the
    same, and topic filters then prune whole folders.
    """
    return spark.read.schema(LOG_SCHEMA).parquet(path).select(*LOG_SCHEMA.fieldNames())


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """The offset store's commit history."""
    return spark.read.schema(COMMIT_SCHEMA).parquet(path)


def read_partition_meta(spark: SparkSession, path: str) -> DataFrame:
    """Periodic broker polls of each partition's state."""
    return spark.read.schema(PARTITION_META_SCHEMA).parquet(path)


def read_consumer_configs(spark: SparkSession, path: str) -> DataFrame:
    """Settings of each consumer application."""
    return spark.read.schema(CONSUMER_CONFIG_SCHEMA).parquet(path)


class Tables:
    """The four tables stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return posixpath.join(self.folder, f"{name}.parquet")

    @property
    def log(self) -> DataFrame:
        return read_log(self.spark, self.path("log_records"))

    @property
    def commits(self) -> DataFrame:
        return read_commits(self.spark, self.path("offset_commits"))

    @property
    def partition_meta(self) -> DataFrame:
        return read_partition_meta(self.spark, self.path("partition_meta"))

    @property
    def configs(self) -> DataFrame:
        return read_consumer_configs(self.spark, self.path("consumer_configs"))
