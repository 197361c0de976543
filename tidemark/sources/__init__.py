"""Readers for the log, the commit store, broker polls and consumer settings."""

from tidemark.sources.tables import (
    Tables,
    read_commits,
    read_consumer_configs,
    read_log,
    read_partition_meta,
)

__all__ = ["Tables", "read_commits", "read_consumer_configs", "read_log", "read_partition_meta"]
