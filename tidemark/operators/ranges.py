"""A batch's offset ranges and record counts, idle partitions included.

``from_offset`` is the partition's position before the batch and
``until_offset`` the greatest offset read plus one, or ``from_offset`` when
the batch holds nothing for it.  Offsets have gaps (compaction, control
records), so the count is of distinct records, never ``until - from``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import KEY


def batch_ranges(positions: DataFrame, batch: DataFrame, position_col: str = "start_offset") -> DataFrame:
    """Ranges of one batch.

    ``positions``: one row per partition the consumer owns, with its position;
    ``batch``: the batch's records (copies allowed), all at or past the position.
    ``rows`` counts rows including copies, so a reader can skip deduplication
    when it equals ``record_count``.
    Counting distinct offsets shuffles on the full coordinate, so a hot
    partition is spread over every task.
    """
    agg = batch.groupBy(*KEY).agg(
        (F.max("log_offset") + F.lit(1)).alias("_end"),
        F.count_distinct("log_offset").alias("_n"),
        F.count(F.lit(1)).alias("_rows"),
    )
    p = positions.select(*KEY, F.col(position_col).alias("from_offset"))
    return p.join(agg, KEY, "left").select(
        *KEY,
        "from_offset",
        F.coalesce("_end", "from_offset").alias("until_offset"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("record_count"),
        F.coalesce("_rows", F.lit(0)).cast("long").alias("rows"),
    )


def batch_count(ranges: DataFrame) -> DataFrame:
    """Total records of a batch as one row, ``record_count``."""
    return ranges.agg(F.coalesce(F.sum("record_count"), F.lit(0)).cast("long").alias("record_count"))
