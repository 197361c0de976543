"""Joins of the big log against small per-partition tables.

Position and range tables hold at most one row per log partition (per
scope).  They are broadcast only after their row count has been checked;
past the limit the join falls back to a shuffle join, which AQE may still
turn into a broadcast at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import work_path

# A position row is ~100 bytes, so this keeps a broadcast well under 100 MB.
DEFAULT_BROADCAST_ROWS = 1_000_000


def snapshot(df: DataFrame, name: str = "snapshot", **options: str | int) -> DataFrame:
    """Materialize a small derived table once, cutting its lineage.

    The table is written as Parquet under the shared folder and read back, so
    it survives executor loss, later appends to its inputs cannot change it,
    and it is computed by exactly one job (an eager ``checkpoint()`` computes
    its input twice: once to count, once to write).  ``options`` go to the Parquet writer.
    """
    path = work_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    ``df`` should be a snapshot, so that counting it does not recompute it.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
