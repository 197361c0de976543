"""Ordered computations within a partition or key that stay balanced under skew.

A window partitioned by ``(topic, partition_id)`` sends a whole log
partition to one task; one hot partition may hold a third of all rows.
These helpers cut the order column into fixed-width blocks, run the window
per ``(key, block)`` so no window group exceeds ``block_size`` distinct
values, and stitch blocks together through a small per-block summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets per block: bounds one window group to about a million rows.
DEFAULT_BLOCK = 1 << 20

_BLK = "_block"
_SENT = "_sentinel"


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str] = (),
    prefix: str = "prev_",
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Adds ``prev_<order_col>`` and ``prev_<value>`` from the preceding row in
    ``order_col`` order within ``keys``; null on each key's first row.

    ``order_col`` must be an integral column, unique within a key.  Equivalent
    to ``lag`` over ``Window.partitionBy(keys).orderBy(order_col)``.
    """
    keys = list(keys)
    values = [order_col, *value_cols]
    d = df.withColumn(_BLK, F.floor(F.col(order_col) / F.lit(block_size))).withColumn(
        _SENT, F.lit(False)
    )
    # Last row of every non-empty block; each value via max_by keeps hash aggregation.
    last = d.groupBy(*keys, _BLK).agg(
        F.max(order_col).alias(order_col),
        *[F.max_by(c, order_col).alias(c) for c in value_cols],
    )
    wb = Window.partitionBy(*keys).orderBy(_BLK)
    # The previous non-empty block's last row becomes a sentinel at the head of the block.
    sentinels = (
        last.select(*keys, _BLK, *[F.lag(c).over(wb).alias(c) for c in values])
        .where(F.col(order_col).isNotNull())
        .withColumn(_SENT, F.lit(True))
    )
    cols = [*keys, _BLK, *values, _SENT]
    rest = [c for c in df.columns if c not in cols]
    stitched = d.select(*cols, *rest).unionByName(sentinels, allowMissingColumns=True)
    w = Window.partitionBy(*keys, _BLK).orderBy(order_col)
    out = stitched.select(
        *stitched.columns, *[F.lag(c).over(w).alias(prefix + c) for c in values]
    ).where(~F.col(_SENT))
    return out.drop(_BLK, _SENT)


def count_below(
    offsets: DataFrame,
    points: DataFrame,
    keys: Sequence[str] = ("topic", "partition_id"),
    offset_col: str = "log_offset",
    point_col: str = "point",
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """For every row of ``points`` (``keys``, ``point_col``), the number of rows of
    ``offsets`` with the same keys and ``offset_col < point``, as ``below``.

    ``offsets`` must hold distinct values per key.  Any number of points per key
    costs one pass: records in ``[a, b)`` are ``below(b) - below(a)``, with no
    range join that would repeat every record once per range.
    """
    keys = list(keys)
    pts = points.select(*keys, point_col).distinct().withColumn(
        _BLK, F.floor(F.col(point_col) / F.lit(block_size))
    )
    off = offsets.select(*keys, F.col(offset_col).alias("_v")).withColumn(
        _BLK, F.floor(F.col("_v") / F.lit(block_size))
    )
    # Records in blocks wholly before each point's block, from per-block counts.
    per_block = off.groupBy(*keys, _BLK).agg(F.count(F.lit(1)).alias("_n"))
    point_blocks = pts.select(*keys, _BLK).distinct().withColumn("_n", F.lit(0).cast("long"))
    wb = Window.partitionBy(*keys).orderBy(_BLK).rangeBetween(Window.unboundedPreceding, -1)
    before = (
        per_block.unionByName(point_blocks)
        .groupBy(*keys, _BLK)
        .agg(F.sum("_n").alias("_n"))
        .select(*keys, _BLK, F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_before"))
    )
    # Records of the point's own block below the point, by a running count in
    # (value, kind) order where a point sorts ahead of an equal offset.
    in_blocks = off.join(point_blocks.select(*keys, _BLK), [*keys, _BLK], "left_semi")
    mixed = in_blocks.select(
        *keys, _BLK, "_v", F.lit(1).alias("_kind"), F.lit(1).alias("_w")
    ).unionByName(
        pts.select(*keys, _BLK, F.col(point_col).alias("_v"), F.lit(0).alias("_kind"), F.lit(0).alias("_w"))
    )
    wi = (
        Window.partitionBy(*keys, _BLK)
        .orderBy("_v", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within = (
        mixed.select(*keys, _BLK, "_v", "_kind", F.sum("_w").over(wi).alias("_within"))
        .where(F.col("_kind") == 0)
        .drop("_kind")
    )
    return (
        within.join(before, [*keys, _BLK])
        .select(*keys, F.col("_v").alias(point_col), (F.col("_before") + F.col("_within")).cast("long").alias("below"))
    )


def running_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str = "max_before",
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Adds ``out_col``: the greatest non-null ``value_col`` over the rows of the
    same keys that come strictly earlier in ``order_col`` order (null if none).

    ``order_col`` must be integral and unique within a key.  The window runs per
    ``(key, block)``; each block starts from the greatest value of all earlier
    blocks, taken from a small per-block summary.
    """
    keys = list(keys)
    d = df.withColumn(_BLK, F.floor(F.col(order_col) / F.lit(block_size)))
    per_block = d.groupBy(*keys, _BLK).agg(F.max(value_col).alias("_bmax"))
    wb = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*keys, _BLK, F.max("_bmax").over(wb).alias("_carry"))
    wi = Window.partitionBy(*keys, _BLK).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = d.withColumn("_within", F.max(value_col).over(wi))
    return (
        within.join(carry, [*keys, _BLK])
        .withColumn(out_col, F.greatest("_within", "_carry"))
        .drop(_BLK, "_within", "_carry")
    )
