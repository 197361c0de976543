"""Moving records to other partitions: new offsets without gaps, and where groups go on there.

Numbering a partition in order would take one task per partition.  Instead each old partition is cut
into stretches of at most ``DEFAULT_BLOCK`` offsets; only the stretches' sizes are added up in
order, and the records of each are numbered on their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.joins import bounded_broadcast, snapshot
from tidemark.operators.ordered import DEFAULT_BLOCK
from tidemark.schemas import SCOPE

# The old partitions take turns this often, so that a group which has read most of each
# also finds most of every new partition behind it.
FEWEST_STRETCHES = 64

_BLOCK = ["new_partition", "stretch", "partition_id"]


@dataclass
class Renumbered:
    """``records`` with ``new_offset``, counted from 0, and what :func:`moved_positions` needs to know."""

    records: DataFrame
    blocks: DataFrame
    cuts: DataFrame


def _stretch(offset: str) -> F.Column:
    return F.expr(f"({offset} - earliest_offset) div width").alias("stretch")


def renumber(records: DataFrame, bounds: DataFrame, block_size: int = DEFAULT_BLOCK) -> Renumbered:
    """Numbers one topic's records anew within their ``new_partition``.

    ``records`` holds each record once; ``bounds`` is a snapshot of the old partitions' bounds.
    Records of one old partition keep their order.
    """
    span = F.col("latest_offset") - F.col("earliest_offset")
    widest = bounds.agg(F.max(span)).first()[0] or 1
    stretches = max(FEWEST_STRETCHES, -(-widest // block_size))
    cuts = bounds.select("partition_id", "earliest_offset", F.ceil(span / stretches).cast("long").alias("width"))
    cut = records.join(bounded_broadcast(cuts), "partition_id").withColumn("stretch", _stretch("log_offset")).drop("earliest_offset", "width")
    earlier = Window.partitionBy("new_partition").orderBy("stretch", "partition_id").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy(*_BLOCK).agg(F.count(F.lit(1)).alias("size"))
    blocks = snapshot(sizes.withColumn("first_new", F.coalesce(F.sum("size").over(earlier), F.lit(0))), "blocks")
    place = F.row_number().over(Window.partitionBy(*_BLOCK).orderBy("log_offset")) - 1
    numbered = cut.withColumn("_place", place).join(bounded_broadcast(blocks.drop("size")), _BLOCK)
    return Renumbered(numbered.withColumn("new_offset", F.col("first_new") + F.col("_place")).drop("_place", "first_new", "stretch"), blocks, cuts)


def moved_positions(positions: DataFrame, moved: DataFrame, numbering: Renumbered, partitions: int) -> DataFrame:
    """Each group's ``next_offset`` in the new partitions 0 to ``partitions`` - 1: the first record it has not read, or the end.

    ``positions`` are the groups' positions in the old partitions and ``moved`` the written records
    (old and new partition and offset).  Nothing unread is skipped; some records may be read again.
    Only the stretch that a position falls into is searched, later ones are known by their first record.
    """
    old = [r.partition_id for r in numbering.cuts.select("partition_id").collect()]
    groups = snapshot(positions.select(*SCOPE).distinct(), "groups")
    everywhere = groups.withColumn("partition_id", F.explode(F.lit(old).cast("array<int>"))).join(numbering.cuts, "partition_id")
    at = everywhere.join(positions, [*SCOPE, "partition_id"], "left").select(
        *SCOPE, "partition_id", "earliest_offset", "width", F.coalesce("next_offset", "earliest_offset").alias("position"))
    at = snapshot(at.select(*SCOPE, "partition_id", "position", _stretch("position")), "positions")
    points = at.select("partition_id", "position", "stretch").distinct()
    found = ["partition_id", "position", "new_partition"]
    searched = (
        moved.join(bounded_broadcast(numbering.cuts), "partition_id").withColumn("stretch", _stretch("log_offset"))
        .join(bounded_broadcast(points), ["partition_id", "stretch"]).where("log_offset >= position")
        .groupBy(*found).agg(F.min("new_offset").alias("first_new"))
    )
    later = numbering.blocks.withColumnRenamed("stretch", "_later").join(points, "partition_id").where("_later > stretch").groupBy(*found).agg(
        F.min("first_new").alias("first_new"))
    unread = at.join(searched.unionByName(later), ["partition_id", "position"]).groupBy(*SCOPE, "new_partition").agg(F.min("first_new").alias("first_new"))
    ends = numbering.blocks.groupBy("new_partition").agg(F.sum("size").alias("end"))
    return (
        groups.withColumn("new_partition", F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))))
        .join(ends, "new_partition", "left").join(unread, [*SCOPE, "new_partition"], "left")
        .select(*SCOPE, F.col("new_partition").alias("partition_id"), F.coalesce("first_new", "end", F.lit(0)).alias("next_offset"))
    )
