"""A Merkle tree over a dataset, and a check of every row against its root.

``hash`` is SHA-256 in lower-case hex of its inputs put together.  A row's leaf is the hash of its
fields, each written as ``-`` if null and else as its length in bytes, ``:`` and its value.  The
leaves of a source ascend by id; runs of three become one hash, until one is left, and the
sources' hashes become the root in the same way.

The levels are stored once, a row per run with its hashes and a link to the run above.  From the root
down, each run gets its way up from the run above: the hashes that stand before and after the way in every
run.  A leaf is joined once, with its own run, and climbs from there: at each level it puts the
hash that it has between those two and goes on with the result.

Null ids and repeated rows have leaves of their own; leaves with equal ids are ordered by hash.  An empty
table gives no rows.  A table with a single row is its own root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.joins import snapshot

RUN = 3
TOP = 64  # level at which the tree that joins the sources' trees begins

# Hashes are kept as 32 bytes, but hashed as text.
_WAY = "array<struct<before: binary, after: binary>>"


def row_hash(columns: Sequence[str | Column]) -> Column:
    """The leaf of a row with these fields, in this order."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``pos``, each row's place in its group (from 0), ``size``, the group's number of
    rows, ``tree``, the group's place among all groups, ``begin``, the number of rows in earlier groups, and ``row``, a number of its own.

    Rows are sorted in parts; only counts per part and group meet in one place."""
    parts = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    parts = snapshot(parts.withColumn("row", F.monotonically_increasing_id()), "sorted-rows")
    part = F.shiftright("row", 33)
    counts = parts.groupBy(group, part.alias("part")).agg(F.count(F.lit(1)).alias("here"), F.min("row").alias("first_row"))
    of_group = Window.partitionBy(group)
    spans = counts.withColumns({"size": F.sum("here").over(of_group), "before": F.sum("here").over(of_group.orderBy("part")) - F.col("here")})
    trees = snapshot(spans.select(group, "size").distinct(), "groups")
    in_order = Window.orderBy(group)
    trees = trees.select(group, (F.row_number().over(in_order).cast("long") - 1).alias("tree"), (F.sum("size").over(in_order) - F.col("size")).alias("begin"))
    spans = spans.alias("s").join(trees.alias("t"), F.col(f"s.{group}").eqNullSafe(F.col(f"t.{group}"))).select(
        F.col(f"s.{group}").alias("_group"), "part", "first_row", "size", "before", "tree", "begin")
    same = F.col(group).eqNullSafe(F.col("_group")) & (part == F.col("part"))
    return parts.join(snapshot(spans, "spans"), same).withColumn("pos", F.col("before") + F.col("row") - F.col("first_row")).drop("_group", "part", "first_row", "before")


def _with_run(nodes: DataFrame, n_trees: int) -> DataFrame:
    """``nodes`` with the ``run`` that each belongs to and its ``slot`` there; null for the root.

    A run's number holds its level and the place of its first leaf among all rows."""
    number = lambda level, begin, pos: F.shiftleft(level.cast("long"), 56) + begin + F.floor(pos / RUN) * F.pow(F.lit(RUN), level % TOP + 1).cast("long")
    run = F.when(F.col("size") > 1, number(F.col("level"), F.col("begin"), F.col("pos")))
    slot = F.when(F.col("size") > 1, F.col("pos") % RUN)
    if n_trees > 1:
        below = F.col("level") < TOP
        run = run.when(below, number(F.lit(TOP), F.lit(0), F.col("tree")))
        slot = slot.when(below, F.col("tree") % RUN)
    return nodes.withColumns({"run": run, "slot": slot.cast("int")})


def _build(nodes: DataFrame, n_trees: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """The runs above ``nodes`` (``tree, level, begin, pos, size, hash``), level by level, and the topmost node of each tree."""
    runs, tops = [], []
    while True:
        tops.append(nodes.where("size = 1").select("tree", "hash"))
        grouped = _with_run(nodes.where("size > 1"), n_trees).groupBy("run", "tree", "level", "begin", "size", F.floor(F.col("pos") / RUN).alias("pos")).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("slot", "hash"))), lambda n: n.hash).alias("hashes"))
        text = F.array_join(F.transform("hashes", lambda h: F.lower(F.hex(h))), "")
        above = grouped.select(
            F.col("run").alias("of"), "hashes", "tree", (F.col("level") + 1).alias("level"), "begin", "pos", F.ceil(F.col("size") / RUN).alias("size"), F.unhex(F.sha2(text, 256)).alias("hash"))
        nodes = snapshot(above, "merkle-level")
        if nodes.isEmpty():
            return runs, tops
        runs.append(_with_run(nodes, n_trees).select(F.col("of").alias("run"), "hashes", F.col("run").alias("next_run"), F.col("slot").alias("next_slot")))


def _together(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def verify_rows(rows: DataFrame, leaf: Column, found: Column, group: str = "source", key: str = "doc_id") -> DataFrame:
    """Check every row against the root over all rows.

    ``leaf`` is the hash of a row as it was when the tree was built, ``found`` that of what is there now.
    Returns ``key``, ``leaf``, ``subroot`` (of its group), ``root``, ``proof_sha256`` (the hash of all
    hashes that a climb adds), ``folded_root``, where it ends, and ``verified``.
    """
    digest = lambda column, name: F.unhex(column).alias(name)
    numbered = _numbered(rows.select(F.col(key).alias("key"), F.col(group).alias("group"), digest(leaf, "hash"), digest(found, "start")), "group", ["key", "hash"])
    leaves = snapshot(numbered.withColumn("level", F.lit(0)).drop("group"), "leaves")
    n_trees = leaves.agg(F.max("tree")).first()[0]
    n_trees = 0 if n_trees is None else n_trees + 1
    runs, tops = _build(leaves, n_trees)
    subroots = snapshot(_together(tops), "subroots")
    of_groups = subroots.select("tree", F.lit(TOP).alias("level"), F.lit(0).cast("long").alias("begin"), F.col("tree").alias("pos"), F.lit(n_trees).cast("long").alias("size"), "hash")
    above, root = _build(of_groups.withColumn("tree", F.lit(-1).cast("long")), n_trees)
    text = lambda column: F.lower(F.hex(column))
    others = F.transform("way", lambda s: text(F.concat(s.before, s.after)))
    folded = F.aggregate("way", F.col("start"), lambda found, s: F.unhex(F.sha2(text(F.concat(s.before, found, s.after)), 256)))
    checked = _with_ways(_with_run(leaves, n_trees), _ways(runs, above)).withColumns({"proof_sha256": F.sha2(F.array_join(others, ""), 256), "folded_root": text(folded)})
    return (
        checked.select("tree", F.col("key").alias(key), text("hash").alias("leaf"), "proof_sha256", "folded_root")
        .join(subroots.select("tree", text("hash").alias("subroot")), "tree")
        .join(F.broadcast(_together(root).select(text("hash").alias("root"))))
        .select(key, "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
    )


def _with_ways(nodes: DataFrame, runs: DataFrame | None) -> DataFrame:
    """``nodes`` with ``way``, what stands before and after each node's way in every run up to the root."""
    nothing = F.array().cast(_WAY)
    if runs is None:
        return nodes.withColumn("way", nothing)
    side = lambda keep: F.aggregate(F.filter("_hashes", keep), F.lit(b""), lambda all, h: F.concat(all, h))
    step = F.struct(side(lambda _, i: i < F.col("slot")).alias("before"), side(lambda _, i: i > F.col("slot")).alias("after"))
    joined = nodes.join(runs.select(F.col("run").alias("_run"), F.col("hashes").alias("_hashes"), F.col("way").alias("_way")), F.col("run") == F.col("_run"), "left")
    return joined.withColumn("way", F.when(F.col("_run").isNull(), nothing).otherwise(F.concat(F.array(step), "_way"))).drop("_run", "_hashes", "_way")


def _ways(runs: Sequence[DataFrame], above: Sequence[DataFrame]) -> DataFrame | None:
    """The runs that leaves belong to, with their ways to the root.  ``above`` joins the trees of ``runs``."""
    link = lambda level, up: _with_ways(level.select(F.col("run").alias("of"), "hashes", F.col("next_run").alias("run"), F.col("next_slot").alias("slot")), up).select(F.col("of").alias("run"), "hashes", "way")
    joint = None
    for level in reversed(above):
        joint = link(level, joint)
    if joint is not None:
        joint = snapshot(joint, "joint-ways")
    ways = joint
    for level in reversed(runs):
        ways = link(level, ways)
        # A tree of few levels ends in the runs that join the trees.
        ways = ways if joint is None else ways.unionByName(joint)
    return ways
