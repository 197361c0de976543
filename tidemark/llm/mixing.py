"""Mixing sources to target sizes by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix.  The rates
stay as close as they can (in relative entropy) to given base rates while each source
meets its target size.  Such rates are the base rates times ``exp(tilt)`` of the
document's source, where the tilts solve a convex dual problem; Newton steps find them,
each one an aggregation over the corpus.  Rates are then rounded into whole copies.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.quality import SPACE, SPACES
from tidemark.operators.joins import bounded_broadcast, snapshot

# Documents of one source that are rounded together.
BLOCK = 20_000


def n_words(text: str = "text") -> Column:
    """Words between ASCII white space; 0 for null."""
    left = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(SPACES))
    return F.when(left == "", 0).otherwise(F.size(F.split(left, SPACE))).cast("long")


def length_rates(size: Column, short: int = 50) -> Column:
    """Base rates that prefer whole texts to fragments: 1 from ``short`` words on, down to a quarter for the shortest.

    They take few values, so that the Newton steps work on few groups per source."""
    return F.when(size >= short, 1.0).when(size >= short / 2, 0.5).otherwise(0.25)


def source_targets(totals: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """``totals`` (``source``, ``source_size``) with each source's ``target``.

    Sources in the order of their names, null last, weigh ``weights``, repeating.  They
    share the sum of all sizes by weight, but none gets more than ``most`` times its own
    size; what is above goes to the others by weight, until no source is above.
    """
    from pyspark.sql import Window

    # One row per source: the only place where they are all in one task.
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (number % len(weights) + 1).cast("int"))
    sources = snapshot(totals.withColumns({"weight": weight, "ceiling": F.col("source_size") * most}), "sources")
    level, before = None, -1
    while True:
        free = F.lit(True) if level is None else F.col("weight") * level < F.col("ceiling")
        r = sources.agg(
            F.sum("source_size").alias("all"), F.sum(F.when(~free, F.col("ceiling"))).alias("full"), F.sum(F.when(free, F.col("weight"))).alias("weight"), F.count(F.when(~free, 1)).alias("n")
        ).first()
        if r.n == before or not r.weight:
            break
        level, before = ((r["all"] or 0) - (r.full or 0)) / r.weight, r.n
    return sources.withColumn("target", F.least(F.col("ceiling"), F.col("weight") * F.lit(float(level or 0)))).select("source", "source_size", "target")


def balance(sized: DataFrame, targets: DataFrame, most: float = 3.0, tolerance: float = 1e-9, most_steps: int = 50) -> DataFrame:
    """``targets`` with the ``tilt`` of each source.

    ``sized`` has ``source``, ``size`` and ``base`` (a base rate above 0).  The rate of a
    document is ``least(most, base * exp(tilt))``.  A Newton step on the dual's condition,
    that the taken size equals the target, needs two sums per source.  A step that leaves the
    interval in which the tilt must lie is replaced by that interval's middle.
    Stops when every source is within ``tolerance`` (a share) of its target, and raises if
    ``most_steps`` don't get there.
    """
    cells = snapshot(sized.groupBy("source", "base").agg(F.sum("size").alias("size")), "cells")
    # At the low end the target would be met if no rate had a limit, at the high end all rates are at it.
    ends = cells.groupBy(F.col("source").alias("s")).agg(F.sum(F.col("size") * F.col("base")).alias("all"), F.min("base").alias("least"), (most * F.sum("size")).alias("full"))
    tilts = targets.join(ends, F.col("source").eqNullSafe(F.col("s"))).select(
        "source", "source_size", "target", F.coalesce(F.log(F.col("target") / F.nullif("all", F.lit(0.0))), F.lit(0.0)).alias("low"), F.log(most / F.col("least")).alias("high"), "full")
    tilts = tilts.withColumn("tilt", F.when((F.col("target") < F.col("full")) | (F.col("full") == 0), F.col("low")).otherwise(F.col("high"))).drop("full")
    for _ in range(most_steps):
        rate = F.col("base") * F.exp("tilt")
        taken = F.sum(F.col("size") * F.least(F.lit(most), rate))
        slope = F.sum(F.when(rate < most, F.col("size") * rate))
        t = bounded_broadcast(tilts)
        sums = cells.join(t, cells.source.eqNullSafe(t.source)).groupBy(t.source, "source_size", "target", "tilt", "low", "high").agg(taken.alias("taken"), slope.alias("slope"))
        # On a logarithmic scale the condition is a straight line wherever no rate is at its limit.
        step = F.when((F.col("target") > 0) & (F.col("taken") > 0), F.log(F.col("target") / F.col("taken")) * F.col("taken") / F.col("slope"))
        narrowed = sums.withColumns({
            "low": F.when(F.col("taken") <= F.col("target"), F.col("tilt")).otherwise(F.col("low")),
            "high": F.when(F.col("taken") >= F.col("target"), F.col("tilt")).otherwise(F.col("high")),
            "next": F.col("tilt") + step,
        })
        inside = F.coalesce(F.col("next").between(F.col("low"), F.col("high")), F.lit(False))
        moved = snapshot(narrowed.withColumn("next", F.when(inside, F.col("next")).otherwise((F.col("low") + F.col("high")) / 2)), "tilts")
        missed = F.when((F.col("target") > 0) & (F.col("taken") > 0), F.abs(F.col("taken") / F.col("target") - 1))
        if (moved.agg(F.max(missed)).first()[0] or 0) <= tolerance:
            return moved.select("source", "source_size", "target", "tilt")
        tilts = moved.select("source", "source_size", "target", F.col("next").alias("tilt"), "low", "high")
    raise ArithmeticError(f"the mix does not meet its targets after {most_steps} steps")


def _round_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole copies, the largest documents first; each takes over the error left so far."""
    rows = rows.sort_values(["weight", "tie"], ascending=[False, True], kind="stable")
    copies, error = [], 0.0
    for rate, weight in zip(rows["rate"].tolist(), rows["weight"].tolist()):
        low = int(rate + 1e-9)
        up = rate - low > 1e-9 and error + (rate - low) * weight >= weight / 2
        copies.append(low + up)
        error += (rate - low - up) * weight
    return rows.assign(copies=copies)[["key", "source", "size", "source_size", "target", "n", "copies"]]


def mix(docs: DataFrame, key: Column, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, source: str = "source", text: str = "text", base: Callable[[Column], Column] = length_rates) -> DataFrame:
    """How often the mix takes each document.

    ``base`` gives a document's base rate, above 0, from its size in words: where a source is
    cut, documents with a low rate go first, and where it is repeated, they are repeated less.
    One row per distinct ``key`` and source: ``key``, ``source``, ``size`` (words),
    ``source_size``, ``target``, ``n`` (rows of ``docs`` with this key) and ``copies`` (of
    each of those rows).  Rows with the same key should have the same text; they are taken
    equally often.  A null source is a source; a null text has size 0.  The taken size of
    a source misses its target by about its smallest document.
    """
    sized = docs.select(key.alias("key"), F.col(source).alias("source"), n_words(text).alias("size"))
    sized = snapshot(sized.groupBy("key", "source").agg(F.max("size").alias("size"), F.count("*").alias("n")).withColumn("base", base(F.col("size"))), "sizes")
    per_row = sized.withColumn("size", F.col("size") * F.col("n"))
    totals = per_row.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    targets = source_targets(totals.drop("docs"), weights, most)
    tilts = balance(per_row, targets, most).join(totals.select(F.col("source").alias("s"), "docs"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    tilts = bounded_broadcast(snapshot(tilts, "tilts"))
    rated = sized.join(tilts, sized.source.eqNullSafe(tilts.source)).select(
        "key", sized.source, "size", "source_size", "target", "n", (F.col("size") * F.col("n")).alias("weight"),
        F.when(F.col("target") > 0, F.least(F.lit(most), F.col("base") * F.exp("tilt"))).otherwise(0.0).alias("rate"),
        F.xxhash64("key").alias("tie"),
        # A large source is rounded in blocks, so that no task holds all of it.
        F.pmod(F.xxhash64("key"), F.ceil(F.col("docs") / BLOCK)).alias("block"),
    )
    kind = sized.schema["key"].dataType.simpleString()
    return rated.groupBy("source", "block").applyInPandas(_round_block, f"key {kind}, source string, size long, source_size long, target double, n long, copies long")


def apply_mix(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """``docs`` with every row as often as the mix takes it.

    Columns stay as they are, whatever their names.  Repeated rows are taken equally often; a
    null source is a source, and rows without words are left out or taken like the rest of theirs.
    """
    key = F.concat_ws(":", F.col(id_column), F.xxhash64("text"), F.xxhash64("source"))
    taken = mix(docs, key, **options).where("copies > 0").select("key", "copies")
    rows = docs.select(F.struct("*").alias("row"), key.alias("key")).join(taken, "key")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
