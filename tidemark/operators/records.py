"""The record path: select topics, drop export copies, read ranges, decode, format.

Payloads are read once and never shuffled on their way to the output: surplus
copies are found from the key columns and then skipped by their place in the
files.  Range and position tables are broadcast after a size check.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import printed_line, utf8_text
from tidemark.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast, snapshot
from tidemark.schemas import COORD, KEY


def select_topics(log: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Records of the named topics, matched exactly (case and white space count).

    The list is a literal ``IN`` predicate, so it is pushed into the scan.
    An empty list is an error, not an empty result.
    """
    names = list(dict.fromkeys(topics))
    if not names:
        raise ValueError("the topic list is empty")
    return log.where(F.col("topic").isin(names))


def with_places(log: DataFrame) -> DataFrame:
    """``log`` with ``_file`` and ``_row``, the place of each row in the files it is read from.

    Needed before a join, after which Spark no longer knows the places.  Rows that
    don't come from files are written to some first.
    """
    try:
        return log.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
    except AnalysisException:
        return with_places(snapshot(log, "log"))


def surplus_copies(placed: DataFrame) -> DataFrame:
    """``_file`` and ``_row`` of every row but one of each coordinate that has several.

    Reads the key columns only; a coordinate with very many copies is counted
    before it is shuffled.
    """
    rows = placed.select(*COORD, "_file", "_row", F.xxhash64("_file", "_row").alias("_id"))
    copied = rows.groupBy(*COORD).agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_kept")).where("_n > 1")
    return rows.join(snapshot(copied.drop("_n"), "copied"), COORD).where("_id <> _kept").select("_file", "_row")


def surplus_sets(surplus: DataFrame) -> DataFrame:
    """The surplus rows of each ``_file`` as one bit per row: bit ``r % 64`` of ``bits[r / 64]``.

    However many copies a file holds, its set takes an eighth of a byte per row of the file."""
    words = surplus.groupBy("_file", F.expr("_row div 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(_row % 64 as int)))").alias("word"))
    in_order = words.groupBy("_file").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    filled = "transform(words, (w, i) -> concat(array_repeat(0L, cast(w.at - if(i = 0, -1, words[i - 1].at) - 1 as int)), array(w.word)))"
    return in_order.select("_file", F.flatten(F.expr(filled)).alias("bits"))


def dedupe_log(log: DataFrame, max_broadcast_bytes: int = 64 << 20) -> DataFrame:
    """One row per log coordinate; payloads are read once and not shuffled.

    The sets of surplus copies are broadcast to the scan, which skips these rows.  If they take
    more than ``max_broadcast_bytes``, the files are read in several groups, each with the
    sets of its own files: at most that size and one file's set.
    """
    placed = log if "_file" in log.columns else with_places(log)
    sets = snapshot(surplus_sets(surplus_copies(placed)).withColumn("_bytes", 8 * F.size("bits") + F.length("_file")), "surplus")
    so_far = F.sum("_bytes").over(Window.orderBy("_file")) - F.col("_bytes")
    groups = sets.select("_file", F.floor(so_far / max_broadcast_bytes).alias("group"))
    firsts = [r.first for r in groups.groupBy("group").agg(F.min("_file").alias("first")).orderBy("group").collect()]
    if not firsts:
        return placed.drop("_file", "_row")

    def kept(n: int) -> DataFrame:
        """The rows of the files from the ``n``-th group's first to the next one's; the path alone decides, so no other file is opened."""
        mine = F.lit(True) if n == 0 else F.col("_file") >= firsts[n]
        if n + 1 < len(firsts):
            mine &= F.col("_file") < firsts[n + 1]
        is_surplus = F.expr("getbit(get(bits, cast(_row div 64 as int)), cast(_row % 64 as int)) = 1")
        return placed.where(mine).join(F.broadcast(sets.where(mine).drop("_bytes")), "_file", "left").where(~F.coalesce(is_surplus, F.lit(False))).drop("bits")

    return reduce(DataFrame.unionByName, map(kept, range(len(firsts)))).drop("_file", "_row")


def newest_per_key(log: DataFrame) -> DataFrame:
    """The record with the greatest offset of every key in every partition, tombstones
    included; records without a key are left out.

    Each task first keeps its own newest record of a key, so a hot key costs little.
    """
    rest = F.struct("record_value", "record_ts")
    return (
        log.where("record_key is not null")
        .groupBy(*KEY, "record_key")
        .agg(F.max("log_offset").alias("log_offset"), F.max_by(rest, "log_offset").alias("_newest"))
        .select(*KEY, "record_key", "log_offset", "_newest.record_value", "_newest.record_ts")
    )


def decode_records(log: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text, malformed subparts replaced by U+FFFD."""
    return log.select(
        *COORD,
        utf8_text("record_key").alias("key_text"),
        utf8_text("record_value").alias("value_text"),
    )


def topic_messages(log: DataFrame) -> DataFrame:
    """``(topic, message)`` pairs: the decoded value, a multiset that keeps duplicates."""
    return log.select("topic", utf8_text("record_value").alias("message"))


def record_lines(log: DataFrame) -> DataFrame:
    """Each record's printed ``(topic,message)`` line, keeping its coordinate."""
    return log.select(*COORD, printed_line("topic", utf8_text("record_value")).alias("line"))


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes the ``line`` column as text, one record per line as it prints."""
    lines.select("line").write.mode(mode).text(path)


# Up to this many partitions a scan gets each one's own start, beyond it each topic's lowest.
MOST_LITERAL_STARTS = 200


def from_starts(starts: DataFrame, from_col: str) -> Column:
    """A literal condition on the log that no record at or past its partition's start fails.

    It reaches the Parquet scan, which then skips what lies before the starts.
    """
    exact = starts.limit(MOST_LITERAL_STARTS + 1).count() <= MOST_LITERAL_STARTS
    keys = KEY if exact else ["topic"]
    per_topic = defaultdict(list)
    for r in starts.groupBy(*keys).agg(F.min(from_col).alias("low")).orderBy(*keys).collect():
        reached = F.col("log_offset") >= r.low
        per_topic[r.topic].append((F.col("partition_id") == r.partition_id) & reached if exact else reached)
    return reduce(or_, [(F.col("topic") == t) & reduce(or_, c) for t, c in per_topic.items()], F.lit(False))


def read_ranges(
    log: DataFrame,
    ranges: DataFrame,
    from_col: str = "from_offset",
    until_col: str | None = "until_offset",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Records of ``[from, until)`` per partition (``until_col=None`` reads to the end).

    ``ranges`` holds one row per partition and should be a snapshot.  Its starts
    are added as literals, so that Parquet row groups before them are skipped; the
    range join itself is a broadcast hash join on the partition key, so records are
    not shuffled.
    """
    cols = [*KEY, from_col] + ([until_col] if until_col else [])
    r = ranges.select(*cols).withColumnRenamed(from_col, "_from")
    if until_col:
        r = r.withColumnRenamed(until_col, "_until")
    cond = F.col("log_offset") >= F.col("_from")
    if until_col:
        cond = cond & (F.col("log_offset") < F.col("_until"))
    return log.where(from_starts(r, "_from")).join(bounded_broadcast(r, max_broadcast_rows), KEY).where(cond).drop("_from", "_until")
