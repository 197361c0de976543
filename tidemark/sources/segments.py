"""Which offsets each file of a log holds, so that readers open only the files they need."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.bounds import log_bounds
from tidemark.operators.growing import GrowingTable, file_system
from tidemark.operators.joins import snapshot
from tidemark.operators.records import dedupe_log, read_ranges, with_places
from tidemark.schemas import KEY, LOG_SCHEMA

ENTRY_SCHEMA = "file string, topic string, partition_id int, first_offset long, last_offset long"


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """``file``, the path of every file that ``source`` has now, and the columns its folders
    divide it by; none is opened."""
    files = spark.read.format("binaryFile").load(source)
    return files.select(F.col("_metadata.file_path").alias("file"), *(c for c in files.columns if c in LOG_SCHEMA.fieldNames()))


def is_divided(files: DataFrame) -> bool:
    """Whether the log of :func:`list_files` has a folder per topic and partition."""
    return set(KEY) <= set(files.columns)


def read_files(spark: SparkSession, source: str, files: Sequence[str]) -> DataFrame:
    """The rows of some of the files of ``source``, in the log schema."""
    root = re.split(r"/[^/]*[*?{\[]", source, maxsplit=1)[0]
    fs, p = file_system(spark, root)
    if fs.getFileStatus(p).isFile():
        root = str(p.getParent())
    exactly = [re.sub(r"([\[\]{}*?\\])", r"\\\1", f) for f in files]
    return spark.read.schema(LOG_SCHEMA).option("basePath", root).parquet(*exactly).select(*LOG_SCHEMA.fieldNames())


def footer_spans(spark: SparkSession, source: str, folders: Sequence[str], files: Sequence[str] | None = None) -> DataFrame:
    """First and last offset in each folder of a divided log, taken from the files' footers.

    ``folders`` are all columns the log is divided by.  No row is read: Spark answers the
    aggregate from the statistics that Parquet keeps, which its newer reader can do.
    """
    footers = spark.newSession()
    footers.conf.set("spark.sql.sources.useV1SourceList", "")
    footers.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    log = footers.read.schema(LOG_SCHEMA).parquet(source) if files is None else read_files(footers, source, files)
    return log.groupBy(*folders).agg(F.min("log_offset").alias("first_offset"), F.max("log_offset").alias("last_offset"))


def stored_bounds(spark: SparkSession, source: str) -> DataFrame:
    """Where each partition of the stored log begins and ends, like :func:`log_bounds`.

    A log divided by topic and partition is answered from its files' footers; of any other, three columns are read.
    """
    files = list_files(spark, source)
    if not is_divided(files):
        return log_bounds(spark.read.schema(LOG_SCHEMA).parquet(source))
    return entry_bounds(footer_spans(spark, source, [c for c in files.columns if c != "file"]))


class SegmentIndex:
    """First and last offset of every partition in every file of the log at ``source``.

    Kept as a table at ``path``.  A file is looked into once, when it is new: into its footer
    if the log is divided by topic and partition, else into its key columns.  Files are taken not to
    change after that.  One without rows has an entry without offsets.
    """

    def __init__(self, spark: SparkSession, source: str, path: str):
        self.spark, self.source = spark, source
        self._table = GrowingTable(spark, path, ENTRY_SCHEMA, lambda entries: entries)

    def refresh(self) -> DataFrame:
        """Adds the files that are new since the last time and returns the entries of those that still exist."""
        files = list_files(self.spark, self.source)
        if self._table.last() == 0:
            return self._table.add(self._entries(files, None))
        new = files.join(self._table.read().select("file").distinct(), "file", "left_anti")
        names = [r.file for r in new.select("file").collect()]
        if names:
            self._table.add(self._entries(files.where(F.col("file").isin(names)), names))
        return self._table.read().join(files, "file", "left_semi")

    def _entries(self, files: DataFrame, names: Sequence[str] | None) -> DataFrame:
        """Entries of ``files``, which are those called ``names``, or all if that is None."""
        if is_divided(files):
            folders = [c for c in files.columns if c != "file"]
            spans = files.join(footer_spans(self.spark, self.source, folders, names), folders, "left")
        else:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(self.source) if names is None else read_files(self.spark, self.source, names)
            spans = files.select("file").join(log.groupBy(F.col("_metadata.file_path").alias("file"), *KEY).agg(
                F.min("log_offset").alias("first_offset"), F.max("log_offset").alias("last_offset")), "file", "left")
        return spans.select("file", *KEY, "first_offset", "last_offset")


def entry_bounds(entries: DataFrame) -> DataFrame:
    """Each partition's ``earliest_offset`` and ``latest_offset`` (its end), from index entries alone."""
    return entries.where("first_offset is not null").groupBy(*KEY).agg(
        F.min("first_offset").alias("earliest_offset"), (F.max("last_offset") + 1).alias("latest_offset"))


def files_in_reach(entries: DataFrame, ranges: DataFrame, from_col: str, until_col: str | None = None) -> DataFrame:
    """Every ``file`` of ``entries`` with ``needed``: whether it reaches into a partition's range.

    However many partitions there are, each is compared with its own range.
    """
    spans = ranges.select(*KEY, F.col(from_col).alias("_from"), *([F.col(until_col).alias("_until")] if until_col else []))
    inside = F.col("last_offset") >= F.col("_from")
    if until_col:
        inside &= F.col("first_offset") < F.col("_until")
    return entries.join(spans, KEY, "left").groupBy("file").agg(F.coalesce(F.bool_or(inside), F.lit(False)).alias("needed"))


def read_indexed_ranges(index: SegmentIndex, ranges: DataFrame, from_col: str = "from_offset", until_col: str | None = "until_offset") -> DataFrame:
    """The stored records of ``ranges``, one per coordinate, like :func:`read_ranges` on the whole log.

    Only files that reach into one of the ranges are opened, however many partitions there are.
    Without such a file the result is empty.
    """
    asked = snapshot(ranges, "ranges")
    needed = files_in_reach(index.refresh(), asked, from_col, until_col).where("needed")
    names = sorted(r.file for r in needed.select("file").collect())
    if not names:
        return index.spark.createDataFrame([], LOG_SCHEMA)
    return dedupe_log(read_ranges(with_places(read_files(index.spark, index.source, names)), asked, from_col, until_col))
