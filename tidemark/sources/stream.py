"""The log as a stream of segment files.

The file source reads files in modification-time order, so segments must
arrive in offset order per partition; the consumer checks this and fails on
a record below a partition's running position.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tidemark.schemas import LOG_SCHEMA

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def stream_path(spark: SparkSession, path: str) -> str:
    """``path`` as the file source accepts it: folders as they are, a single file
    as a glob that matches exactly that file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        head, name = posixpath.split(path.rstrip("/"))
        return posixpath.join(head, "{" + name + "}")
    return path


def _reader(spark: SparkSession, max_files_per_trigger: int | None) -> DataStreamReader:
    return spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else spark.readStream


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log read as a stream with the explicit log schema (no inference)."""
    return _reader(spark, max_files_per_trigger).schema(LOG_SCHEMA).parquet(stream_path(spark, path))


def read_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``file``, the paths of the log's files as they arrive; none is opened."""
    files = _reader(spark, max_files_per_trigger).schema(FILE_SCHEMA).format("binaryFile").load(stream_path(spark, path))
    return files.select(F.col("_metadata.file_path").alias("file"))
