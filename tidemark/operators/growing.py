"""Tables that grow by many small additions and are still read from few files."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and ``path`` as it expects it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


class SecondWriter(RuntimeError):
    """Another process has begun to write to the same table."""


class GrowingTable:
    """Rows added batch by batch: one merged part and the additions since.

    Every addition has a number and a folder of its own.  After ``merge_after`` additions the
    table is written anew as one part, shortened by ``merge``, so a reader never opens more
    than that many folders.  Folders become readable once they are complete, and nothing is
    changed in place, so a crash costs at most the addition being written.  What a merge
    replaces is deleted at the next one, if this object wrote it; readers have that long to
    finish, and each run leaves one merged part and its last additions behind.

    One process writes at a time.  A restarted one takes over, and the one before it then
    fails with :class:`SecondWriter` instead of mixing its rows in.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str,
                 merge: Callable[[DataFrame], DataFrame], merge_after: int = 50):
        self.spark, self.path, self.schema, self.merge, self.merge_after = spark, path, schema, merge, merge_after
        self._turn: int | None = None
        self._written: dict[str, int] = {}

    def _list(self) -> tuple[list[str], int, int]:
        """The folders that make up the table, the greatest number among them and the latest writer's turn."""
        fs, root = file_system(self.spark, self.path)
        names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
        turn = max((int(n.split("-")[1]) for n in names if n.startswith("_writer-")), default=0)
        parts = sorted(((int(n.split("-")[1]), n) for n in names if n.startswith(("merged-", "added-"))), reverse=True)
        live, last = [], 0
        for number, name in parts:
            if name in self._written or path_exists(self.spark, posixpath.join(self.path, name, "_SUCCESS")):
                live.append(name)
                last = max(last, number)
                if name.startswith("merged-"):
                    live = [n for n in live if n == name or int(n.split("-")[1]) > number]
                    break
        return live, last, turn

    def _read(self, names: list[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(posixpath.join(self.path, n) for n in names))

    def read(self) -> DataFrame:
        """The table as it stands; empty if nothing was added yet."""
        return self._read(self._list()[0])

    def last(self) -> int:
        """Number of the newest addition, 0 without any."""
        return self._list()[1]

    def add(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Adds ``rows`` and returns them as written.

        ``number`` names an addition that may be repeated, such as a stream's batch: one that
        the table already has is left as it is.  It must grow from call to call.
        """
        live, last, turn = self._list()
        if self._turn is None:
            fs, claim = file_system(self.spark, posixpath.join(self.path, f"_writer-{turn + 1}"))
            if not fs.createNewFile(claim):
                raise SecondWriter(self.path)
            self._turn = turn + 1
        elif turn != self._turn:
            raise SecondWriter(self.path)
        if number is not None and number <= last:
            return self._read([n for n in live if n.startswith(f"added-{number}-")])
        number = last + 1 if number is None else number
        if len(live) > self.merge_after:
            self._write(f"merged-{last}-{uuid.uuid4().hex[:8]}", self.merge(self._read(live)), last)
            self._delete_replaced(set(live))
        return self._write(f"added-{number}-{uuid.uuid4().hex[:8]}", rows, number)

    def _write(self, name: str, rows: DataFrame, number: int) -> DataFrame:
        rows.write.parquet(posixpath.join(self.path, name))
        self._written[name] = number
        return self._read([name])

    def _delete_replaced(self, just_replaced: set[str]) -> None:
        newest = max(self._written, key=lambda n: (self._written[n], n.startswith("merged-")))
        for name in [n for n in self._written if n != newest and n not in just_replaced]:
            fs, folder = file_system(self.spark, posixpath.join(self.path, name))
            fs.delete(folder, True)
            del self._written[name]
