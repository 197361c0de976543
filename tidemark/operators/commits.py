"""The offset store: commits, compaction, position tables.

Every commit is a new row; nothing is rewritten, so a crash can lose at
most the commit being written, never an earlier one.  A batch of commits
is written as one file by one task, with ``commit_id`` values above every
existing one, which makes "newest commit wins" well defined.  A store takes
one writer at a time; consumers that commit concurrently keep separate stores
(one per namespace or group), as each group's single consumer does.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.growing import GrowingTable, file_system, path_exists
from tidemark.operators.positions import scope_positions, stored_positions, winning_commits
from tidemark.schemas import COMMIT_SCHEMA, KEY, SCOPE, STORE_KEY, Scope


class CommitStore:
    """Commits at ``path``, optionally on top of a read-only ``base`` history.

    ``base`` lets a job start from a table it may not write to (an archive,
    another cluster's export): reads see ``base`` plus this store's own
    commits, and new ones go to ``path`` only.  After every ``merge_after`` batches of
    commits only the deciding commit of each key is kept, so the store's size depends
    on its keys and not on how long its consumer has run.
    """

    def __init__(self, spark: SparkSession, path: str | None, base: DataFrame | None = None, merge_after: int = 50):
        self.spark = spark
        self.path = path
        self.base = base
        self._table = None if path is None else GrowingTable(spark, path, COMMIT_SCHEMA, winning_commits, merge_after)
        self._last_id: int | None = None

    def history(self) -> DataFrame:
        """The commits that are kept, in no order."""
        parts = [] if self.base is None else [self.base.select(*COMMIT_SCHEMA.fieldNames())]
        if self._table is not None:
            parts.append(self._table.read())
        if not parts:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def positions(self, scope: Scope | None = None, topics=None) -> DataFrame:
        """Current positions: all scopes (``stored_positions``) or one scope's topics."""
        if scope is None:
            return stored_positions(self.history())
        return scope_positions(self.history(), scope, topics)

    def last_commit_id(self) -> int:
        if self._last_id is None:
            v = self.history().agg(F.max("commit_id")).first()[0]
            self._last_id = int(v) if v is not None else 0
        return self._last_id

    def append(self, rows: DataFrame, row_count: int | None = None) -> DataFrame:
        """Appends one commit per row of ``rows`` (scope, key and ``next_offset``)
        and returns the appended commits.

        ``rows`` holds at most one row per key and should be materialized; it is
        moved to one task (a shuffle, so its producer keeps its parallelism),
        numbered in key order above the current greatest ``commit_id``, and
        written as a single file.  ``row_count``, when the caller knows it,
        saves reading the new high-water mark back.
        """
        if self._table is None:
            raise ValueError("this store is read-only: it has no path to append to")
        base_id = self.last_commit_id()
        numbered = (
            rows.select(*STORE_KEY, "next_offset")
            .repartition(1)
            .sortWithinPartitions(*STORE_KEY)
            .select(
                (F.lit(base_id + 1) + F.monotonically_increasing_id()).alias("commit_id"),
                *STORE_KEY,
                F.col("next_offset").cast("long").alias("next_offset"),
                F.current_timestamp().alias("committed_at"),
            )
        )
        appended = self._table.add(numbered)
        if row_count is None:
            top = appended.agg(F.max("commit_id")).first()[0]
            self._last_id = int(top) if top is not None else base_id
        else:
            self._last_id = base_id + row_count
        return appended

    def append_positions(self, scope: Scope, positions: DataFrame, offset_col: str = "next_offset",
                         row_count: int | None = None) -> DataFrame:
        """Commits ``topic, partition_id, <offset_col>`` rows as positions of ``scope``."""
        rows = positions.select(
            F.lit(scope.namespace).alias("namespace"),
            F.lit(scope.root_path).alias("root_path"),
            F.lit(scope.group_id).alias("group_id"),
            *KEY,
            F.col(offset_col).alias("next_offset"),
        )
        return self.append(rows, row_count)

    def compact(self, path: str) -> "CommitStore":
        """Writes the deciding commit of every key to a new store at ``path``.

        Loading positions from the result equals loading them from the full
        history; later commits append to the new store.
        """
        if path_exists(self.spark, path):
            raise FileExistsError(path)
        store = CommitStore(self.spark, path)
        store._table.add(winning_commits(self.history()))
        return store


def split_unfilled(commits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): commits with and without a ``next_offset``.

    A null ``next_offset`` marks a node that was created but never filled;
    it can never decide a position, so removing it changes no position.
    """
    filled = F.col("next_offset").isNotNull()
    return commits.where(filled), commits.where(~filled)


class PositionsTable:
    """One row per store key, replaced as a whole by writing a new version.

    Parquet has no in-place update, and a job may not overwrite the files it
    reads, so each write goes to ``<path>/version=<n>`` and readers take the
    highest complete version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> list[int]:
        if not path_exists(self.spark, self.path):
            return []
        fs, p = file_system(self.spark, self.path)
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            done = posixpath.join(self.path, name, "_SUCCESS")
            if name.startswith("version=") and path_exists(self.spark, done):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def read(self) -> DataFrame:
        v = self.versions()
        if not v:
            raise FileNotFoundError(f"no positions table at {self.path}")
        return self.spark.read.parquet(posixpath.join(self.path, f"version={v[-1]}"))

    def write(self, positions: DataFrame) -> DataFrame:
        v = self.versions()
        target = posixpath.join(self.path, f"version={(v[-1] if v else 0) + 1}")
        positions.select(*STORE_KEY, "next_offset").write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)


def merge_positions(positions: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: keys in ``updates`` take its ``next_offset`` (inserted if absent);
    every other key keeps its position."""
    u = updates.select(*STORE_KEY, "next_offset")
    kept = positions.select(*STORE_KEY, "next_offset").join(u.select(*STORE_KEY), STORE_KEY, "left_anti")
    return kept.unionByName(u)


def positions_of(commits: DataFrame) -> DataFrame:
    """The positions-table form of a commit history: scope, key and ``next_offset``."""
    return stored_positions(commits).select(*SCOPE, *KEY, "next_offset")
