"""A merge-on-read Parquet table that supports upserts and deletes by key.

Each write goes to a new ``version=N`` folder and becomes visible only once its commit marker exists, so an
interrupted write leaves the previous version readable. A merge writes only the changed rows; reads apply them
to the latest full version. Changes are periodically compacted into a new full version. In a partitioned table,
compaction rewrites only the affected partitions, and the new version references the others as carried over.
Superseded folders are retained because readers may still be using them; the table owner can delete any data
outside ``live_folders``. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from posixpath import basename
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.datasets import to_ddl
from firmlake.sources import folders
from firmlake.sources.snapshots import create_empty_df

DELETED = "deleted"


class Commit(NamedTuple):
    version: int
    kind: str

    @property
    def folder(self) -> str:
        return f"version={self.version}"


@dataclass(frozen=True)
class KeyedTable:
    spark: SparkSession
    root: str
    columns: dict[str, str]
    keys: list[str]
    compact_after: int = 16
    partition_by: str | None = None

    def __post_init__(self) -> None:
        if self.partition_by not in (None, *self.keys):
            raise ValueError("a table can only be partitioned by one of its keys")

    def progress(self) -> str | None:
        """Return the latest commit's progress value (e.g. snapshot dates), or ``None`` if there are no commits."""
        commits = self._live_commits()
        return (
            folders.read_text(self.spark, f"{self.root}/{commits[-1].folder}/_progress")
            if commits
            else None
        )

    def read(self) -> DataFrame:
        commits = self._live_commits()
        if not commits:
            return create_empty_df(self.spark, self.columns)
        return self._overlaid(
            [*self._carried(commits[0]), commits[0].folder], commits[1:]
        )

    def live_folders(self) -> list[str]:
        """Return the folders that make up the current table, relative to the root."""
        return [
            folder
            for commit in self._live_commits()
            for folder in (*self._carried(commit), commit.folder)
        ]

    def replace(self, df: DataFrame, progress: str) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        return self._commit(df.select(*self.columns), "full", progress)

    def merge(self, changes_df: DataFrame, progress: str) -> DataFrame:
        """Upsert changes (at most one per key) and return the written rows. ``deleted=True`` deletes the key."""
        if DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED, F.lit(False))
        commits = self._live_commits()
        if not commits:
            return self.replace(changes_df.filter(~F.col(DELETED)), progress)
        committed_df = self._commit(
            changes_df.select(*self.columns, DELETED), "changes", progress
        )
        if len(commits) >= self.compact_after:
            self._compact(progress)
        return committed_df

    def _compact(self, progress: str) -> None:
        base_commit, *change_commits = self._live_commits()
        stale_folders = [base_commit.folder]
        carried_folders = []
        if self.partition_by:
            changed_partitions = {
                basename(folder)
                for commit in change_commits
                for folder in self._partitions(commit)
            }
            partitions = [*self._carried(base_commit), *self._partitions(base_commit)]
            stale_folders = [
                folder
                for folder in partitions
                if basename(folder) in changed_partitions
            ]
            carried_folders = [
                folder
                for folder in partitions
                if basename(folder) not in changed_partitions
            ]
        self._commit(
            self._overlaid(stale_folders, change_commits),
            "full",
            progress,
            carried_folders,
        )

    def _overlaid(self, base_folders: list[str], commits: list[Commit]) -> DataFrame:
        """Read ``base_folders`` and apply the latest change per key from ``commits``."""
        df = self._rows_in(base_folders)
        if commits:
            value_columns = [
                name for name in (*self.columns, DELETED) if name not in self.keys
            ]
            latest_change = F.max_by(F.struct(*value_columns), "version").alias(
                "newest"
            )
            changes_df = self._rows_in([commit.folder for commit in commits])
            changes_df = (
                changes_df.groupBy(*self.keys)
                .agg(latest_change)
                .select(*self.keys, "newest.*")
            )
            join_condition = [
                F.col(f"full.{key}").eqNullSafe(F.col(f"changed.{key}"))
                for key in self.keys
            ]
            unchanged_df = df.alias("full").join(
                changes_df.alias("changed"), join_condition, "left_anti"
            )
            df = unchanged_df.drop("version").unionByName(
                changes_df.filter(~F.col(DELETED).eqNullSafe(True))
            )
        return df.select(*self.columns)

    def _live_commits(self) -> list[Commit]:
        """Return the latest full commit and all subsequent change commits."""
        commits = []
        for marker in folders.list_child_names(self.spark, f"{self.root}/_commits"):
            version, kind = marker.split("_")
            commit = Commit(int(version), kind)
            commits = [commit] if kind == "full" else [*commits, commit]
        return commits

    def _partitions(self, commit: Commit) -> list[str]:
        names = folders.list_child_names(
            self.spark, f"{self.root}/{commit.folder}", f"{self.partition_by}=*"
        )
        return [f"{commit.folder}/{name}" for name in names]

    def _carried(self, commit: Commit) -> list[str]:
        """Return the partition folders that a commit carries over from earlier versions."""
        if not self.partition_by:
            return []
        return folders.read_text(
            self.spark, f"{self.root}/{commit.folder}/_carried"
        ).split("\n")[:-1]

    def _rows_in(self, folder_names: list[str]) -> DataFrame:
        columns = {**self.columns, DELETED: "boolean", "version": "bigint"}
        if not folder_names:
            return create_empty_df(self.spark, columns)
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", self.root)
        return reader.parquet(*(f"{self.root}/{name}" for name in folder_names))

    def _commit(
        self,
        df: DataFrame,
        kind: str,
        progress: str,
        carried_folders: Sequence[str] = (),
    ) -> DataFrame:
        version_folders = folders.list_child_names(self.spark, self.root, "version=*")
        commit = Commit(
            1
            + max((int(name.partition("=")[2]) for name in version_folders), default=0),
            kind,
        )
        folder = f"{self.root}/{commit.folder}"
        df.write.parquet(folder, partitionBy=self.partition_by)
        folders.write_text(self.spark, f"{folder}/_progress", progress)
        if self.partition_by:
            folders.write_text(
                self.spark,
                f"{folder}/_carried",
                "".join(f"{name}\n" for name in carried_folders),
            )
        folders.create_marker(
            self.spark, f"{self.root}/_commits/{commit.version:012d}_{kind}"
        )
        return self._rows_in([commit.folder])
