"""Versioned current-state tables for incremental upserts.

Parquet cannot be updated in place and a table cannot be overwritten by a
query that reads it, so each merge writes a new version folder named by its
batch number: ``<root>/version=<n>``. A retried batch rewrites the same folder
from the same inputs, which makes retries harmless; readers pick the newest
version whose write completed (Spark's ``_SUCCESS`` marker).

The stored rows are raw-layout winners per key. Under real deletion the delete
winners are kept in state (and hidden on read) so that an older change arriving
late cannot bring a deleted key back.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import state
from tidemark.session import new_run_dir

_PREFIX = "version="


@dataclass
class StateStore:
    spark: SparkSession
    root: str
    deletes: str = state.IGNORE
    key: str = "id"
    keep: int = 3
    keep_seconds: float = 24 * 3600
    """A version goes once ``keep`` newer ones exist and the last reader that could
    have started on it has had ``keep_seconds`` to finish. Only versions that this
    store wrote itself are removed; those of earlier runs stay for a storage rule."""
    _written: dict[int, float] = field(default_factory=dict, repr=False)

    @classmethod
    def create(cls, spark: SparkSession, name: str, deletes: str = state.IGNORE) -> "StateStore":
        """A new, empty store in its own folder under the shared root."""
        return cls(spark, new_run_dir(spark, name), deletes)

    def version_path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:012d}"

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """Completed versions, oldest first."""
        root, fs = self._fs()
        if not fs.exists(root):
            return []
        done = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX):
                marker = status.getPath().suffix("/_SUCCESS")
                if fs.exists(marker):
                    done.append(int(name[len(_PREFIX):]))
        return sorted(done)

    def latest_before(self, version: int) -> int | None:
        earlier = [v for v in self.versions() if v < version]
        return earlier[-1] if earlier else None

    def initial(self, raw: DataFrame) -> DataFrame:
        """State rows (raw layout) built from a change log."""
        if self.deletes == state.IGNORE:
            return state.latest_by_key(raw, key=self.key)
        return state.latest_state_with_tombstones(raw, key=self.key)

    def write_version(self, version: int, rows: DataFrame) -> DataFrame:
        path = self.version_path(version)
        rows.write.mode("overwrite").parquet(path)
        self._written[version] = time.monotonic()
        self._drop_old_versions()
        return self.spark.read.parquet(path)

    def _drop_old_versions(self) -> None:
        """Remove versions that no reader can still hold (see ``keep_seconds``)."""
        _, fs = self._fs()
        jvm = self.spark.sparkContext._jvm
        order = sorted(self._written)
        for version, newer in zip(order[: -self.keep], order[1:], strict=False):
            # Readers start on a version until the next one is there.
            if time.monotonic() - self._written[newer] < self.keep_seconds:
                break
            fs.delete(jvm.org.apache.hadoop.fs.Path(self.version_path(version)), True)
            del self._written[version]

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self.version_path(version))

    def merge(self, version: int, changes: DataFrame) -> DataFrame:
        """Upsert ``changes`` into the newest version before ``version`` and
        store the result as ``version``; returns the stored rows."""
        previous = self.latest_before(version)
        if previous is None:
            merged = self.initial(changes)
        else:
            merged = state.merge_changes(
                self.read(previous), changes, key=self.key, deletes=self.deletes
            )
        return self.write_version(version, merged)

    def current(self) -> DataFrame | None:
        """Newest completed version, or None before the first write."""
        done = self.versions()
        return self.read(done[-1]) if done else None


def visible(rows: DataFrame) -> DataFrame:
    """Hide delete winners kept for real-deletion state."""
    return rows.where(F.col("_op") != "d")
