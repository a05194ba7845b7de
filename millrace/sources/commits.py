"""Idempotent, versioned commits to a directory.

A streaming batch or training epoch may be retried after a failure. Each attempt writes to a new subdirectory,
and only completed writes are visible, so nothing is overwritten and readers never see partial data.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.runtime import create_local_df
from millrace.sources import filesystem


@dataclass(frozen=True)
class CommitLog:
    """A single-writer log of Parquet directories ``<folder>/<version>-<attempt>`` that share one ``schema``."""

    spark: SparkSession
    folder: str
    schema: str

    def _paths(self) -> dict[int, str]:
        committed_paths = filesystem.finished_writes(
            self.spark, f"{self.folder}/[0-9]*-*"
        )
        return {
            int(path.rpartition("/")[2].partition("-")[0]): path
            for path in committed_paths
        }

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return sorted(self._paths())

    def commit(self, version: int, df: DataFrame, stateful: bool = False) -> None:
        """Write ``df`` as ``version``, unless that version is already committed.

        For a ``stateful`` stream, an already committed batch is still evaluated so that its state advances.
        """
        if not filesystem.finished_writes(self.spark, f"{self.folder}/{version:08d}-*"):
            df.write.parquet(f"{self.folder}/{version:08d}-{uuid.uuid4().hex}")
        elif stateful:
            df.write.format("noop").mode("append").save()

    def read(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read the given versions, or all committed versions by default."""
        paths = self._paths()
        selected_paths = [
            paths[version] for version in (paths if versions is None else versions)
        ]
        if not selected_paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*selected_paths)


class MergedLog:
    """A merge-on-read table built from changes versioned from 0. ``merge`` must also accept its own output.

    The cost of writing a change is proportional to its size. A snapshot is saved every ``snapshot_every`` changes,
    so a read opens one snapshot and fewer than that many changes, regardless of the length of the log.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        snapshot_every: int = 16,
    ):
        self._changes = CommitLog(spark, f"{folder}/changes", schema)
        self._snapshots = CommitLog(spark, f"{folder}/snapshots", schema)
        self._merge = merge
        self._snapshot_every = snapshot_every

    def commit(self, version: int, df: DataFrame, stateful: bool = False) -> None:
        """Like :meth:`CommitLog.commit`. Versions may arrive out of order; snapshots wait until there are no gaps."""
        self._changes.commit(version, df, stateful)
        committed = self._changes.numbers()
        has_gaps = len(committed) <= committed[-1]
        if (
            not has_gaps
            and committed[-1] - max(self._snapshots.numbers(), default=-1)
            >= self._snapshot_every
        ):
            self._snapshots.commit(committed[-1], self.read())

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        snapshot = [
            version for version in self._snapshots.numbers() if version < before
        ][-1:]
        changes = [
            version
            for version in self._changes.numbers()
            if max(snapshot, default=-1) < version < before
        ]
        return self._merge(
            self._snapshots.read(snapshot).union(self._changes.read(changes))
        )


def make_sum_merger(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that groups by the leading ``keys`` columns and sums the rest."""
    return lambda df: df.groupBy(*keys).sum(*df.columns[len(keys) :]).toDF(*df.columns)
