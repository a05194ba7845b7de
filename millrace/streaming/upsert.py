"""Upsert micro-batches into a table that keeps the latest valid row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.operators.ordering import keep_last
from millrace.sources.commits import CommitLog, MergedLog
from millrace.streaming import endpoints


class UpsertTable:
    """Keep the row with the highest ``order`` value per key across all batches, among rows that satisfy ``is_valid``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        order: str,
        is_valid: Column,
        snapshot_every: int = 16,
    ):
        self._folder = folder
        self._columns = StructType.fromDDL(schema).names
        self._keys = keys
        self._order = order
        self._valid = is_valid
        self._changes = MergedLog(
            spark, folder, schema, lambda df: keep_last(df, keys, order), snapshot_every
        )
        self._audit = CommitLog(
            spark, f"{folder}/audit", "batch long, n_rows long, n_invalid long"
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch idempotently. Batch IDs start at 0, and batches may arrive in any order."""
        self._changes.commit(
            batch_id,
            keep_last(
                batch_df.filter(self._valid).select(self._columns),
                self._keys,
                self._order,
            ),
        )
        audit_aggs = F.count("*").alias("n_rows"), (
            F.count("*") - F.count_if(self._valid)
        ).alias("n_invalid")
        self._audit.commit(
            batch_id,
            batch_df.agg(F.lit(batch_id).cast("long").alias("batch"), *audit_aggs),
        )

    def run(self, stream_df: DataFrame, seconds: float | None = None) -> None:
        """Upsert each micro-batch of a stream."""
        endpoints.run(
            stream_df.writeStream.foreachBatch(self.merge),
            f"{self._folder}/checkpoint",
            seconds,
        )

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self._changes.read()

    def audit(self) -> DataFrame:
        """Return the total (``n_rows``) and rejected (``n_invalid``) row counts for each ``batch``."""
        return self._audit.read()
