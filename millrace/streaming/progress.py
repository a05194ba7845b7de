"""Per-batch input row counts and state store metrics for a streaming query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from millrace.runtime import create_local_df
from millrace.sources.commits import CommitLog

_SCHEMA = "batch long, n_arrived long, n_state_rows long, n_evicted long"
_ARRIVALS = "arrivals"


class ProgressLog:
    """A metrics log with one row per completed batch. The last few seconds may be lost if the process is killed."""

    def __init__(self, spark: SparkSession, folder: str):
        self._rows = CommitLog(spark, f"{folder}/progress", _SCHEMA)

    @staticmethod
    def counting(stream_df: DataFrame) -> DataFrame:
        """Attach an observed metric that counts the stream's rows for ``n_arrived``."""
        return stream_df.observe(_ARRIVALS, F.count("*"))

    def record(self, progress: StreamingQueryProgress) -> None:
        """Commit a batch's metrics. A replayed batch is recorded only once."""
        [state_operator], n_arrived = (
            progress.stateOperators,
            progress.observedMetrics.get(_ARRIVALS, [0])[0],
        )
        metrics = (
            progress.batchId,
            n_arrived,
            state_operator.numRowsTotal,
            state_operator.numRowsRemoved,
        )
        self._rows.commit(
            progress.batchId, create_local_df(self._rows.spark, [metrics], _SCHEMA)
        )

    def read(self) -> DataFrame:
        """Return each batch's input (``n_arrived``), state (``n_state_rows``) and evicted (``n_evicted``) row counts."""
        return self._rows.read()
