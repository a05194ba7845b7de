"""Streaming ad allocation for search queries, with budgets persisted across micro-batches and restarts.

Each micro-batch uses the batch allocator, so high-volume markets are sorted by Spark rather than in task memory.
Spend is committed to a ledger by batch ID. Replays are idempotent: a retried batch reads only the ledger
entries of earlier batches, so nothing is charged twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators import allocation
from millrace.operators.allocation import ADVERTISER_KEYS
from millrace.runtime import materialize
from millrace.sources.commits import CommitLog, MergedLog, make_sum_merger
from millrace.streaming import endpoints


class AdSpendTracker:
    """Track one policy's allocation decisions and spend in ``folder``. Batches must arrive in ``seq`` order."""

    def __init__(self, bid_lines: DataFrame, folder: str, policy: str = "msvv"):
        spark = bid_lines.sparkSession
        self._bid_lines = bid_lines
        self._folder = folder
        self._policy = allocation.validate_policy(policy)
        key_schema = "market_id long, advertiser_id long"
        self._decisions = CommitLog(
            spark, f"{folder}/decisions", f"seq long, {key_schema}, price_cents long"
        )
        self._ledger = MergedLog(
            spark,
            folder,
            f"{key_schema}, n_wins long, spent_cents long",
            make_sum_merger(*ADVERTISER_KEYS),
        )

    def run(self, queries: DataFrame, seconds: float | None = None) -> None:
        """Consume a stream of queries."""
        bids = materialize(allocation.filter_valid_bids(self._bid_lines))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            ledger = self._ledger.read(before=batch_id)
            bids_with_spend = bids.join(ledger, ADVERTISER_KEYS, "left").fillna(
                {"spent_cents": 0}
            )
            self._decisions.commit(
                batch_id,
                allocation.allocate(batch_df, bids_with_spend, [self._policy]).drop(
                    "policy"
                ),
            )
            wins = (
                self._decisions.read([batch_id])
                .dropna()
                .groupBy(*ADVERTISER_KEYS)
                .agg(F.count("*"), F.sum("price_cents"))
            )
            self._ledger.commit(batch_id, wins.toDF(*ledger.columns))

        endpoints.run(
            queries.writeStream.foreachBatch(process_batch),
            f"{self._folder}/checkpoint",
            seconds,
        )

    def decisions(self) -> DataFrame:
        """Return one row per query with its winning advertiser and price."""
        return self._decisions.read()

    def accounts(self) -> DataFrame:
        """Return the wins, spend and remaining budget of each advertiser that has a budget."""
        accounts = (
            allocation.get_latest_budgets(self._bid_lines)
            .join(self._ledger.read(), ADVERTISER_KEYS, "left")
            .fillna(0)
        )
        return accounts.withColumn("left_cents", F.expr("budget_cents - spent_cents"))
