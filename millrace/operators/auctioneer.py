"""Sequential ad auctions over search queries, in arrival order.

Spark sorts each partition's bids and queries, spilling as needed, and a task streams through them with only that
partition's bids in memory. All policies are evaluated in a single pass.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.functions.arrow import runs, to_numpy
from millrace.runtime import repartition_for_compute

ADVERTISER_KEYS = ["market_id", "advertiser_id"]
KEYWORD_KEYS = ["market_id", "keyword"]
# Partitions of a market have no advertisers in common.
PARTITION_KEYS = ["market_id", "part"]
BID_FIELDS = ["line_no", "advertiser_id", "bid_cents", "budget_cents", "spent_cents"]

# Scoring function of each policy, given the bid and the advertiser's current spend and budget. Scores never increase
# with spend. 'msvv' is the algorithm of Mehta, Saberi, Vazirani and Vazirani (2007).
POLICIES: dict[str, Callable[[int, int, int], float]] = {
    "greedy": lambda bid, spent, budget: bid,
    "balance": lambda bid, spent, budget: budget - spent,
    "msvv": lambda bid, spent, budget: bid * (1 - math.exp(spent / budget - 1)),
}


def build_events(bids: DataFrame, queries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union bids and queries into events, each with its ``keys`` and either the ``bid`` fields or a query's ``seq``."""
    bid_events = bids.selectExpr(*keys, f"array({', '.join(BID_FIELDS)}) AS bid")
    # Queries get an empty array because Spark takes quadratic time to convert a long run of null arrays to Arrow.
    return bid_events.unionByName(
        queries.selectExpr(*keys, "array() AS bid", "seq"), allowMissingColumns=True
    )


def serve_in_order(events: DataFrame, policies: Sequence[str]) -> DataFrame:
    """Return each policy's decision for every query in ``events``, which must have a ``part`` column."""
    # Bids have a null seq, so they sort before the queries in their partition.
    sorted_events = repartition_for_compute(
        events, *PARTITION_KEYS
    ).sortWithinPartitions(*PARTITION_KEYS, "seq")
    schema = (
        "policy string, seq long, market_id long, advertiser_id long, price_cents long"
    )
    return sorted_events.mapInArrow(
        lambda batches: _serve_partition(batches, policies), schema
    )


class _Auctioneer:
    """Auction state for one partition: a heap of bids per keyword, and each advertiser's spend.

    Heap entries cache their score and are updated lazily. Scores never increase, so the top entry wins if its
    cached score is still current; a stale entry is reinserted with its new score.
    """

    def __init__(self, policy: str):
        self._score = POLICIES[policy]
        self._heaps: dict[str, list] = defaultdict(list)
        self._spent: dict[int, int] = {}

    def add_bid(
        self,
        keyword: str,
        line_no: int,
        advertiser: int,
        bid: int,
        budget: int,
        spent: int,
    ) -> None:
        if bid <= budget - spent:
            self._spent[advertiser] = spent
            heapq.heappush(
                self._heaps[keyword],
                (-self._score(bid, spent, budget), line_no, advertiser, bid, budget),
            )

    def serve(self, keyword: str | None) -> tuple[int | None, int]:
        heap = self._heaps.get(keyword)
        while heap:
            cached_priority, line_no, advertiser, bid, budget = heap[0]
            spent = self._spent[advertiser]
            if bid > budget - spent:
                heapq.heappop(heap)
            elif (priority := -self._score(bid, spent, budget)) != cached_priority:
                heapq.heapreplace(heap, (priority, line_no, advertiser, bid, budget))
            else:
                self._spent[advertiser] = spent + bid
                return advertiser, bid
        return None, 0


def _serve_partition(
    batches: Iterator[pa.RecordBatch], policies: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    current_key, auctioneers = None, []
    for batch in batches:
        decisions_by_policy = [[] for _ in policies]
        for partition_key, rows in runs(batch, PARTITION_KEYS):
            if partition_key != current_key:
                current_key = partition_key
                auctioneers = [_Auctioneer(policy) for policy in policies]
            keywords = to_numpy(rows["keyword"]).tolist()
            bids = rows["bid"][: rows["seq"].null_count].to_pylist()
            for auctioneer, decisions in zip(auctioneers, decisions_by_policy):
                for keyword, bid_fields in zip(keywords, bids):
                    auctioneer.add_bid(keyword, *bid_fields)
                decisions.extend(map(auctioneer.serve, keywords[len(bids) :]))
        queries = batch.select(["seq", "market_id"]).drop_null()
        for policy, decisions in zip(policies, filter(None, decisions_by_policy)):
            winners, prices = (
                pa.array(values, pa.int64()) for values in zip(*decisions)
            )
            with_policy = queries.add_column(
                0, "policy", pa.repeat(policy, len(queries))
            )
            yield with_policy.append_column("advertiser_id", winners).append_column(
                "price_cents", prices
            )
