"""Greedy allocation in speculative epochs, for markets that are too large for a single task.

The greedy policy assigns a keyword to its leader, the highest bidder, until the leader can no longer afford its bid.
The query log is therefore split into segments (the ``stretch`` column) and counted by keyword. Each epoch allocates
whole (keyword, segment) cells at once:

1. Assume that no leader changes and compute running totals of the leaders' spend. This assumption holds until the
   first budget is exhausted.
2. From then on, an advertiser might win any keyword it bids on. A second running total computes this worst-case spend,
   and the keywords it leads remain uncontested for as long as its budget covers that total.
3. The remaining cells are contested and are processed sequentially. The epoch ends before they exceed the per-task
   query limit.

Only contested queries are shuffled to a single task. All others get their winners from one final join, so the
sequential work scales with the number of exhausted budgets rather than the length of the log.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.auctioneer import (
    ADVERTISER_KEYS,
    BID_FIELDS,
    KEYWORD_KEYS,
    PARTITION_KEYS,
    build_events,
    serve_in_order,
)
from millrace.operators.joins import attach
from millrace.operators.ordering import with_running_total
from millrace.runtime import (
    materialize,
    materialize_counted,
    materialize_observed,
    release,
)

_CELL_KEYS = [*KEYWORD_KEYS, "stretch"]
_COST_EXPR = "sum(cast(n_queries AS decimal(19, 0)) * bid_cents) AS cost"
_SEGMENTS_PER_TASK = 64
# Maximum number of segments an epoch looks ahead, which bounds the number of rows in a running total.
_MAX_LOOKAHEAD = 65_536


@dataclass(frozen=True)
class GreedyEpochs:
    """The result of a greedy allocation.

    Attributes:
        log: every query with its segment number (``stretch``).
        cells: for each epoch, the (keyword, segment) cells with their leader and ``is_contested`` flag.
        served: for each epoch, the allocation decisions for queries in contested cells.
    """

    log: DataFrame
    cells: Sequence[DataFrame]
    served: Sequence[DataFrame]

    @classmethod
    def run(cls, events: DataFrame, max_task_queries: int) -> GreedyEpochs:
        """Allocate all queries in ``events`` that have a ``part``, serving at most ``max_task_queries`` per task."""
        bid_exprs = (
            f"get(bid, {index}) AS {name}" for index, name in enumerate(BID_FIELDS)
        )
        bids = materialize(
            _filter_affordable_bids(
                events.filter("seq IS NULL").selectExpr(
                    *PARTITION_KEYS, "keyword", *bid_exprs
                )
            )
        )
        queries = events.filter("seq IS NOT NULL").select(
            *PARTITION_KEYS, "keyword", "seq"
        )
        segmented = _assign_segments(
            queries, max(max_task_queries // _SEGMENTS_PER_TASK, 1)
        )
        log, metrics = materialize_observed(segmented, last=F.max("stretch"))
        query_counts = log.groupBy("part", *_CELL_KEYS).agg(
            F.count("*").alias("n_queries")
        )
        demand = materialize(query_counts.orderBy("stretch"))

        start = 0
        lookahead = _SEGMENTS_PER_TASK**2
        all_cells = []
        all_served = []
        while start <= (metrics["last"] or 0):
            lookahead_cells = materialize(
                _cells(
                    demand.filter(
                        F.col("stretch").between(start, start + lookahead - 1)
                    ),
                    bids,
                )
            )
            end = (
                _find_first_overflow_segment(lookahead_cells, max_task_queries)
                or start + lookahead
            )
            cells = lookahead_cells.filter(F.col("stretch") < end)
            charged_bids = _apply_payments(
                bids,
                cells.filter("NOT is_contested").selectExpr(
                    *ADVERTISER_KEYS, "n_queries * bid_cents"
                ),
            )
            served = materialize(
                _allocate_contested_queries(
                    log.filter(F.col("stretch").between(start, end - 1)),
                    cells,
                    charged_bids,
                )
            )
            remaining_bids, n_bids = materialize_counted(
                _apply_payments(
                    charged_bids, served.select(*ADVERTISER_KEYS, "price_cents")
                )
            )
            release(bids)
            all_cells.append(cells)
            all_served.append(served)
            if not n_bids:
                break
            bids, start, lookahead = (
                remaining_bids,
                end,
                min(4 * (end - start), _MAX_LOOKAHEAD),
            )
        release(demand, remaining_bids)
        return cls(log, all_cells, all_served)

    def decisions(self) -> DataFrame:
        """Return each query's ``seq``, ``market_id``, winning ``advertiser_id`` and ``price_cents``."""
        cells = functools.reduce(DataFrame.union, self.cells).drop("part")
        uncontested = self.log.join(cells, _CELL_KEYS, "left").filter(
            "is_contested IS NOT TRUE"
        )
        allocations = uncontested.selectExpr(
            "seq", "market_id", "advertiser_id", "coalesce(bid_cents, 0) AS price_cents"
        )
        return functools.reduce(DataFrame.union, self.served, allocations)


def _assign_segments(queries: DataFrame, segment_size: int) -> DataFrame:
    """Split each partition into numbered segments of about ``segment_size`` queries, always fewer than twice that.

    Only the aggregated counts are sorted.
    """
    bucketed = queries.withColumn(
        "slot", F.expr(f"(seq - pmod(seq, {segment_size})) div {segment_size}")
    )
    totals = with_running_total(
        materialize(bucketed.groupBy(*PARTITION_KEYS, "slot").count()),
        "count",
        ["slot"],
        "total",
        PARTITION_KEYS,
    )
    segments = totals.selectExpr(
        *PARTITION_KEYS, "slot", f"(total - count) div {segment_size} AS stretch"
    )
    return bucketed.join(materialize(segments), [*PARTITION_KEYS, "slot"]).drop("slot")


def _filter_affordable_bids(bids: DataFrame) -> DataFrame:
    return bids.filter("bid_cents <= budget_cents - spent_cents")


def _apply_payments(bids: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``payments`` (advertiser keys and an amount) to spend and return the bids that are still affordable."""
    payment_totals = (
        payments.toDF(*ADVERTISER_KEYS, "paid")
        .groupBy(*ADVERTISER_KEYS)
        .agg(F.sum("paid").alias("paid"))
    )
    updated_spend = F.expr("spent_cents + coalesce(paid, 0)")
    return _filter_affordable_bids(
        attach(bids, payment_totals, ADVERTISER_KEYS, "left")
        .withColumn("spent_cents", updated_spend)
        .drop("paid")
    )


def _cells(demand: DataFrame, bids: DataFrame) -> DataFrame:
    """Return the ``demand`` for keywords that have a leader, with the leader's bid and an ``is_contested`` flag."""
    top_bid = F.expr(
        "min(struct(-bid_cents AS negated, line_no, advertiser_id, budget_cents - spent_cents AS funds)) top"
    )
    leader_exprs = "top.advertiser_id", "-top.negated AS bid_cents", "top.funds"
    leaders = materialize(
        bids.groupBy(*PARTITION_KEYS, "keyword")
        .agg(top_bid)
        .selectExpr(*PARTITION_KEYS, "keyword", *leader_exprs)
    )
    demand = demand.drop("part")
    leader_demand = demand.join(leaders, KEYWORD_KEYS)
    at_risk_bids = materialize(_find_at_risk_bids(demand, bids))
    at_risk_demand = leader_demand.join(at_risk_bids, ADVERTISER_KEYS, "left_semi")
    first_changes = (
        _find_first_budget_shortfalls(at_risk_demand)
        .groupBy(*PARTITION_KEYS)
        .agg(F.min("short").alias("first_change"))
    )

    fallback_bids = at_risk_bids.join(
        leaders, [*KEYWORD_KEYS, "advertiser_id"], "left_anti"
    ).join(leaders, ADVERTISER_KEYS, "left_semi")
    fallback_demand = demand.join(
        attach(fallback_bids, first_changes, PARTITION_KEYS), KEYWORD_KEYS
    ).filter("stretch >= first_change")
    shortfalls = _find_first_budget_shortfalls(
        at_risk_demand.unionByName(fallback_demand.drop("first_change"))
    ).drop("part")
    is_contested = "coalesce(stretch >= short, false) AS is_contested"
    cells = attach(leader_demand, shortfalls, ADVERTISER_KEYS, "left")
    return cells.selectExpr(
        "part", *_CELL_KEYS, "n_queries", "advertiser_id", "bid_cents", is_contested
    )


def _find_at_risk_bids(demand: DataFrame, bids: DataFrame) -> DataFrame:
    """Return ``funds`` and the highest bid per keyword for advertisers who cannot afford every query they bid on."""
    remaining_budget = F.expr("max(budget_cents - spent_cents) AS funds")
    max_bids = bids.groupBy(*PARTITION_KEYS, "keyword", "advertiser_id").agg(
        F.max("bid_cents").alias("bid_cents"), remaining_budget
    )
    bid_demand = attach(
        max_bids,
        demand.groupBy(*KEYWORD_KEYS).agg(F.sum("n_queries").alias("n_queries")),
        KEYWORD_KEYS,
    )
    over_budget = (
        bid_demand.groupBy(*ADVERTISER_KEYS, "funds")
        .agg(F.expr(_COST_EXPR))
        .filter("cost > funds")
    )
    return max_bids.join(over_budget, ADVERTISER_KEYS, "left_semi")


def _find_first_budget_shortfalls(wins: DataFrame) -> DataFrame:
    """Return advertisers whose ``funds`` do not cover their ``wins``, with the first segment over budget (``short``)."""
    account_keys = [*PARTITION_KEYS, "advertiser_id"]
    cumulative_spend = F.sum("cost").over(
        Window.partitionBy(*account_keys).orderBy("stretch")
    )
    totals = (
        wins.groupBy(*account_keys, "funds", "stretch")
        .agg(F.expr(_COST_EXPR))
        .withColumn("spend", cumulative_spend)
    )
    return (
        totals.filter("spend > funds")
        .groupBy(*account_keys)
        .agg(F.min("stretch").alias("short"))
    )


def _find_first_overflow_segment(cells: DataFrame, max_task_queries: int) -> int | None:
    """Return the first segment, if any, where a partition's running count of contested queries exceeds the limit."""
    loads = (
        cells.filter("is_contested")
        .groupBy(*PARTITION_KEYS, "stretch")
        .agg(F.sum("n_queries").alias("load"))
    )
    totals = loads.withColumn(
        "total",
        F.sum("load").over(Window.partitionBy(*PARTITION_KEYS).orderBy("stretch")),
    )
    return (
        totals.filter(F.col("total") > max_task_queries)
        .agg(F.min("stretch"))
        .first()[0]
    )


def _allocate_contested_queries(
    log: DataFrame, cells: DataFrame, bids: DataFrame
) -> DataFrame:
    """Allocate the queries in contested cells sequentially.

    ``bids`` are already charged for their uncontested cells. This is safe because those cells are affordable even in
    the worst case.
    """
    contested = cells.filter("is_contested")
    competing_bids = bids.join(contested, KEYWORD_KEYS, "left_semi")
    queries = log.join(contested, _CELL_KEYS, "left_semi")
    return serve_in_order(
        build_events(competing_bids, queries, [*PARTITION_KEYS, "keyword"]), ["greedy"]
    ).drop("policy")
