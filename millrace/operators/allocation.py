"""Allocation of logged search queries to budget-constrained advertisers.

Each decision depends on prior spend, so the log is split into partitions that share no advertisers: by market, and
within a hot market by independent submarket. Each partition is then processed sequentially by one task. Under the
greedy policy, partitions too large for one task are processed with joins; see :mod:`millrace.operators.epochs`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.scalars import to_cents
from millrace.operators.auctioneer import (
    ADVERTISER_KEYS,
    KEYWORD_KEYS,
    PARTITION_KEYS,
    POLICIES,
    build_events,
    serve_in_order,
)
from millrace.operators.epochs import GreedyEpochs
from millrace.operators.graph.components import connected_components
from millrace.operators.joins import attach
from millrace.operators.ordering import keep_first, keep_last, with_running_total
from millrace.runtime import materialize, materialize_counted

# Markets with more queries than this are split into their submarkets.
HOT_MARKET_QUERIES = 500_000
# Maximum number of queries from one partition that a task serves under the greedy policy.
MAX_QUERIES_PER_TASK = 4_000_000


def validate_policy(policy: str) -> str:
    """Return ``policy`` unchanged, or raise ``ValueError`` if it is unknown."""
    if policy not in POLICIES:
        raise ValueError(
            f"unknown policy {policy!r}; choose from {', '.join(POLICIES)}"
        )
    return policy


def _convert_to_cents(raw_bids: DataFrame) -> DataFrame:
    amounts = to_cents("bid_value").alias("bid_cents"), to_cents("budget").alias(
        "budget_cents"
    )
    return raw_bids.select("line_no", *ADVERTISER_KEYS, "keyword", *amounts)


def get_latest_budgets(raw_bids: DataFrame) -> DataFrame:
    """Return each advertiser's ``budget_cents`` per market, taken from its last raw bid line with no nulls."""
    return keep_last(
        _convert_to_cents(raw_bids).dropna(), ADVERTISER_KEYS, "line_no"
    ).select(*ADVERTISER_KEYS, "budget_cents")


def filter_valid_bids(raw_bids: DataFrame) -> DataFrame:
    """Return the bids that have a keyword, a positive ``bid_cents`` and an advertiser with a known ``budget_cents``."""
    bids = (
        _convert_to_cents(raw_bids)
        .filter("keyword IS NOT NULL AND bid_cents > 0")
        .drop("budget_cents")
    )
    return attach(bids, get_latest_budgets(raw_bids), ADVERTISER_KEYS)


def with_submarkets(bids: DataFrame) -> DataFrame:
    """Add ``submarket``, the bid's connected component in the bipartite advertiser-keyword graph.

    Advertisers and keywords use the ``line_no`` of their first bid as their vertex id, and each bid is an edge.
    """
    by_advertiser = bids.groupBy(*ADVERTISER_KEYS).agg(F.min("line_no").alias("src"))
    by_keyword = bids.groupBy(*KEYWORD_KEYS).agg(F.min("line_no").alias("dst"))
    edges = materialize(
        attach(attach(bids, by_advertiser, ADVERTISER_KEYS), by_keyword, KEYWORD_KEYS)
    )
    components = connected_components(edges).selectExpr(
        "id AS src", "component AS submarket"
    )
    return edges.join(components, "src").drop("src", "dst")


def allocate(
    queries: DataFrame,
    bids: DataFrame,
    policies: Sequence[str],
    busy_queries: int = HOT_MARKET_QUERIES,
    task_queries: int = MAX_QUERIES_PER_TASK,
) -> DataFrame:
    """Return ``seq``, ``market_id``, the winning ``advertiser_id`` and ``price_cents`` for each ``policy`` and query.

    The highest-scoring bid within its advertiser's remaining budget wins, with ties broken by earliest line. A query
    with no affordable bid gets a null advertiser and a price of 0. ``bids`` comes from :func:`filter_valid_bids` and
    may include ``spent_cents`` to resume from prior spend. ``busy_queries`` and ``task_queries`` only control
    partitioning and do not affect the result.
    """
    policy_names = [validate_policy(policy) for policy in policies]
    if "spent_cents" not in bids.columns:
        bids = bids.withColumn("spent_cents", F.lit(0))
    # Deduplicate bids: a duplicate can never beat the first occurrence.
    bids = keep_first(bids, [*ADVERTISER_KEYS, "keyword", "bid_cents"], "line_no")
    events = build_events(bids, queries, KEYWORD_KEYS)
    hot_markets = (
        queries.groupBy("market_id")
        .count()
        .filter(F.col("count") > min(busy_queries, task_queries))
    )
    if hot_markets.isEmpty():
        return serve_in_order(events.withColumn("part", F.lit(0)), policy_names)
    keyed_events = _with_partition_keys(
        events, queries, bids, materialize(hot_markets), min(busy_queries, task_queries)
    )
    return (
        _serve_oversized_in_epochs(keyed_events, policy_names, task_queries)
        if "greedy" in policy_names
        else serve_in_order(keyed_events, policy_names)
    )


def _serve_oversized_in_epochs(
    events: DataFrame, policies: Sequence[str], task_queries: int
) -> DataFrame:
    partition_sizes = (
        events.filter("part >= 0 AND seq IS NOT NULL").groupBy(*PARTITION_KEYS).count()
    )
    oversized, n_oversized = materialize_counted(
        partition_sizes.filter(F.col("count") > task_queries)
    )
    if not n_oversized:
        return serve_in_order(events, policies)
    hot_events = events.join(oversized, PARTITION_KEYS, "left_semi")
    other_policies = [policy for policy in policies if policy != "greedy"]
    epoch_decisions = (
        GreedyEpochs.run(hot_events, task_queries)
        .decisions()
        .withColumn("policy", F.lit("greedy"))
    )
    decisions = serve_in_order(
        events.join(oversized, PARTITION_KEYS, "left_anti"), policies
    ).unionByName(epoch_decisions)
    return (
        decisions.union(serve_in_order(hot_events, other_policies))
        if other_policies
        else decisions
    )


def _with_partition_keys(
    events: DataFrame,
    queries: DataFrame,
    bids: DataFrame,
    hot_markets: DataFrame,
    busy_queries: int,
) -> DataFrame:
    """Add the partition key ``part``. Hot markets are split by submarket, and their unfillable queries are salted."""
    queries, bids = (
        df.join(hot_markets, "market_id", "left_semi") for df in (queries, bids)
    )
    keywords = materialize(
        with_submarkets(bids.filter("bid_cents <= budget_cents - spent_cents"))
        .groupBy(*KEYWORD_KEYS, "submarket")
        .agg(F.expr("try_sum((budget_cents - spent_cents) div bid_cents) AS most_wins"))
    )
    keyword_partitions = keywords.join(
        _find_exhausted_keywords(queries, keywords, max(busy_queries // 100, 1)),
        KEYWORD_KEYS,
        "left",
    )
    enriched_events = attach(events, keyword_partitions, KEYWORD_KEYS, "left").join(
        hot_markets, "market_id", "left"
    )
    salt_expr = f"-1 - pmod(xxhash64(seq), ceil(count / {busy_queries}))"
    partition_expr = (
        f"coalesce(IF(seq > last_seq, NULL, submarket), {salt_expr}, 0) AS part"
    )
    return enriched_events.selectExpr(*events.columns, partition_expr)


def _find_exhausted_keywords(
    queries: DataFrame, keywords: DataFrame, bucket_width: int
) -> DataFrame:
    """Return the keywords that must run out of budget, each with a ``last_seq`` after which no query can be filled.

    Once a query has no affordable bid, neither does any later query for that keyword. Only a keyword's first
    ``most_wins`` queries therefore need sequential processing, which bounds that work by budget rather than log size.
    """
    bucket_counts = queries.groupBy(
        *KEYWORD_KEYS, F.expr(f"seq div {bucket_width} AS stretch")
    ).agg(F.count("*").alias("n_queries"), F.max("seq").alias("last_seq"))
    running_counts = with_running_total(
        bucket_counts, "n_queries", ["stretch"], "so_far", KEYWORD_KEYS
    ).join(keywords, KEYWORD_KEYS)
    return (
        running_counts.filter("so_far >= most_wins")
        .groupBy(*KEYWORD_KEYS)
        .agg(F.min("last_seq").alias("last_seq"))
    )
