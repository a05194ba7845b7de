import collections
import math
import random

import pytest

from millrace.operators import allocation
from millrace.operators.auctioneer import KEYWORD_KEYS, build_events
from millrace.operators.epochs import GreedyEpochs
from millrace.plans import ads, ads_sql
from millrace.sources.delimited import read_delimited_in_order
from millrace.sources.tables import load
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows,
    get_test_id,
    get_executed_plan,
    run_sql,
)

QUERIES = [
    (ads.ad_bid_book, ads_sql.BID_BOOK_SQL),
    (ads.ad_independent_submarkets, ads_sql.SUBMARKETS_SQL),
    (ads.ad_allocate_greedy, ads_sql.GREEDY_ALLOCATION_SQL),
]
ALLOCATIONS = {
    "greedy": ads.ad_allocate_greedy,
    "balance": ads.ad_allocate_balance,
    "msvv": ads.ad_allocate_msvv,
}


@pytest.fixture(scope="module")
def odd(make_tables):
    rng = random.Random(0)
    bids = [
        (1, 1, "k", 0.29, 9.0),
        (1, 1, "j", 0.29, 1.0),
        (1, 1, None, 0.5, 50.0),
        (1, 2, "k", 0.29, 1.0),
        (1, 2, "k", 0.1, None),
        (1, 2, "", 0.05, INF),
        (1, 3, "k", 5.0, 1.0),
        (1, 4, "k", 9.0, None),
        (1, 5, "z", 0.2, 0.0),
        (1, 6, "K", 0.0, 2.0),
        (1, 6, "k ", NAN, 7.0),
        (1, 6, "y", 0.7, None),
        (2, 1, "k", 0.4, 1.2),
        (3, 1, "k", 0.4, None),
    ]
    keywords = ["k", "k", "j", "", None, "z", "K", "k ", "y"]
    queries = [
        (seq, rng.choice([1, 1, 1, 2, 4]), rng.choice(keywords))
        for seq in rng.sample(range(-50, 900), 120)
    ]
    return make_tables(
        ad_bids=[(line_no, *bid) for line_no, bid in enumerate(bids)],
        ad_queries=queries,
    )


def reference_allocation(data_dir, policy):
    """Return the allocation decisions and initial budgets, evaluating every matching bid for each query."""

    def to_cents(amount):
        return (
            round(amount * 100)
            if amount is not None and math.isfinite(amount)
            else None
        )

    budgets, bids = {}, collections.defaultdict(list)
    for _, market, advertiser, keyword, bid, budget in run_sql(
        "FROM ad_bids ORDER BY line_no", data_dir
    )[1]:
        if None not in (keyword, to_cents(bid), to_cents(budget)):
            budgets[market, advertiser] = to_cents(budget)
        if keyword is not None and (to_cents(bid) or 0) > 0:
            bids[market, keyword].append(((market, advertiser), to_cents(bid)))

    def score(candidate):
        account, bid = candidate
        discount = 1 - math.exp(
            (budgets[account] - remaining[account]) / budgets[account] - 1
        )
        return {"greedy": bid, "balance": remaining[account], "msvv": bid * discount}[
            policy
        ]

    remaining = collections.Counter(budgets)
    decisions = []
    for seq, market, keyword in run_sql("FROM ad_queries ORDER BY seq", data_dir)[1]:
        eligible_bids = [
            (account, bid)
            for account, bid in bids[market, keyword]
            if remaining[account] >= bid
        ]
        account, price = max(eligible_bids, key=score, default=((market, None), 0))
        remaining[account] -= price
        decisions.append((seq, *account, price))
    return decisions, budgets


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("query, sql", QUERIES, ids=get_test_id)
def test_query_matches_sql(spark, request, tables, query, sql):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("policy", ALLOCATIONS)
def test_allocation_matches_sequential_reference(spark, request, tables, policy):
    data_dir = request.getfixturevalue(tables)
    assert_rows(
        ALLOCATIONS[policy](spark, data_dir), reference_allocation(data_dir, policy)[0]
    )


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_splitting_hot_markets_preserves_allocation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    bids_df = allocation.filter_valid_bids(load(spark, data_dir, "ad_bids"))
    decisions_df = allocation.allocate(
        load(spark, data_dir, "ad_queries"), bids_df, list(ALLOCATIONS), busy_queries=40
    )
    assert_rows(
        decisions_df,
        [
            (policy, *row)
            for policy in ALLOCATIONS
            for row in reference_allocation(data_dir, policy)[0]
        ],
    )


def make_connected_market(make_tables, seed, n_queries, budgets):
    """Create a single market in which every advertiser bids on a common keyword and on some of twenty others."""
    rng = random.Random(seed)
    keywords = [f"k{n}" for n in range(20)]
    bids = [
        (1, advertiser, keyword, rng.randint(1, 9) / 10, budget)
        for advertiser, budget in enumerate(budgets)
        for keyword in ["common", *rng.choices(keywords, k=4)]
    ]
    queries = [
        (3 * seq, 1, rng.choice([*keywords, None, *["common"] * 10]))
        for seq in range(n_queries)
    ]
    return make_tables(
        ad_bids=[(line_no, *bid) for line_no, bid in enumerate(bids)],
        ad_queries=queries,
    )


def run_epochs(spark, data_dir, task_queries):
    bids_df = allocation.filter_valid_bids(load(spark, data_dir, "ad_bids")).selectExpr(
        "*", "0 AS spent_cents"
    )
    events_df = build_events(bids_df, load(spark, data_dir, "ad_queries"), KEYWORD_KEYS)
    return GreedyEpochs.run(events_df.selectExpr("*", "0 AS part"), task_queries)


def test_hot_connected_market_is_mostly_allocated_by_distributed_joins(
    spark, make_tables, many_partitions
):
    data_dir = make_connected_market(
        make_tables, 1, 30_000, [1e6] * 12 + [30.0, 200.0, 500.0, 900.0]
    )
    epochs = run_epochs(spark, data_dir, task_queries=1500)
    assert_rows(epochs.decisions(), reference_allocation(data_dir, "greedy")[0])
    sequential_counts = [served_df.count() for served_df in epochs.served]
    assert 0 < max(sequential_counts) <= 1500 and sum(sequential_counts) <= 6000
    assert epochs.decisions().selectExpr("spark_partition_id()").distinct().count() >= 8


def test_epochs_match_sequential_reference_with_frequent_budget_exhaustion(
    spark, make_tables
):
    data_dir = make_connected_market(make_tables, 2, 1500, [0.3 * n for n in range(60)])
    epochs = run_epochs(spark, data_dir, task_queries=500)
    assert len(epochs.served) > 1
    assert_rows(epochs.decisions(), reference_allocation(data_dir, "greedy")[0])


def test_hot_submarkets_of_multiple_markets_use_epochs_alongside_other_policies(
    spark, odd
):
    bids_df = allocation.filter_valid_bids(load(spark, odd, "ad_bids"))
    decisions_df = allocation.allocate(
        load(spark, odd, "ad_queries"), bids_df, list(ALLOCATIONS), task_queries=9
    )
    assert_rows(
        decisions_df,
        [
            (policy, *row)
            for policy in ALLOCATIONS
            for row in reference_allocation(odd, policy)[0]
        ],
    )


def test_revenue_report_includes_markets_from_both_tables(spark, odd):
    expected = []
    for policy in ALLOCATIONS:
        decisions, budgets = reference_allocation(odd, policy)
        for market in 1, 2, 3, 4:
            prices = [
                price for _, market_id, _, price in decisions if market_id == market
            ]
            total_budget = sum(
                budget
                for (market_id, _), budget in budgets.items()
                if market_id == market
            )
            ratio = sum(prices) / total_budget if total_budget else None
            expected.append(
                (
                    market,
                    policy,
                    len(prices),
                    sum(map(bool, prices)),
                    sum(prices),
                    total_budget,
                    ratio,
                )
            )
    assert_rows(ads.ad_revenue_report(spark, odd), expected)


@pytest.mark.parametrize(
    "policy, revenue", [("greedy", 600), ("msvv", 800), ("balance", 1000)]
)
def test_job_on_text_files(spark, tmp_path, policy, revenue):
    (tmp_path / "bids.csv").write_text(
        'Advertiser,Keyword,Bid Value,Budget\n1,"k, too",3,6\n1,j,3,\n2,"k, too",2,9\n'
    )
    (tmp_path / "queries.txt").write_text("k, too\nk, too\nj\nj\n")
    ads.run_ad_allocation(
        spark,
        str(tmp_path / "bids.csv"),
        str(tmp_path / "queries.txt"),
        policy,
        str(tmp_path),
    )
    report_df = spark.read.parquet(str(tmp_path / "revenue.parquet"))
    assert_rows(report_df.select("revenue_cents", "ratio"), [(revenue, revenue / 1500)])


def test_all_policies_share_one_query_log_shuffle(spark, odd):
    bids_df = allocation.filter_valid_bids(load(spark, odd, "ad_bids"))
    plan = get_executed_plan(
        allocation.allocate(load(spark, odd, "ad_queries"), bids_df, list(ALLOCATIONS))
    )
    assert "Generate" not in plan and plan.count("REPARTITION_BY_NUM") == 1


def test_bid_and_delimited_readers_skip_header_of_each_file(spark, tmp_path):
    for advertiser in 1, 2:
        (tmp_path / f"{advertiser}.csv").write_text(
            f"Advertiser,Keyword,Bid Value,Budget\n{advertiser},k,3,6\n"
        )
    assert_rows(
        ads.read_bid_lines(spark, str(tmp_path)),
        [(0, 0, 1, "k", 3.0, 6.0), (1, 0, 2, "k", 3.0, 6.0)],
    )
    assert_rows(
        read_delimited_in_order(spark, str(tmp_path), "id long", ",", header=True),
        [(0, 1), (1, 2)],
    )


def test_rejects_unknown_policy_before_reading_input(spark):
    with pytest.raises(ValueError, match="unknown policy 'random'"):
        ads.run_ad_allocation(spark, "nowhere", "nowhere", "random", "nowhere")
