"""Allocate search queries to advertisers under three policies and report the revenue of each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import allocation
from millrace.operators.allocation import KEYWORD_KEYS
from millrace.operators.ordering import concat_ordered
from millrace.runtime import materialize
from millrace.sources.files import read_entries
from millrace.sources.tables import is_table, load, read_table, write_tables

BID_CSV_SCHEMA = "advertiser_id long, keyword string, bid_value double, budget double"


def read_bid_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read raw bid lines from a table, or from CSV files for a single market. Each CSV file must have a header."""
    if is_table(source):
        return read_table(spark, source)
    fields = F.from_csv("entry", BID_CSV_SCHEMA, {"escape": '"'})
    parsed_lines = read_entries(spark, source, header=True).withColumn("fields", fields)
    return parsed_lines.selectExpr("line_no", "0L AS market_id", "fields.*")


def read_query_log(spark: SparkSession, source: str) -> DataFrame:
    """Read the query log from a table, or from text for a single market with one keyword per line in arrival order."""
    if is_table(source):
        return read_table(spark, source)
    return read_entries(spark, source).selectExpr(
        "line_no AS seq", "0L AS market_id", "entry AS keyword"
    )


def build_revenue_report(
    decisions: DataFrame, bid_lines: DataFrame, policies: Sequence[str]
) -> DataFrame:
    """Aggregate query counts and revenue by market and policy.

    ``ratio`` is revenue divided by the market's total budget, which is an upper bound on any policy's revenue.
    """
    keys = ["market_id", "policy"]
    revenue = decisions.groupBy(*keys).agg(
        F.count("*").alias("n_queries"),
        F.count("advertiser_id").alias("n_served"),
        F.sum("price_cents").alias("revenue_cents"),
    )
    budgets = allocation.get_latest_budgets(bid_lines).unionByName(
        bid_lines.select("market_id"), allowMissingColumns=True
    )
    market_budgets = budgets.groupBy("market_id").agg(
        F.sum("budget_cents").alias("budget_cents")
    )
    report = revenue.join(
        market_budgets.withColumn("policy", F.explode(F.lit(list(policies)))),
        keys,
        "full",
    ).fillna(0)
    return report.withColumn(
        "ratio", F.expr("IF(budget_cents > 0, revenue_cents / budget_cents, NULL)")
    )


def _decisions(spark: SparkSession, tables: str, *policies: str) -> DataFrame:
    bids = allocation.filter_valid_bids(load(spark, tables, "ad_bids"))
    return allocation.allocate(load(spark, tables, "ad_queries"), bids, policies)


def ad_bid_book(spark: SparkSession, tables: str) -> DataFrame:
    """List each keyword's bidders with their bids and budgets, along with its highest bid."""
    entries = allocation.filter_valid_bids(load(spark, tables, "ad_bids")).selectExpr(
        *KEYWORD_KEYS,
        "line_no",
        "concat_ws(':', advertiser_id, bid_cents, budget_cents) AS bidders",
        "1 AS n_bids",
        "struct(-bid_cents AS negated, line_no, advertiser_id) AS top",
    )
    bid_book = concat_ordered(
        entries,
        KEYWORD_KEYS,
        "line_no",
        "bidders",
        ",",
        {"n_bids": F.sum, "top": F.min},
    )
    return bid_book.selectExpr(
        *KEYWORD_KEYS,
        "n_bids",
        "bidders",
        "top.advertiser_id AS top_advertiser",
        "-top.negated AS top_bid_cents",
    )


def ad_allocate_greedy(spark: SparkSession, tables: str) -> DataFrame:
    """Allocate each query to the highest bidder with enough remaining budget."""
    return _decisions(spark, tables, "greedy").drop("policy")


def ad_allocate_msvv(spark: SparkSession, tables: str) -> DataFrame:
    """Allocate each query to the highest bidder after discounting bids according to the fraction of budget spent."""
    return _decisions(spark, tables, "msvv").drop("policy")


def ad_allocate_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Allocate each query to the bidder with the largest remaining budget."""
    return _decisions(spark, tables, "balance").drop("policy")


def ad_revenue_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the revenue of all three policies in each market."""
    policies = list(allocation.POLICIES)
    return build_revenue_report(
        _decisions(spark, tables, *policies), load(spark, tables, "ad_bids"), policies
    )


def ad_independent_submarkets(spark: SparkSession, tables: str) -> DataFrame:
    """Report the size of each independent submarket, a connected component of the advertiser-keyword graph."""
    keys = ["market_id", "submarket"]
    bids = materialize(
        allocation.with_submarkets(
            allocation.filter_valid_bids(load(spark, tables, "ad_bids"))
        )
    )
    advertisers = bids.select(*keys, "advertiser_id", "budget_cents").distinct()
    advertiser_stats = advertisers.groupBy(*keys).agg(
        F.min("advertiser_id").alias("submarket_id"),
        F.count("*").alias("n_advertisers"),
        F.sum("budget_cents").alias("budget_cents"),
    )
    query_counts = load(spark, tables, "ad_queries").groupBy(*KEYWORD_KEYS).count()
    keywords = (
        bids.select(*keys, "keyword")
        .distinct()
        .join(query_counts, KEYWORD_KEYS, "left")
    )
    keyword_stats = keywords.groupBy(*keys).agg(
        F.count("*").alias("n_keywords"), F.expr("coalesce(sum(count), 0) AS n_queries")
    )
    return advertiser_stats.join(keyword_stats, keys).select(
        "market_id",
        "submarket_id",
        "n_advertisers",
        "n_keywords",
        "budget_cents",
        "n_queries",
    )


def run_ad_allocation(
    spark: SparkSession, bids: str, queries: str, policy: str, output: str
) -> None:
    """Allocate a query log under one policy (greedy, balance or msvv) and write the decisions and revenue report."""
    policies = [allocation.validate_policy(policy)]
    bid_lines = read_bid_lines(spark, bids)
    decisions = allocation.allocate(
        read_query_log(spark, queries),
        allocation.filter_valid_bids(bid_lines),
        policies,
    )
    write_tables(output, decisions=decisions)
    write_tables(
        output,
        revenue=build_revenue_report(
            read_table(spark, f"{output}/decisions.parquet"), bid_lines, policies
        ),
    )
