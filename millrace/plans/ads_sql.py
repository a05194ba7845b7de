"""DuckDB reference SQL for the ad bidding queries, used to independently verify their results."""

_BIDS_CTE = """
lines AS (
    SELECT line_no, market_id, advertiser_id, keyword,
           try_cast(round(bid_value * 100) AS BIGINT) AS bid, try_cast(round(budget * 100) AS BIGINT) AS funds
    FROM ad_bids),
budgets AS (
    SELECT market_id, advertiser_id, arg_max(funds, line_no) AS budget
    FROM lines WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL),
bids AS (SELECT * FROM lines JOIN budgets USING (market_id, advertiser_id) WHERE keyword IS NOT NULL AND bid > 0)"""

BID_BOOK_SQL = f"""
WITH {_BIDS_CTE}
SELECT market_id, keyword, count(*) AS n_bids,
       string_agg(concat_ws(':', advertiser_id, bid, budget), ',' ORDER BY line_no) AS bidders,
       first(advertiser_id ORDER BY bid DESC, line_no) AS top_advertiser, max(bid) AS top_bid_cents
FROM bids GROUP BY market_id, keyword"""

SUBMARKETS_SQL = f"""
WITH RECURSIVE {_BIDS_CTE},
rivals AS (
    SELECT DISTINCT market_id, a.advertiser_id, b.advertiser_id AS rival
    FROM bids a JOIN bids b USING (market_id, keyword)),
reached AS (
    SELECT * FROM rivals
    UNION SELECT r.market_id, r.advertiser_id, n.rival
          FROM reached r JOIN rivals n ON r.market_id = n.market_id AND r.rival = n.advertiser_id),
labels AS (SELECT market_id, advertiser_id, min(rival) AS submarket_id FROM reached GROUP BY ALL),
keywords AS (SELECT DISTINCT market_id, submarket_id, keyword FROM labels JOIN bids USING (market_id, advertiser_id)),
demand AS (
    SELECT market_id, submarket_id, count(DISTINCT keyword) AS n_keywords, count(seq) AS n_queries
    FROM keywords LEFT JOIN ad_queries USING (market_id, keyword) GROUP BY ALL)
SELECT market_id, submarket_id, count(*) AS n_advertisers, n_keywords, sum(budget)::BIGINT AS budget_cents, n_queries
FROM labels JOIN budgets USING (market_id, advertiser_id) JOIN demand USING (market_id, submarket_id) GROUP BY ALL"""

GREEDY_ALLOCATION_SQL = f"""
WITH RECURSIVE {_BIDS_CTE},
accounts AS (SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY advertiser_id) AS account FROM budgets),
funds AS (SELECT market_id, list(budget ORDER BY account) AS remaining FROM accounts GROUP BY market_id),
books AS (
    SELECT market_id, keyword, list(struct_pack(advertiser_id, account, bid) ORDER BY bid DESC, line_no) AS offers
    FROM bids JOIN accounts USING (market_id, advertiser_id) GROUP BY market_id, keyword),
log AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY seq) - 1 AS step
    FROM ad_queries JOIN books USING (market_id, keyword)),
served(market_id, step, remaining, seq, advertiser_id, price) AS (
    SELECT market_id, 0::BIGINT, remaining, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT FROM funds
    UNION ALL
    SELECT market_id, step + 1, list_transform(remaining, lambda cents, i: cents - IF(i = won.account, won.bid, 0)),
           seq, won.advertiser_id, won.bid
    FROM (SELECT market_id, step, remaining, log.seq,
                 list_filter(offers, lambda offer: offer.bid <= remaining[offer.account])[1] AS won
          FROM served JOIN log USING (market_id, step)))
SELECT seq, market_id, advertiser_id, coalesce(price, 0) AS price_cents
FROM ad_queries LEFT JOIN served USING (seq, market_id)"""
