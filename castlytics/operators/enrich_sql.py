"""DuckDB statements stating what each recomputed attribute or total returns."""

from __future__ import annotations

from castlytics.functions.duckdb_sql import TRANSACTIONS

STREAMER_TIERS_SQL = """
SELECT streamer_id, follower_count, tier,
       CAST(CASE WHEN tier IN ('gold', 'diamond') THEN 1 ELSE is_verified END AS INTEGER) AS is_verified
FROM (SELECT streamer_id, follower_count, is_verified,
             CASE WHEN follower_count > 50000 THEN 'diamond' WHEN follower_count > 10000 THEN 'gold'
                  WHEN follower_count > 2000 THEN 'silver' ELSE 'bronze' END AS tier
      FROM streamers)
ORDER BY streamer_id
"""

FLAG_STREAMERS_SQL = """
SELECT u.user_id,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM streamers s WHERE s.user_id = u.user_id) THEN 1 ELSE 0 END
            AS INTEGER) AS is_streamer
FROM users u ORDER BY u.user_id
"""

ENRICH_STREAMERS_SQL = """
SELECT s.streamer_id, s.user_id, u.country, u.registration_date AS joined_date
FROM streamers s JOIN users u ON u.user_id = s.user_id ORDER BY s.streamer_id
"""

PRICE_TRANSACTIONS_SQL = f"""
SELECT t.transaction_id, t.sender_id, s.streamer_id AS receiver_id, t.stream_id, t.gift_id, t.quantity,
       g.coin_cost * t.quantity AS total_coins,
       CAST(g.coin_cost * t.quantity / 100.0 AS DECIMAL(18, 2)) AS usd_value, t.sent_at
FROM {TRANSACTIONS} t JOIN gifts g ON g.gift_id = t.gift_id JOIN streams s ON s.stream_id = t.stream_id
"""

STREAM_GIFT_TOTALS_SQL = f"""
SELECT s.stream_id, CAST(coalesce(sum(t.total_coins), 0) AS BIGINT) AS total_gifts_value
FROM streams s LEFT JOIN {TRANSACTIONS} t ON t.stream_id = s.stream_id
GROUP BY s.stream_id ORDER BY s.stream_id
"""

STREAMER_EARNINGS_SQL = f"""
SELECT s.streamer_id, CAST(coalesce(round(sum(t.usd_value), 2), 0) AS DECIMAL(18, 2)) AS total_earnings
FROM streamers s LEFT JOIN {TRANSACTIONS} t ON t.receiver_id = s.streamer_id
GROUP BY s.streamer_id ORDER BY s.streamer_id
"""

TRANSACTION_AUDIT_SQL = f"""
WITH t AS (SELECT *, CAST(sent_at AS DATE) AS date FROM {TRANSACTIONS}),
price AS (
  SELECT t.date, count(*) AS transactions,
         count(*) FILTER (WHERE g.gift_id IS NULL) AS unknown_gift,
         count(*) FILTER (WHERE g.gift_id IS NOT NULL AND t.total_coins <> g.coin_cost * t.quantity)
           AS stale_price,
         coalesce(sum(t.total_coins - g.coin_cost * t.quantity) FILTER (WHERE g.gift_id IS NOT NULL), 0)
           AS coin_gap,
         count(*) FILTER (WHERE t.usd_value IS NULL OR t.usd_value * 100 <> t.total_coins) AS wrong_dollars
  FROM t LEFT JOIN gifts g ON g.gift_id = t.gift_id GROUP BY t.date),
routing AS (
  SELECT t.date, count(*) FILTER (WHERE s.stream_id IS NULL) AS unknown_stream,
         count(*) FILTER (WHERE s.streamer_id <> t.receiver_id) AS wrong_receiver
  FROM t LEFT JOIN streams s ON s.stream_id = t.stream_id GROUP BY t.date)
SELECT date, CAST(transactions AS BIGINT) AS transactions, CAST(unknown_gift AS BIGINT) AS unknown_gift,
       CAST(stale_price AS BIGINT) AS stale_price, CAST(coin_gap AS BIGINT) AS coin_gap,
       CAST(wrong_dollars AS BIGINT) AS wrong_dollars, CAST(unknown_stream AS BIGINT) AS unknown_stream,
       CAST(wrong_receiver AS BIGINT) AS wrong_receiver
FROM price JOIN routing USING (date) ORDER BY date
"""
