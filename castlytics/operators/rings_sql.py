"""DuckDB statement stating what the ring report returns, over the raw tables."""

from __future__ import annotations

from castlytics.functions.duckdb_sql import TRANSACTIONS

GIFT_RINGS_SQL = f"""
WITH RECURSIVE paid AS (
  SELECT sender_id AS a, s.user_id AS b, sum(total_coins) AS coins
  FROM {TRANSACTIONS} JOIN streamers s ON s.streamer_id = receiver_id WHERE sender_id <> s.user_id GROUP BY ALL),
linked AS (SELECT a, b FROM paid WHERE (b, a) IN (SELECT (a, b) FROM paid)),
reach AS (SELECT a, b FROM linked UNION SELECT r.a, l.b FROM reach r JOIN linked l ON l.a = r.b),
rings AS (SELECT a AS user_id, min(b) AS ring_id, count(*) AS members FROM reach GROUP BY a)
SELECT user_id, ring_id, members,
       (SELECT CAST(sum(coins) AS BIGINT) FROM paid WHERE a = user_id AND b IN
          (SELECT o.user_id FROM rings o WHERE o.ring_id = r.ring_id)) AS coins_sent,
       (SELECT CAST(sum(coins) AS BIGINT) FROM paid WHERE b = user_id AND a IN
          (SELECT o.user_id FROM rings o WHERE o.ring_id = r.ring_id)) AS coins_received
FROM rings r
"""
