"""DuckDB statements stating what the live reports hold once all facts have arrived."""

from __future__ import annotations

from castlytics.functions.duckdb_sql import MESSAGES, TRANSACTIONS

LIVE_GIFT_ALERTS_SQL = f"""
WITH d AS (SELECT receiver_id AS streamer_id, CAST(sent_at AS DATE) AS date, CAST(sum(total_coins) AS BIGINT) AS coins
           FROM {TRANSACTIONS} GROUP BY ALL),
r AS (SELECT *, count(*) OVER w AS n, sum(coins) OVER w / 28.0 AS usual_coins,
             sum(coins * coins) OVER w / 28.0 AS squares
      FROM d WINDOW w AS (PARTITION BY streamer_id ORDER BY date
                          RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT streamer_id, date, coins, usual_coins,
       usual_coins + 3 * sqrt(squares - usual_coins * usual_coins) AS limit_coins
FROM r WHERE n >= 7 AND coins > limit_coins
"""

LIVE_TRENDING_STREAMS_SQL = f"""
WITH w AS (SELECT time_bucket(INTERVAL 5 MINUTE, sent_at) + to_minutes(CAST(5 * n AS INTEGER)) AS window_end, stream_id,
                  sum(total_coins) AS coins, count(DISTINCT sender_id) AS senders
           FROM {TRANSACTIONS} CROSS JOIN range(1, 13) r(n) GROUP BY ALL)
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY coins DESC, stream_id) AS INTEGER) AS rank,
       stream_id, CAST(coins AS BIGINT) AS coins, senders
FROM w QUALIFY rank <= 10
"""

LIVE_VISITS_SQL = f"""
WITH a AS (SELECT user_id, stream_id, joined_at AS a, greatest(joined_at, coalesce(left_at, joined_at)) AS b, 1 AS v
           FROM (SELECT DISTINCT * FROM stream_views)
           UNION ALL SELECT user_id, stream_id, sent_at, sent_at, 0 FROM {MESSAGES}),
m AS (SELECT *, CASE WHEN a <= max(b) OVER (PARTITION BY user_id ORDER BY a ROWS BETWEEN UNBOUNDED PRECEDING
                                            AND 1 PRECEDING) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new FROM a),
n AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY a ROWS UNBOUNDED PRECEDING) AS visit FROM m)
SELECT user_id, min(a) AS visit_start, max(b) AS visit_end, CAST(sum(v) AS BIGINT) AS views,
       CAST(sum(1 - v) AS BIGINT) AS messages, count(DISTINCT stream_id) AS streams
FROM n GROUP BY user_id, visit
"""
