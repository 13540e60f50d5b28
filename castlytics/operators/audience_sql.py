"""DuckDB statements stating what each audience report returns, over the raw tables.

They count instants and gaps by plain joins per broadcast, which suits small tables.
"""

from __future__ import annotations

from castlytics.functions.duckdb_sql import TRANSACTIONS, half_up

# Stretches without overlaps: views that touch or overlap are merged into one.
_WATCHED = """
cut AS (SELECT DISTINCT v.stream_id, s.streamer_id, v.user_id, greatest(v.joined_at, s.start_time) AS a,
               least(v.left_at, coalesce(s.end_time, v.left_at)) AS b
        FROM stream_views v JOIN streams s USING (stream_id) WHERE v.left_at > v.joined_at),
marked AS (SELECT *, CASE WHEN a <= max(b) OVER (PARTITION BY stream_id, user_id ORDER BY a, b
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS new
           FROM cut WHERE a < b),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY stream_id, user_id ORDER BY a, b
                                      ROWS UNBOUNDED PRECEDING) AS n FROM marked),
watched AS (SELECT stream_id, streamer_id, user_id, min(a) AS a, max(b) AS b,
                   date_diff('microsecond', min(a), max(b)) AS us
            FROM numbered GROUP BY stream_id, streamer_id, user_id, n)"""

BROADCAST_AUDIENCE_SQL = f"""
WITH {_WATCHED},
instants AS (SELECT x.stream_id, x.a AS t0, count(*) AS n
             FROM (SELECT DISTINCT stream_id, a FROM watched) x
             JOIN watched w ON w.stream_id = x.stream_id AND w.a <= x.a AND x.a < w.b GROUP BY ALL),
peaks AS (SELECT stream_id, n, t0 FROM instants
          QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY n DESC, t0) = 1),
t AS (SELECT stream_id, count(DISTINCT user_id) AS viewers, sum(us) AS us FROM watched GROUP BY stream_id)
SELECT s.stream_id, coalesce(viewers, 0) AS viewers, coalesce(us, 0) / 60e6 AS watch_minutes,
       coalesce(n, 0) AS peak_viewers, t0 AS peak_at,
       CASE WHEN end_time > start_time
            THEN coalesce(us, 0) / date_diff('microsecond', start_time, end_time) END AS avg_viewers
FROM streams s LEFT JOIN t USING (stream_id) LEFT JOIN peaks USING (stream_id)
"""

BROADCAST_RETENTION_SQL = f"""
WITH {_WATCHED},
u AS (SELECT stream_id, user_id, sum(us) AS us FROM watched GROUP BY ALL),
m AS (SELECT CAST(unnest([1, 5, 10, 30, 60]) AS INTEGER) AS minutes),
r AS (SELECT stream_id, minutes, count(*) AS viewers, count(*) FILTER (WHERE us >= minutes * 60e6) AS stayed
      FROM u CROSS JOIN m GROUP BY ALL)
SELECT stream_id, minutes, viewers, stayed, {half_up('stayed * 100', 'viewers', 1)} AS retention_pct
FROM r JOIN streams s USING (stream_id)
WHERE end_time IS NULL OR end_time >= start_time + to_minutes(minutes)
"""

STREAMER_WATCH_TIME_SQL = f"""
WITH {_WATCHED},
months AS (SELECT unnest(generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2050-01-01', INTERVAL 1 MONTH)) AS m),
parts AS (SELECT streamer_id, stream_id, user_id, strftime(m, '%Y-%m') AS month,
                 date_diff('microsecond', greatest(a, m), least(b, m + INTERVAL 1 MONTH)) AS us
          FROM watched JOIN months ON a < m + INTERVAL 1 MONTH AND b > m),
firsts AS (SELECT streamer_id, user_id, min(month) AS since FROM parts GROUP BY ALL)
SELECT streamer_id, month, count(DISTINCT stream_id) AS broadcasts, count(DISTINCT user_id) AS viewers,
       count(DISTINCT user_id) FILTER (WHERE month > since) AS returning_viewers, sum(us) / 60e6 AS watch_minutes
FROM parts JOIN firsts USING (streamer_id, user_id) GROUP BY streamer_id, month
"""

GIFTS_WHILE_WATCHING_SQL = f"""
WITH {_WATCHED}
SELECT transaction_id, coalesce(bool_or(user_id = sender_id), false) AS watching,
       max(date_diff('microsecond', a, sent_at)) FILTER (WHERE user_id = sender_id) / 60e6 AS minutes_watched,
       count(user_id) FILTER (WHERE user_id <> sender_id) AS other_viewers
FROM {TRANSACTIONS} t LEFT JOIN watched w ON w.stream_id = t.stream_id AND a <= sent_at AND sent_at < b
GROUP BY transaction_id
"""

GIFT_TRIGGERS_SQL = f"""
SELECT transaction_id, message_id, date_diff('microsecond', m.sent_at, t.sent_at) / 1e6 AS seconds_before,
       user_id = sender_id AS own_message
FROM {TRANSACTIONS} t LEFT JOIN chat_messages m ON m.stream_id = t.stream_id AND m.sent_at <= t.sent_at
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY m.sent_at DESC, message_id DESC) = 1
"""
