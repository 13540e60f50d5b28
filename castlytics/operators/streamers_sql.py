"""DuckDB statements stating what each streamer report returns, over the raw tables."""

from __future__ import annotations

from castlytics.functions.duckdb_sql import MESSAGES, TRANSACTIONS, cents, dollars, half_up, norm

_GIFTS = f"""gifts_in AS (SELECT receiver_id AS streamer_id, sum(usd_value) AS usd
                    FROM {TRANSACTIONS} GROUP BY receiver_id)"""
_SUBS = """subs_in AS (SELECT streamer_id, sum(price_usd) AS usd, count(*) AS n
                  FROM subscriptions GROUP BY streamer_id)"""
_STREAMS = """st AS (SELECT streamer_id, count(*) AS n, sum(duration_minutes) AS dur,
                          count(duration_minutes) AS ndur, sum(avg_viewers) AS av,
                          count(avg_viewers) AS nav, max(peak_viewers) AS peak
                   FROM streams GROUP BY streamer_id)"""

TOP_STREAMERS_SQL = f"""
WITH {_GIFTS}, {_SUBS},
r AS (SELECT s.*, coalesce(g.usd, 0) AS gusd, coalesce(b.usd, 0) AS susd
      FROM streamers s LEFT JOIN gifts_in g USING (streamer_id) LEFT JOIN subs_in b USING (streamer_id))
SELECT streamer_id, display_name, category, tier, follower_count,
       {dollars('gusd')} AS gift_revenue_usd, {dollars('susd')} AS subscription_revenue_usd,
       {dollars('round(gusd, 2) + round(susd, 2)')} AS total_revenue_usd
FROM r ORDER BY round(gusd, 2) + round(susd, 2) DESC, streamer_id LIMIT 20
"""

MONTHLY_CATEGORY_RANK_SQL = f"""
WITH m AS (SELECT strftime(t.sent_at, '%Y-%m') AS month, {norm('s.category')} AS category,
                  s.streamer_id, s.display_name, round(sum(t.usd_value), 2) AS revenue
           FROM {TRANSACTIONS} t JOIN streams x ON t.stream_id = x.stream_id
           JOIN streamers s ON x.streamer_id = s.streamer_id
           GROUP BY 1, 2, s.streamer_id, s.display_name),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month, category ORDER BY revenue DESC NULLS LAST)
                     AS INTEGER) AS category_rank FROM m)
SELECT month, category, streamer_id, display_name, CAST(revenue AS DOUBLE) AS revenue, category_rank
FROM r WHERE category_rank <= 5 ORDER BY month, category, category_rank, streamer_id
"""

STREAMER_PERFORMANCE_SQL = f"""
WITH per_stream AS (SELECT stream_id, sum(usd_value) AS usd FROM {TRANSACTIONS} GROUP BY stream_id),
p AS (SELECT x.streamer_id, count(*) AS n, sum(x.duration_minutes) AS dur,
             count(x.duration_minutes) AS ndur, sum(x.avg_viewers) AS av, count(x.avg_viewers) AS nav,
             max(x.peak_viewers) AS peak, sum(g.usd) AS usd
      FROM streams x LEFT JOIN per_stream g USING (stream_id) GROUP BY x.streamer_id)
SELECT s.streamer_id, s.display_name, s.category, s.tier, p.n AS total_streams,
       {half_up('p.dur', 'p.ndur', 0)} AS avg_duration_min, {half_up('p.av', 'p.nav', 0)} AS avg_viewers,
       p.peak AS max_peak_viewers, {dollars('p.usd')} AS total_gift_revenue,
       {half_up(cents('p.usd'), 'p.n * 100', 2)} AS revenue_per_stream
FROM p JOIN streamers s USING (streamer_id)
ORDER BY p.usd DESC NULLS LAST, s.streamer_id LIMIT 30
"""

STREAMER_CUMULATIVE_REVENUE_SQL = f"""
WITH d AS (SELECT s.streamer_id, s.display_name, CAST(t.sent_at AS DATE) AS txn_date,
                  sum(t.usd_value) AS usd
           FROM {TRANSACTIONS} t JOIN streamers s ON t.receiver_id = s.streamer_id
           WHERE lower(trim(s.tier)) = 'diamond'
           GROUP BY s.streamer_id, s.display_name, 3)
SELECT streamer_id, display_name, txn_date, {dollars('usd')} AS daily_revenue,
       {dollars('sum(usd) OVER (PARTITION BY streamer_id ORDER BY txn_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')}
         AS cumulative_revenue
FROM d ORDER BY display_name, txn_date, streamer_id
"""

SUPERCHAT_RANKING_SQL = f"""
WITH c AS (SELECT s.streamer_id, s.display_name, s.category, count(*) AS n,
                  CAST(sum(m.superchat_amount) AS BIGINT) AS coins
           FROM {MESSAGES} m JOIN streams x ON m.stream_id = x.stream_id
           JOIN streamers s ON x.streamer_id = s.streamer_id
           WHERE m.is_superchat = 1 GROUP BY s.streamer_id, s.display_name, s.category)
SELECT streamer_id, display_name, category, n AS total_superchats, coins AS total_superchat_coins,
       {half_up('coins', '100', 2)} AS superchat_revenue_usd,
       CAST(rank() OVER (ORDER BY coins DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM c ORDER BY coins DESC NULLS LAST, streamer_id LIMIT 20
"""

STREAMER_SCORECARD_SQL = f"""
WITH {_GIFTS}, {_SUBS}, {_STREAMS}
SELECT s.streamer_id, s.display_name, s.category, s.tier, s.country, s.follower_count, s.is_verified,
       coalesce(st.n, 0) AS total_streams,
       coalesce({half_up('st.dur', 'st.ndur', 0)}, 0.0) AS avg_stream_duration_min,
       coalesce({half_up('st.av', 'st.nav', 0)}, 0.0) AS avg_viewers,
       coalesce(st.peak, 0) AS max_peak_viewers,
       coalesce({dollars('g.usd')}, 0.0) AS gift_revenue_usd,
       coalesce({dollars('b.usd')}, 0.0) AS subscription_revenue_usd,
       coalesce(b.n, 0) AS total_subscribers
FROM streamers s LEFT JOIN st USING (streamer_id) LEFT JOIN gifts_in g USING (streamer_id)
LEFT JOIN subs_in b USING (streamer_id)
ORDER BY gift_revenue_usd DESC, s.streamer_id
"""

STREAMER_CATEGORIES_SQL = f"""
SELECT DISTINCT {norm('category')} AS category FROM streamers ORDER BY category
"""

_SELECTION = f"""{_GIFTS}, {_STREAMS},
sel AS (SELECT s.*, {norm('s.category')} AS cat, coalesce(st.n, 0) AS streams,
               coalesce({half_up('st.av', 'st.nav', 0)}, 0.0) AS avg_viewers_r,
               coalesce(st.peak, 0) AS peak_viewers, coalesce(g.usd, 0) AS usd
        FROM streamers s LEFT JOIN st USING (streamer_id) LEFT JOIN gifts_in g USING (streamer_id))"""

STREAMER_LEADERBOARD_SQL = f"""
WITH {_SELECTION}
SELECT streamer_id, display_name, category, tier, country, follower_count, is_verified, streams,
       avg_viewers_r AS avg_viewers, peak_viewers, {dollars('usd')} AS gift_revenue
FROM sel ORDER BY usd DESC, streamer_id LIMIT 30
"""

LEADERBOARD_KPIS_SQL = f"""
WITH {_SELECTION}
SELECT count(*) AS streamers, CAST(coalesce(sum(streams), 0) AS BIGINT) AS total_streams,
       coalesce({dollars('sum(usd)')}, 0.0) AS total_gift_revenue
FROM sel
"""

CATEGORY_REVENUE_SHARE_SQL = f"""
WITH {_SELECTION},
c AS (SELECT cat AS category, sum(usd) AS usd FROM sel GROUP BY cat)
SELECT category, {dollars('usd')} AS revenue,
       CAST(usd AS DOUBLE) * 100 / NULLIF(CAST(sum(usd) OVER () AS DOUBLE), 0) AS share_pct
FROM c ORDER BY revenue DESC, category
"""

SUPERCHAT_DAILY_REVENUE_SQL = f"""
SELECT CAST(sent_at AS DATE) AS date, count(*) AS superchats,
       CAST(sum(superchat_amount) AS BIGINT) AS superchat_coins,
       {half_up('sum(superchat_amount)', '100', 2)} AS superchat_usd,
       count(DISTINCT user_id) AS paying_users
FROM {MESSAGES} WHERE is_superchat = 1
GROUP BY CAST(sent_at AS DATE) ORDER BY date
"""

STREAMER_MONTHLY_STATEMENT_SQL = f"""
WITH i AS (SELECT receiver_id AS id, strftime(sent_at, '%Y-%m') AS month, usd_value AS g, 0 AS b, 0 AS c
           FROM {TRANSACTIONS}
           UNION ALL SELECT streamer_id, strftime(start_date, '%Y-%m'), 0, price_usd, 0 FROM subscriptions
           UNION ALL SELECT s.streamer_id, strftime(m.sent_at, '%Y-%m'), 0, 0, superchat_amount
           FROM {MESSAGES} m LEFT JOIN streams s USING (stream_id) WHERE is_superchat = 1),
t AS (SELECT s.streamer_id, month, coalesce(sum(g), 0) AS g, coalesce(sum(b), 0) AS b,
             CAST(coalesce(sum(c), 0) AS DECIMAL(18,2)) * 0.01 AS c
      FROM i LEFT JOIN streamers s ON s.streamer_id = i.id GROUP BY s.streamer_id, month)
SELECT streamer_id, month, CAST(g AS DECIMAL(18,2)) AS gift_usd, CAST(b AS DECIMAL(18,2)) AS subscription_usd,
       CAST(c AS DECIMAL(18,2)) AS superchat_usd, CAST(g + b + c AS DECIMAL(18,2)) AS total_usd FROM t
"""
