"""DuckDB statements stating what each revenue report returns, over the raw tables."""

from __future__ import annotations

from castlytics.functions.duckdb_sql import SESSIONS, TRANSACTIONS, cents, dollars, half_up

DAILY_REVENUE_ROLLING_SQL = f"""
WITH d AS (SELECT CAST(sent_at AS DATE) AS revenue_date, round(sum(usd_value), 2) AS rev
           FROM {TRANSACTIONS} GROUP BY 1),
w AS (SELECT revenue_date, rev, sum(rev) OVER w7 AS s, count(rev) OVER w7 AS n FROM d
      WINDOW w7 AS (ORDER BY revenue_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT revenue_date, CAST(rev AS DOUBLE) AS daily_revenue_usd,
       {half_up(cents('s'), 'n * 100', 2)} AS rolling_7d_avg
FROM w ORDER BY revenue_date
"""

DAILY_REVENUE_ROLLING_STRICT_SQL = f"""
WITH d AS (SELECT CAST(sent_at AS DATE) AS date, round(sum(usd_value), 2) AS rev
           FROM {TRANSACTIONS} GROUP BY 1)
SELECT date, CAST(rev AS DOUBLE) AS revenue,
       CASE WHEN count(rev) OVER w7 = 7 THEN CAST(sum(rev) OVER w7 AS DOUBLE) / 7 END AS rolling_7d
FROM d WINDOW w7 AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
ORDER BY date
"""

DAILY_REVENUE_SUMMARY_SQL = f"""
SELECT CAST(sent_at AS DATE) AS date, count(*) AS num_transactions,
       CAST(sum(quantity) AS BIGINT) AS total_gifts_sent, {dollars('sum(usd_value)')} AS revenue_usd,
       count(DISTINCT sender_id) AS unique_senders, count(DISTINCT receiver_id) AS unique_receivers
FROM {TRANSACTIONS} GROUP BY 1 ORDER BY 1
"""

REVENUE_KPIS_SQL = f"""
WITH g AS (SELECT sum(usd_value) AS rev, count(DISTINCT sender_id) AS gifters, count(*) AS n
           FROM {TRANSACTIONS}),
s AS (SELECT sum(price_usd) AS sub, count(DISTINCT user_id) AS subs FROM subscriptions)
SELECT {dollars('rev')} AS total_revenue, gifters AS unique_gifters,
       {half_up(cents('rev'), 'gifters * 100', 2)} AS arpu, n AS total_transactions,
       {dollars('sub')} AS sub_revenue, subs AS subscribers
FROM g, s
"""

GIFT_PARETO_SQL = f"""
WITH g AS (SELECT gift_id, count(*) AS times_sent, CAST(sum(quantity) AS BIGINT) AS total_quantity,
                  sum(usd_value) AS usd FROM {TRANSACTIONS} GROUP BY gift_id),
j AS (SELECT g.*, c.gift_name, c.coin_cost, c.category FROM g JOIN gifts c USING (gift_id)),
r AS (SELECT *, sum(usd) OVER () AS total,
             sum(usd) OVER (ORDER BY usd DESC NULLS LAST, gift_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running FROM j)
SELECT gift_id, gift_name, coin_cost, category, times_sent, total_quantity,
       {dollars('usd')} AS total_revenue_usd,
       {half_up(cents('usd') + ' * 100', cents('total'), 2)} AS pct_of_total_revenue,
       {half_up(cents('running') + ' * 100', cents('total'), 2)} AS cumulative_pct
FROM r ORDER BY usd DESC NULLS LAST, gift_id
"""

GIFT_TYPE_REVENUE_SQL = f"""
WITH g AS (SELECT t.gift_id, c.category, c.gift_name, c.coin_cost, sum(t.usd_value) AS usd
           FROM {TRANSACTIONS} t JOIN gifts c USING (gift_id)
           GROUP BY t.gift_id, c.category, c.gift_name, c.coin_cost)
SELECT 'gift' AS level, category, gift_name, coin_cost, {dollars('usd')} AS revenue FROM g
UNION ALL
SELECT 'category', category, CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), {dollars('sum(usd)')}
FROM g GROUP BY category
"""

REVENUE_BY_COUNTRY_SQL = f"""
SELECT u.country, {dollars('sum(t.usd_value)')} AS revenue
FROM {TRANSACTIONS} t JOIN users u ON t.sender_id = u.user_id
GROUP BY u.country ORDER BY revenue DESC NULLS LAST, u.country NULLS FIRST
"""

_SPEND = f"""spend AS (SELECT sender_id, sum(usd_value) AS spend, count(*) AS n
                  FROM {TRANSACTIONS} GROUP BY sender_id)"""

WHALES_SQL = f"""
WITH {_SPEND},
m AS (SELECT sum(spend) AS total, count(*) AS senders FROM spend)
SELECT s.sender_id AS user_id, u.username, u.country, u.age,
       {dollars('s.spend')} AS total_spent_usd, s.n AS num_transactions,
       {half_up(cents('s.spend'), 's.n * 100', 2)} AS avg_per_transaction
FROM spend s JOIN users u ON s.sender_id = u.user_id, m
WHERE round(s.spend, 2) * m.senders > 2 * m.total
ORDER BY s.spend DESC, s.sender_id LIMIT 50
"""

TOP_GIFTERS_SQL = f"""
WITH {_SPEND}
SELECT s.sender_id AS user_id, u.username, u.country, u.age, {dollars('s.spend')} AS total_spent,
       s.n AS num_gifts
FROM spend s JOIN users u ON s.sender_id = u.user_id
ORDER BY s.spend DESC NULLS LAST, s.sender_id LIMIT 15
"""

_COUNTRY_BASE = f"""
{_SPEND},
sess AS (SELECT user_id, sum(duration_seconds) AS secs, count(duration_seconds) AS nsecs
         FROM {SESSIONS} GROUP BY user_id),
b AS (SELECT u.country, count(*) AS total_users, count(*) FILTER (WHERE u.is_streamer = 1) AS streamers,
             sum(s.spend) AS usd, count(s.n) AS senders, sum(x.secs) AS secs, sum(x.nsecs) AS nsecs
      FROM users u LEFT JOIN spend s ON s.sender_id = u.user_id LEFT JOIN sess x USING (user_id)
      GROUP BY u.country)"""

COUNTRY_BREAKDOWN_SQL = f"""
WITH {_COUNTRY_BASE}
SELECT country, total_users, streamers AS num_streamers,
       coalesce({dollars('usd')}, 0.0) AS gift_revenue_usd, senders AS gift_senders,
       {half_up(cents('coalesce(usd, 0)'), 'senders * 100', 2)} AS arpu_gifters,
       {half_up('secs', 'nsecs * 60', 1)} AS avg_session_minutes
FROM b ORDER BY gift_revenue_usd DESC, country NULLS FIRST
"""

# As an unreduced join of gifts and sessions gives it: a user's spend once per session, and
# each session once per gift.
COUNTRY_BREAKDOWN_AS_WRITTEN_SQL = f"""
WITH {_SPEND},
sess AS (SELECT user_id, sum(duration_seconds) AS secs, count(duration_seconds) AS nsecs,
                count(*) AS n FROM {SESSIONS} GROUP BY user_id),
b AS (SELECT u.country, count(*) AS total_users,
             count(*) FILTER (WHERE u.is_streamer = 1) AS num_streamers,
             sum(s.spend * coalesce(x.n, 1)) AS usd, count(s.n) AS senders,
             sum(x.secs * coalesce(s.n, 1)) AS secs, sum(x.nsecs * coalesce(s.n, 1)) AS nsecs
      FROM users u LEFT JOIN spend s ON s.sender_id = u.user_id LEFT JOIN sess x USING (user_id)
      GROUP BY u.country)
SELECT country, total_users, num_streamers, coalesce({dollars('usd')}, 0.0) AS gift_revenue_usd,
       senders AS gift_senders, {half_up(cents('coalesce(usd, 0)'), 'senders * 100', 2)} AS arpu_gifters,
       {half_up('secs', 'nsecs * 60', 1)} AS avg_session_minutes
FROM b ORDER BY gift_revenue_usd DESC, country NULLS FIRST
"""

COUNTRY_METRICS_SQL = f"""
WITH {_COUNTRY_BASE}
SELECT country, total_users, streamers, coalesce({dollars('usd')}, 0.0) AS gift_revenue_usd,
       senders AS gift_senders, coalesce({half_up('secs', 'nsecs * 60', 1)}, 0.0) AS avg_session_min
FROM b ORDER BY gift_revenue_usd DESC, country NULLS FIRST
"""

CHURN_BY_PLAN_SQL = f"""
WITH s AS (SELECT lower(trim(plan)) AS plan, is_active, price_usd,
                  date_diff('day', start_date, cancelled_at) AS days FROM subscriptions),
g AS (SELECT plan, count(*) AS total, count(*) FILTER (WHERE is_active = 1) AS still_active,
             count(*) FILTER (WHERE is_active = 0) AS churned, sum(days) AS days,
             count(days) AS ndays, sum(price_usd) AS usd FROM s GROUP BY plan)
SELECT plan, total AS total_subscriptions, still_active, churned,
       {half_up('churned * 100', 'total', 1)} AS churn_rate_pct,
       {half_up('days', 'ndays', 0)} AS avg_days_to_churn, {dollars('usd')} AS total_revenue_usd
FROM g ORDER BY churn_rate_pct DESC, plan
"""

CHURN_BY_PLAN_MONTH_SQL = f"""
WITH s AS (SELECT lower(trim(plan)) AS plan, strftime(start_date, '%Y-%m') AS start_month,
                  is_active, price_usd FROM subscriptions),
g AS (SELECT plan, start_month, count(*) AS n, count(*) FILTER (WHERE is_active = 1) AS still_active,
             count(*) FILTER (WHERE is_active = 0) AS churned, sum(price_usd) AS usd
      FROM s GROUP BY plan, start_month)
SELECT plan, start_month, n AS new_subscriptions, still_active, churned,
       {half_up('churned * 100', 'n', 1)} AS churn_rate_pct, {dollars('usd')} AS total_revenue_usd
FROM g ORDER BY start_month, plan
"""

SUBSCRIPTION_SURVIVAL_SQL = """
WITH e AS (SELECT lower(trim(plan)) AS plan, start_date,
                  CASE WHEN is_active = 0 THEN coalesce(cancelled_at, end_date) ELSE DATE '9999-12-31' END AS ended
           FROM subscriptions WHERE start_date <= DATE '2025-12-31'),
l AS (SELECT plan, ended <= DATE '2025-12-31' AS churned,
             CAST(date_diff('day', start_date, least(ended, DATE '2025-12-31')) AS INTEGER) AS day
      FROM e WHERE ended >= start_date),
d AS (SELECT plan, day, count(*) AS churned FROM l WHERE churned GROUP BY plan, day),
r AS (SELECT d.plan, d.day, count(*) AS at_risk, any_value(d.churned) AS churned
      FROM d JOIN l ON l.plan = d.plan AND l.day >= d.day GROUP BY d.plan, d.day)
SELECT plan, day, at_risk, churned,
       product(1 - churned / at_risk) OVER (PARTITION BY plan ORDER BY day) AS survival FROM r
"""

REVENUE_CUBE_SQL = f"""
WITH t AS (SELECT u.country, lower(trim(s.category)) AS category, strftime(sent_at, '%Y-%m') AS month,
                  usd_value, sender_id
           FROM {TRANSACTIONS} LEFT JOIN users u ON u.user_id = sender_id
           LEFT JOIN streamers s ON s.streamer_id = receiver_id)
SELECT grouping(country) = 0 AS by_country, grouping(category) = 0 AS by_category, grouping(month) = 0 AS by_month,
       country, category, month, CAST(coalesce(sum(usd_value), 0) AS DECIMAL(18, 2)) AS revenue_usd,
       count(*) AS transactions, count(DISTINCT sender_id) AS senders
FROM t GROUP BY CUBE (country, category, month)
"""
