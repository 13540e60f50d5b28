"""DuckDB statements stating what each engagement report returns, over the raw tables."""

from __future__ import annotations

from castlytics.functions.duckdb_sql import SESSIONS, half_up, norm

_MONTHS = """
um AS (SELECT DISTINCT s.user_id, date_trunc('month', CAST(s.session_start AS DATE)) AS act,
              date_trunc('month', u.registration_date) AS reg
       FROM user_sessions s JOIN users u USING (user_id)),
sizes AS (SELECT date_trunc('month', registration_date) AS reg, count(*) AS cohort_size
          FROM users GROUP BY 1)"""

_OFFSET = "CAST(trunc(date_diff('day', reg, act) / 30) AS INTEGER)"

COHORT_RETENTION_SQL = f"""
WITH {_MONTHS},
o AS (SELECT reg, {_OFFSET} AS months_since_reg, count(DISTINCT user_id) AS active_users
      FROM um GROUP BY 1, 2)
SELECT strftime(o.reg, '%Y-%m') AS cohort_month, z.cohort_size, o.months_since_reg, o.active_users,
       {half_up('o.active_users * 100', 'z.cohort_size', 1)} AS retention_pct
FROM o JOIN sizes z USING (reg) WHERE o.months_since_reg BETWEEN 0 AND 12
ORDER BY cohort_month, months_since_reg
"""

COHORT_ACTIVITY_SQL = f"""
WITH {_MONTHS},
a AS (SELECT reg, act, count(*) AS active_users FROM um GROUP BY 1, 2)
SELECT strftime(a.reg, '%Y-%m') AS cohort_month, z.cohort_size,
       strftime(a.act, '%Y-%m') AS activity_month, a.active_users, {_OFFSET} AS months_since_reg
FROM a JOIN sizes z USING (reg) ORDER BY cohort_month, activity_month
"""

_DAYS = """ud AS (SELECT DISTINCT user_id, CAST(session_start AS DATE) AS date FROM user_sessions)"""

ACTIVE_USERS_SQL = f"""
WITH {_DAYS},
m AS (SELECT strftime(date, '%Y-%m') AS month, count(DISTINCT user_id) AS mau FROM ud GROUP BY 1),
w AS (SELECT month, {half_up('sum(n)', 'count(*)', 0)} AS avg_wau FROM (
        SELECT strftime(date, '%Y-%m') AS month, strftime(date, '%W') AS week,
               count(DISTINCT user_id) AS n FROM ud GROUP BY 1, 2) GROUP BY month),
d AS (SELECT month, {half_up('sum(n)', 'count(*)', 0)} AS avg_dau FROM (
        SELECT strftime(date, '%Y-%m') AS month, date, count(*) AS n FROM ud GROUP BY 1, 2)
      GROUP BY month)
SELECT month, mau, avg_wau, avg_dau FROM m JOIN w USING (month) JOIN d USING (month) ORDER BY month
"""

MAU_SERIES_SQL = """
SELECT strftime(session_start, '%Y-%m') AS month, count(DISTINCT user_id) AS mau
FROM user_sessions GROUP BY 1 ORDER BY 1
"""

DAU_SERIES_SQL = """
SELECT CAST(session_start AS DATE) AS date, count(DISTINCT user_id) AS dau
FROM user_sessions GROUP BY 1 ORDER BY 1
"""

ENGAGEMENT_KPIS_SQL = f"""
SELECT (SELECT count(*) FROM users) AS total_users,
       (SELECT count(DISTINCT user_id) FROM user_sessions) AS ever_active,
       (SELECT avg(mau) FROM ({MAU_SERIES_SQL})) AS avg_mau,
       (SELECT avg(dau) FROM ({DAU_SERIES_SQL})) AS avg_dau
"""

_DAY_NAMES = "['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday']"

ENGAGEMENT_HEATMAP_SQL = f"""
WITH s AS (SELECT CAST(dayofweek(session_start) AS INTEGER) AS day_index,
                  CAST(hour(session_start) AS INTEGER) AS hour_of_day, duration_seconds,
                  streams_watched, gifts_sent FROM {SESSIONS})
SELECT {_DAY_NAMES}[day_index + 1] AS day_of_week, day_index, hour_of_day, count(*) AS session_count,
       {half_up('sum(duration_seconds)', 'count(duration_seconds) * 60', 1)} AS avg_duration_minutes,
       CAST(sum(streams_watched) AS BIGINT) AS total_streams_watched,
       CAST(sum(gifts_sent) AS BIGINT) AS total_gifts_sent
FROM s GROUP BY day_index, hour_of_day ORDER BY day_index, hour_of_day
"""

_HOURS = ", ".join(f"count(*) FILTER (WHERE h = {h}) AS h{h}" for h in range(24))

HEATMAP_PIVOT_SQL = f"""
WITH s AS (SELECT (CAST(dayofweek(session_start) AS INTEGER) + 6) % 7 AS d, hour(session_start) AS h
           FROM {SESSIONS})
SELECT ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][d + 1] AS day, {_HOURS}
FROM s GROUP BY d ORDER BY d
"""

FUNNEL_COUNTS_SQL = """
SELECT * FROM (VALUES
  ('Registered', 1, (SELECT count(*) FROM users)),
  ('Had Session', 2, (SELECT count(DISTINCT user_id) FROM user_sessions)),
  ('Watched Stream', 3, (SELECT count(DISTINCT user_id) FROM user_sessions WHERE streams_watched > 0)),
  ('Sent Gift', 4, (SELECT count(DISTINCT sender_id) FROM gift_transactions)),
  ('Subscribed', 5, (SELECT count(DISTINCT user_id) FROM subscriptions))
) AS f(step, step_order, users) ORDER BY step_order
"""

FUNNEL_CONVERSION_SQL = f"""
WITH f AS ({FUNNEL_COUNTS_SQL}),
p AS (SELECT *, first_value(users) OVER (ORDER BY step_order) AS reg,
             lag(users) OVER (ORDER BY step_order) AS prev FROM f)
SELECT step, users,
       CASE WHEN step_order = 1 THEN 100.0 ELSE {half_up('users * 100', 'reg', 1)} END AS pct_of_registered,
       CASE WHEN step_order = 1 THEN 100.0 ELSE {half_up('users * 100', 'prev', 1)} END AS pct_of_previous
FROM p ORDER BY step_order
"""

SESSION_DURATION_HISTOGRAM_SQL = f"""
SELECT CAST(floor(duration_seconds * 50 / 3600) AS INTEGER) AS bin,
       floor(duration_seconds * 50 / 3600) * 3600 / (50 * 60.0) AS bin_start_min,
       (floor(duration_seconds * 50 / 3600) + 1) * 3600 / (50 * 60.0) AS bin_end_min,
       count(*) AS sessions
FROM {SESSIONS} WHERE duration_seconds >= 0 AND duration_seconds < 3600
GROUP BY 1, 2, 3 ORDER BY 1
"""

PLATFORM_ENGAGEMENT_SQL = f"""
SELECT {norm('platform')} AS platform, count(*) AS sessions,
       {half_up('sum(duration_seconds)', 'count(duration_seconds) * 60', 1)} AS avg_min,
       {half_up('sum(streams_watched)', 'count(streams_watched)', 1)} AS avg_streams
FROM {SESSIONS} GROUP BY 1 ORDER BY sessions DESC, platform NULLS FIRST
"""

# Each step's earliest event that follows the step before it.
ORDERED_FUNNEL_SQL = f"""
WITH u AS (SELECT DISTINCT user_id, registration_date AS d, registration_date + INTERVAL 30 DAY AS e FROM users),
s AS (SELECT user_id, min(session_start) FILTER (WHERE streams_watched > 0) AS watched
      FROM u JOIN user_sessions USING (user_id) WHERE session_start >= d AND session_start < e GROUP BY user_id),
g AS (SELECT user_id, min(sent_at) AS gifted FROM u JOIN s USING (user_id) JOIN gift_transactions ON sender_id = user_id
      WHERE sent_at >= watched AND sent_at < e GROUP BY user_id),
b AS (SELECT DISTINCT user_id FROM u JOIN g USING (user_id) JOIN subscriptions USING (user_id)
      WHERE start_date >= CAST(gifted AS DATE) AND start_date < e),
m AS (SELECT strftime(d, '%Y-%m') AS month, count(*) AS n1, count(s.user_id) AS n2, count(watched) AS n3,
             count(g.user_id) AS n4, count(b.user_id) AS n5
      FROM u LEFT JOIN s USING (user_id) LEFT JOIN g USING (user_id) LEFT JOIN b USING (user_id) GROUP BY ALL),
r AS (SELECT month, n1, unnest([1, 2, 3, 4, 5]) AS step_order, unnest([n1, n2, n3, n4, n5]) AS users,
             unnest(['Registered', 'Had Session', 'Watched Stream', 'Sent Gift', 'Subscribed']) AS step FROM m)
SELECT month, step_order, step, users, {half_up('users * 100', 'n1', 1)} AS pct_of_registered
FROM r ORDER BY month, step_order
"""
