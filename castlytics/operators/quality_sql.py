"""DuckDB statements stating what each load check returns, over the raw tables."""

from __future__ import annotations

# One row per declared value rule; a NULL passes, comparison is exact.
CHECK_ROW_CONSTRAINTS_SQL = """
SELECT table_name, column_name, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'users' AS table_name, 'gender' AS column_name,
         count(*) FILTER (WHERE gender NOT IN ('M', 'F', 'Other')) AS violations FROM users
  UNION ALL SELECT 'users', 'age', count(*) FILTER (WHERE age < 13 OR age > 99) FROM users
  UNION ALL SELECT 'users', 'account_status',
         count(*) FILTER (WHERE account_status NOT IN ('active', 'suspended', 'deleted')) FROM users
  UNION ALL SELECT 'users', 'platform',
         count(*) FILTER (WHERE platform NOT IN ('ios', 'android', 'web')) FROM users
  UNION ALL SELECT 'streamers', 'category',
         count(*) FILTER (WHERE category NOT IN ('music', 'talk_show', 'gaming', 'dance', 'cooking',
                                                 'fitness', 'art', 'education', 'other'))
         FROM streamers
  UNION ALL SELECT 'streamers', 'tier',
         count(*) FILTER (WHERE tier NOT IN ('bronze', 'silver', 'gold', 'diamond')) FROM streamers
  UNION ALL SELECT 'streams', 'status',
         count(*) FILTER (WHERE status NOT IN ('live', 'ended', 'cancelled')) FROM streams
  UNION ALL SELECT 'gifts', 'coin_cost', count(*) FILTER (WHERE coin_cost <= 0) FROM gifts
  UNION ALL SELECT 'gifts', 'category',
         count(*) FILTER (WHERE category NOT IN ('basic', 'premium', 'luxury', 'event_special'))
         FROM gifts
  UNION ALL SELECT 'gifts', 'animation_type',
         count(*) FILTER (WHERE animation_type NOT IN ('standard', 'animated', 'full_screen'))
         FROM gifts
  UNION ALL SELECT 'gift_transactions', 'quantity', count(*) FILTER (WHERE quantity <= 0)
         FROM gift_transactions
  UNION ALL SELECT 'subscriptions', 'plan',
         count(*) FILTER (WHERE plan NOT IN ('basic', 'premium', 'vip')) FROM subscriptions
  UNION ALL SELECT 'user_sessions', 'platform',
         count(*) FILTER (WHERE platform NOT IN ('ios', 'android', 'web')) FROM user_sessions
  UNION ALL SELECT 'ab_experiments', 'status',
         count(*) FILTER (WHERE status NOT IN ('draft', 'running', 'completed', 'cancelled'))
         FROM ab_experiments
  UNION ALL SELECT 'ab_assignments', 'variant',
         count(*) FILTER (WHERE variant NOT IN ('control', 'treatment')) FROM ab_assignments)
ORDER BY table_name, column_name
"""


def _duplicates(name: str, table: str, cols: str) -> str:
    not_null = " AND ".join(f"{c.strip()} IS NOT NULL" for c in cols.split(","))
    return (f"SELECT '{name}' AS key_columns, CAST(count(*) AS BIGINT) AS duplicated_values, "
            f"CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows FROM "
            f"(SELECT count(*) AS n FROM {table} WHERE {not_null} GROUP BY {cols} "
            f"HAVING count(*) > 1)")


# One row per declared primary or unique key.
CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join([
    _duplicates("users.user_id", "users", "user_id"),
    _duplicates("streamers.streamer_id", "streamers", "streamer_id"),
    _duplicates("streams.stream_id", "streams", "stream_id"),
    _duplicates("gifts.gift_id", "gifts", "gift_id"),
    _duplicates("gift_transactions.transaction_id", "gift_transactions", "transaction_id"),
    _duplicates("subscriptions.subscription_id", "subscriptions", "subscription_id"),
    _duplicates("chat_messages.message_id", "chat_messages", "message_id"),
    _duplicates("user_sessions.session_id", "user_sessions", "session_id"),
    _duplicates("ab_experiments.experiment_id", "ab_experiments", "experiment_id"),
    _duplicates("ab_assignments.assignment_id", "ab_assignments", "assignment_id"),
    _duplicates("ab_events.event_id", "ab_events", "event_id"),
    _duplicates("users.username", "users", "username"),
    _duplicates("users.email", "users", "email"),
    _duplicates("streamers.user_id", "streamers", "user_id"),
    _duplicates("gifts.gift_name", "gifts", "gift_name"),
    _duplicates("ab_experiments.experiment_name", "ab_experiments", "experiment_name"),
    _duplicates("ab_assignments.experiment_id,ab_assignments.user_id", "ab_assignments",
                "experiment_id, user_id"),
]) + "\nORDER BY key_columns"


def _orphans(child: str, ccol: str, parent: str, pcol: str) -> str:
    return (f"SELECT '{child}.{ccol}' AS child, '{parent}.{pcol}' AS parent, "
            f"CAST(count(*) AS BIGINT) AS orphan_rows FROM {child} c WHERE c.{ccol} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{ccol})")


# One row per declared reference, child -> parent.
CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join([
    _orphans("streamers", "user_id", "users", "user_id"),
    _orphans("gift_transactions", "sender_id", "users", "user_id"),
    _orphans("subscriptions", "user_id", "users", "user_id"),
    _orphans("chat_messages", "user_id", "users", "user_id"),
    _orphans("user_sessions", "user_id", "users", "user_id"),
    _orphans("ab_assignments", "user_id", "users", "user_id"),
    _orphans("ab_events", "user_id", "users", "user_id"),
    _orphans("streams", "streamer_id", "streamers", "streamer_id"),
    _orphans("gift_transactions", "receiver_id", "streamers", "streamer_id"),
    _orphans("subscriptions", "streamer_id", "streamers", "streamer_id"),
    _orphans("gift_transactions", "stream_id", "streams", "stream_id"),
    _orphans("chat_messages", "stream_id", "streams", "stream_id"),
    _orphans("gift_transactions", "gift_id", "gifts", "gift_id"),
    _orphans("ab_assignments", "experiment_id", "ab_experiments", "experiment_id"),
    _orphans("ab_events", "experiment_id", "ab_experiments", "experiment_id"),
]) + "\nORDER BY child"

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in ("users", "streamers", "streams", "gifts", "gift_transactions", "subscriptions",
              "chat_messages", "user_sessions", "ab_experiments", "ab_assignments", "ab_events")
) + "\nORDER BY table_name"


def _required(table: str, columns: str) -> str:
    names = columns.split()
    counts = ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in names)
    return (f"SELECT '{table}' AS table_name, column_name, CAST(violations AS BIGINT) AS violations "
            f"FROM (UNPIVOT (SELECT {counts} FROM {table}) ON {', '.join(names)} "
            f"INTO NAME column_name VALUE violations)")


# One row per column that must be filled, with the rows in which it is null.
CHECK_REQUIRED_VALUES_SQL = " UNION ALL ".join([
    _required("users", "user_id username email country registration_date is_streamer coin_balance "
                       "account_status"),
    _required("streamers", "streamer_id user_id display_name category tier follower_count "
                           "total_earnings country joined_date is_verified"),
    _required("streams", "stream_id streamer_id title category start_time peak_viewers avg_viewers "
                         "total_gifts_value status"),
    _required("gifts", "gift_id gift_name coin_cost category is_active"),
    _required("gift_transactions", "transaction_id sender_id receiver_id stream_id gift_id quantity "
                                   "total_coins usd_value sent_at"),
    _required("subscriptions", "subscription_id user_id streamer_id plan price_usd start_date "
                               "is_active auto_renew"),
    _required("chat_messages", "message_id stream_id user_id message_text is_superchat sent_at"),
    _required("user_sessions", "session_id user_id session_start"),
    _required("ab_experiments", "experiment_id experiment_name primary_metric start_date status "
                                "traffic_pct"),
    _required("ab_assignments", "assignment_id experiment_id user_id variant assigned_at"),
    _required("ab_events", "event_id experiment_id user_id event_type event_timestamp"),
]) + " ORDER BY table_name, column_name"
