"""Declared schemas of the platform tables and the watch log; value rules and keys of the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

L, S, I, D = T.LongType(), T.StringType(), T.IntegerType(), T.DoubleType()
DATE, TS = T.DateType(), T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "users": _struct(
        ("user_id", L), ("username", S), ("email", S), ("country", S), ("gender", S), ("age", L),
        ("registration_date", DATE), ("is_streamer", I), ("coin_balance", L),
        ("account_status", S), ("platform", S), ("created_at", TS)),
    "streamers": _struct(
        ("streamer_id", L), ("user_id", L), ("display_name", S), ("category", S), ("tier", S),
        ("follower_count", L), ("total_earnings", MONEY), ("country", S), ("joined_date", DATE),
        ("is_verified", I)),
    "streams": _struct(
        ("stream_id", L), ("streamer_id", L), ("title", S), ("category", S), ("start_time", TS),
        ("end_time", TS), ("duration_minutes", L), ("peak_viewers", L), ("avg_viewers", L),
        ("total_gifts_value", L), ("status", S)),
    "gifts": _struct(
        ("gift_id", L), ("gift_name", S), ("coin_cost", L), ("category", S),
        ("animation_type", S), ("is_active", I)),
    "gift_transactions": _struct(
        ("transaction_id", L), ("sender_id", L), ("receiver_id", L), ("stream_id", L),
        ("gift_id", L), ("quantity", L), ("total_coins", L), ("usd_value", MONEY), ("sent_at", TS)),
    "subscriptions": _struct(
        ("subscription_id", L), ("user_id", L), ("streamer_id", L), ("plan", S),
        ("price_usd", MONEY), ("start_date", DATE), ("end_date", DATE), ("is_active", I),
        ("auto_renew", I), ("cancelled_at", DATE)),
    "chat_messages": _struct(
        ("message_id", L), ("stream_id", L), ("user_id", L), ("message_text", S),
        ("is_superchat", I), ("superchat_amount", L), ("sent_at", TS)),
    "user_sessions": _struct(
        ("session_id", L), ("user_id", L), ("session_start", TS), ("session_end", TS),
        ("duration_seconds", L), ("platform", S), ("pages_viewed", L), ("streams_watched", L),
        ("gifts_sent", L)),
    "ab_experiments": _struct(
        ("experiment_id", L), ("experiment_name", S), ("description", S), ("hypothesis", S),
        ("primary_metric", S), ("start_date", DATE), ("end_date", DATE), ("status", S),
        ("traffic_pct", D)),
    "ab_assignments": _struct(
        ("assignment_id", L), ("experiment_id", L), ("user_id", L), ("variant", S),
        ("assigned_at", TS)),
    "ab_events": _struct(
        ("event_id", L), ("experiment_id", L), ("user_id", L), ("event_type", S),
        ("event_value", D), ("event_timestamp", TS)),
    "stream_views": _struct(
        ("view_id", L), ("stream_id", L), ("user_id", L), ("joined_at", TS), ("left_at", TS)),
}

# The warehouse's tables.  The watch log is read where it is and not loaded.
TABLES: tuple[str, ...] = tuple(t for t in SCHEMAS if t != "stream_views")

# Columns that may be missing; the declared schema requires all others.
NULLABLE: dict[str, tuple[str, ...]] = {
    "users": ("gender", "age", "platform", "created_at"),
    "streams": ("end_time", "duration_minutes"),
    "gifts": ("animation_type",),
    "subscriptions": ("end_date", "cancelled_at"),
    "chat_messages": ("superchat_amount",),
    "user_sessions": ("session_end", "duration_seconds", "platform", "pages_viewed",
                      "streams_watched", "gifts_sent"),
    "ab_experiments": ("description", "hypothesis", "end_date"),
    "ab_events": ("event_value",),
}

# Declared value rules: (table, column, allowed values) for enumerations and
# (table, column, low, high) bounds for ranges; None means unbounded.
ENUM_RULES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("users", "gender", ("M", "F", "Other")),
    ("users", "account_status", ("active", "suspended", "deleted")),
    ("users", "platform", ("ios", "android", "web")),
    ("streamers", "category", ("music", "talk_show", "gaming", "dance", "cooking", "fitness",
                               "art", "education", "other")),
    ("streamers", "tier", ("bronze", "silver", "gold", "diamond")),
    ("streams", "status", ("live", "ended", "cancelled")),
    ("gifts", "category", ("basic", "premium", "luxury", "event_special")),
    ("gifts", "animation_type", ("standard", "animated", "full_screen")),
    ("subscriptions", "plan", ("basic", "premium", "vip")),
    ("user_sessions", "platform", ("ios", "android", "web")),
    ("ab_experiments", "status", ("draft", "running", "completed", "cancelled")),
    ("ab_assignments", "variant", ("control", "treatment")),
)
RANGE_RULES: tuple[tuple[str, str, int | None, int | None, bool], ...] = (
    # (table, column, low, high, low_exclusive)
    ("users", "age", 13, 99, False),
    ("gifts", "coin_cost", 0, None, True),
    ("gift_transactions", "quantity", 0, None, True),
)

# Declared primary and unique keys, each a tuple of columns.
UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("users", ("user_id",)),
    ("streamers", ("streamer_id",)),
    ("streams", ("stream_id",)),
    ("gifts", ("gift_id",)),
    ("gift_transactions", ("transaction_id",)),
    ("subscriptions", ("subscription_id",)),
    ("chat_messages", ("message_id",)),
    ("user_sessions", ("session_id",)),
    ("ab_experiments", ("experiment_id",)),
    ("ab_assignments", ("assignment_id",)),
    ("ab_events", ("event_id",)),
    ("users", ("username",)),
    ("users", ("email",)),
    ("streamers", ("user_id",)),
    ("gifts", ("gift_name",)),
    ("ab_experiments", ("experiment_name",)),
    ("ab_assignments", ("experiment_id", "user_id")),
)

# Declared references, child (table, column) -> parent (table, column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("streamers", "user_id", "users", "user_id"),
    ("gift_transactions", "sender_id", "users", "user_id"),
    ("subscriptions", "user_id", "users", "user_id"),
    ("chat_messages", "user_id", "users", "user_id"),
    ("user_sessions", "user_id", "users", "user_id"),
    ("ab_assignments", "user_id", "users", "user_id"),
    ("ab_events", "user_id", "users", "user_id"),
    ("streams", "streamer_id", "streamers", "streamer_id"),
    ("gift_transactions", "receiver_id", "streamers", "streamer_id"),
    ("subscriptions", "streamer_id", "streamers", "streamer_id"),
    ("gift_transactions", "stream_id", "streams", "stream_id"),
    ("chat_messages", "stream_id", "streams", "stream_id"),
    ("gift_transactions", "gift_id", "gifts", "gift_id"),
    ("ab_assignments", "experiment_id", "ab_experiments", "experiment_id"),
    ("ab_events", "experiment_id", "ab_experiments", "experiment_id"),
)

# Enumeration columns that cleaning normalises (trim, lower case; gender is
# mapped to its declared spelling).
ENUM_COLUMNS: dict[str, tuple[str, ...]] = {
    "users": ("gender", "account_status", "platform"),
    "streamers": ("category", "tier"),
    "streams": ("category", "status"),
    "gifts": ("category",),
    "subscriptions": ("plan",),
    "user_sessions": ("platform",),
    "ab_experiments": ("status",),
    "ab_assignments": ("variant",),
}

COINS_PER_USD = 100
