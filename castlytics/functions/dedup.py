"""Reducing raw facts to one row per key.

Re-delivered facts are identical copies of one row, so a projection of the
needed columns followed by ``dropDuplicates`` on the key is exact; Spark
removes copies map-side before the shuffle on the key.

Tables that were reduced before can say so (``declare_unique``); here they
are then only projected, without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Column metadata of a key that no two rows share.
UNIQUE = "castlytics.unique"


def declare_unique(df: DataFrame, key: str) -> DataFrame:
    """``df`` marked as holding one row per ``key``, as the functions below would leave it.

    For experiment assignments, whose key is ``assignment_id``, it also
    means one row per experiment and user.
    """
    return df.withMetadata(key, {UNIQUE: True})


def _unique(df: DataFrame, key: str) -> bool:
    return bool(df.schema[key].metadata.get(UNIQUE))


def once_per(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """``columns`` of ``df`` with one row per ``key`` (rows equal in the key are copies)."""
    rows = df.select(key, *[c for c in columns if c != key])
    return rows if _unique(df, key) else rows.dropDuplicates([key])


def transactions(tx: DataFrame, *columns: str) -> DataFrame:
    """Gift transactions once per transaction_id."""
    return once_per(tx, "transaction_id", *columns)


def messages(chat: DataFrame, *columns: str) -> DataFrame:
    """Chat messages once per message_id."""
    return once_per(chat, "message_id", *columns)


def events(ev: DataFrame, *columns: str) -> DataFrame:
    """Experiment events once per event_id."""
    return once_per(ev, "event_id", *columns)


SESSION_COLUMNS = ("user_id", "session_start", "session_end", "duration_seconds", "platform",
                   "pages_viewed", "streams_watched", "gifts_sent")

# Order of preference among rows sharing a session_id, compared left to right,
# larger wins: a closed row first, then the later end, the longer duration, and
# the larger user and start.  Rows alike in all of these are settled by the other
# columns that a job reads.
SESSION_ORDER = ("session_end", "duration_seconds", "user_id", "session_start")


def session_preference(*columns: str) -> Column:
    """A struct of ``columns`` (default all) whose maximum per session_id is its preferred row."""
    others = [c for c in SESSION_COLUMNS if c not in SESSION_ORDER and c in (columns or SESSION_COLUMNS)]
    return F.struct(F.col("session_end").isNotNull().alias("_closed"),
                    *[F.col(c) for c in (*SESSION_ORDER, *others)])


def sessions(us: DataFrame, *columns: str) -> DataFrame:
    """User sessions once per session_id, the closed row (non-null session_end) preferred.

    The winner is the row with the largest ``session_preference``, so the
    result does not depend on row order.  Only ``columns`` and those that decide are read.
    """
    cols = [c for c in (columns or SESSION_COLUMNS) if c != "session_id"]
    if _unique(us, "session_id"):
        return us.select("session_id", *cols)
    return (us.groupBy("session_id").agg(F.max(session_preference(*cols)).alias("_row"))
            .select("session_id", *[F.col(f"_row.{c}").alias(c) for c in cols]))


def assignments(asg: DataFrame) -> DataFrame:
    """One assignment per (experiment_id, user_id): earliest assigned_at, then smaller assignment_id.

    The variant is trimmed and lower-cased.
    """
    from castlytics.functions.exprs import norm_enum

    if _unique(asg, "assignment_id"):
        return asg.select("experiment_id", "user_id", "assignment_id",
                          norm_enum(F.col("variant")).alias("variant"), "assigned_at")
    first = F.min(F.struct("assigned_at", "assignment_id", "variant")).alias("_a")
    return (asg.groupBy("experiment_id", "user_id").agg(first)
            .select("experiment_id", "user_id",
                    F.col("_a.assignment_id").alias("assignment_id"),
                    norm_enum(F.col("_a.variant")).alias("variant"),
                    F.col("_a.assigned_at").alias("assigned_at")))
