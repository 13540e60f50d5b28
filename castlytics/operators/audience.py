"""Who watched what: audience, retention and watch time from the watch log.

All figures start from ``watching``: stretches of time in which a user watched a
broadcast, cut to the broadcast and free of overlaps, so that two devices at once
count as one viewer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castlytics.functions import asof, dedup
from castlytics.functions.exprs import microseconds, month_str, ratio, whole
from castlytics.functions.skew import join_split_hot

MINUTE = 60_000_000
RETENTION_MINUTES = (1, 5, 10, 30, 60)


def cut_views(streams: DataFrame, views: DataFrame) -> DataFrame:
    """(stream_id, streamer_id, user_id, since, until, length): views cut to their broadcast.

    ``length`` is the broadcast's in microseconds, NULL without an end.  Views without an
    end, or with one not after their beginning, are ignored.
    """
    seen = (views.where(F.col("left_at") > F.col("joined_at"))
            .select("stream_id", "user_id", "joined_at", "left_at"))
    shows = streams.select("stream_id", "streamer_id", "start_time", "end_time")
    return join_split_hot(seen, shows, "stream_id", counted=views).select(
        "stream_id", "streamer_id", "user_id",
        F.greatest("joined_at", "start_time").alias("since"),
        F.least("left_at", "end_time").alias("until"),
        microseconds("start_time", "end_time").alias("length")).where(F.col("since") < F.col("until"))


def watching(streams: DataFrame, views: DataFrame) -> DataFrame:
    """(stream_id, streamer_id, user_id, since, until, is_first, length) without overlaps.

    ``is_first`` marks one row per stream and user.  A view delivered twice overlaps
    itself, so copies need no step of their own.
    """
    before = (Window.partitionBy("stream_id", "user_id").orderBy("since", "until")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (cut_views(streams, views).withColumn("_seen_to", F.max("until").over(before))
            .select("stream_id", "streamer_id", "user_id",
                    F.greatest("since", "_seen_to").alias("since"), "until",
                    F.col("_seen_to").isNull().alias("is_first"), "length")
            .where(F.col("since") < F.col("until")))


def broadcast_audience(streams: DataFrame, views: DataFrame) -> DataFrame:
    """Per broadcast: viewers, watch time, and peak and average number watching at once.

    The number watching is a running sum over comings and goings.  It is taken
    within each hour first and then over the hours, so that a broadcast that
    never ends is spread over many tasks.
    """
    came = F.struct(F.col("since").alias("at"), F.lit(1).alias("change"),
                    F.col("is_first").cast("int").alias("viewer"),
                    microseconds("since", "until").alias("watched"))
    went = F.struct(F.col("until").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("viewer"),
                    F.lit(0).cast("long").alias("watched"))
    moves = (watching(streams, views).select("stream_id", F.inline(F.array(came, went)))
             .withColumn("hour", F.date_trunc("hour", "at").cast("timestamp_ntz")))
    # Ordered by range: moves at the same instant count together.
    within = Window.partitionBy("stream_id", "hour").orderBy("at")
    hours = (moves.withColumn("now", F.sum("change").over(within)).groupBy("stream_id", "hour")
             .agg(F.max("now").alias("top"),
                  F.min_by("at", F.struct(-F.col("now"), F.col("at"))).alias("top_at"),
                  F.sum("change").alias("change"), F.sum("viewer").alias("viewers"),
                  F.sum("watched").alias("watched")))
    earlier = (Window.partitionBy("stream_id").orderBy("hour")
               .rowsBetween(Window.unboundedPreceding, -1))
    peak = F.col("top") + F.coalesce(F.sum("change").over(earlier), F.lit(0))
    totals = (hours.withColumn("peak", peak).groupBy("stream_id")
              .agg(F.sum("viewers").alias("viewers"), F.sum("watched").alias("watched"),
                   F.max("peak").alias("peak_viewers"),
                   F.min_by("top_at", F.struct(-F.col("peak"), F.col("top_at"))).alias("peak_at")))
    watched = F.coalesce("watched", F.lit(0))
    length = microseconds("start_time", "end_time")
    return streams.select("stream_id", "start_time", "end_time").join(totals, "stream_id", "left").select(
        "stream_id", F.coalesce("viewers", F.lit(0)).alias("viewers"),
        (watched / MINUTE).alias("watch_minutes"),
        F.coalesce("peak_viewers", F.lit(0)).alias("peak_viewers"), "peak_at",
        F.when(length > 0, watched / length).alias("avg_viewers"))


def broadcast_retention(streams: DataFrame, views: DataFrame,
                        minutes: Sequence[int] = RETENTION_MINUTES) -> DataFrame:
    """Per broadcast with viewers: how many of them watched for at least each of ``minutes``.

    Separate views add up.  Values longer than the broadcast are left out.
    """
    users = watching(streams, views).groupBy("stream_id", "user_id").agg(
        F.sum(microseconds("since", "until")).alias("watched"), F.max("length").alias("length"))
    stayed = F.array(*[F.struct(F.lit(m).alias("minutes"),
                                F.count_if(F.col("watched") >= m * MINUTE).alias("stayed"))
                       for m in minutes])
    return (users.groupBy("stream_id")
            .agg(F.count("*").alias("viewers"), F.max("length").alias("length"), stayed.alias("_s"))
            .select("stream_id", "viewers", "length", F.inline("_s"))
            .where(F.col("length").isNull() | (F.col("minutes").cast("long") * MINUTE <= F.col("length")))
            .select("stream_id", "minutes", "viewers", "stayed",
                    ratio(whole("stayed"), whole("viewers"), 1, scale=100).alias("retention_pct")))


def streamer_watch_time(streams: DataFrame, views: DataFrame) -> DataFrame:
    """Per streamer and month: broadcasts watched, viewers, returning viewers and watch time.

    Time that crosses a month's end is split there.  Viewers return if they
    watched the streamer in any earlier month.
    """
    months = F.explode(F.sequence(F.trunc("since", "month"), F.trunc("until", "month"),
                                  F.expr("interval 1 month")))
    starts, ends = F.col("_m").cast("timestamp_ntz"), F.add_months("_m", 1).cast("timestamp_ntz")
    parts = (watching(streams, views).withColumn("_m", months)
             .select("streamer_id", "stream_id", "user_id", month_str("_m").alias("month"),
                     microseconds(F.greatest("since", starts), F.least("until", ends)).alias("watched"))
             .where(F.col("watched") > 0))
    ever = Window.partitionBy("streamer_id", "user_id")
    viewers = (parts.groupBy("streamer_id", "user_id", "month").agg(F.sum("watched").alias("watched"))
               .withColumn("_first", F.min("month").over(ever)).groupBy("streamer_id", "month")
               .agg(F.count("*").alias("viewers"),
                    F.count_if(F.col("month") > F.col("_first")).alias("returning_viewers"),
                    (F.sum("watched") / MINUTE).alias("watch_minutes")))
    shows = (parts.select("streamer_id", "month", "stream_id").distinct()
             .groupBy("streamer_id", "month").agg(F.count("*").alias("broadcasts")))
    return shows.join(viewers, ["streamer_id", "month"]).select(
        "streamer_id", "month", "broadcasts", "viewers", "returning_viewers", "watch_minutes")


def gifts_while_watching(tx: DataFrame, streams: DataFrame, views: DataFrame) -> DataFrame:
    """Per gift transaction: whether its sender was watching, for how long, and how many others were.

    Two ordered passes: one over each user's views and gifts in a broadcast, which finds the
    stretches without a break, and one over each broadcast's hours, which counts the users
    watching at every gift.  A stretch of watching comes again in every hour that it
    reaches, so each hour is counted on its own and a broadcast that never ends is spread.
    """
    gifts = dedup.transactions(tx, "stream_id", "sender_id", "sent_at").select(
        "stream_id", F.col("sender_id").alias("user_id"), F.col("sent_at").alias("since"), "transaction_id")
    marks = (cut_views(streams, views).select("stream_id", "user_id", "since", "until")
             .unionByName(gifts, allowMissingColumns=True))
    is_gift = F.col("transaction_id").isNotNull()
    in_order = Window.partitionBy("stream_id", "user_id").orderBy("since", is_gift, "until")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    marks = marks.withColumn("seen_to", F.max("until").over(before))
    begins = F.when(~is_gift & (F.col("seen_to").isNull() | (F.col("seen_to") < F.col("since"))), F.col("since"))
    marks = marks.withColumn("began", F.last(begins, ignorenulls=True).over(in_order.rowsBetween(
        Window.unboundedPreceding, 0)))
    # What a view adds to those before it; a gift keeps its time and whether its sender is there.
    marks = marks.select(
        "stream_id", "transaction_id", F.greatest("since", F.when(~is_gift, F.col("seen_to"))).alias("since"), "until",
        F.coalesce(is_gift & (F.col("seen_to") > F.col("since")), F.lit(False)).alias("watching"),
        "began").where(is_gift | (F.col("since") < F.col("until")))

    hour = F.expr("interval 1 hour")
    hours = F.sequence(*[F.date_trunc("hour", c).cast("timestamp_ntz") for c in (
        F.col("since"), F.coalesce("until", "since"))], hour)
    marks = marks.withColumn("hour", F.explode(hours))
    came = F.struct(F.greatest("since", "hour").alias("at"), F.when(is_gift, 0).otherwise(1).alias("change"))
    went = F.struct(F.col("until").alias("at"), F.lit(-1).alias("change"))
    moves = marks.select("stream_id", "hour", "transaction_id", "watching", "began", F.inline(
        F.when(F.col("until") < F.col("hour") + hour, F.array(came, went)).otherwise(F.array(came))))
    # Ordered by range: who comes at a gift's time is there, who goes is not.
    now = F.sum("change").over(Window.partitionBy("stream_id", "hour").orderBy("at"))
    return (moves.withColumn("now", now).where(is_gift).select(
        "transaction_id", "watching",
        F.when(F.col("watching"), microseconds("began", "at") / MINUTE).alias("minutes_watched"),
        (F.col("now") - F.col("watching").cast("int")).alias("other_viewers")))


def gift_triggers(tx: DataFrame, chat: DataFrame) -> DataFrame:
    """Per gift transaction: the last chat message of its broadcast until then, and how long before."""
    gifts = dedup.transactions(tx, "stream_id", "sender_id", "sent_at")
    found = asof.last_before(gifts, chat.select("stream_id", "sent_at", "message_id", "user_id"),
                             "stream_id", "sent_at", tie="message_id", out="message")
    return found.select("transaction_id", "message.message_id",
                        (microseconds("message.sent_at", "sent_at") / 1_000_000).alias("seconds_before"),
                        (F.col("message.user_id") == F.col("sender_id")).alias("own_message"))
