"""Erasing the personal data of users who deleted their account.

Ids, countries, dates and amounts stay, so no revenue or activity figure changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlytics.functions import dedup
from castlytics.functions.exprs import trim_lower


def _pseudonym(key: str) -> Column:
    return F.concat(F.lit("erased-"), F.col(key).cast("string"))


def erased_values(table: str) -> dict[str, Column]:
    """The columns of ``table`` that hold personal data, and what replaces them."""
    nothing, empty = F.lit(None), F.lit("")
    return {"users": {"username": _pseudonym("user_id"), "email": _pseudonym("user_id"),
                      "gender": nothing.cast("string"), "age": nothing.cast("long")},
            "streamers": {"display_name": _pseudonym("streamer_id")},
            "streams": {"title": empty}, "chat_messages": {"message_text": empty}}[table]


def deleted_users(users: DataFrame) -> DataFrame:
    return users.where(trim_lower("account_status") == "deleted").select("user_id").distinct()


def marked(users: DataFrame, streamers: DataFrame, streams: DataFrame, chat: DataFrame) -> dict[str, DataFrame]:
    """The four tables with a column ``erase``: whether a deleted user is behind the row."""
    gone = deleted_users(users).withColumn("erase", F.lit(True))
    owned = streamers.join(gone, "user_id", "left")
    theirs = owned.where("erase").select("streamer_id", "erase").distinct()
    tables = {"users": users.withColumn("erase", trim_lower("account_status") == "deleted"), "streamers": owned,
              "streams": streams.join(theirs, "streamer_id", "left"),
              "chat_messages": chat.join(gone, "user_id", "left")}
    return {name: rows.withColumn("erase", F.coalesce("erase", F.lit(False))) for name, rows in tables.items()}


def erase(rows: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """``rows`` as ``marked`` made them, with personal values replaced where ``erase`` holds."""
    new = erased_values(table)
    return rows.select(*[F.when(F.col("erase"), new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c)
                         for c in columns])


def fingerprint(rows: DataFrame, table: str) -> DataFrame:
    """One row that stays the same under ``erase``: the number of rows, and a sum over all values that it keeps."""
    new = erased_values(table)
    kept = [F.when(~F.col("erase"), F.col(c)) if c in new else F.col(c) for c in rows.columns if c != "erase"]
    return rows.agg(F.count("*").alias("rows"),
                    F.sum(F.xxhash64(*kept).cast("decimal(20,0)")).alias("values"))


def erasure_summary(users: DataFrame, streamers: DataFrame, streams: DataFrame, chat: DataFrame) -> DataFrame:
    """Per deleted user: distinct messages they wrote, and streams of the streamers they own."""
    gone = deleted_users(users)
    wrote = (dedup.messages(chat, "user_id").join(gone, "user_id", "left_semi")
             .groupBy("user_id").agg(F.count("*").alias("messages_erased")))
    ran = (streams.select("stream_id", "streamer_id").join(streamers.select("streamer_id", "user_id"), "streamer_id")
           .join(gone, "user_id", "left_semi").groupBy("user_id").agg(F.count("*").alias("streams_erased")))
    return (gone.join(wrote, "user_id", "left").join(ran, "user_id", "left")
            .select("user_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("messages_erased", "streams_erased")]))
