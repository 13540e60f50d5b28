"""Groups of streamers who send gifts to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlytics.functions import dedup
from castlytics.functions.graph import connected_groups


def gift_rings(streamers: DataFrame, tx: DataFrame, scratch: str) -> DataFrame:
    """Per user in a ring: its smallest user, its size, and the coins sent to and got from other members.

    Two users are linked if each sent gifts to a streamer of the other; a ring is all who are
    linked, directly or through others.  Gifts are added up per pair of users first.  ``scratch`` is a
    shared folder for the rounds of the search.
    """
    owners = streamers.select(F.col("streamer_id").alias("receiver_id"), F.col("user_id").alias("receiver"))
    sums = (dedup.transactions(tx, "sender_id", "receiver_id", "total_coins")
            .groupBy(F.col("sender_id").alias("sender"), "receiver_id").agg(F.sum("total_coins").alias("coins")))
    # Only users who own a streamer can be in a ring, so most senders are left out here.
    paid = (sums.join(owners, "receiver_id").join(owners.select(F.col("receiver").alias("sender")).distinct(), "sender")
            .where("sender != receiver").groupBy("sender", "receiver").agg(F.sum("coins").alias("coins")))
    back = paid.select(F.col("sender").alias("receiver"), F.col("receiver").alias("sender"))
    mutual = paid.join(back, ["sender", "receiver"]).where("sender < receiver")
    rings = connected_groups(mutual, "sender", "receiver", scratch)
    within = (paid.join(rings.select(F.col("node").alias("sender"), "root"), "sender")
              .join(rings.select(F.col("node").alias("receiver"), "root"), ["receiver", "root"]))
    money = (within.select("root", "coins", F.inline(F.array(
        F.struct(F.col("sender").alias("user_id"), F.lit(True).alias("sent")),
        F.struct(F.col("receiver").alias("user_id"), F.lit(False).alias("sent")))))
        .groupBy("user_id", "root").agg(F.sum(F.when(F.col("sent"), F.col("coins"))).alias("coins_sent"),
                                        F.sum(F.when(~F.col("sent"), F.col("coins"))).alias("coins_received")))
    members = rings.groupBy("root").agg(F.count("*").alias("members"))
    return money.join(members, "root").select("user_id", F.col("root").alias("ring_id"), "members",
                                              "coins_sent", "coins_received")
