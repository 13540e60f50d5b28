"""Recomputed dimension attributes and stored totals.

Stored totals on the dimension rows (stream gift value, streamer earnings,
tiers, flags) go stale; these operators recompute them from the facts, each
fact counted once, aggregated to the dimension key before the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlytics.functions import dedup
from castlytics.functions.skew import join_split_hot
from castlytics.sources.schema import COINS_PER_USD

# Follower thresholds of the streamer tiers: strictly above the bound.
TIER_THRESHOLDS = (("diamond", 50_000), ("gold", 10_000), ("silver", 2_000))
VERIFIED_TIERS = ("gold", "diamond")


def tier_of(followers) -> F.Column:
    out = F.lit("bronze")
    for name, bound in reversed(TIER_THRESHOLDS):
        out = F.when(followers > bound, F.lit(name)).otherwise(out)
    return out


def streamer_tiers(streamers: DataFrame) -> DataFrame:
    """Tier from follower count; gold and diamond are always verified."""
    tier = tier_of(F.col("follower_count"))
    return streamers.select(
        "streamer_id", "follower_count", tier.alias("tier"),
        F.when(tier.isin(*VERIFIED_TIERS), F.lit(1)).otherwise(F.col("is_verified"))
        .cast("int").alias("is_verified"))


def flag_streamers(users: DataFrame, streamers: DataFrame) -> DataFrame:
    """is_streamer = 1 where at least one streamer profile has the user's id."""
    owners = streamers.select("user_id").distinct().withColumn("_has", F.lit(1))
    return users.select("user_id").join(owners, "user_id", "left").select(
        "user_id", F.coalesce("_has", F.lit(0)).cast("int").alias("is_streamer"))


def enrich_streamers(streamers: DataFrame, users: DataFrame) -> DataFrame:
    """Each streamer with its owner's country and registration date."""
    u = users.select("user_id", "country", F.col("registration_date").alias("joined_date"))
    return streamers.select("streamer_id", "user_id").join(u, "user_id").select(
        "streamer_id", "user_id", "country", "joined_date")


def price_transactions(tx: DataFrame, gifts: DataFrame, streams: DataFrame,
                       coins_per_usd: int = COINS_PER_USD) -> DataFrame:
    """Reprice distinct transactions from the catalogue and route them to the stream's owner."""
    t = dedup.transactions(tx, "sender_id", "stream_id", "gift_id", "quantity", "sent_at")
    coins = F.col("coin_cost") * F.col("quantity")
    owners = streams.select("stream_id", F.col("streamer_id").alias("receiver_id"))
    # Each transaction row needs its stream's owner, and a lobby stream can hold a
    # large share of all transactions: its rows meet a broadcast of the hot streams.
    priced = t.join(gifts.select("gift_id", "coin_cost"), "gift_id")
    return (join_split_hot(priced, owners, "stream_id", counted=tx)
            .select("transaction_id", "sender_id", "receiver_id", "stream_id", "gift_id",
                    "quantity", coins.alias("total_coins"),
                    F.round(coins.cast("decimal(20,0)") / F.lit(coins_per_usd), 2)
                    .cast("decimal(18,2)").alias("usd_value"),
                    "sent_at"))


def transaction_audit(tx: DataFrame, gifts: DataFrame, streams: DataFrame,
                      coins_per_usd: int = COINS_PER_USD) -> DataFrame:
    """Per date of sent_at: distinct transactions whose stored figures disagree with the
    catalogue price or whose receiver is not the stream's owner.

    ``stale_price`` counts known gifts whose total_coins is not coin_cost x
    quantity, and ``coin_gap`` sums stored minus catalogue coins over them;
    ``wrong_dollars`` counts usd_value missing or not total_coins / 100;
    ``wrong_receiver`` counts known streams whose owner is not receiver_id.
    Routing is checked on rows pre-aggregated per (day, stream, receiver), so
    a busy stream reaches the join with its streams row as a few rows.
    """
    t = dedup.transactions(tx, "sent_at", "gift_id", "quantity", "total_coins", "usd_value",
                           "stream_id", "receiver_id").withColumn("date", F.to_date("sent_at"))
    catalogue = t.join(gifts.select("gift_id", "coin_cost"), "gift_id", "left")
    known = F.col("coin_cost").isNotNull()
    listed = F.col("coin_cost") * F.col("quantity")
    dollars_ok = (F.col("usd_value") * F.lit(coins_per_usd)) == F.col("total_coins")
    price = catalogue.groupBy("date").agg(
        F.count("*").alias("transactions"),
        F.count_if(~known).alias("unknown_gift"),
        F.count_if(known & (F.col("total_coins") != listed)).alias("stale_price"),
        F.coalesce(F.sum(F.when(known, F.col("total_coins") - listed)), F.lit(0))
        .cast("long").alias("coin_gap"),
        F.count_if(F.col("usd_value").isNull() | ~dollars_ok).alias("wrong_dollars"))
    routes = (t.groupBy("date", "stream_id", "receiver_id").agg(F.count("*").alias("n"))
              .join(streams.select("stream_id", F.col("streamer_id").alias("owner")),
                    "stream_id", "left"))
    routing = routes.groupBy("date").agg(
        F.sum(F.when(F.col("owner").isNull(), F.col("n")).otherwise(0)).cast("long")
        .alias("unknown_stream"),
        F.sum(F.when(F.col("owner") != F.col("receiver_id"), F.col("n")).otherwise(0))
        .cast("long").alias("wrong_receiver"))
    return (price.join(routing, "date")
            .select("date", "transactions", "unknown_gift", "stale_price", "coin_gap",
                    "wrong_dollars", "unknown_stream", "wrong_receiver")
            .orderBy("date"))


def stream_gift_totals(streams: DataFrame, tx: DataFrame) -> DataFrame:
    """Every stream's gift value in coins from its distinct transactions (stored coins)."""
    per = (dedup.transactions(tx, "stream_id", "total_coins").groupBy("stream_id")
           .agg(F.sum("total_coins").alias("coins")))
    return streams.select("stream_id").join(per, "stream_id", "left").select(
        "stream_id", F.coalesce("coins", F.lit(0)).cast("long").alias("total_gifts_value"))


def streamer_earnings(streamers: DataFrame, tx: DataFrame) -> DataFrame:
    """Every streamer's gift earnings in dollars, by receiver_id, over distinct transactions."""
    per = (dedup.transactions(tx, "receiver_id", "usd_value")
           .groupBy(F.col("receiver_id").alias("streamer_id"))
           .agg(F.sum("usd_value").alias("usd")))
    return streamers.select("streamer_id").join(per, "streamer_id", "left").select(
        "streamer_id",
        F.coalesce(F.round("usd", 2), F.lit(0)).cast("decimal(18,2)").alias("total_earnings"))


def refresh_plans(users: DataFrame, streamers: DataFrame, streams: DataFrame,
                  tx: DataFrame) -> dict[str, tuple[DataFrame, list[Column], Column]]:
    """Per rewritten table: the input joined to its recomputed values, the output columns, and
    a flag that is true where a rewritten value differs from the stored one (NULL compared
    as a value).

    Each recomputed value comes from an aggregate keyed like the table, joined one-to-one,
    so the output has exactly the input's rows and columns in the input's order.
    """
    s_tot = stream_gift_totals(streams, tx).withColumnRenamed("total_gifts_value",
                                                             "_new_total_gifts_value")
    earn = streamer_earnings(streamers, tx).withColumnRenamed("total_earnings",
                                                              "_new_total_earnings")
    tiers = streamer_tiers(streamers).select("streamer_id", F.col("tier").alias("_new_tier"),
                                             F.col("is_verified").alias("_new_is_verified"))
    flags = flag_streamers(users, streamers).withColumnRenamed("is_streamer", "_new_is_streamer")
    joined = {
        "streams": streams.join(s_tot, "stream_id", "left"),
        "streamers": streamers.join(earn, "streamer_id", "left").join(tiers, "streamer_id", "left"),
        "users": users.join(flags, "user_id", "left"),
    }
    inputs = {"streams": streams, "streamers": streamers, "users": users}
    plans = {}
    for table, df in joined.items():
        rewritten = REWRITTEN_COLUMNS[table]
        out = [F.col(f"_new_{c}").alias(c) if c in rewritten else F.col(c)
               for c in inputs[table].columns]
        same = reduce(lambda a, b: a & b,
                      [F.col(c).eqNullSafe(F.col(f"_new_{c}")) for c in rewritten])
        plans[table] = (df, out, ~same)
    return plans


REWRITTEN_COLUMNS = {
    "streams": ("total_gifts_value",),
    "streamers": ("total_earnings", "tier", "is_verified"),
    "users": ("is_streamer",),
}
