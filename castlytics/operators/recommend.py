"""Which streamers a viewer may like next, from who watched whom.

A viewer's taste is the share of each category in what they watched, drawn towards
what everybody watches while little is known about them.  Within a category
streamers are ranked by their number of viewers, so a viewer's best candidates
are at the top of a few ranked lists, and no viewer is paired with all streamers.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castlytics.functions import dedup, ranks
from castlytics.functions.exprs import trim_lower
from castlytics.functions.skew import join_split_hot

AS_OF = datetime(2025, 10, 1)
# Views that everybody's taste counts for beside a viewer's own.
PRIOR_VIEWS = 10
# Places of each category's list that are broadcast; viewers who have watched more look further down.
TOP_PLACES = 1000


def watch_history(streams: DataFrame, views: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """(user_id, streamer_id, category, views) of all views that began before ``as_of``."""
    before = views.where(F.col("joined_at") < F.lit(as_of.isoformat(" ")).cast("timestamp_ntz"))
    seen = (dedup.once_per(before, "view_id", "stream_id", "user_id")
            .groupBy("user_id", "stream_id").agg(F.count("*").alias("views")))
    shows = streams.select("stream_id", "streamer_id",
                           F.coalesce(trim_lower("category"), F.lit("")).alias("category"))
    return (join_split_hot(seen, shows, "stream_id", counted=before)
            .groupBy("user_id", "streamer_id", "category").agg(F.sum("views").alias("views")))


def watched_streamers(history: DataFrame) -> DataFrame:
    """Per streamer of ``watch_history``: most watched category, viewers, and place in its list."""
    kinds = (history.groupBy("streamer_id", "category").agg(F.sum("views").alias("n"))
             .groupBy("streamer_id").agg(F.max_by("category", F.struct("n", "category")).alias("category")))
    viewers = (history.select("streamer_id", "user_id").distinct()
               .groupBy("streamer_id").agg(F.count("*").alias("viewers")))
    # Most viewers first; the hash gives streamers with equally many an order.
    order = F.pmod(F.xxhash64("streamer_id"), F.lit(1 << 32)) - F.col("viewers") * F.lit(1 << 32)
    listed = viewers.join(kinds, "streamer_id").withColumn("_order", order).withColumn("k", F.lit(1))
    return ranks.with_rank_offsets(listed, ["category"], "_order").select(
        "streamer_id", "category", "viewers", F.col("below").cast("long").alias("place"))


def recommend_streamers(history: DataFrame, streamers: DataFrame, k: int = 10,
                        prior: float = PRIOR_VIEWS) -> DataFrame:
    """The ``k`` streamers that each user of ``history`` is likeliest to watch next.

    ``streamers`` is the result of ``watched_streamers``.  Nobody is recommended a
    streamer they have watched; there are fewer than ``k`` rows only for users
    who have watched almost all.
    """
    # One element for each category of the platform.
    kinds = streamers.groupBy("category").agg(F.sum("viewers").alias("viewers"), F.count("*").alias("size"))
    share = F.col("viewers") / streamers.agg(F.sum("viewers")).scalar()
    kinds = kinds.agg(F.collect_list(F.struct("category", share.alias("share"), "size"))).scalar()

    watched = history.groupBy("user_id", "streamer_id").agg(F.sum("views").alias("views"))
    tastes = (join_split_hot(watched, streamers.select("streamer_id", "category"), "streamer_id")
              .groupBy("user_id", "category").agg(F.sum("views").alias("views"), F.count("*").alias("known"))
              .groupBy("user_id").agg(F.sum("views").alias("total"), F.map_from_entries(F.collect_list(
                  F.struct("category", F.struct("views", "known")))).alias("own")))
    own = F.try_element_at("own", F.col("kind.category"))
    liking = ((F.coalesce(own["views"], F.lit(0)) + prior * F.col("kind.share"))
              / (F.col("total") + prior) / F.col("kind.share"))
    # A list's first k + known places hold k streamers that the user does not know, if it is long enough.
    last = F.least(F.coalesce(own["known"], F.lit(0)) + k, F.col("kind.size")) - 1
    wanted = tastes.withColumn("kind", F.explode(kinds)).select(
        "user_id", "kind.category", liking.alias("liking"), F.explode(F.sequence(F.lit(0).cast("long"), last))
        .alias("place"))

    on = ["category", "place"]
    top = F.col("place") < TOP_PLACES
    found = (wanted.where(top).join(F.broadcast(streamers.where(top)), on)
             .unionByName(wanted.where(~top).join(streamers.where(~top), on)))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "streamer_id")
    return (found.select("user_id", "streamer_id", (F.col("liking") * F.col("viewers")).alias("score"))
            .join(watched, ["user_id", "streamer_id"], "left_anti")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("user_id", "rank", "streamer_id", "score"))
