"""Distinct viewers over any period, from small summaries of each day.

Distinct viewers of a week are not the sum of its days.  Each day keeps a sketch of who
watched instead (HyperLogLog), a few kilobytes however many they are; sketches of days
combine into one of a period without reading the watch log.  Counts are off by about
1.6% (one standard deviation) and exact to the viewer while they are small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlytics.functions.skew import join_split_hot

# log2 of the number of buckets in a sketch; one more halves the variance and doubles the size.
SKETCH_SIZE = 12

Period = tuple[dt.date, dt.date]


def calendar_periods(first_year: int, last_year: int) -> list[Period]:
    """Each month, each year, and all of the years together, as (first day, last day)."""
    years = range(first_year, last_year + 1)
    starts = [dt.date(y, m, 1) for y in years for m in range(1, 13)] + [dt.date(last_year + 1, 1, 1)]
    day = dt.timedelta(days=1)
    months = [(a, b - day) for a, b in zip(starts, starts[1:])]
    return months + [(dt.date(y, 1, 1), dt.date(y, 12, 31)) for y in years] + [(starts[0], starts[-1] - day)]


def daily_viewers(streams: DataFrame, views: DataFrame) -> DataFrame:
    """(streamer_id, day, viewers): a sketch of who watched; a NULL streamer stands for all of them.

    The log is reduced to a sketch per broadcast and day before anything is joined.
    """
    shows = (views.groupBy("stream_id", F.to_date("joined_at").alias("day"))
             .agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("viewers")))
    owned = join_split_hot(shows, streams.select("stream_id", "streamer_id"), "stream_id")
    both = F.explode(F.array("streamer_id", F.lit(None).cast("long")))
    return combined(owned.select(both.alias("streamer_id"), "day", "viewers"))


def combined(daily: DataFrame) -> DataFrame:
    """One summary per streamer and day from summaries that may overlap."""
    return daily.groupBy("streamer_id", "day").agg(F.hll_union_agg("viewers").alias("viewers"))


def viewers_over(daily: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """(first_day, last_day, streamer_id, viewers) for every period and streamer with viewers in it."""
    wanted = F.array(*[F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in periods])
    within = F.filter(wanted, lambda p: F.col("day").between(p["first_day"], p["last_day"]))
    return (daily.select("streamer_id", "viewers", F.inline(within))
            .groupBy("first_day", "last_day", "streamer_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias("viewers")))
