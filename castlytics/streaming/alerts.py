"""Alerts on streamers whose gifts of a day leave their own usual range, corrected by late gifts."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from castlytics.streaming.live import read_stream, refresh

# The usual range comes from so many days before, if at least some of them had gifts.
RANGE_DAYS = 28
LEAST_GIFT_DAYS = 7
DEVIATIONS = 3

ALERT = "streamer_id long, day int, coins long, usual_coins double, limit_coins double"


def alert_on(day: int, coins: dict[int, int]) -> tuple[int, float, float] | None:
    """(coins, usual, limit) if the coins of ``day`` are above the limit; ``coins`` is by day."""
    if day not in coins:
        return None
    before = [coins[d] for d in range(day - RANGE_DAYS, day) if d in coins]
    if len(before) < LEAST_GIFT_DAYS:
        return None
    # Whole numbers up to the root; days without gifts count as 0.
    total = sum(before)
    spread = (RANGE_DAYS * sum(c * c for c in before) - total * total) ** 0.5 / RANGE_DAYS
    limit = total / RANGE_DAYS + DEVIATIONS * spread
    return (coins[day], total / RANGE_DAYS, limit) if coins[day] > limit else None


def follow_streamer(key: tuple[int], gifts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add arriving gifts to a streamer's days; yield alerts that are new, changed or withdrawn.

    The state is the streamer's coins of each day.  A withdrawn alert has no coins.
    """
    old = dict(zip(*map(list, state.get))) if state.exists else {}
    new = dict(old)
    for some in gifts:
        for day, coins in some.groupby("day")["total_coins"].sum().items():
            new[int(day)] = int(new.get(day, 0) + coins)
    state.update((list(new), list(new.values())))
    touched = {later for day in new if new[day] != old.get(day) for later in range(day, day + RANGE_DAYS + 1)}
    alerts = {day: (alert_on(day, old), alert_on(day, new)) for day in sorted(touched)}
    rows = [(key[0], day, *(now or (None,) * 3)) for day, (before, now) in alerts.items() if before != now]
    frame = pd.DataFrame(rows, columns=["streamer_id", "day", "coins", "usual_coins", "limit_coins"])
    yield frame.astype({"coins": "Int64", "usual_coins": "float64", "limit_coins": "float64"})


def live_gift_alerts(spark: SparkSession, source: str, state: str, max_files_per_trigger: int | None = None,
                     file_glob: str | None = None) -> DataFrame:
    """(streamer_id, date, coins, usual_coins, limit_coins) for days far above the streamer's usual range.

    The range is the mean of the 28 days before plus three standard deviations.  Gifts that
    come late change the range of later days, so they can add and withdraw alerts.
    """
    epoch = F.lit("1970-01-01").cast("date")
    gifts = (read_stream(spark, source, "gift_transactions", max_files_per_trigger, file_glob)
             .dropDuplicates(["transaction_id"])
             .select("receiver_id", F.datediff(F.to_date("sent_at"), epoch).alias("day"), "total_coins"))
    alerts = gifts.groupBy("receiver_id").applyInPandasWithState(
        follow_streamer, ALERT, "days array<long>, coins array<long>", "update", GroupStateTimeout.NoTimeout)
    now = refresh(spark, state, "gift_alerts", ["streamer_id", "day"], {"alerts": alerts})
    return (now.where("coins IS NOT NULL")
            .select("streamer_id", F.date_add(epoch, F.col("day")).alias("date"), "coins", "usual_coins", "limit_coins")
            .orderBy("streamer_id", "date"))
