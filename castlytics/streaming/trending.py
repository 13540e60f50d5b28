"""The most gifted broadcasts of every hour that ends at a full five minutes, as gifts arrive.

A batch adds up its gifts per five minutes, broadcast and sender, and ranks the days
again that these touch.  Rankings are stored by day and replaced day by day, so late
gifts correct what was stored and a batch costs what its days hold, not the whole history.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from castlytics.streaming.live import BATCH, log_to, read_stored, read_stream, run_stream

STEP = "5 minutes"
STEPS_PER_WINDOW = 12

RANKING = "day date, window_end timestamp_ntz, rank int, stream_id long, coins long, senders long"


def within(days: Collection[dt.date]) -> str:
    """The condition that ``day`` is one of ``days``, which reaches the scan."""
    return "day IN (" + ", ".join(f"DATE'{day}'" for day in sorted(days)) + ")"


def rank_windows(sums: DataFrame, k: int) -> DataFrame:
    """The ``k`` streams with the most coins in each window, ties to the smaller stream_id.

    ``sums`` has the coins of each (since, stream_id, sender_id), where ``since`` begins five minutes.
    """
    ends = F.sequence(*[F.col("since") + F.expr(f"interval {5 * n} minutes") for n in (1, STEPS_PER_WINDOW)],
                      F.expr(f"interval {STEP}"))
    best = Window.partitionBy("window_end").orderBy(F.desc("coins"), "stream_id")
    return (sums.withColumn("window_end", F.explode(ends)).groupBy("window_end", "stream_id")
            .agg(F.sum("coins").alias("coins"), F.countDistinct("sender_id").alias("senders"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.to_date("window_end").alias("day"), "window_end", "rank", "stream_id", "coins", "senders"))


def live_trending_streams(spark: SparkSession, source: str, state: str, max_files_per_trigger: int | None = None,
                          file_glob: str | None = None, k: int = 10) -> DataFrame:
    """(window_end, rank, stream_id, coins, senders): the ``k`` most gifted streams of each past hour.

    Windows end at every full five minutes and leave their end out; those without gifts have no rows.
    """
    gifts = read_stream(spark, source, "gift_transactions", max_files_per_trigger, file_glob)
    since = F.window("sent_at", STEP)["start"].cast("timestamp_ntz")
    sums = (gifts.dropDuplicates(["transaction_id"]).groupBy(since.alias("since"), "stream_id", "sender_id")
            .agg(F.sum("total_coins").alias("coins")).withColumn("day", F.to_date("since")))
    log, rankings = os.path.join(state, "sums"), os.path.join(state, "rankings")
    keep = log_to(log)
    schema = StructType(list(sums.schema.fields)).add(BATCH, "long")

    def rank_touched_days(batch: DataFrame, batch_id: int) -> None:
        # Stored first and read back, as the stream's state must be computed only once.  Files
        # hold neighbouring days, so reading some days skips most files.
        keep(batch.repartitionByRange("day"), batch_id)
        logged = read_stored(batch.sparkSession, log, schema)
        # The last hour of a day also counts for the next one.  There are at most as many days as in the calendar.
        late = F.col("since") >= F.col("day").cast("timestamp_ntz") + F.expr("interval 23 hours")
        days = [r.day for r in logged.where(F.col(BATCH) == batch_id).select(F.explode(F.array_distinct(F.array(
            "day", F.date_add("day", late.cast("int"))))).alias("day")).distinct().collect()]
        if not days:
            return
        near = logged.where(within({*days, *(day - dt.timedelta(days=1) for day in days)}))
        now = near.groupBy("since", "stream_id", "sender_id").agg(F.max_by("coins", BATCH).alias("coins"))
        (rank_windows(now, k).where(within(days)).repartition("day")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(rankings))

    run_stream(sums, rank_touched_days, os.path.join(state, "_checkpoint"))
    stored = read_stored(spark, rankings, spark.createDataFrame([], RANKING).schema)
    return stored.select("window_end", "rank", "stream_id", "coins", "senders").orderBy("window_end", "rank")
