"""Users' visits, put together from watching and chatting as both arrive.

The streams only drop re-delivered rows and log what is new.  Each run then adds the
log to the stored visits, which are kept as one row per visit and broadcast: what a
visit holds of a broadcast is all that later activity can change.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from castlytics.plans import store
from castlytics.sources.tables import table_path
from castlytics.streaming.live import BATCH, log_to, read_stored, read_stream, run_stream

# A visit ends after so long without activity.
QUIET = "INTERVAL 30 MINUTES"

ACTIVITY = (StructType().add("user_id", "long").add("stream_id", "long").add("since", "timestamp_ntz")
            .add("until", "timestamp_ntz").add("views", "long").add("messages", "long"))
PARTS = StructType([*ACTIVITY.fields]).add("visit_start", "timestamp_ntz")


def join_visits(activity: DataFrame) -> DataFrame:
    """(user_id, stream_id, since, until, views, messages, visit_start): each visit's activity by broadcast.

    ``activity`` may hold earlier results: their rows join what comes within the quiet time
    of their visit, as all of that visit's activity would.
    """
    in_order = Window.partitionBy("user_id").orderBy("since")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col("since") > F.max("until").over(before) + F.expr(QUIET), F.lit(True))
    return (activity.withColumn("begins", begins)
            .withColumn("visit_start", F.max(F.when(F.col("begins"), F.col("since"))).over(
                in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("user_id", "visit_start", "stream_id")
            .agg(F.min("since").alias("since"), F.max("until").alias("until"),
                 F.sum("views").alias("views"), F.sum("messages").alias("messages"))
            .select(*PARTS.names))


def whole_visits(parts: DataFrame) -> DataFrame:
    return (parts.groupBy("user_id", "visit_start")
            .agg(F.max("until").alias("visit_end"), F.sum("views").alias("views"),
                 F.sum("messages").alias("messages"), F.count("stream_id").alias("streams"))
            .orderBy("user_id", "visit_start"))


def live_visits(spark: SparkSession, views: str, messages: str, state: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """(user_id, visit_start, visit_end, views, messages, streams): stretches without 30 quiet minutes.

    ``views`` and ``messages`` are where files of the watch log and the chat arrive.  A view is
    activity until its end, a message at its time.  Rows may come in any order and however late:
    they lengthen a stored visit, or join two.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    watched = (read_stream(spark, views, "stream_views", max_files_per_trigger)
               .select("view_id", "user_id", "stream_id", F.col("joined_at").alias("since"),
                       F.greatest("joined_at", "left_at").alias("until"), one.alias("views"), none.alias("messages"))
               .dropDuplicates(["view_id"]))
    chatted = (read_stream(spark, messages, "chat_messages", max_files_per_trigger)
               .select("message_id", "user_id", "stream_id", F.col("sent_at").alias("since"),
                       F.col("sent_at").alias("until"), none.alias("views"), one.alias("messages"))
               .dropDuplicates(["message_id"]))
    arriving = watched.select(*ACTIVITY.names).unionByName(chatted.select(*ACTIVITY.names))

    tables, logs = os.path.join(state, "visits", "tables"), os.path.join(state, "visits", "activity")
    run = store.current_run(spark, tables)
    log = table_path(logs, f"since-{run or 'start'}")
    run_stream(arriving, log_to(log), os.path.join(logs, "_checkpoint"))

    activity = read_stored(spark, log, ACTIVITY).select(*ACTIVITY.names)
    if run:
        stored = spark.read.schema(PARTS).parquet(table_path(store.run_folder(tables, run), "visits"))
        if activity.isEmpty():
            return whole_visits(stored)
        activity = activity.unionByName(stored.drop("visit_start"))
    # A run that stops before it publishes leaves the table and its log as they were, so the next
    # one adds the same activity to the same visits.
    after = store.next_run(run)
    path = store.write_table(join_visits(activity), store.run_folder(tables, after), "visits")
    if run:
        # What was logged before the table that is replaced here.
        logged = StructType([*ACTIVITY.fields]).add(BATCH, "long")
        store.replace_with_nothing(spark, logged, logs, f"since-{after}", BATCH)
    store.publish_run(spark, tables, after)
    return whole_visits(spark.read.schema(PARTS).parquet(path))
