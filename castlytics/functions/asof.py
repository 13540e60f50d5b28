"""As-of joins: for each row, the last event of its key at or before the row's time.

Events and rows are put in one order within each key and hour.  The last event
before each hour comes from a small table of hours, so that a key that holds a
third of all rows is spread over as many tasks as it has hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(rows: DataFrame, events: DataFrame, key: str, at: str, tie: str,
                out: str = "event") -> DataFrame:
    """``rows`` with a struct ``out``: the columns of the last event with the same ``key``, or NULL.

    Both tables have the columns ``key`` and ``at`` (a timestamp without zone); ``tie`` is
    a column of ``events``, whose largest value wins among events at one time.  An event at a row's own time
    counts as before it.  Repeated events change nothing; every row stays.
    """
    hour = F.date_trunc("hour", at).cast("timestamp_ntz")
    event = F.struct(F.col(at), F.col(tie), *[F.col(c) for c in events.columns if c not in (key, at, tie)])
    happened = events.select(F.col(key).alias("_key"), F.col(at).alias("_at"), hour.alias("_hour"),
                             event.alias("_event"))
    asked = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), hour.alias("_hour"),
                        F.struct(*[F.col(c) for c in rows.columns]).alias("_row"))
    # The last event of each hour, carried on to the next hour with any rows or events.
    hours = (happened.select("_key", "_hour", "_event")
             .unionByName(asked.select("_key", "_hour"), allowMissingColumns=True)
             .groupBy("_key", "_hour").agg(F.max("_event").alias("_event")))
    earlier = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (hours.select("_key", "_hour", F.last("_event", ignorenulls=True).over(earlier).alias("_event"))
               .where("_event IS NOT NULL").withColumn("_at", F.col(f"_event.{at}")))
    marks = happened.unionByName(carried).unionByName(asked, allowMissingColumns=True)
    # Events come before rows at the same time, in the order of their ties.
    so_far = (Window.partitionBy("_key", "_hour")
              .orderBy("_at", F.col("_row").isNotNull(), F.col(f"_event.{tie}"))
              .rowsBetween(Window.unboundedPreceding, 0))
    return (marks.withColumn("_event", F.last("_event", ignorenulls=True).over(so_far))
            .where("_row IS NOT NULL").select("_row.*", F.col("_event").alias(out)))
