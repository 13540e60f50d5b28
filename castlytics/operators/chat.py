"""What viewers talk about."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castlytics.functions import dedup


def chat_phrases(chat: DataFrame, k: int = 10) -> DataFrame:
    """Per broadcast and day: the ``k`` phrases of two words that stand in the most messages.

    A message counts once for each of its phrases.  Upper case and the width of white
    space do not matter.  Counts are exact: they are combined before the shuffle and
    spread by phrase, so that a busy broadcast is counted by many tasks, and only each
    task's best ``k`` phrases of a day are brought together.
    """
    words = F.filter(F.split(F.lower("message_text"), r"[ \t\r\n]+"), lambda w: w != "")
    said = dedup.messages(chat, "stream_id", "sent_at", "message_text").select(
        "stream_id", F.to_date("sent_at").alias("day"), words.alias("words"))
    follow = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))),
                        lambda a, b: F.concat(a, F.lit(" "), b))
    # The last word has no other after it.
    phrases = F.array_distinct(F.filter(follow, lambda p: p.isNotNull()))
    best = Window.partitionBy("stream_id", "day").orderBy(F.desc("messages"), "phrase")
    return (said.select("stream_id", "day", F.explode(phrases).alias("phrase"))
            .groupBy("stream_id", "day", "phrase").agg(F.count("*").alias("messages"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).drop("rank"))
