"""How likely each user is to stay away, so that they can be won back in time.

How much a user has done so far says how soon they come back.  A logistic model
learns this from earlier dates, at which it is known who came back, and is
applied to what is known at the date asked for.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlytics.functions import dedup

AS_OF = datetime(2025, 12, 1)
# Earlier periods to learn from, each as long as the one predicted.
PERIODS = 3
ACTIVITIES = ("sessions", "gifts", "messages", "views")


def _time(at: datetime) -> Column:
    return F.lit(at.isoformat(" ")).cast("timestamp_ntz")


def periods_until(as_of: datetime, days: int, periods: int = PERIODS) -> list[datetime]:
    """``as_of`` and the starts of the ``periods`` before it, newest first."""
    return [as_of - timedelta(days=days * i) for i in range(periods + 1)]


def activity(users: DataFrame, sessions: DataFrame, tx: DataFrame, chat: DataFrame, views: DataFrame,
             as_of: datetime = AS_OF, days: int = 30, periods: int = PERIODS) -> DataFrame:
    """(user_id, known) for each user with a session before ``as_of``.

    ``known`` holds what the user had done until ``as_of`` and until each earlier
    period's start, as logarithms of counts, and for the latter whether they
    then ``lapsed``: no session started in the ``days`` that followed.  Only
    rows before ``as_of`` are read.
    """
    dates = periods_until(as_of, days, periods)

    def counted(df: DataFrame, at: str, user: str, name: str, *more: Column) -> DataFrame:
        return df.groupBy(F.col(user).alias("user_id")).agg(
            F.array(*[F.count_if(F.col(at) < _time(d)) for d in dates]).alias(name), *more)

    def before(df: DataFrame, at: str) -> DataFrame:
        return df.where(F.col(at) < _time(dates[0]))

    came = [F.count_if((F.col("session_start") >= _time(d))
                       & (F.col("session_start") < _time(d + timedelta(days=days)))) for d in dates[1:]]
    visits = counted(before(sessions, "session_start").groupBy("session_id")
                     .agg(F.min_by(F.struct("user_id", "session_start"), "session_start").alias("s"))
                     .select("s.*"), "session_start", "user_id", "sessions", F.array(*came).alias("came"))
    gifts = counted(dedup.transactions(before(tx, "sent_at"), "sender_id", "sent_at"),
                    "sent_at", "sender_id", "gifts")
    messages = counted(dedup.messages(before(chat, "sent_at"), "user_id", "sent_at"),
                       "sent_at", "user_id", "messages")
    watched = counted(dedup.once_per(before(views, "joined_at"), "view_id", "user_id", "joined_at"),
                      "joined_at", "user_id", "views")
    per_user = visits.join(users.select("user_id").distinct(), "user_id", "left_semi")
    for other in (gifts, messages, watched):
        per_user = per_user.join(other, "user_id", "left")
    return per_user.select("user_id", F.array(*[F.struct(
        *[F.log1p(F.coalesce(F.get(a, F.lit(i)), F.lit(0)).cast("double")).alias(a) for a in ACTIVITIES],
        (F.get("came", F.lit(i - 1)) == 0 if i else F.lit(None)).cast("double").alias("lapsed"))
        for i in range(len(dates))]).alias("known"))


def user_lapse_risk(known: DataFrame) -> DataFrame:
    """The probability that each user of ``activity`` has no session in the period from ``as_of`` on.

    Without users in earlier periods to learn from, every probability is 0.5.
    """
    past = (known.select(F.explode(F.slice("known", 2, F.size("known"))).alias("p")).select("p.*")
            .where(F.col("sessions") > 0).groupBy(*ACTIVITIES, "lapsed").agg(F.count("*").alias("weight"))
            .select("lapsed", F.col("weight").cast("double").alias("weight"),
                    array_to_vector(F.array(*ACTIVITIES)).alias("features")))
    logit = F.lit(0.0)
    if not past.isEmpty():
        model = LogisticRegression(labelCol="lapsed", weightCol="weight", regParam=1e-3).fit(past)
        logit = F.lit(float(model.intercept))
        for name, factor in zip(ACTIVITIES, model.coefficients):
            logit = logit + F.col(f"now.{name}") * float(factor)
    return known.select("user_id", F.get("known", F.lit(0)).alias("now")).select(
        "user_id", (1 / (1 + F.exp(-logit))).alias("lapse_probability"))
