"""User engagement: cohorts, active users, heatmaps, funnel and session profiles.

Distinct-user figures start from the distinct (user, day) or (user, month)
activity pairs, a reduction of the session table that every later grouping
reuses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castlytics.functions import dedup
from castlytics.functions.exprs import (monday_week_of_year, month_offset, month_str, norm_enum,
                                        ratio, whole)

DAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")
DAY_ABBREV_MONDAY_FIRST = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def user_months(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Distinct (user, activity month start) of known users, with the registration month start."""
    act = sessions.select("user_id", F.trunc(F.to_date("session_start"), "month")
                          .alias("act_month")).distinct()
    reg = users.select("user_id", F.trunc("registration_date", "month").alias("cohort_start"))
    return act.join(reg, "user_id")


def cohort_sizes(users: DataFrame) -> DataFrame:
    return (users.groupBy(F.trunc("registration_date", "month").alias("cohort_start"))
            .agg(F.count("*").alias("cohort_size")))


def _offset(calendar_months: bool):
    if calendar_months:
        return F.months_between(F.col("act_month"), F.col("cohort_start")).cast("int")
    return month_offset(F.col("cohort_start"), F.col("act_month"))


def cohort_retention(users: DataFrame, sessions: DataFrame, max_months: int = 12,
                     calendar_months: bool = False) -> DataFrame:
    """Share of each monthly registration cohort active at month offsets 0..``max_months``.

    The offset is days between month starts divided by 30, truncated, so
    two calendar months can share an offset; active users are counted
    distinct per offset.  ``calendar_months`` counts whole calendar months
    instead.
    """
    um = user_months(users, sessions).withColumn("months_since_reg", _offset(calendar_months))
    cells = (um.where(F.col("months_since_reg").between(0, max_months))
             .groupBy("cohort_start", "months_since_reg")
             .agg(F.countDistinct("user_id").alias("active_users")))
    return (cells.join(cohort_sizes(users), "cohort_start")
            .select(month_str("cohort_start").alias("cohort_month"), "cohort_size",
                    "months_since_reg", "active_users",
                    ratio(whole("active_users"), whole("cohort_size"), 1, scale=100)
                    .alias("retention_pct"))
            .orderBy("cohort_month", "months_since_reg"))


def cohort_activity(users: DataFrame, sessions: DataFrame, as_written: bool = False,
                    calendar_months: bool = False) -> DataFrame:
    """Active users per registration cohort and activity month, with cohort size and offset.

    The cohort size counts every user registered in the month, active or
    not; ``as_written`` reproduces counting it after the join with activity,
    which makes it equal to the active users of the cell.
    """
    cells = (user_months(users, sessions).groupBy("cohort_start", "act_month")
             .agg(F.count("*").alias("active_users")))
    if as_written:
        cells = cells.withColumn("cohort_size", F.col("active_users"))
    else:
        cells = cells.join(cohort_sizes(users), "cohort_start")
    return (cells.select(month_str("cohort_start").alias("cohort_month"), "cohort_size",
                         month_str("act_month").alias("activity_month"), "active_users",
                         _offset(calendar_months).alias("months_since_reg"))
            .orderBy("cohort_month", "activity_month"))


def user_days(sessions: DataFrame) -> DataFrame:
    """Distinct (user, date of session start)."""
    return sessions.select("user_id", F.to_date("session_start").alias("date")).distinct()


def active_users(sessions: DataFrame) -> DataFrame:
    """Per month: distinct users, and mean distinct users per (month-cut) week and per day."""
    ud = user_days(sessions).withColumn("month", month_str("date"))
    mau = ud.groupBy("month").agg(F.countDistinct("user_id").alias("mau"))
    wau = (ud.groupBy("month", monday_week_of_year("date").alias("week"))
           .agg(F.countDistinct("user_id").alias("wau"))
           .groupBy("month").agg(ratio(whole(F.sum("wau")), whole(F.count("*")), 0)
                                 .alias("avg_wau")))
    dau = (ud.groupBy("month", "date").agg(F.count("*").alias("dau"))
           .groupBy("month").agg(ratio(whole(F.sum("dau")), whole(F.count("*")), 0)
                                 .alias("avg_dau")))
    return mau.join(wau, "month").join(dau, "month").orderBy("month")


def mau_series(sessions: DataFrame) -> DataFrame:
    """Distinct users per month of session start."""
    return (sessions.groupBy(month_str("session_start").alias("month"))
            .agg(F.countDistinct("user_id").alias("mau")).orderBy("month"))


def dau_series(sessions: DataFrame) -> DataFrame:
    """Distinct users per date of session start."""
    return (sessions.groupBy(F.to_date("session_start").alias("date"))
            .agg(F.countDistinct("user_id").alias("dau")).orderBy("date"))


def engagement_kpis(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row: users, users ever active, mean monthly and mean daily active users.

    Each figure is a scalar subquery over its own aggregate, so no join of
    global aggregates is needed.
    """
    spark = users.sparkSession
    total = users.agg(F.count("*")).scalar()
    ever = sessions.agg(F.countDistinct("user_id")).scalar()
    avg_mau = mau_series(sessions).agg(F.avg("mau")).scalar()
    avg_dau = dau_series(sessions).agg(F.avg("dau")).scalar()
    return spark.range(1).select(total.alias("total_users"), ever.alias("ever_active"),
                                 avg_mau.cast("double").alias("avg_mau"),
                                 avg_dau.cast("double").alias("avg_dau"))


def engagement_heatmap(sessions: DataFrame) -> DataFrame:
    """Sessions by weekday (Sunday first) and hour of start, with duration and activity totals."""
    s = dedup.sessions(sessions, "session_start", "duration_seconds", "streams_watched",
                       "gifts_sent")
    idx = (F.dayofweek("session_start") - 1).cast("int")
    g = s.groupBy(idx.alias("day_index"), F.hour("session_start").cast("int").alias("hour_of_day")) \
        .agg(F.count("*").alias("session_count"),
             F.sum("duration_seconds").alias("secs"), F.count("duration_seconds").alias("nsecs"),
             F.sum("streams_watched").alias("total_streams_watched"),
             F.sum("gifts_sent").alias("total_gifts_sent"))
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return g.select(
        F.element_at(names, F.col("day_index") + 1).alias("day_of_week"), "day_index",
        "hour_of_day", "session_count",
        ratio(whole("secs"), whole(F.col("nsecs") * 60), 1).alias("avg_duration_minutes"),
        "total_streams_watched", "total_gifts_sent",
    ).orderBy("day_index", "hour_of_day")


def heatmap_pivot(sessions: DataFrame) -> DataFrame:
    """Weekday-by-hour grid of session counts, Monday first, columns h0..h23."""
    s = dedup.sessions(sessions, "session_start")
    cells = s.select(F.weekday("session_start").alias("wd"),
                     F.hour("session_start").alias("hr"))
    grid = cells.groupBy("wd").pivot("hr", list(range(24))).count().fillna(0)
    names = F.array(*[F.lit(n) for n in DAY_ABBREV_MONDAY_FIRST])
    return grid.select(
        F.element_at(names, F.col("wd") + 1).alias("day"),
        *[F.col(str(h)).cast("long").alias(f"h{h}") for h in range(24)],
        "wd",
    ).orderBy("wd").drop("wd")


FUNNEL_STEPS = ("Registered", "Had Session", "Watched Stream", "Sent Gift", "Subscribed")


def funnel_counts(users: DataFrame, sessions: DataFrame, tx: DataFrame,
                  subs: DataFrame) -> DataFrame:
    """User counts for the five independent funnel steps, with their order.

    The five populations are tagged and unioned, then counted in one grouped
    aggregation (distinct ids per step; registered counts rows of users).
    """
    ids = (users.select(F.lit(1).alias("step_order"), F.col("user_id").alias("id"))
           .unionByName(sessions.select(F.lit(2).alias("step_order"), F.col("user_id").alias("id")))
           .unionByName(sessions.where(F.col("streams_watched") > 0)
                        .select(F.lit(3).alias("step_order"), F.col("user_id").alias("id")))
           .unionByName(tx.select(F.lit(4).alias("step_order"), F.col("sender_id").alias("id")))
           .unionByName(subs.select(F.lit(5).alias("step_order"), F.col("user_id").alias("id"))))
    counts = ids.groupBy("step_order").agg(F.count("*").alias("rows"),
                                           F.countDistinct("id").alias("ids"))
    steps = users.sparkSession.createDataFrame(
        [(i + 1, name) for i, name in enumerate(FUNNEL_STEPS)], "step_order int, step string")
    return (steps.join(counts, "step_order", "left")
            .select("step", F.col("step_order").cast("int").alias("step_order"),
                    F.coalesce(F.when(F.col("step_order") == 1, F.col("rows"))
                               .otherwise(F.col("ids")), F.lit(0)).cast("long").alias("users"))
            .orderBy("step_order"))


def funnel_conversion(users: DataFrame, sessions: DataFrame, tx: DataFrame,
                      subs: DataFrame) -> DataFrame:
    """Funnel steps with the share of registered users and of the previous step."""
    c = funnel_counts(users, sessions, tx, subs)
    # Five rows: the ordered window is tiny.
    w = Window.orderBy("step_order")
    first = F.first("users").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    prev = F.lag("users").over(w)
    is_first = F.col("step_order") == 1
    return c.select(
        "step", "users",
        F.when(is_first, F.lit(100.0))
        .otherwise(ratio(whole("users"), whole(first), 1, scale=100)).alias("pct_of_registered"),
        F.when(is_first, F.lit(100.0))
        .otherwise(ratio(whole("users"), whole(prev), 1, scale=100)).alias("pct_of_previous"),
        "step_order",
    ).orderBy("step_order").drop("step_order")


def ordered_funnel(users: DataFrame, sessions: DataFrame, tx: DataFrame, subs: DataFrame,
                   days: int = 30) -> DataFrame:
    """Per registration month: users who took the funnel's steps in order within ``days`` of registering.

    Facts are first reduced to one row per user and day, which loses nothing here: a gift
    follows a session on its day if the day's last gift does, and a subscription only has a
    date.  A user's steps are then found in at most ``days`` small rows.
    """
    def daily(facts: DataFrame, user: str, at: str, **found) -> DataFrame:
        return (facts.groupBy(F.col(user).alias("user_id"), F.to_date(at).alias("day"))
                .agg(*[value.alias(name) for name, value in found.items()]))

    watched = F.when(F.col("streams_watched") > 0, F.col("session_start"))
    facts = (daily(sessions, "user_id", "session_start", session=F.lit(True), watched=F.min(watched))
             .unionByName(daily(tx, "sender_id", "sent_at", gift=F.max("sent_at")), allowMissingColumns=True)
             .unionByName(daily(subs, "user_id", "start_date", subscribed=F.lit(True)), allowMissingColumns=True))
    new = users.select("user_id", "registration_date").distinct()
    since = F.datediff("day", "registration_date")
    steps = (new.join(facts, "user_id", "left")
             .withColumn("fits", F.coalesce((since >= 0) & (since < days), F.lit(False)))
             .groupBy("user_id", "registration_date")
             .agg(F.coalesce(F.bool_or(F.col("fits") & F.col("session")), F.lit(False)).alias("session"),
                  F.min(F.when(F.col("fits"), F.col("watched"))).alias("watched"),
                  F.collect_list(F.when(F.col("fits") & F.col("gift").isNotNull(),
                                        F.struct("day", "gift"))).alias("gifts"),
                  F.max(F.when(F.col("fits") & F.col("subscribed"), F.col("day"))).alias("subscribed")))
    gift_day = F.array_min(F.transform(F.filter("gifts", lambda g: g["gift"] >= F.col("watched")),
                                       lambda g: g["day"]))
    steps = steps.withColumn("gift_day", gift_day)
    reached = (F.lit(True), F.col("session"), F.col("watched").isNotNull(), F.col("gift_day").isNotNull(),
               F.col("subscribed") >= F.col("gift_day"))
    counts = F.array(*[F.struct(F.lit(k).alias("step_order"), F.lit(name).alias("step"),
                                F.count_if(is_reached).alias("users"))
                       for k, (name, is_reached) in enumerate(zip(FUNNEL_STEPS, reached), start=1)])
    return (steps.groupBy(month_str("registration_date").alias("month"))
            .agg(F.count("*").alias("registered"), counts.alias("steps"))
            .select("month", "registered", F.inline("steps"))
            .select("month", "step_order", "step", "users",
                    ratio(whole("users"), whole("registered"), 1, scale=100).alias("pct_of_registered"))
            .orderBy("month", "step_order"))


def session_duration_histogram(sessions: DataFrame, max_seconds: int = 3600,
                               bins: int = 50) -> DataFrame:
    """Sessions shorter than ``max_seconds`` counted in ``bins`` equal duration bins (minutes)."""
    s = dedup.sessions(sessions, "duration_seconds").where(
        (F.col("duration_seconds") >= 0) & (F.col("duration_seconds") < max_seconds))
    b = F.floor(F.col("duration_seconds") * bins / max_seconds).cast("int")
    g = s.groupBy(b.alias("bin")).agg(F.count("*").alias("sessions"))

    def edge(k):
        return (k * max_seconds).cast("double") / (bins * 60.0)

    return g.select("bin", edge(F.col("bin")).alias("bin_start_min"),
                    edge(F.col("bin") + 1).alias("bin_end_min"), "sessions").orderBy("bin")


def platform_engagement(sessions: DataFrame) -> DataFrame:
    """Per normalised session platform: sessions, mean minutes and mean streams watched."""
    s = dedup.sessions(sessions, "platform", "duration_seconds", "streams_watched")
    g = s.groupBy(norm_enum("platform").alias("platform")).agg(
        F.count("*").alias("sessions"),
        F.sum("duration_seconds").alias("secs"), F.count("duration_seconds").alias("nsecs"),
        F.sum("streams_watched").alias("sw"), F.count("streams_watched").alias("nsw"))
    return g.select(
        "platform", "sessions",
        ratio(whole("secs"), whole(F.col("nsecs") * 60), 1).alias("avg_min"),
        ratio(whole("sw"), whole("nsw"), 1).alias("avg_streams"),
    ).orderBy(F.desc("sessions"), F.asc_nulls_first("platform"))


# Approximate figures for very large session tables

def approx_dau_series(sessions: DataFrame, rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Estimated distinct users per date of session start (HyperLogLog++).

    Each day keeps one fixed-size sketch, so the shuffle carries one sketch
    per (partition, day) whatever the number of users.  Days whose estimate
    could be under ``exact_below`` (a margin of ten standard errors) are
    recounted exactly from their own (user, day) pairs; those days are small
    by construction, so the recount is cheap and their figures exact.
    """
    day = F.to_date("session_start").alias("date")
    est = sessions.groupBy(day).agg(F.approx_count_distinct("user_id", rsd).alias("est"))
    limit = int(exact_below * (1 + 10 * rsd)) + 10
    small = est.where(F.col("est") < limit).select("date")
    exact = (sessions.select(day, "user_id").join(F.broadcast(small), "date")
             .distinct().groupBy("date").agg(F.count("*").alias("exact")))
    return (est.join(exact, "date", "left")
            .select("date", F.coalesce("exact", "est").cast("long").alias("dau_estimate"))
            .orderBy("date"))


SESSION_QUANTILES = (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9), ("p99", 0.99))


def approx_session_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per normalised platform: sessions with a duration and approximate duration percentiles.

    ``percentile_approx`` keeps a bounded quantile summary per platform and
    returns observed durations whose rank error is at most n / ``accuracy``.
    """
    s = dedup.sessions(sessions, "platform", "duration_seconds").where(
        F.col("duration_seconds").isNotNull())
    qs = F.percentile_approx("duration_seconds", [q for _, q in SESSION_QUANTILES], accuracy)
    g = s.groupBy(norm_enum("platform").alias("platform")).agg(
        F.count("*").alias("sessions"), qs.alias("_q"))
    return g.select("platform", "sessions",
                    *[F.col("_q")[i].cast("long").alias(name)
                      for i, (name, _) in enumerate(SESSION_QUANTILES)]).orderBy("platform")
