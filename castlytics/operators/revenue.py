"""Gift and subscription revenue reports.

Every report first reduces gift transactions to one row per transaction_id
and, where a join follows, aggregates to the join key before joining, so hot
senders, streams or days never travel through a join as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castlytics.functions import dedup
from castlytics.functions.exprs import money, month_str, ratio, round_money, trim_lower, whole


def daily_revenue(tx: DataFrame) -> DataFrame:
    """(day, exact dollar sum) over distinct transactions; the shared daily reduction."""
    t = dedup.transactions(tx, "sent_at", "usd_value")
    return t.groupBy(F.to_date("sent_at").alias("day")).agg(F.sum("usd_value").alias("usd"))


def daily_revenue_rolling(tx: DataFrame, rows: int = 7) -> DataFrame:
    """Daily dollars with the mean of the rounded daily values over this and the previous
    ``rows - 1`` revenue days (rows, not calendar days; short windows average what exists)."""
    daily = daily_revenue(tx).select(F.col("day").alias("revenue_date"),
                                     F.round("usd", 2).alias("rev"))
    # One row per revenue day: the ordered window sees a few hundred rows per year.
    w = Window.orderBy("revenue_date").rowsBetween(-(rows - 1), 0)
    return daily.select(
        "revenue_date",
        F.col("rev").cast("double").alias("daily_revenue_usd"),
        ratio(money(F.sum("rev").over(w)), whole(F.count("rev").over(w)), 2).alias("rolling_7d_avg"),
    ).orderBy("revenue_date")


def daily_revenue_rolling_strict(tx: DataFrame, rows: int = 7) -> DataFrame:
    """Daily dollars with an unrounded ``rows``-row mean, NULL until ``rows`` values exist."""
    daily = daily_revenue(tx).select(F.col("day").alias("date"), F.round("usd", 2).alias("rev"))
    w = Window.orderBy("date").rowsBetween(-(rows - 1), 0)
    full = F.count("rev").over(w) == rows
    return daily.select(
        "date",
        F.col("rev").cast("double").alias("revenue"),
        F.when(full, F.sum("rev").over(w).cast("double") / rows).alias("rolling_7d"),
    ).orderBy("date")


def daily_revenue_summary(tx: DataFrame) -> DataFrame:
    """Per day: transactions, gifts sent, dollars, distinct senders and receivers."""
    t = dedup.transactions(tx, "sent_at", "quantity", "usd_value", "sender_id", "receiver_id")
    return (t.groupBy(F.to_date("sent_at").alias("date"))
            .agg(F.count("*").alias("num_transactions"),
                 F.sum("quantity").alias("total_gifts_sent"),
                 round_money(F.sum("usd_value")).alias("revenue_usd"),
                 F.countDistinct("sender_id").alias("unique_senders"),
                 F.countDistinct("receiver_id").alias("unique_receivers"))
            .orderBy("date"))


def revenue_kpis(tx: DataFrame, subs: DataFrame) -> DataFrame:
    """One row of headline revenue figures.

    Gift and subscription facts are tagged and unioned, so a single
    aggregation produces the row without joining two global aggregates.
    """
    t = dedup.transactions(tx, "sender_id", "usd_value").select(
        F.lit(1).alias("src"), F.col("sender_id").alias("who"), F.col("usd_value").alias("amount"))
    s = subs.select(F.lit(2).alias("src"), F.col("user_id").alias("who"),
                    F.col("price_usd").alias("amount"))
    is_gift, is_sub = F.col("src") == 1, F.col("src") == 2
    both = t.unionByName(s).agg(
        F.sum(F.when(is_gift, F.col("amount"))).alias("gift_usd"),
        F.countDistinct(F.when(is_gift, F.col("who"))).alias("unique_gifters"),
        F.count_if(is_gift).alias("total_transactions"),
        F.sum(F.when(is_sub, F.col("amount"))).alias("sub_usd"),
        F.countDistinct(F.when(is_sub, F.col("who"))).alias("subscribers"))
    return both.select(
        round_money("gift_usd").alias("total_revenue"),
        "unique_gifters",
        ratio(money("gift_usd"), whole("unique_gifters"), 2).alias("arpu"),
        "total_transactions",
        round_money("sub_usd").alias("sub_revenue"),
        "subscribers")


def gift_totals(tx: DataFrame) -> DataFrame:
    """Per gift_id: transactions, quantity and exact dollars over distinct transactions."""
    t = dedup.transactions(tx, "gift_id", "quantity", "usd_value")
    return t.groupBy("gift_id").agg(F.count("*").alias("times_sent"),
                                    F.sum("quantity").alias("total_quantity"),
                                    F.sum("usd_value").alias("usd"))


def gift_pareto(gifts: DataFrame, tx: DataFrame) -> DataFrame:
    """Revenue per catalogue gift with its share and the cumulative share in revenue order."""
    per_gift = gift_totals(tx).join(
        gifts.select("gift_id", "gift_name", "coin_cost", "category"), "gift_id")
    # One row per catalogue gift: whole-result windows stay tiny.
    total = F.sum("usd").over(Window.partitionBy())
    running = F.sum("usd").over(
        Window.orderBy(F.desc("usd"), F.asc("gift_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_gift.select(
        "gift_id", "gift_name", "coin_cost", "category", "times_sent", "total_quantity",
        round_money("usd").alias("total_revenue_usd"),
        ratio(money("usd"), money(total), 2, scale=100).alias("pct_of_total_revenue"),
        ratio(money(running), money(total), 2, scale=100).alias("cumulative_pct"),
    ).orderBy(F.desc("total_revenue_usd"), "gift_id")


def gift_type_revenue(gifts: DataFrame, tx: DataFrame) -> DataFrame:
    """Treemap levels: revenue per gift and per gift category."""
    per_gift = gift_totals(tx).join(
        gifts.select("gift_id", "gift_name", "coin_cost", "category"), "gift_id")
    gift_rows = per_gift.select(F.lit("gift").alias("level"), "category", "gift_name",
                                "coin_cost", round_money("usd").alias("revenue"))
    cat_rows = per_gift.groupBy("category").agg(round_money(F.sum("usd")).alias("revenue")).select(
        F.lit("category").alias("level"), "category", F.lit(None).cast("string").alias("gift_name"),
        F.lit(None).cast("long").alias("coin_cost"), "revenue")
    return gift_rows.unionByName(cat_rows).orderBy(F.desc("revenue"), "level", "category",
                                                   "gift_name")


def spend_per_sender(tx: DataFrame) -> DataFrame:
    """Per sender_id: exact dollars spent and transactions, over distinct transactions."""
    t = dedup.transactions(tx, "sender_id", "usd_value")
    return t.groupBy("sender_id").agg(F.sum("usd_value").alias("spend"),
                                      F.count("*").alias("n"))


def revenue_by_country(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Gift dollars by the sender's country (senders not in users left out)."""
    per_sender = spend_per_sender(tx)
    u = users.select(F.col("user_id").alias("sender_id"), "country")
    return (per_sender.join(u, "sender_id").groupBy("country")
            .agg(round_money(F.sum("spend")).alias("revenue"))
            .orderBy(F.desc("revenue"), F.asc_nulls_first("country")))


def whales(users: DataFrame, tx: DataFrame, multiple: int = 2, k: int = 50) -> DataFrame:
    """Top ``k`` users whose spend exceeds ``multiple`` times the mean spend per gifter.

    The mean is a scalar subquery over all senders; the comparison
    ``round(spend) * senders > multiple * total`` is done in exact decimals.
    """
    per_sender = spend_per_sender(tx)
    total = per_sender.agg(F.sum("spend")).scalar()
    senders = per_sender.agg(F.count("*")).scalar()
    big = per_sender.where(
        F.round("spend", 2) * senders.cast("decimal(20,0)") > total * F.lit(multiple))
    u = users.select(F.col("user_id").alias("sender_id"), "username", "country", "age")
    return (big.join(u, "sender_id")
            .orderBy(F.desc("spend"), F.asc("sender_id")).limit(k)
            .select(F.col("sender_id").alias("user_id"), "username", "country", "age",
                    round_money("spend").alias("total_spent_usd"),
                    F.col("n").alias("num_transactions"),
                    ratio(money("spend"), whole("n"), 2).alias("avg_per_transaction"))
            .orderBy(F.desc("total_spent_usd"), "user_id"))


def top_gifters(users: DataFrame, tx: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` users (by user_id) who spent the most on gifts."""
    u = users.select(F.col("user_id").alias("sender_id"), "username", "country", "age")
    return (spend_per_sender(tx).join(u, "sender_id")
            .select(F.col("sender_id").alias("user_id"), "username", "country", "age",
                    round_money("spend").alias("total_spent"), F.col("n").alias("num_gifts"))
            .orderBy(F.desc_nulls_last("total_spent"), "user_id").limit(k))


def _country_base(users: DataFrame, tx: DataFrame, sessions: DataFrame,
                  as_written: bool = False) -> DataFrame:
    """Per country: users, streamers, gift dollars, gifters, session seconds and count.

    Both facts are reduced to one row per user before the left joins, so each
    transaction and session counts exactly once.  ``as_written`` instead
    reproduces a join of both facts to the same user, done arithmetically on
    the per-user counts: a user's gift dollars count once per session of
    theirs, and each session once per gift of theirs (at least once each).
    """
    gifts = spend_per_sender(tx).select(F.col("sender_id").alias("user_id"), "spend",
                                        F.col("n").alias("n_gifts"))
    sess = (dedup.sessions(sessions, "user_id", "duration_seconds")
            .groupBy("user_id").agg(F.sum("duration_seconds").alias("secs"),
                                    F.count("duration_seconds").alias("nsecs"),
                                    F.count("*").alias("n_sessions")))
    per_user = (users.select("user_id", "country", "is_streamer")
                .join(gifts, "user_id", "left").join(sess, "user_id", "left"))
    spend, secs, nsecs = F.col("spend"), F.col("secs"), F.col("nsecs")
    if as_written:
        spend = spend * F.greatest(F.coalesce("n_sessions", F.lit(0)), F.lit(1))
        per_gift_rows = F.greatest(F.coalesce("n_gifts", F.lit(0)), F.lit(1))
        secs, nsecs = secs * per_gift_rows, nsecs * per_gift_rows
    return per_user.groupBy("country").agg(
        F.count("*").alias("total_users"),
        F.count_if(F.col("is_streamer") == 1).alias("num_streamers"),
        F.sum(spend).alias("usd"),
        F.count("n_gifts").alias("gift_senders"),
        F.sum(secs).alias("secs"),
        F.sum(nsecs).alias("nsecs"))


def country_breakdown(users: DataFrame, tx: DataFrame, sessions: DataFrame,
                      as_written: bool = False) -> DataFrame:
    """Per user country: users, streamers, gift revenue, gifters, ARPU and mean session minutes."""
    b = _country_base(users, tx, sessions, as_written)
    return b.select(
        "country", "total_users", "num_streamers",
        F.coalesce(round_money("usd"), F.lit(0.0)).alias("gift_revenue_usd"),
        "gift_senders",
        ratio(money(F.coalesce("usd", F.lit(0))), whole("gift_senders"), 2).alias("arpu_gifters"),
        ratio(whole("secs"), whole(F.col("nsecs") * 60), 1).alias("avg_session_minutes"),
    ).orderBy(F.desc("gift_revenue_usd"), F.asc_nulls_first("country"))


def country_metrics(users: DataFrame, tx: DataFrame, sessions: DataFrame,
                    as_written: bool = False) -> DataFrame:
    """Country extract with missing figures as zero."""
    b = _country_base(users, tx, sessions, as_written)
    return b.select(
        "country", "total_users", F.col("num_streamers").alias("streamers"),
        F.coalesce(round_money("usd"), F.lit(0.0)).alias("gift_revenue_usd"),
        "gift_senders",
        F.coalesce(ratio(whole("secs"), whole(F.col("nsecs") * 60), 1), F.lit(0.0))
        .alias("avg_session_min"),
    ).orderBy(F.desc("gift_revenue_usd"), F.asc_nulls_first("country"))


def _churn_aggs(total_name: str) -> list:
    return [
        F.count("*").alias(total_name),
        F.count_if(F.col("is_active") == 1).alias("still_active"),
        F.count_if(F.col("is_active") == 0).alias("churned"),
    ]


def churn_by_plan(subs: DataFrame) -> DataFrame:
    """Per plan: subscriptions, active, churned, churn rate, mean days to churn, revenue."""
    s = subs.select(trim_lower("plan").alias("plan"), "is_active", "price_usd",
                    F.datediff("cancelled_at", "start_date").alias("days"))
    g = s.groupBy("plan").agg(*_churn_aggs("total_subscriptions"),
                              F.sum("days").alias("days"), F.count("days").alias("ndays"),
                              F.sum("price_usd").alias("usd"))
    return g.select(
        "plan", "total_subscriptions", "still_active", "churned",
        ratio(whole("churned"), whole("total_subscriptions"), 1, scale=100).alias("churn_rate_pct"),
        ratio(whole("days"), whole("ndays"), 0).alias("avg_days_to_churn"),
        round_money("usd").alias("total_revenue_usd"),
    ).orderBy(F.desc("churn_rate_pct"), "plan")


def churn_by_plan_month(subs: DataFrame) -> DataFrame:
    """Per plan and start month: new, still active and churned subscriptions and revenue."""
    s = subs.select(trim_lower("plan").alias("plan"),
                    F.date_format("start_date", "yyyy-MM").alias("start_month"),
                    "is_active", "price_usd")
    g = s.groupBy("plan", "start_month").agg(*_churn_aggs("new_subscriptions"),
                                             F.sum("price_usd").alias("usd"))
    return g.select(
        "plan", "start_month", "new_subscriptions", "still_active", "churned",
        ratio(whole("churned"), whole("new_subscriptions"), 1, scale=100).alias("churn_rate_pct"),
        round_money("usd").alias("total_revenue_usd"),
    ).orderBy("start_month", "plan")


def subscription_survival(subs: DataFrame, as_of: str = "2025-12-31") -> DataFrame:
    """Per plan: the share of subscriptions still running after each number of days (Kaplan-Meier).

    A subscription still running at ``as_of`` counts as at risk up to its
    length so far.  Ended ones without a usable end date are left out.
    """
    last = F.lit(as_of).cast("date")
    ended = F.when(F.coalesce("is_active", F.lit(1)) == 0, F.coalesce("cancelled_at", "end_date"))
    known = (F.coalesce("is_active", F.lit(1)) != 0) | (ended >= F.col("start_date"))
    lengths = (subs.where((F.col("start_date") <= last) & known)
               .groupBy(trim_lower("plan").alias("plan"),
                        F.datediff(F.least(ended, last), "start_date").alias("day"))
               .agg(F.count("*").alias("n"), F.count_if(ended <= last).alias("churned")))
    # One row per plan and day of length from here on.
    longer = Window.partitionBy("plan").orderBy(F.desc("day"))
    shorter = Window.partitionBy("plan").orderBy("day")
    return (lengths.withColumn("at_risk", F.sum("n").over(longer))
            .withColumn("survival", F.product(1 - F.col("churned") / F.col("at_risk")).over(shorter))
            .where(F.col("churned") > 0)
            .select("plan", "day", "at_risk", "churned", "survival"))


def revenue_cube(tx: DataFrame, users: DataFrame, streamers: DataFrame) -> DataFrame:
    """Gift revenue and distinct senders by country, category and month, with every subtotal.

    ``by_country``, ``by_category`` and ``by_month`` say which columns a row is split by; the
    others are NULL.  Transactions are added up per sender, receiver and month first, so only
    those sums are joined and repeated for each of the eight groupings.
    """
    sums = (dedup.transactions(tx, "sender_id", "receiver_id", "usd_value", "sent_at")
            .groupBy("sender_id", "receiver_id", month_str("sent_at").alias("month"))
            .agg(F.sum("usd_value").alias("usd"), F.count("*").alias("n")))
    known = (sums.join(users.select(F.col("user_id").alias("sender_id"), "country"), "sender_id", "left")
             .join(streamers.select(F.col("streamer_id").alias("receiver_id"),
                                    trim_lower("category").alias("category")), "receiver_id", "left"))
    keys = ("country", "category", "month")
    return (known.cube(*keys)
            .agg(*[(F.grouping(k) == 0).alias(f"by_{k}") for k in keys],
                 F.coalesce(F.sum("usd"), F.lit(0)).cast("decimal(18,2)").alias("revenue_usd"),
                 F.sum("n").alias("transactions"), F.countDistinct("sender_id").alias("senders"))
            .select(*[f"by_{k}" for k in keys], *keys, "revenue_usd", "transactions", "senders"))
