"""Each report as a job over a folder of platform tables.

Every function takes a Spark session and the folder holding the platform
tables (``<folder>/<table>.parquet``) and returns the report as a lazy
DataFrame, with the operator's default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castlytics.operators import audience, chat
from castlytics.operators import engagement as eng
from castlytics.operators import enrich, sampling
from castlytics.operators import experiments as ab
from castlytics.operators import revenue as rev
from castlytics.operators import streamers as st
from castlytics.sources.tables import Tables


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# Revenue and subscriptions

def daily_revenue_rolling(spark: SparkSession, folder: str, **options) -> DataFrame:
    return rev.daily_revenue_rolling(_t(spark, folder).gift_transactions, **options)


def daily_revenue_rolling_strict(spark: SparkSession, folder: str, **options) -> DataFrame:
    return rev.daily_revenue_rolling_strict(_t(spark, folder).gift_transactions, **options)


def daily_revenue_summary(spark: SparkSession, folder: str, **options) -> DataFrame:
    return rev.daily_revenue_summary(_t(spark, folder).gift_transactions, **options)


def revenue_kpis(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return rev.revenue_kpis(t.gift_transactions, t.subscriptions, **options)


def gift_pareto(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return rev.gift_pareto(t.gifts, t.gift_transactions, **options)


def gift_type_revenue(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return rev.gift_type_revenue(t.gifts, t.gift_transactions, **options)


def revenue_by_country(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return rev.revenue_by_country(t.gift_transactions, t.users, **options)


def whales(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return rev.whales(t.users, t.gift_transactions, **options)


def top_gifters(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return rev.top_gifters(t.users, t.gift_transactions, **options)


def country_breakdown(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return rev.country_breakdown(t.users, t.gift_transactions, t.user_sessions, **options)


def country_breakdown_as_written(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return rev.country_breakdown(t.users, t.gift_transactions, t.user_sessions, as_written=True, **options)


def country_metrics(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return rev.country_metrics(t.users, t.gift_transactions, t.user_sessions, **options)


def churn_by_plan(spark: SparkSession, folder: str, **options) -> DataFrame:
    return rev.churn_by_plan(_t(spark, folder).subscriptions, **options)


def churn_by_plan_month(spark: SparkSession, folder: str) -> DataFrame:
    return rev.churn_by_plan_month(_t(spark, folder).subscriptions)


def subscription_survival(spark: SparkSession, folder: str, **options) -> DataFrame:
    return rev.subscription_survival(_t(spark, folder).subscriptions, **options)


# Streamers

def top_streamers(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return st.top_streamers(t.streamers, t.gift_transactions, t.subscriptions, **options)


def monthly_category_rank(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return st.monthly_category_rank(t.gift_transactions, t.streams, t.streamers, **options)


def streamer_performance(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return st.streamer_performance(t.streamers, t.streams, t.gift_transactions, **options)


def streamer_cumulative_revenue(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return st.streamer_cumulative_revenue(t.gift_transactions, t.streamers, **options)


def superchat_ranking(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return st.superchat_ranking(t.chat_messages, t.streams, t.streamers, **options)


def superchat_daily_revenue(spark: SparkSession, folder: str, **options) -> DataFrame:
    return st.superchat_daily_revenue(_t(spark, folder).chat_messages, **options)


def streamer_scorecard(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return st.streamer_scorecard(t.streamers, t.streams, t.gift_transactions, t.subscriptions, **options)


def streamer_categories(spark: SparkSession, folder: str, **options) -> DataFrame:
    return st.streamer_categories(_t(spark, folder).streamers, **options)


def streamer_leaderboard(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return st.streamer_leaderboard(t.streamers, t.streams, t.gift_transactions, **options)


def leaderboard_kpis(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return st.leaderboard_kpis(t.streamers, t.streams, t.gift_transactions, **options)


def category_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return st.category_revenue_share(t.streamers, t.streams, t.gift_transactions)


# Engagement

def cohort_retention(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return eng.cohort_retention(t.users, t.user_sessions, **options)


def cohort_activity(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return eng.cohort_activity(t.users, t.user_sessions, **options)


def active_users(spark: SparkSession, folder: str, **options) -> DataFrame:
    return eng.active_users(_t(spark, folder).user_sessions, **options)


def mau_series(spark: SparkSession, folder: str, **options) -> DataFrame:
    return eng.mau_series(_t(spark, folder).user_sessions, **options)


def dau_series(spark: SparkSession, folder: str, **options) -> DataFrame:
    return eng.dau_series(_t(spark, folder).user_sessions, **options)


def approx_dau_series(spark: SparkSession, folder: str, **options) -> DataFrame:
    return eng.approx_dau_series(_t(spark, folder).user_sessions, **options)


def approx_session_quantiles(spark: SparkSession, folder: str, **options) -> DataFrame:
    return eng.approx_session_quantiles(_t(spark, folder).user_sessions, **options)


def engagement_kpis(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return eng.engagement_kpis(t.users, t.user_sessions, **options)


def engagement_heatmap(spark: SparkSession, folder: str, **options) -> DataFrame:
    return eng.engagement_heatmap(_t(spark, folder).user_sessions, **options)


def heatmap_pivot(spark: SparkSession, folder: str, **options) -> DataFrame:
    return eng.heatmap_pivot(_t(spark, folder).user_sessions, **options)


def funnel_counts(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return eng.funnel_counts(t.users, t.user_sessions, t.gift_transactions, t.subscriptions, **options)


def funnel_conversion(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return eng.funnel_conversion(t.users, t.user_sessions, t.gift_transactions, t.subscriptions, **options)


def session_duration_histogram(spark: SparkSession, folder: str, **options) -> DataFrame:
    return eng.session_duration_histogram(_t(spark, folder).user_sessions, **options)


def platform_engagement(spark: SparkSession, folder: str) -> DataFrame:
    return eng.platform_engagement(_t(spark, folder).user_sessions)


# Audience

def broadcast_audience(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return audience.broadcast_audience(t.streams, t.stream_views)


def broadcast_retention(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return audience.broadcast_retention(t.streams, t.stream_views, **options)


def streamer_watch_time(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return audience.streamer_watch_time(t.streams, t.stream_views)


# Experiments

def experiment_catalog(spark: SparkSession, folder: str, **options) -> DataFrame:
    return ab.experiment_catalog(_t(spark, folder).ab_experiments, **options)


def ab_user_metric(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return ab.ab_user_metric(t.ab_assignments, t.ab_events, **options)


def _ab(name: str):
    op = getattr(ab, name)

    def job(spark: SparkSession, folder: str) -> DataFrame:
        t = _t(spark, folder)
        return op(t.ab_experiments, t.ab_assignments, t.ab_events)

    job.__name__ = name
    job.__qualname__ = name
    job.__doc__ = f"``{name}`` over the experiment tables under ``folder``."
    return job


ab_continuous_summary = _ab("ab_continuous_summary")
ab_conversion_summary = _ab("ab_conversion_summary")
ab_descriptives = _ab("ab_descriptives")
ab_welch_t = _ab("ab_welch_t")
ab_student_t = _ab("ab_student_t")
ab_mann_whitney = _ab("ab_mann_whitney")
ab_mean_ci = _ab("ab_mean_ci")
ab_cohens_d = _ab("ab_cohens_d")
ab_lift = _ab("ab_lift")
ab_proportion_z = _ab("ab_proportion_z")
ab_contingency = _ab("ab_contingency")
ab_chi_squared = _ab("ab_chi_squared")
ab_wilson_ci = _ab("ab_wilson_ci")
ab_wald_ci = _ab("ab_wald_ci")
ab_cohens_h = _ab("ab_cohens_h")
ab_power = _ab("ab_power")
ab_histogram = _ab("ab_histogram")
ab_box_stats = _ab("ab_box_stats")


# Enrichment and stored totals

def streamer_tiers(spark: SparkSession, folder: str, **options) -> DataFrame:
    return enrich.streamer_tiers(_t(spark, folder).streamers, **options)


def flag_streamers(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return enrich.flag_streamers(t.users, t.streamers, **options)


def enrich_streamers(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return enrich.enrich_streamers(t.streamers, t.users, **options)


def price_transactions(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return enrich.price_transactions(t.gift_transactions, t.gifts, t.streams, **options)


def transaction_audit(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return enrich.transaction_audit(t.gift_transactions, t.gifts, t.streams, **options)


def stream_gift_totals(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return enrich.stream_gift_totals(t.streams, t.gift_transactions, **options)


def streamer_earnings(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return enrich.streamer_earnings(t.streamers, t.gift_transactions)


def experiment_health(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return ab.experiment_health(t.ab_experiments, t.ab_assignments, t.ab_events)


# Around each gift, and in the chat

def chat_phrases(spark: SparkSession, folder: str, **options) -> DataFrame:
    return chat.chat_phrases(_t(spark, folder).chat_messages, **options)


def gifts_while_watching(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return audience.gifts_while_watching(t.gift_transactions, t.streams, t.stream_views)


def gift_triggers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return audience.gift_triggers(t.gift_transactions, t.chat_messages)


# Combined dimensions and ordered steps

def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return rev.revenue_cube(t.gift_transactions, t.users, t.streamers)


def ordered_funnel(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return eng.ordered_funnel(t.users, t.user_sessions, t.gift_transactions, t.subscriptions, **options)


# Sampling and assignment

def sample_users_exact(spark: SparkSession, folder: str, **options) -> DataFrame:
    return sampling.sample_users_exact(_t(spark, folder).users, **options)


def sample_streamers_weighted(spark: SparkSession, folder: str, **options) -> DataFrame:
    return sampling.sample_streamers_weighted(_t(spark, folder).streamers, **options)


def assign_variants(spark: SparkSession, folder: str, **options) -> DataFrame:
    t = _t(spark, folder)
    return sampling.assign_variants(t.users, t.ab_experiments, **options)
