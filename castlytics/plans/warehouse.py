"""Warehouse jobs: load, check, clean, recompute totals, export, refresh dashboards.

Each job reads platform tables from one folder and writes its stored output
under another, replacing earlier output, so a rerun (or a rerun after a
stop) leaves the same tables.  Each returns a small summary DataFrame.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from castlytics.functions import dedup
from castlytics.functions.exprs import norm_enum
from castlytics.operators import enrich, erasure, lapse, quality, reach, recommend
from castlytics.operators import engagement as eng
from castlytics.operators import experiments as ab
from castlytics.operators import revenue as rev
from castlytics.operators import streamers as st
from castlytics.plans import parallel, store
from castlytics.sources import files
from castlytics.sources.conform import conform_table
from castlytics.sources.schema import ENUM_COLUMNS, SCHEMAS, TABLES
from castlytics.sources.tables import Tables, register_views, table_path


def _counts(spark: SparkSession, rows: list[tuple[str, int]], name_col: str,
            count_col: str) -> DataFrame:
    return spark.createDataFrame(rows, f"{name_col} string, {count_col} long").orderBy(name_col)


# Load

def load_warehouse(spark: SparkSession, source: str, warehouse: str,
                   source_format: str = "parquet", load_time: datetime | None = None) -> DataFrame:
    """Conform the eleven raw tables to their declared schemas and store them.

    Extra columns are dropped, missing ones become NULL, and only a NULL
    ``users.created_at`` is set to ``load_time``.  No row is dropped or
    merged.

    Without ``load_time`` the time of the first load of this input is used:
    it is recorded, with a fingerprint of the input files, before any table
    is written, so a rerun on the same input (also after a stop part way)
    stores the same tables.
    """
    ext = "json" if source_format.startswith("json") else "parquet"
    if load_time is None:
        paths = [os.path.join(source, f"{t}.{ext}") for t in TABLES]
        load_time = _recorded_load_time(spark, os.path.join(warehouse, "_load"),
                                        store.input_fingerprint(spark, paths))

    def load(table: str) -> int:
        raw = files.read_raw(spark, os.path.join(source, f"{table}.{ext}"), table, source_format)
        df = conform_table(raw, table, F.lit(load_time).cast("timestamp_ntz"))
        return store.write_counted(df, warehouse, table)

    written = parallel.run_all({t: (lambda t=t: load(t)) for t in TABLES})
    return _counts(spark, list(written.items()), "table_name", "rows_written")


def _recorded_load_time(spark: SparkSession, marker: str, fingerprint: str) -> datetime:
    last = store.read_marker(spark, marker)
    if last and last.get("fingerprint") == fingerprint and last.get("load_time"):
        return datetime.fromisoformat(last["load_time"])
    now = datetime.now().replace(microsecond=0)
    store.write_marker(spark, marker, fingerprint=fingerprint, load_time=now.isoformat())
    return now


# Checks on stored tables

def check_row_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_row_constraints(Tables(spark, folder))


def check_required_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_required_values(Tables(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique_keys(Tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(Tables(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_row_counts(Tables(spark, folder))


# Clean

def normalised(df: DataFrame, table: str) -> DataFrame:
    """Trim and lower-case enumeration columns (gender to M, F, Other); empty becomes NULL."""
    cols = []
    for c in df.columns:
        if c not in ENUM_COLUMNS.get(table, ()):
            cols.append(F.col(c))
        elif c == "gender":
            g = norm_enum(c)
            cols.append(F.when(g == "m", "M").when(g == "f", "F").when(g == "other", "Other")
                        .otherwise(g).alias(c))
        else:
            cols.append(norm_enum(c).alias(c))
    return df.select(*cols)


def one_per_key(df: DataFrame, table: str) -> DataFrame:
    """One row per first-column value, chosen without regard to row order.

    Sessions prefer the closed row; assignments keep, per (experiment, user),
    the earliest assigned_at, then the smaller assignment_id.  Otherwise the
    smallest row wins, which for identical copies is any of them.
    """
    cols = df.columns
    key = cols[0]
    if table == "ab_assignments":
        best = F.min(F.struct("assigned_at", "assignment_id", *[c for c in cols if c not in (
            "assigned_at", "assignment_id")])).alias("_r")
        df = df.groupBy("experiment_id", "user_id").agg(best).select(
            *[F.col(f"_r.{c}").alias(c) for c in cols if c not in ("experiment_id", "user_id")],
            "experiment_id", "user_id").select(*cols)
    if table == "user_sessions":
        best = F.max(dedup.session_preference()).alias("_r")
    else:
        best = F.min(F.struct(*[F.col(c) for c in cols[1:]])).alias("_r")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_r.{c}").alias(c) for c in cols[1:]])


def broken_rule(table: str) -> Column:
    """Name of the first declared rule the row breaks, or NULL."""
    out = F.lit(None).cast("string")
    for c in reversed(quality.rules_by_table().get(table, [])):
        out = F.when(quality.rule_violation(table, c), F.lit(f"{table}.{c}")).otherwise(out)
    return out


def clean_warehouse(spark: SparkSession, warehouse: str, clean: str) -> DataFrame:
    """Cleaned copies of all tables and a quarantine of rows that still break a rule."""
    t = Tables(spark, warehouse)
    quarantine, staging = (os.path.join(clean, d) for d in ("_quarantine", "_staging"))

    def clean_one(table: str) -> tuple[str, int, int, int]:
        df = t[table]
        rows_in = df.count()
        one = one_per_key(normalised(df, table), table).withColumn("broken_rule",
                                                                   broken_rule(table))
        # Both outputs come from one deduplicating shuffle, staged on shared storage.
        one = spark.read.schema(one.schema).parquet(store.write_table(one, staging, table))
        good = store.write_counted(one.where(F.col("broken_rule").isNull()).drop("broken_rule"),
                                   clean, table)
        bad = store.write_counted(one.where(F.col("broken_rule").isNotNull()), quarantine, table)
        store.replace_with_nothing(spark, one.schema, staging, table)
        return table, rows_in, good, bad

    rows = parallel.run_all({tb: (lambda tb=tb: clean_one(tb)) for tb in TABLES})
    return spark.createDataFrame(
        list(rows.values()), "table_name string, rows_in long, rows_out long, rows_quarantined long"
    ).orderBy("table_name")


# Recomputed totals

def refresh_dimension_totals(spark: SparkSession, folder: str, out_dir: str,
                             unique: Collection[str] = ()) -> DataFrame:
    """Store streams, streamers and users with recomputed totals, tiers and flags."""
    t = Tables(spark, folder, unique=unique)
    plans = enrich.refresh_plans(t.users, t.streamers, t.streams, t.gift_transactions)

    def rewrite(table: str) -> tuple[str, int, int]:
        old, new_cols, changed = plans[table]
        seen = Observation()
        out = (old.withColumn("_changed", changed)
               .observe(seen, F.count(F.lit(1)).alias("rows"),
                        F.count_if(F.col("_changed")).alias("changed"))
               .select(*new_cols))
        store.write_table(out, out_dir, table)
        return table, int(seen.get["rows"]), int(seen.get["changed"])

    rows = parallel.run_all({tb: (lambda tb=tb: rewrite(tb)) for tb in plans})
    return spark.createDataFrame(
        list(rows.values()), "table_name string, rows_written long, rows_changed long"
    ).orderBy("table_name")


# Exports

def export_json(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Every table as JSON Lines with explicit nulls, replacing earlier output."""
    t = Tables(spark, folder)

    def export(table: str) -> int:
        seen = Observation()
        files.write_json(t[table].observe(seen, F.count(F.lit(1)).alias("rows")),
                         os.path.join(out, table))
        return int(seen.get["rows"])

    written = parallel.run_all({tb: (lambda tb=tb: export(tb)) for tb in TABLES})
    return _counts(spark, list(written.items()), "table_name", "rows_written")


BI_EXTRACTS: dict[str, Callable[[Tables], DataFrame]] = {
    "daily_revenue_summary": lambda t: rev.daily_revenue_summary(t.gift_transactions),
    "streamer_scorecard": lambda t: st.streamer_scorecard(t.streamers, t.streams,
                                                          t.gift_transactions, t.subscriptions),
    "cohort_activity": lambda t: eng.cohort_activity(t.users, t.user_sessions),
    "funnel_counts": lambda t: eng.funnel_counts(t.users, t.user_sessions, t.gift_transactions,
                                                 t.subscriptions),
    "country_metrics": lambda t: rev.country_metrics(t.users, t.gift_transactions,
                                                     t.user_sessions),
    "churn_by_plan_month": lambda t: rev.churn_by_plan_month(t.subscriptions),
}


# Extracts with a row per streamer grow with the platform, so they are written
# as ordered part files (part-00000 first, each with its header) by many tasks
# rather than funnelled through one; the others have a row per day, month,
# country, plan or step and stay single files.
GROWING_EXTRACTS = frozenset({"streamer_scorecard"})


def export_bi_extracts(spark: SparkSession, folder: str, out: str,
                       overrides: dict[str, str] | None = None,
                       unique: Collection[str] = ()) -> DataFrame:
    """The six BI extracts as CSV files with headers, in each report's row order."""
    t = Tables(spark, folder, overrides, unique)

    def export(name: str) -> int:
        seen = Observation()
        files.write_csv(BI_EXTRACTS[name](t).observe(seen, F.count(F.lit(1)).alias("rows")),
                        os.path.join(out, name), single_file=name not in GROWING_EXTRACTS)
        return int(seen.get["rows"])

    written = parallel.run_all({n: (lambda n=n: export(n)) for n in BI_EXTRACTS})
    return _counts(spark, list(written.items()), "extract_name", "rows_written")


DEFAULT_SQL = """
SELECT s.category, COUNT(*) AS transactions, SUM(t.usd_value) AS revenue_usd
FROM (SELECT DISTINCT transaction_id, stream_id, usd_value FROM gift_transactions) t
JOIN streams s ON s.stream_id = t.stream_id
GROUP BY s.category
ORDER BY revenue_usd DESC, s.category
"""


def run_sql(spark: SparkSession, folder: str, query: str = DEFAULT_SQL,
            args: dict | None = None) -> DataFrame:
    """Run a Spark SQL statement over the eleven tables registered as views by name."""
    register_views(Tables(spark, folder))
    return spark.sql(query, args=args)


# Dashboards

DASHBOARD_FIGURES: dict[str, Callable[[Tables], DataFrame]] = {
    "revenue_kpis": lambda t: rev.revenue_kpis(t.gift_transactions, t.subscriptions),
    "daily_revenue_rolling_strict": lambda t: rev.daily_revenue_rolling_strict(t.gift_transactions),
    "gift_type_revenue": lambda t: rev.gift_type_revenue(t.gifts, t.gift_transactions),
    "revenue_by_country": lambda t: rev.revenue_by_country(t.gift_transactions, t.users),
    "top_gifters": lambda t: rev.top_gifters(t.users, t.gift_transactions),
    "streamer_categories": lambda t: st.streamer_categories(t.streamers),
    "streamer_leaderboard": lambda t: st.streamer_leaderboard(t.streamers, t.streams,
                                                              t.gift_transactions),
    "leaderboard_kpis": lambda t: st.leaderboard_kpis(t.streamers, t.streams, t.gift_transactions),
    "category_revenue_share": lambda t: st.category_revenue_share(t.streamers, t.streams,
                                                                  t.gift_transactions),
    "mau_series": lambda t: eng.mau_series(t.user_sessions),
    "dau_series": lambda t: eng.dau_series(t.user_sessions),
    "engagement_kpis": lambda t: eng.engagement_kpis(t.users, t.user_sessions),
    "session_duration_histogram": lambda t: eng.session_duration_histogram(t.user_sessions),
    "platform_engagement": lambda t: eng.platform_engagement(t.user_sessions),
    "funnel_counts": lambda t: eng.funnel_counts(t.users, t.user_sessions, t.gift_transactions,
                                                 t.subscriptions),
    "heatmap_pivot": lambda t: eng.heatmap_pivot(t.user_sessions),
    "experiment_catalog": lambda t: ab.experiment_catalog(t.ab_experiments),
    "ab_user_metric": lambda t: ab.ab_user_metric(t.ab_assignments, t.ab_events),
    "ab_student_t": lambda t: ab.ab_student_t(t.ab_experiments, t.ab_assignments, t.ab_events),
    "ab_cohens_d": lambda t: ab.ab_cohens_d(t.ab_experiments, t.ab_assignments, t.ab_events),
    "ab_mean_ci": lambda t: ab.ab_mean_ci(t.ab_experiments, t.ab_assignments, t.ab_events),
    "ab_histogram": lambda t: ab.ab_histogram(t.ab_experiments, t.ab_assignments, t.ab_events),
    "ab_conversion_summary": lambda t: ab.ab_conversion_summary(t.ab_experiments,
                                                                t.ab_assignments, t.ab_events),
    "ab_proportion_z": lambda t: ab.ab_proportion_z(t.ab_experiments, t.ab_assignments,
                                                    t.ab_events),
    "ab_wald_ci": lambda t: ab.ab_wald_ci(t.ab_experiments, t.ab_assignments, t.ab_events),
    "ab_lift": lambda t: ab.ab_lift(t.ab_experiments, t.ab_assignments, t.ab_events),
}


# What the figures read of tables in which rows can repeat, once per key.
DISTINCT_ROWS: dict[str, Callable[[Tables], DataFrame]] = {
    "gift_transactions": lambda t: dedup.transactions(
        t.gift_transactions, "sender_id", "receiver_id", "stream_id", "gift_id", "quantity",
        "usd_value", "sent_at"),
    "user_sessions": lambda t: dedup.sessions(t.user_sessions),
    "ab_assignments": lambda t: dedup.assignments(t.ab_assignments),
    "ab_events": lambda t: dedup.events(t.ab_events, "experiment_id", "user_id", "event_value"),
}


# Figures of active users count each user of a session id that rows share.
ALL_SESSION_ROWS = frozenset({"mau_series", "dau_series", "engagement_kpis", "funnel_counts"})


def figure_tables(spark: SparkSession, folder: str, distinct: str) -> Callable[[str], Tables]:
    """The tables that each figure reads, given the ``DISTINCT_ROWS`` stored under ``distinct``."""
    def without(*left_out: str) -> Tables:
        names = DISTINCT_ROWS.keys() - set(left_out)
        return Tables(spark, folder, dict.fromkeys(names, distinct), names)

    reduced, all_sessions = without(), without("user_sessions")
    return lambda figure: all_sessions if figure in ALL_SESSION_ROWS else reduced


def dashboard_refresh(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Store every dashboard figure, then publish them together.

    Copies are removed from each fact table once, and all figures read the
    stored result, which is emptied afterwards.  Readers follow the published
    pointer (``read_figure``); the run before stays until the next one.
    """
    run = store.next_run(store.current_run(spark, out))
    target = store.run_folder(out, run)
    raw, distinct = Tables(spark, folder), os.path.join(target, "_distinct")
    parallel.run_all({name: (lambda name=name, rows=rows: store.write_table(rows(raw), distinct, name))
                      for name, rows in DISTINCT_ROWS.items()})
    tables = figure_tables(spark, folder, distinct)
    written = parallel.run_all({
        name: (lambda name=name, build=build: store.write_counted(build(tables(name)), target, name))
        for name, build in DASHBOARD_FIGURES.items()})
    store.publish_run(spark, out, run)
    parallel.run_all({name: (lambda name=name: store.replace_with_nothing(spark, raw[name].schema, distinct, name))
                      for name in DISTINCT_ROWS})
    return _counts(spark, list(written.items()), "figure", "rows_written")


def read_figure(spark: SparkSession, out: str, figure: str) -> DataFrame:
    """The published copy of one dashboard figure."""
    run = store.current_run(spark, out)
    if run is None:
        raise FileNotFoundError(f"no dashboard run published under {out}")
    return spark.read.parquet(table_path(store.run_folder(out, run), figure))


# Experiment readout

def ab_readout(spark: SparkSession, folder: str, out: str,
               unique: Collection[str] = ()) -> DataFrame:
    """Store the experiment readout and each experiment's analysis kind; return the readout."""
    t = Tables(spark, folder, unique=unique)
    readout = ab.ab_readout(t.ab_experiments, t.ab_assignments, t.ab_events)
    store.write_table(readout, out, "ab_readout")
    kinds = ab.experiment_catalog(t.ab_experiments).select("experiment_id", "experiment_name",
                                                           "metric_kind")
    store.write_table(kinds, out, "analysis_kinds")
    return spark.read.parquet(table_path(out, "ab_readout")).orderBy("experiment_id")


# Statements

def streamer_monthly_statement(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Store every streamer's monthly income, replacing an earlier statement, and return it."""
    t = Tables(spark, folder)
    return spark.read.parquet(store.write_table(
        st.streamer_monthly_statement(t.streamers, t.streams, t.gift_transactions, t.subscriptions,
                                      t.chat_messages), out, "streamer_monthly_statement"))


# Reach

def update_reach(spark: SparkSession, streams: DataFrame, views: DataFrame, out: str) -> DataFrame:
    """Add views to the stored daily summaries of viewers and return these.

    ``views`` are those that are new; views added before may come again and change nothing.
    Only the summaries are read besides, never older views.
    """
    run, daily = store.current_run(spark, out), reach.daily_viewers(streams, views)
    if run:
        daily = daily.unionByName(spark.read.parquet(table_path(store.run_folder(out, run), "daily_viewers")))
    after = store.next_run(run)
    path = store.write_table(reach.combined(daily), store.run_folder(out, after), "daily_viewers")
    store.publish_run(spark, out, after)
    return spark.read.parquet(path)


def reach_over_any_period(spark: SparkSession, folder: str, out: str,
                          periods: Sequence[reach.Period] = reach.calendar_periods(2024, 2025)) -> DataFrame:
    """Distinct viewers of each streamer, and of all together, in each of ``periods``."""
    t = Tables(spark, folder)
    return reach.viewers_over(update_reach(spark, t.streams, t.stream_views, out), periods)


# Erasure

def erase_deleted_users(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Store the warehouse's four tables with personal data without that of deleted users.

    Replaces earlier output, of which nothing is kept.  The stored tables are read back: if a row or any
    value that should stay is missing, the job fails.  Returns what was erased per user.
    """
    names = ("users", "streamers", "streams", "chat_messages")

    def read(place: str) -> list[DataFrame]:
        return [Tables(spark, place)[name] for name in names]

    before = erasure.marked(*read(folder))

    def rewrite(name: str) -> None:
        store.write_table(erasure.erase(before[name], name, SCHEMAS[name].names), out, name)

    parallel.run_all({name: (lambda name=name: rewrite(name)) for name in names})
    after = erasure.marked(*read(out))
    sums = parallel.run_all({(name, side): (lambda name=name, rows=rows: erasure.fingerprint(rows[name], name).first())
                             for name in names for side, rows in (("before", before), ("after", after))})
    changed = [name for name in names if sums[name, "before"] != sums[name, "after"]]
    if changed:
        raise RuntimeError(f"erasing changed more than personal data in {', '.join(changed)}")
    return erasure.erasure_summary(*read(out)).orderBy("user_id")


# Predictions

def recommend_streamers(spark: SparkSession, folder: str, out: str,
                        as_of: datetime = recommend.AS_OF, k: int = 10) -> DataFrame:
    """Store ``k`` streamers for every viewer to watch next, with what they follow from; return them."""
    t = Tables(spark, folder)

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(store.write_table(df, out, name))

    history = stored(recommend.watch_history(t.streams, t.stream_views, as_of), "watch_history")
    streamers = stored(recommend.watched_streamers(history), "watched_streamers")
    return stored(recommend.recommend_streamers(history, streamers, k), "recommendations")


def user_lapse_risk(spark: SparkSession, folder: str, out: str, as_of: datetime = lapse.AS_OF,
                    days: int = 30) -> DataFrame:
    """Each user's probability to stay away for ``days``; what is known of them is stored."""
    t = Tables(spark, folder)
    known = lapse.activity(t.users, t.user_sessions, t.gift_transactions, t.chat_messages,
                           t.stream_views, as_of, days)
    return lapse.user_lapse_risk(spark.read.parquet(store.write_table(known, out, "activity")))


# Nightly run

NIGHTLY_STAGES = ("load_warehouse", "check_row_constraints", "check_unique_keys",
                  "check_foreign_keys", "clean_warehouse", "refresh_dimension_totals",
                  "export_bi_extracts", "ab_readout")


def nightly_refresh(spark: SparkSession, source: str, out: str,
                    source_format: str = "parquet") -> DataFrame:
    """Load, check, clean, recompute totals, export extracts and the readout, in order.

    Each stage stores its result under ``out/stages`` and then records a
    ledger entry with the input fingerprint; a rerun on the same input skips
    stages already recorded and resumes at the first unfinished one.  Cleaned
    tables hold one row per key, so the later stages do not remove copies again.
    """
    wh, clean, refreshed = (os.path.join(out, d) for d in ("warehouse", "clean", "refreshed"))
    results, ledger = os.path.join(out, "stages"), os.path.join(out, "_ledger")
    ext = "json" if source_format.startswith("json") else "parquet"
    fingerprint = store.input_fingerprint(
        spark, [os.path.join(source, f"{t}.{ext}") for t in TABLES])
    first = store.read_marker(spark, os.path.join(ledger, NIGHTLY_STAGES[0]))
    load_time = (datetime.fromisoformat(first["load_time"])
                 if first and first.get("fingerprint") == str(fingerprint) and first.get("load_time")
                 else datetime.now().replace(microsecond=0))
    overrides = {name: refreshed for name in enrich.REWRITTEN_COLUMNS}
    stages: dict[str, Callable[[], DataFrame]] = {
        "load_warehouse": lambda: load_warehouse(spark, source, wh, source_format, load_time),
        "check_row_constraints": lambda: check_row_constraints(spark, wh),
        "check_unique_keys": lambda: check_unique_keys(spark, wh),
        "check_foreign_keys": lambda: check_foreign_keys(spark, wh),
        "clean_warehouse": lambda: clean_warehouse(spark, wh, clean),
        "refresh_dimension_totals": lambda: refresh_dimension_totals(spark, clean, refreshed, TABLES),
        "export_bi_extracts": lambda: export_bi_extracts(spark, clean, os.path.join(out, "extracts"),
                                                         overrides, TABLES),
        "ab_readout": lambda: ab_readout(spark, clean, os.path.join(out, "readout"), TABLES),
    }
    rows = []
    resume = False
    for order, name in enumerate(NIGHTLY_STAGES, start=1):
        marker = store.read_marker(spark, os.path.join(ledger, name))
        done = (not resume and fingerprint is not None and marker is not None
                and marker.get("fingerprint") == str(fingerprint))
        if not done:
            resume = True
            n = store.write_counted(stages[name](), results, name)
            store.write_marker(spark, os.path.join(ledger, name), fingerprint=fingerprint,
                               rows_out=n, load_time=load_time.isoformat())
        else:
            n = int(marker["rows_out"])
        rows.append((name, order, n))
    return spark.createDataFrame(rows, "stage string, stage_order int, rows_out long") \
        .orderBy("stage_order")
