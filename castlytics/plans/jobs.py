"""Stored-output jobs run against one folder of platform tables.

Each function takes a Spark session and the folder holding the raw platform
tables, like the reports, and writes its output under the session's shared
job folder (see ``castlytics.session.shared_dir``).  The output location is
keyed by the job and by the input folder, so two inputs never share stored
tables or streaming checkpoints, while a rerun on the same input replaces
(or, for streams, resumes) its own output.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession

from castlytics import __version__
from castlytics.operators import rings
from castlytics.plans import warehouse as wh
from castlytics.session import shared_dir
from castlytics.sources.tables import Tables
from castlytics.streaming import alerts, live, trending, visits


def job_dir(spark: SparkSession, job: str, folder: str) -> str:
    """The shared output folder of ``job`` for the input ``folder``.

    The package version is part of the key: a release that changes a job's
    stored layout or streaming state starts from fresh folders instead of
    resuming from state it cannot read.
    """
    place = folder if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", folder) else os.path.abspath(folder)
    key = f"{__version__}:{place}"
    tag = hashlib.sha1(key.encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark, "jobs"), f"{job}-{tag}")


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    out = os.path.join(job_dir(spark, "load_warehouse", folder), "warehouse")
    return wh.load_warehouse(spark, folder, out)


def check_row_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return wh.check_row_constraints(spark, folder)


def check_required_values(spark: SparkSession, folder: str) -> DataFrame:
    return wh.check_required_values(spark, folder)


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return wh.check_unique_keys(spark, folder)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return wh.check_foreign_keys(spark, folder)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return wh.table_row_counts(spark, folder)


def clean_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return wh.clean_warehouse(spark, folder,
                              os.path.join(job_dir(spark, "clean_warehouse", folder), "clean"))


def refresh_dimension_totals(spark: SparkSession, folder: str) -> DataFrame:
    return wh.refresh_dimension_totals(
        spark, folder, os.path.join(job_dir(spark, "refresh_dimension_totals", folder), "tables"))


def export_json(spark: SparkSession, folder: str) -> DataFrame:
    return wh.export_json(spark, folder,
                          os.path.join(job_dir(spark, "export_json", folder), "json"))


def export_bi_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return wh.export_bi_extracts(spark, folder,
                                 os.path.join(job_dir(spark, "export_bi_extracts", folder), "csv"))


def run_sql(spark: SparkSession, folder: str) -> DataFrame:
    return wh.run_sql(spark, folder)


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return wh.dashboard_refresh(spark, folder,
                                os.path.join(job_dir(spark, "dashboard_refresh", folder), "figures"))


def ab_readout(spark: SparkSession, folder: str) -> DataFrame:
    return wh.ab_readout(spark, folder,
                         os.path.join(job_dir(spark, "ab_readout", folder), "readout"))


def streamer_monthly_statement(spark: SparkSession, folder: str) -> DataFrame:
    return wh.streamer_monthly_statement(spark, folder,
                                         job_dir(spark, "streamer_monthly_statement", folder))


def reach_over_any_period(spark: SparkSession, folder: str) -> DataFrame:
    return wh.reach_over_any_period(spark, folder, job_dir(spark, "reach_over_any_period", folder))


def erase_deleted_users(spark: SparkSession, folder: str) -> DataFrame:
    return wh.erase_deleted_users(spark, folder, os.path.join(job_dir(spark, "erase_deleted_users", folder), "tables"))


def gift_rings(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rings.gift_rings(t.streamers, t.gift_transactions, job_dir(spark, "gift_rings", folder))


def recommend_streamers(spark: SparkSession, folder: str) -> DataFrame:
    return wh.recommend_streamers(spark, folder, job_dir(spark, "recommend_streamers", folder))


def user_lapse_risk(spark: SparkSession, folder: str) -> DataFrame:
    return wh.user_lapse_risk(spark, folder, job_dir(spark, "user_lapse_risk", folder))


def nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return wh.nightly_refresh(spark, folder, job_dir(spark, "nightly_refresh", folder))


# Streams over a table's files as they arrive: ``<folder>/<table>.parquet`` may be
# one file or a folder of part files; the trailing wildcard matches both.

def _source(folder: str, table: str) -> str:
    return os.path.join(folder, f"{table}.parquet*")


def live_stream_gift_totals(spark: SparkSession, folder: str) -> DataFrame:
    return live.live_stream_gift_totals(
        spark, _source(folder, "gift_transactions"),
        job_dir(spark, "live_stream_gift_totals", folder))


def live_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return live.live_daily_revenue(
        spark, _source(folder, "gift_transactions"), job_dir(spark, "live_daily_revenue", folder))


def live_superchat_totals(spark: SparkSession, folder: str) -> DataFrame:
    return live.live_superchat_totals(
        spark, _source(folder, "chat_messages"), job_dir(spark, "live_superchat_totals", folder))


def live_visits(spark: SparkSession, folder: str) -> DataFrame:
    return visits.live_visits(spark, _source(folder, "stream_views"), _source(folder, "chat_messages"),
                              job_dir(spark, "live_visits", folder))


def live_gift_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.live_gift_alerts(spark, _source(folder, "gift_transactions"),
                                   job_dir(spark, "live_gift_alerts", folder))


def live_trending_streams(spark: SparkSession, folder: str) -> DataFrame:
    return trending.live_trending_streams(spark, _source(folder, "gift_transactions"),
                                          job_dir(spark, "live_trending_streams", folder))


def upsert_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return live.upsert_user_sessions(
        spark, _source(folder, "user_sessions"), job_dir(spark, "upsert_user_sessions", folder))
