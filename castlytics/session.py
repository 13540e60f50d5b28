"""Spark session settings and shared storage locations."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (coalesces small shuffle
# partitions and splits skewed join partitions at run time), wall-clock
# times without zone, and the ANSI dialect.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "castlytics",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, name: str) -> str:
    """A folder for stored job output under the cluster's shared checkpoint folder.

    The folder named by ``castlytics.output.dir`` wins; otherwise the
    session's checkpoint folder (``spark.checkpoint.dir``) is used.  Only a
    local-mode session without either setting gets a fresh scratch folder of
    its own, which is also made its checkpoint folder.
    """
    base = spark.conf.get("castlytics.output.dir", None)
    if not base:
        # The configured folder, not the context's checkpoint folder under it (which
        # gets a fresh random name per application), so a restarted application finds
        # the output and progress records of the previous one.
        base = (spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
                or spark.sparkContext.getCheckpointDir())
        if base and base.startswith("file:"):
            base = base[len("file:"):]
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or castlytics.output.dir) to a shared folder")
        base = tempfile.mkdtemp(prefix="castlytics-")
        spark.sparkContext.setCheckpointDir(os.path.join(base, "checkpoints"))
        spark.conf.set("castlytics.output.dir", base)
    return os.path.join(base, name)
