"""Stored tables and run bookkeeping on shared storage.

All state is written with Spark itself (Parquet or JSON datasets), so the
same code works on a local folder, HDFS or an object store.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from castlytics.sources.tables import table_path


def write_table(df: DataFrame, folder: str, table: str,
                partition_by: str | None = None) -> str:
    """Write ``df`` as ``<folder>/<table>.parquet``, replacing an earlier copy."""
    path = table_path(folder, table)
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return path


def write_counted(df: DataFrame, folder: str, table: str,
                  partition_by: str | None = None) -> int:
    """``write_table`` that also returns the number of rows written.

    The count is an observed metric of the write itself, gathered from the
    tasks that committed, so no second pass over the stored table is needed.
    """
    seen = Observation()
    write_table(df.observe(seen, F.count(F.lit(1)).alias("rows")), folder, table, partition_by)
    return int(seen.get["rows"])


def next_run(run: str | None) -> str:
    """The run after ``run``: outputs alternate between two folders.

    A run replaces the one before the published one, which readers may still be reading,
    so storage stays level however many runs there are.
    """
    return "b" if run == "a" else "a"


def replace_with_nothing(spark: SparkSession, schema: StructType, folder: str, table: str,
                         partition_by: str | None = None) -> None:
    """Leave an empty table where ``write_table`` stored one that a job no longer needs."""
    write_table(spark.createDataFrame([], schema), folder, table, partition_by)


def write_marker(spark: SparkSession, path: str, **fields) -> None:
    """A one-row JSON dataset recording ``fields``; replaces an earlier marker."""
    row = {k: (None if v is None else str(v)) for k, v in fields.items()}
    schema = ", ".join(f"`{k}` string" for k in row)
    spark.createDataFrame([tuple(row.values())], schema).coalesce(1) \
        .write.mode("overwrite").json(path)


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """The fields of a marker written by ``write_marker``, or None if there is none."""
    try:
        rows = spark.read.json(path).limit(1).collect()
    except Exception as exc:  # a missing marker folder
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) \
                or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    return rows[0].asDict() if rows else None


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """An order-independent fingerprint of the files under ``paths`` (path, size, mtime).

    One Spark job lists the files with the binary-file source, selecting
    only its metadata columns so no file content is read; a changed, added
    or removed input file changes the fingerprint.
    """
    listing = None
    for p in paths:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(p)
                 .select("path", "length", "modificationTime"))
        listing = files if listing is None else listing.unionByName(files)
    row = listing.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64(
        "path", "length", F.col("modificationTime").cast("string"))).alias("h")).first()
    return f"{row['n']}:{row['h']}"


def current_run(spark: SparkSession, folder: str) -> str | None:
    m = read_marker(spark, os.path.join(folder, "_current"))
    return None if m is None else m["run_id"]


def publish_run(spark: SparkSession, folder: str, run_id: str) -> None:
    """Point readers of ``folder`` at the tables written under ``run=<run_id>``."""
    write_marker(spark, os.path.join(folder, "_current"), run_id=run_id)


def run_folder(folder: str, run_id: str) -> str:
    return os.path.join(folder, f"run={run_id}")
