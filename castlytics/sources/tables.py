"""Reading the platform tables from a folder of Parquet datasets.

Each table lives at ``<folder>/<table>.parquet`` (a file or a directory of
part files).  Tables are read lazily, so Catalyst prunes columns and pushes
filters into the scan of each query.
"""

from __future__ import annotations

import os
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from castlytics.functions import dedup
from castlytics.sources.schema import SCHEMAS, TABLES


def table_path(folder: str, table: str) -> str:
    return os.path.join(folder, f"{table}.parquet")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one platform table, conformed to its declared schema."""
    from castlytics.sources.conform import conform_table

    return conform_table(spark.read.parquet(table_path(folder, table)), table)


class Tables:
    """Lazy accessor for the platform tables under one folder.

    ``Tables(spark, folder).gift_transactions`` reads that table on first use
    and caches the DataFrame object (not the data).  ``overrides`` maps a
    table name to another folder that holds a newer copy of it.  ``unique``
    names the tables known to hold one row per key (their first column), which
    the reports then need not reduce again.
    """

    def __init__(self, spark: SparkSession, folder: str,
                 overrides: dict[str, str] | None = None, unique: Collection[str] = ()):
        self.spark = spark
        self.folder = folder
        self.overrides = dict(overrides or {})
        self.unique = frozenset(unique)
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise KeyError(f"unknown platform table {table!r}")
        if table not in self._frames:
            folder = self.overrides.get(table, self.folder)
            df = read_table(self.spark, folder, table)
            self._frames[table] = (dedup.declare_unique(df, df.columns[0]) if table in self.unique
                                   else df)
        return self._frames[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        try:
            return self[table]
        except KeyError as exc:
            raise AttributeError(table) from exc

    def names(self) -> tuple[str, ...]:
        return TABLES


def register_views(tables: Tables) -> None:
    """Register every platform table as a temporary view under its name."""
    for name in TABLES:
        tables[name].createOrReplaceTempView(name)
