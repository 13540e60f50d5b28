"""What each load of the warehouse changed, and every version of every row.

A full reload replaces the tables, and with them what they said before.  The history keeps
each distinct row once for each stretch of time in which it was valid: the rows of the
newest load in one of two alternating folders, and the rows that some load ended in a
partition of that load.  A load therefore costs about as much as reading it and the load
before, however long the history is.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from castlytics.plans import parallel, store
from castlytics.sources.schema import SCHEMAS
from castlytics.sources.tables import table_path
from castlytics.streaming.live import read_stored

CHANGES = "table_name string, row_id long, change string, changed_columns array<string>"
FROM, UNTIL = "valid_from", "valid_until"


def _versions_schema(table: str) -> StructType:
    return StructType(list(SCHEMAS[table].fields)).add(FROM, "date").add(UNTIL, "date")


def _last_load(spark: SparkSession, folder: str) -> tuple[str | None, dt.date | None]:
    marker = store.read_marker(spark, os.path.join(folder, "_current"))
    return (marker["run_id"], dt.date.fromisoformat(marker["loaded_on"])) if marker else (None, None)


def _newest(spark: SparkSession, folder: str, run: str | None, table: str) -> DataFrame:
    """The rows of the newest load, and those that it ended."""
    schema = _versions_schema(table)
    return (spark.createDataFrame([], schema) if run is None else
            spark.read.schema(schema).parquet(table_path(store.run_folder(folder, run), table)))


def compare_rows(before: DataFrame, after: DataFrame, loaded_on: dt.date) -> DataFrame:
    """Each distinct row of two loads with its dates, and whether it is in ``both``.

    Rows of ``before`` bring the date from which they are valid.  One shuffle, by the first
    column.  NULL equals NULL, and repeated rows count once.
    """
    columns, key = after.columns, after.columns[0]
    rows = before.select(*columns, FROM, F.lit(False).alias("is_new")).unionByName(
        after.select("*", F.lit(loaded_on).alias(FROM), F.lit(True).alias("is_new")))
    return (rows.repartition(key).groupBy(*columns)
            .agg(F.min(FROM).alias(FROM), F.when(~F.bool_or("is_new"), F.lit(loaded_on)).alias(UNTIL),
                 (F.bool_or("is_new") & F.bool_or(~F.col("is_new"))).alias("both")))


def changed_rows(versions: DataFrame, table: str, loaded_on: dt.date) -> DataFrame:
    """(table_name, row_id, change, changed_columns) of the load on ``loaded_on``.

    ``versions`` has the rows of that load and those that it ended.  Rows are matched by their first
    column; where different rows share its value in either load, the change is ``ambiguous``.
    """
    key, *others = SCHEMAS[table].names
    was, stays = F.col(FROM) < F.lit(loaded_on), F.col(UNTIL).isNull()

    def only(where: Column) -> Column:
        return F.max(F.when(where, F.struct(*others)))

    keys = (versions.groupBy(F.col(key).alias("row_id"))
            .agg(F.count_if(was).alias("before"), F.count_if(stays).alias("after"),
                 only(was & ~stays).alias("old"), only(~was & stays).alias("new"),
                 F.bool_or(was != stays).alias("differs")).where("differs"))
    change = (F.when((F.col("before") > 1) | (F.col("after") > 1), "ambiguous").when(F.col("before") == 0, "added")
              .when(F.col("after") == 0, "removed").otherwise("changed"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in others]))
    return keys.withColumn("change", change).select(
        F.lit(table).alias("table_name"), "row_id", "change",
        F.when(F.col("change") == "changed", differing).otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"))


def apply_load(spark: SparkSession, load: dict[str, DataFrame], history: str, loaded_on: dt.date) -> DataFrame:
    """Add a load, given as its tables by name, to the ``history`` folder; return what it changed.

    Loads come in order of their dates.  A load equal to the one before changes nothing,
    and one that was stopped part way can be applied again.
    """
    def apply(table: str) -> DataFrame:
        folder = os.path.join(history, table)
        run, last = _last_load(spark, folder)
        before = _newest(spark, folder, run, table).where(F.col(UNTIL).isNull())
        seen, after = Observation(), store.next_run(run)
        store.write_table(compare_rows(before, load[table].select(*SCHEMAS[table].names), loaded_on)
                          .observe(seen, F.count_if(~F.col("both")).alias("changes")).drop("both"),
                          store.run_folder(folder, after), table)
        if run and not seen.get["changes"]:
            return spark.createDataFrame([], CHANGES)
        if last is not None and loaded_on <= last:
            raise ValueError(f"{table}: a load of {last} is in the history, so {loaded_on} cannot follow")
        versions = _newest(spark, folder, after, table)
        (versions.where(F.col(UNTIL).isNotNull()).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(UNTIL).parquet(os.path.join(folder, "ended")))
        store.write_marker(spark, os.path.join(folder, "_current"), run_id=after, loaded_on=loaded_on)
        return changed_rows(versions, table, loaded_on)

    changes = spark.createDataFrame([], CHANGES)
    for found in parallel.run_all({t: (lambda t=t: apply(t)) for t in load}).values():
        changes = changes.unionByName(found)
    return changes


def row_versions(spark: SparkSession, history: str, table: str) -> DataFrame:
    """Every version of the table's rows, valid from ``valid_from`` until before ``valid_until`` (NULL: still)."""
    folder = os.path.join(history, table)
    newest = _newest(spark, folder, _last_load(spark, folder)[0], table).where(F.col(UNTIL).isNull())
    return newest.unionByName(read_stored(spark, os.path.join(folder, "ended"), _versions_schema(table)))


def read_load(spark: SparkSession, history: str, table: str, day: dt.date) -> DataFrame:
    """The distinct rows of the table as the last load until ``day`` had them."""
    valid = (F.col(FROM) <= F.lit(day)) & (F.col(UNTIL).isNull() | (F.col(UNTIL) > F.lit(day)))
    return row_versions(spark, history, table).where(valid).drop(FROM, UNTIL)
