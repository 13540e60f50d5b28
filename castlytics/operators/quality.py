"""Load checks: declared value rules, unique keys, references and row counts.

The declared constraints are not enforced by the storage, so each becomes a
counting job.  Every check scans each table once per rule family and
returns one row per rule, key or reference.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlytics.sources.schema import (ENUM_RULES, FOREIGN_KEYS, NULLABLE, RANGE_RULES, SCHEMAS, TABLES,
                                       UNIQUE_KEYS)


def rule_violation(table: str, column: str) -> Column | None:
    """A column that is true where ``table.column`` breaks its declared rule (NULL passes)."""
    for t, c, allowed in ENUM_RULES:
        if (t, c) == (table, column):
            return F.col(c).isNotNull() & ~F.col(c).isin(*allowed)
    for t, c, low, high, low_exclusive in RANGE_RULES:
        if (t, c) == (table, column):
            bad = F.lit(False)
            if low is not None:
                bad = bad | ((F.col(c) <= low) if low_exclusive else (F.col(c) < low))
            if high is not None:
                bad = bad | (F.col(c) > high)
            return F.col(c).isNotNull() & bad
    return None


def rules_by_table() -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for t, c, *_ in ENUM_RULES + RANGE_RULES:
        out.setdefault(t, []).append(c)
    return out


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_row_constraints(tables) -> DataFrame:
    """Rows breaking each declared enumeration or range rule; exact comparison."""
    frames = []
    for table, cols in rules_by_table().items():
        agg = tables[table].agg(*[F.count_if(rule_violation(table, c)).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        frames.append(agg.selectExpr(
            f"stack({len(cols)}, {stack}) as (column_name, violations)")
            .select(F.lit(table).alias("table_name"), "column_name",
                    F.col("violations").cast("long").alias("violations")))
    return _union(frames).orderBy("table_name", "column_name")


def required_columns(table: str) -> list[str]:
    """The columns of ``table`` that the declared schema requires to be filled."""
    return [c for c in SCHEMAS[table].names if c not in NULLABLE.get(table, ())]


def check_required_values(tables) -> DataFrame:
    """Rows in which a required column is null, for each of them; repeats count, blank text does not."""
    frames = []
    for table in TABLES:
        cols = required_columns(table)
        missing = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(missing.unpivot([], cols, "column_name", "violations")
                      .select(F.lit(table).alias("table_name"), "column_name", "violations"))
    return _union(frames).orderBy("table_name", "column_name")


def key_name(table: str, cols: tuple[str, ...]) -> str:
    return ",".join(f"{table}.{c}" for c in cols)


def check_unique_keys(tables) -> DataFrame:
    """Per declared key: values found on two or more rows, and the surplus rows they carry."""
    frames = []
    for table, cols in UNIQUE_KEYS:
        df = tables[table].select(*cols)
        for c in cols:
            df = df.where(F.col(c).isNotNull())
        per = df.groupBy(*cols).agg(F.count("*").alias("n")).where(F.col("n") > 1)
        frames.append(per.agg(
            F.count("*").alias("duplicated_values"),
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("surplus_rows"))
            .select(F.lit(key_name(table, cols)).alias("key_columns"), "duplicated_values",
                    "surplus_rows"))
    return _union(frames).orderBy("key_columns")


def check_foreign_keys(tables) -> DataFrame:
    """Per declared reference: child rows whose non-null value matches no parent row.

    Child rows are first counted per referenced value (combined map-side), so
    a value held by a large share of the rows, such as a lobby stream, reaches
    the anti join as one row per partition rather than as its raw rows.
    """
    frames = []
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        keys = tables[parent].select(F.col(pcol).alias(ccol)).where(F.col(ccol).isNotNull())
        per_value = (tables[child].where(F.col(ccol).isNotNull())
                     .groupBy(ccol).agg(F.count("*").alias("n")))
        orphans = per_value.join(keys, ccol, "left_anti")
        frames.append(orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long")
                                  .alias("orphan_rows")).select(
            F.lit(f"{child}.{ccol}").alias("child"), F.lit(f"{parent}.{pcol}").alias("parent"),
            "orphan_rows"))
    return _union(frames).orderBy("child")


def table_row_counts(tables) -> DataFrame:
    """Row count of each platform table, repeats included."""
    frames = [tables[t].agg(F.count("*").alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in TABLES]
    return _union(frames).orderBy("table_name")
