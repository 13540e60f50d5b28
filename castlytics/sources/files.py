"""Raw extracts in and out: JSON (arrays or JSON Lines), CSV extracts, Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castlytics.sources.schema import SCHEMAS

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
DATE_FORMAT = "yyyy-MM-dd"


def load_json_table(spark: SparkSession, path: str, table: str,
                    multi_line: bool = False) -> DataFrame:
    """Read one table's JSON with its declared schema.

    ``multi_line=True`` reads files that each hold one JSON array of records
    (such files cannot be split); the default reads JSON Lines, which split
    across tasks.  Malformed records fail the read.
    """
    return (spark.read.schema(SCHEMAS[table]).option("multiLine", multi_line)
            .option("mode", "FAILFAST").option("timestampNTZFormat", TIMESTAMP_FORMAT)
            .option("dateFormat", DATE_FORMAT).json(path))


def read_raw(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read a raw extract of ``table`` stored as Parquet, JSON Lines or JSON arrays."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt in ("json", "jsonl"):
        return load_json_table(spark, path, table)
    if fmt == "json_array":
        return load_json_table(spark, path, table, multi_line=True)
    raise ValueError(f"unknown source format {fmt!r}")


def write_json(df: DataFrame, path: str) -> None:
    """JSON Lines with every column present and NULL written as null; replaces ``path``.

    Times have a fraction of a second only where there is one.
    """
    plain = [F.col(c).cast("string").alias(c) if kind.startswith("timestamp") else F.col(c)
             for c, kind in df.dtypes]
    (df.select(*plain).write.mode("overwrite").option("ignoreNullFields", False)
     .option("dateFormat", DATE_FORMAT).option("encoding", "UTF-8").json(path))


def plain_number(c: str) -> Column:
    """A double in plain decimal notation, with one decimal place or as many as it needs."""
    digits = F.col(c).cast("decimal(38,10)").cast("string")
    return F.regexp_replace(digits, r"(\.\d+?)0+$", "$1").alias(c)


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """CSV with a header, quotes doubled inside quoted fields, NULL as an empty field.

    Text keeps its white space and line feeds, and no number is written with
    an exponent.  With ``single_file`` the rows go to one file in the frame's
    order, as BI tools expect; use it only for extracts whose size is bounded
    (a row per day or per category).  Otherwise a sorted frame is written by
    many tasks as part files whose name order is the row order.
    """
    plain = df.select(*[plain_number(c) if kind == "double" else F.col(c) for c, kind in df.dtypes])
    out = plain.coalesce(1) if single_file else plain
    (out.write.mode("overwrite").option("header", True).option("quote", '"')
     .option("escape", '"').option("nullValue", "").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("encoding", "UTF-8")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
     .option("dateFormat", DATE_FORMAT).csv(path))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("header", True).option("multiLine", True).option("quote", '"')
            .option("escape", '"').csv(path))
