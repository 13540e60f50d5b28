"""Conforming a raw extract to the declared schema of its table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlytics.sources.schema import SCHEMAS


def conform_table(df: DataFrame, table: str, load_time: Column | None = None) -> DataFrame:
    """Project exactly the declared columns, in declared order and types.

    Extra columns are dropped and a missing column becomes NULL (not a
    default).  When ``load_time`` is given, a NULL ``users.created_at`` is set
    to it; that is the only defaulted column.
    """
    schema = SCHEMAS[table]
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            value = F.lit(None).cast(field.dataType)
        elif df.schema[src].dataType == field.dataType:
            value = F.col(src)
        else:
            value = F.col(src).cast(field.dataType)
        if table == "users" and field.name == "created_at" and load_time is not None:
            value = F.coalesce(value, load_time.cast(field.dataType))
        cols.append(value.alias(field.name))
    return df.select(*cols)
