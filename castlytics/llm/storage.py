"""Intermediate tables of the text jobs, kept on storage that every executor shares."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlytics.session import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the session's shared folder and read back.

    What follows reads the files instead of computing ``df`` again, also after
    an executor is lost.  Every call writes to a new folder.
    """
    path = shared_dir(df.sparkSession, f"llm/{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_col: str, text_col: str) -> Column:
    """(id, text hash): tells rows apart that share an id, or have none, but not the text."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
