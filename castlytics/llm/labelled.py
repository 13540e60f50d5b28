"""Choosing labelled rows to learn from, and holding out the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the held-out fold: crc32 of the id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold,
                      F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label_col: str, rows: int,
                   keep: Column | None = None, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(text, label) for at most ``rows`` labelled documents, the first in an order by hash.

    The choice depends on the ids alone, so it is the same at every run.  Null
    labels and ids are left out.  The chosen ids, bounded by ``rows``, are broadcast.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    if keep is not None:
        known = known.where(keep)
    chosen = (known.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(rows))
    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "_id").select("text", "label"))
