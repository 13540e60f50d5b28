"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns what the next one works
on; ``run`` stores every stage's result on shared storage before it goes on.
The folder holds ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castlytics.llm import decontamination, line_dedup, packing, simhash, toxicity
from castlytics.llm.queries import TOXIC_FROM, toxicity_model
from castlytics.llm.storage import stored
from castlytics.sources.tables import table_path


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score as toxic go."""
    model = toxicity_model(docs, spark.read.parquet(table_path(folder, "labels")))
    return toxicity.drop_toxic(docs, model, threshold=TOXIC_FROM)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Later repeats of passages go from the texts; every document stays."""
    return line_dedup.drop_repeated_lines(docs).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return simhash.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with passages of the benchmark go."""
    return decontamination.drop_leaks(docs, spark.read.parquet(table_path(folder, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every remaining document in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [("toxicity", drop_toxic_documents), ("line dedup", drop_repeated_passages),
          ("near dedup", drop_near_copies), ("decontamination", drop_benchmark_leaks),
          ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the packing."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
