"""The text jobs over a folder of tables, with their production parameters.

Each function takes a Spark session and the folder that holds ``documents``,
``pages``, ``labels``, ``benchmark`` and ``embeddings`` as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlytics.llm import (decontamination, exact_dedup, html_text, line_dedup, nearest_neighbours, packing,
                            personal_data, quality, simhash, toxicity, url_filter)
from castlytics.llm.labelled import held_out
from castlytics.sources.tables import table_path

# Documents from this score on are predicted good, or toxic.
GOOD_FROM = 0.7
TOXIC_FROM = 0.5

URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"),
             ("org/fr/", "allow")]


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability to be of good quality, with one labelled quarter held out."""
    docs, out = _read(spark, folder, "documents"), held_out("doc_id", 4, 2)
    model = quality.train_quality(docs, _read(spark, folder, "labels"), keep=~out)
    scored = docs.select("doc_id", out.alias("held_out"),
                         quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The detector learned from four fifths of the labelled documents."""
    return toxicity.train_toxicity(docs, labels, keep=~held_out("doc_id", 5, 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability to be toxic, with one labelled fifth held out."""
    docs = _read(spark, folder, "documents")
    model = toxicity_model(docs, _read(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"),
                         toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, wholly or in part, and where it stands."""
    return decontamination.find_leaks(_read(spark, folder, "documents"),
                                      _read(spark, folder, "benchmark"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies that it belongs to."""
    return simhash.find_near_copies(_read(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is blocked or allowed, and by which rule."""
    return url_filter.judge_urls(_read(spark, folder, "pages"), URL_RULES)


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages that stand earlier in the corpus."""
    return line_dedup.drop_repeated_lines(_read(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of personal data in each document, a digest of where it stands, and all spans."""
    found = personal_data.find_personal_data(
        _read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[f"personal.{c}" for c in ("n_email", "n_ip", "n_card", "n_phone")],
                        F.sha2("personal.entities", 256).alias("base_sha256"), "personal.spans")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document, or piece of one, in training sequences of 2,048 tokens."""
    return packing.pack_documents(_read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(_read(spark, folder, "pages"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which row of its text stays."""
    return exact_dedup.find_exact_copies(_read(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours.nearest_neighbours(_read(spark, folder, "embeddings"),
                                                 F.col("vec_id") % 100 == 0, k=10)
