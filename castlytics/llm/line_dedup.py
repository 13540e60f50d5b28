"""Removing passages that repeat, line by line, across and within documents.

A *run* is a stretch of whole lines with ``gram_words + window_words`` words or
more.  A line is deleted if it lies in a run that stands earlier too, in any
document or in its own, so one copy of every line remains.

Winnowing finds where to look.  A *gram* is a line and the lines after it up to
``gram_words`` words.  Of all grams that start within ``window_words`` words of a
line, the one with the smallest hash is selected.  A run therefore has the same
selected gram wherever it stands, and runs are only sought around selected
grams that occur more than once.  There a match is extended both ways in steps:
the shortest runs that start or end at each line are compared by hash, and
those that overlap make up the whole repeated passage.  Each is compared with its
first occurrence (smallest document id, then position), never with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from castlytics.functions.skew import join_split_hot
from castlytics.llm.storage import stored

GRAM_WORDS = 25
WINDOW_WORDS = 25


def _document_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart that share an id but not the text; orders by id first."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def line_table(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the hashes, word counts and places of its lines that hold words."""
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)
    marked = F.transform(lines, lambda line, at: F.struct(
        F.xxhash64(line).alias("hash"), F.regexp_count(line, F.lit(r"\S+")).alias("words"),
        at.alias("at")))
    return (docs.select(_document_key(id_col, text_col).alias("doc"), marked.alias("marked"))
            .dropDuplicates(["doc"])
            .select("doc", F.filter("marked", lambda x: x["words"] > 0).alias("lines")))


def select_fingerprints(lines: DataFrame, gram_words: int = GRAM_WORDS,
                        window_words: int = WINDOW_WORDS) -> DataFrame:
    """(doc, pos, gram): the winnowed grams of every document of ``line_table``."""
    each = lines.select("doc", F.posexplode("lines").alias("pos", "line"))
    before = (Window.partitionBy("doc").orderBy("pos")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = each.select("doc", "pos", F.col("line.hash").alias("hash"),
                         F.col("line.words").alias("words"),
                         F.coalesce(F.sum("line.words").over(before), F.lit(0)).alias("start"))
    reach = Window.partitionBy("doc").orderBy("start")
    gram = reach.rangeBetween(0, gram_words - 1)
    grams = placed.select(
        "doc", "pos", "start",
        F.when(F.sum("words").over(gram) >= gram_words,
               F.xxhash64(F.collect_list("hash").over(gram))).alias("gram"))
    chosen = F.min(F.when(F.col("gram").isNotNull(), F.struct("gram", "pos"))).over(
        reach.rangeBetween(0, window_words - 1))
    return (grams.select("doc", chosen.alias("chosen")).where("chosen is not null")
            .select("doc", "chosen.pos", "chosen.gram").distinct())


def _runs(lines: DataFrame, words: int) -> DataFrame:
    """(doc, first, last, run): the shortest runs of ``words`` words around selected grams.

    For every line there is one run that starts and one that ends with it.
    ``lines`` has the places of the grams as ``marks``; ``first`` and ``last`` are lines of the text.
    """
    each = lines.select("doc", "marks", F.posexplode("lines").alias("pos", "line"))
    upto = Window.partitionBy("doc").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    placed = (each.select("doc", "pos", "line.*", F.array_contains("marks", F.col("pos")).alias("marked"))
              .withColumn("end", F.sum("words").over(upto))
              .withColumn("start", F.col("end") - F.col("words")))

    def run(frame: WindowSpec) -> Column:
        return F.when((F.sum("words").over(frame) >= words) & F.max("marked").over(frame), F.struct(
            F.min("at").over(frame).alias("first"), F.max("at").over(frame).alias("last"),
            F.xxhash64(F.collect_list("hash").over(frame)).alias("run")))

    of_doc = Window.partitionBy("doc")
    both = placed.select("doc", run(of_doc.orderBy("start").rangeBetween(0, words - 1)).alias("ahead"),
                         run(of_doc.orderBy("end").rangeBetween(1 - words, 0)).alias("behind"))
    return (both.select("doc", F.explode(F.array("ahead", "behind")).alias("found"))
            .where("found is not null").select("doc", "found.*"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   gram_words: int = GRAM_WORDS, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(doc, deleted): for each document with later repeats, the places of the lines in them.

    Lines without words between repeated lines are among them.
    """
    lines = stored(line_table(docs, id_col, text_col), "lines")
    marks = stored(select_fingerprints(lines, gram_words, window_words), "line-fingerprints")
    repeated = marks.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    marked = join_split_hot(marks, repeated, "gram").groupBy("doc").agg(F.collect_set("pos").alias("marks"))

    runs = stored(_runs(lines.join(marked, "doc"), gram_words + window_words), "line-runs")
    place = F.struct("doc", "first")
    earliest = stored(runs.groupBy("run").agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
                      .where("earliest < latest").select("run", "earliest"), "line-earliest")
    return (join_split_hot(runs, earliest, "run").where(place > F.col("earliest"))
            .groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last"))))
                                .alias("deleted")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        gram_words: int = GRAM_WORDS,
                        window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with later repeats of passages deleted from the text, and ``deleted_lines``.

    Every line of every repeated run of ``gram_words + window_words`` words or more
    goes, and no other; lines without words stay.  Every row stays, also when all
    of its text was a repeat.  A null text stays null.  Rows that repeat both id
    and text count as one document and get the same text.  ``deleted_lines`` is
    the number of lines deleted; a column of that name in ``docs`` is replaced.
    """
    def repeats(line: Column, at: Column) -> Column:
        return F.array_contains("_gone.deleted", at) & line.rlike(r"\S")

    gone = repeated_lines(docs, id_col, text_col, gram_words, window_words)
    lines = F.split(F.col("_row.text"), "\n", -1)
    # The caller's columns travel in one struct, apart from those added here.
    joined = (docs.select(_document_key(id_col, text_col).alias("_doc"), F.struct(
                  F.col(text_col).alias("text"),
                  F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("rest"))
                  .alias("_row"))
              .join(gone.select(F.col("doc").alias("_doc"), F.struct("deleted").alias("_gone")),
                    "_doc", "left"))
    text = F.when(F.col("_gone").isNull(), F.col("_row.text")).otherwise(
        F.array_join(F.filter(lines, lambda line, at: ~repeats(line, at)), "\n"))
    result = joined.select("_row", text.alias("_text"), F.when(F.col("_gone").isNull(), 0).otherwise(
        F.size(F.filter(lines, repeats))).alias("_deleted"))
    return result.select(
        *[F.col("_text").alias(c) if c == text_col else F.col(f"_row.rest.`{c}`")
          for c in docs.columns if c != "deleted_lines"], F.col("_deleted").alias("deleted_lines"))
