"""Finding passages of evaluation sets in training documents by spaced seeds.

A seed is the hash of the words at fixed offsets from a position; the offsets
a mask leaves out may hold any word, so a seed still matches next to a changed
word.  Seeds of all documents are joined to those of the benchmark.  Each hit
fixes an alignment of one benchmark item with one document; the words on it
are then compared one by one.  Of all stretches in which the share of equal
words is at least ``MIN_SIMILARITY``, the one with the most equal words decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlytics.llm.storage import row_key, stored

# Offsets of the words that each mask reads: five words out of six or seven.  Wherever the changed
# words stand, a stretch with 80% equal words, and more than eight of them, fits one of the masks.
MASKS = ((0, 1, 2, 3, 5), (0, 1, 3, 5, 6), (0, 1, 2, 5, 6))
MIN_SIMILARITY = 0.8
# Words that must agree before an overlap counts; a shorter item must be covered whole.
MIN_WORDS = 20
# Benchmark seeds are broadcast up to this many rows (of two longs and two ints), else shuffled.
BROADCAST_ROWS = 500_000


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased runs of letters and digits of ``text``."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(words: str) -> Column:
    """(pos, mask, seed) structs for each place of the array column ``words`` that a mask fits."""
    def seed(mask: tuple[int, ...]) -> Column:
        return F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - max(mask), F.lit(0))),
            lambda _, at: F.xxhash64(*[F.get(F.col(words), at + o) for o in mask]))
    return F.array(*[seed(m) for m in MASKS])


def _seed_rows(words: DataFrame, *keys: str) -> DataFrame:
    return (words.select(*keys, F.posexplode(_seeds("words")).alias("mask", "seeds"))
            .select(*keys, "mask", F.posexplode("seeds").alias("pos", "seed")))


def _small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcasting if its counted rows are few; else Spark plans the join."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _best_stretch(places: Column, min_similarity: float) -> Column:
    """The stretch with the most equal words, as (matches, words, start); the shortest such one.

    ``places`` lists where the words are equal.  Only stretches in which their
    share is at least ``min_similarity`` count.  With the level of a place being the
    equal words before it less ``min_similarity`` for each word before it, those
    are the stretches that end on no lower level than they start on.  So in
    order of level, each end goes with the earliest of the starts passed.
    """
    def edge(is_end: int) -> Column:
        # The small term keeps a share of exactly ``min_similarity`` in, whatever the rounding.
        return F.transform(places, lambda at, nth: F.struct(
            (nth + is_end - (at + is_end) * min_similarity + is_end * 1e-6).alias("level"),
            F.lit(is_end).alias("is_end"), nth.alias("nth"), at.alias("at")))

    def step(acc: Column, edge: Column) -> Column:
        here = F.struct(edge["nth"].alias("nth"), edge["at"].alias("at"))
        found = F.struct((edge["nth"] - acc["first"]["nth"] + 1).alias("matches"),
                         (acc["first"]["at"] - edge["at"] - 1).alias("less_words"),
                         acc["first"]["at"].alias("start"))
        ends = edge["is_end"] == 1
        return F.struct(
            F.when(ends, acc["first"]).otherwise(F.least(acc["first"], here)).alias("first"),
            F.when(ends, F.greatest(acc["best"], found)).otherwise(acc["best"]).alias("best"))

    far = F.lit(2 ** 30)
    none = F.struct(F.struct(far.alias("nth"), far.alias("at")).alias("first"),
                    F.struct(F.lit(0).alias("matches"), F.lit(0).alias("less_words"),
                             F.lit(0).alias("start")).alias("best"))
    return F.aggregate(F.array_sort(F.concat(edge(0), edge(1))), none, step, lambda acc: F.struct(
        acc["best"]["matches"].alias("matches"), (-acc["best"]["less_words"]).alias("words"),
        acc["best"]["start"].alias("start")))


def _leaks(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str,
           item_col: str = "item_id", item_text_col: str = "text",
           min_similarity: float = MIN_SIMILARITY, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc, item_key, offset, best) for each alignment that counts; ``doc`` is the row's key."""
    items = stored(benchmark.select(F.col(item_col).alias("item"),
                                    word_hashes(F.col(item_text_col)).alias("words"))
                   .where(F.size("words") > 0).distinct(), "benchmark-words")
    item_seeds = (_seed_rows(items.select(F.struct("item", F.xxhash64("words").alias("text"))
                                          .alias("item_key"), "words"), "item_key")
                  .withColumnRenamed("pos", "item_pos"))

    key = row_key(id_col, text_col)
    doc_words = docs.select(key.alias("doc"), word_hashes(F.col(text_col)).alias("words"))
    hits = stored(_seed_rows(doc_words, "doc").join(_small(item_seeds), ["mask", "seed"])
                  .select("doc", "item_key", (F.col("pos") - F.col("item_pos")).alias("shift"))
                  .distinct(), "benchmark-hits")

    texts = (docs.select(key.alias("doc"), F.col(text_col).alias("body"))
             .join(hits.select("doc").distinct(), "doc", "left_semi")
             .dropDuplicates(["doc"])
             .select("doc", word_hashes(F.col("body")).alias("doc_words")))
    known = items.select(F.struct("item", F.xxhash64("words").alias("text")).alias("item_key"),
                         F.col("words").alias("item_words"))
    first = F.greatest(F.lit(0), -F.col("shift"))
    length = F.least(F.size("item_words") - first,
                     F.size("doc_words") - F.col("shift") - first)
    compared = (hits.join(texts, "doc").join(_small(known), "item_key")
                .withColumn("first", first).withColumn("length", length)
                .withColumn("equal", F.zip_with(
                    F.slice("item_words", F.col("first") + 1, F.col("length")),
                    F.slice("doc_words", F.col("first") + F.col("shift") + 1, F.col("length")),
                    lambda a, b: a == b))
                .select("doc", "item_key", (F.col("first") + F.col("shift")).alias("offset"),
                        F.least(F.lit(float(min_words)), F.size("item_words") * min_similarity)
                        .alias("enough"),
                        F.filter(F.transform("equal", lambda same, at: F.when(same, at)),
                                 lambda at: at.isNotNull()).alias("places"))
                .where(F.size("places") >= F.col("enough"))
                .select("doc", "item_key", "offset", "enough",
                        _best_stretch(F.col("places"), min_similarity).alias("best")))
    return compared.where(F.col("best.matches") >= F.col("enough"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
               min_similarity: float = MIN_SIMILARITY, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document and benchmark item that it contains, wholly or in part.

    Returns (id, item, start, words, matches, similarity): the stretch with the
    most equal words among those with a share of ``min_similarity``, its first word
    in the document (from 0), its length, its equal words and their share.  It
    counts when ``min_words`` of its words agree, or, for shorter items,
    ``min_similarity`` of the item's words.
    Items shorter than a mask, and null or empty texts, never match.
    Rows that repeat an id count as separate texts of one document.
    """
    return (_leaks(docs, benchmark, id_col, text_col, item_col, item_text_col, min_similarity, min_words)
            .groupBy(F.col("doc.id").alias(id_col), F.col("item_key.item").alias(item_col))
            .agg(F.max(F.struct("best.matches", (-F.col("best.words")).alias("less_words"),
                                (-(F.col("offset") + F.col("best.start"))).alias("start"))).alias("b"))
            .select(id_col, item_col, (-F.col("b.start")).alias("start"),
                    (-F.col("b.less_words")).alias("words"), "b.matches",
                    (F.col("b.matches") / -F.col("b.less_words")).alias("similarity")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the rows in whose text ``find_leaks`` finds a benchmark item.

    Other rows stay, also when they share the id of such a row or have none.
    """
    leaks = _leaks(docs, benchmark, id_col, text_col, **options).select(
        F.col("doc").alias("_leaked")).distinct()
    return docs.join(leaks, row_key(id_col, text_col) == F.col("_leaked"), "left_anti")
