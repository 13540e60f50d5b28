"""Exact deduplication of texts through an extendible-hash index.

Every text gets a 64-bit key.  A directory maps the leading bits of the key
to buckets: it starts with one bucket and doubles, one more bit at a time,
until no bucket holds more rows than one task should own.  Rows that no
further bit can part (copies of one text, or a bucket at the last depth) are
chained over several pages instead, so that a text with a third of all rows
is spread over many tasks.  Each page's owner groups its rows by key and then
by the text itself, so different texts with one key are never merged.  The
pages are written as index files without texts; only chains that span pages
meet again, as one row per text and page.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castlytics.llm.storage import stored

# The directory has at most 2 ** DIRECTORY_BITS cells, which bounds what is
# collected to build it and broadcast to use it.
DIRECTORY_BITS = 14
BUCKETS_PER_TASK = 8


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null is the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")),
                            r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def split_buckets(cells: dict[int, int], capacity: int,
                  bits: int = DIRECTORY_BITS) -> list[tuple[int, int, int]]:
    """The directory for ``cells`` (rows per leading ``bits`` of the key).

    Returns (cell, bucket, pages) for every cell in use.  ``capacity`` is the
    number of rows above which a bucket is split, or chained at the last depth.
    """
    directory: list[tuple[int, int, int]] = []
    open_buckets = {0: list(cells)}
    n_buckets = 0
    for depth in range(bits + 1):
        split: dict[int, list[int]] = {}
        for members in open_buckets.values():
            rows = sum(cells[c] for c in members)
            if rows > capacity and depth < bits:
                for c in members:
                    split.setdefault(c >> (bits - depth - 1), []).append(c)
            else:
                pages = max(1, ceil(rows / capacity))
                directory += [(c, n_buckets, pages) for c in members]
                n_buckets += 1
        open_buckets = split
    return directory


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index rows (id, key, digest, pages, page, page_first, page_rank, page_rows), as stored files.

    ``page_first`` is the smallest id of the row's text within its page,
    ``page_rank`` the row's place among them by id and ``page_rows`` their number.
    """
    spark = docs.sparkSession
    body = normalised(F.col(text_col))
    cell = F.shiftrightunsigned(F.xxhash64(body), 64 - DIRECTORY_BITS).cast("int")
    cells = {r["cell"]: r["n"] for r in
             docs.select(cell.alias("cell")).groupBy("cell").agg(F.count("*").alias("n")).collect()}
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    capacity = max(1, ceil(sum(cells.values()) / (owners * BUCKETS_PER_TASK)))
    directory = spark.createDataFrame(split_buckets(cells, capacity),
                                      "cell int, bucket int, pages int")

    rows = (docs.select(F.col(id_col).alias("id"), body.alias("body"))
            .withColumn("key", F.xxhash64("body"))
            .withColumn("cell", F.shiftrightunsigned("key", 64 - DIRECTORY_BITS).cast("int"))
            .join(F.broadcast(directory), "cell")
            .withColumn("page", F.pmod(F.xxhash64("id"), F.col("pages")).cast("int"))
            .repartition("bucket", "page"))
    chain = Window.partitionBy("key", "body", "bucket", "page")
    ranked = chain.orderBy(F.col("id").asc_nulls_last())
    return stored(rows.select(
        "id", "key", F.sha2("body", 256).alias("digest"), "pages", "page",
        F.first("id").over(ranked).alias("page_first"),
        F.row_number().over(ranked).alias("page_rank"),
        F.count("*").over(chain).alias("page_rows")), "exact-index")


def find_exact_copies(docs: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """For every row of ``docs``: which row of its text stays.

    Texts are equal when identical after each run of ASCII white space is
    taken as one space; null counts as the empty text, and empty texts are
    equal to each other.  The row with the smallest id stays.  Null ids come
    last; among rows that repeat the smallest id exactly one stays.

    Returns (id, keep_id, group_size, kept, text_sha256); other columns of
    ``docs`` are not read.  An empty table gives no rows.
    """
    index = build_index(docs, id_col, text_col)
    alone = (index.where("pages = 1")
             .select("id", F.col("page_first").alias("keep_id"), F.col("page_rows").alias("group_size"),
                     (F.col("page_rank") == 1).alias("kept"), F.col("digest").alias("text_sha256")))

    # Chains over several pages: one row per text and page settles which page keeps its row.
    chained = index.where("pages > 1")
    heads = chained.where("page_rank = 1").select("key", "digest", "page", "page_first", "page_rows")
    text = Window.partitionBy("key", "digest")
    settled = heads.select(
        "key", "digest", "page",
        F.first("page_first").over(text.orderBy(F.col("page_first").asc_nulls_last(), "page"))
        .alias("keep_id"),
        F.first("page").over(text.orderBy(F.col("page_first").asc_nulls_last(), "page"))
        .alias("keep_page"),
        F.sum("page_rows").over(text).alias("group_size"))
    spread = (chained.join(settled, ["key", "digest", "page"])
              .select("id", "keep_id", "group_size",
                      ((F.col("page_rank") == 1) & (F.col("page") == F.col("keep_page"))).alias("kept"),
                      F.col("digest").alias("text_sha256")))
    return alone.unionByName(spread).withColumnRenamed("id", id_col)
