"""Judging web addresses by rules and by the words in them.

Host names run words together (``cheappills``).  A unigram model splits them:
of all ways to cut a name, the Viterbi algorithm takes the one whose words are
most probable, by their counts in the pages themselves.  A multinomial naive
Bayes model then scores the words of host and path.  It learns from the pages:
those whose host has a word from a short list of unwanted subjects are examples
to block, all others examples to allow, so words that go along with the
listed ones count as well.

Explicit rules come first; the longest one that fits decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlytics.llm.storage import stored

# Subjects that are not wanted in training text.
UNWANTED = ("adult", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "loan", "loans",
            "pharmacy", "pills", "poker", "porn", "replica", "sex", "slots", "spam", "viagra", "xxx")
# Longest word looked for inside a name, and cells that the words' scores are hashed to.
MAX_WORD = 24
CELLS = 1 << 16
SMOOTHING = 0.1

Rule = tuple[str, str]


def parts_of(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both empty without ``://``."""
    text = F.coalesce(url, F.lit(""))
    at = F.instr(text, "://")
    rest = F.when(at > 0, F.substring(text, at + 3, F.length(text))).otherwise("")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, lower)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matched_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The longest of ``rules`` (``domain/path``, verdict) that fits, and its verdict, else nulls."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def split_name(name: str, counts: dict[str, int], total: float) -> list[str]:
    """The most probable words that make up ``name``; unknown stretches cost more the longer they are."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - MAX_WORD), end):
            word = name[start:end]
            n = counts.get(word, 0)
            chance = log(n / total) if n else -log(total) - 4.0 * len(word)
            options.append((best[start][0] + chance, start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def segment_hosts(hosts: DataFrame, words: DataFrame) -> DataFrame:
    """(host, tokens): the words of every distinct ``host``, split by the counts in ``words``.

    Only the counts of a host's own substrings meet it, so no vocabulary is
    held in memory.  The top-level domain is left out.
    """
    name = F.explode(F.regexp_extract_all(
        F.regexp_replace("host", r"\.[^.]*$", ""), F.lit(r"[\p{L}]+"), 0))
    names = hosts.select("host").distinct().select("host", name.alias("name"))
    start = F.explode(F.sequence(F.lit(1), F.length("name")))
    length = F.explode(F.sequence(F.lit(1), F.least(F.lit(MAX_WORD),
                                                    F.length("name") - F.col("start") + 1)))
    pieces = (names.select("name").distinct().select("name", start.alias("start"))
              .select("name", "start", length.alias("length"))
              .select("name", F.col("name").substr(F.col("start"), F.col("length")).alias("word"))
              .distinct())
    total = float(words.agg(F.sum("n")).first()[0] or 1)
    known = (pieces.join(words, "word").groupBy("name")
             .agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("counts")))

    @F.pandas_udf("array<string>")
    def cut(name: pd.Series, words: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([split_name(n, {} if w is None else dict(zip(w, c)), total)
                          for n, w, c in zip(name, words, counts)], dtype=object)

    split = (names.select("name").distinct().join(known, "name", "left")
             .select("name", cut("name", "words", "counts").alias("tokens")))
    return (names.join(split, "name").groupBy("host")
            .agg(F.flatten(F.collect_list("tokens")).alias("tokens")))


def _path_words(path: Column) -> Column:
    return F.regexp_extract_all(F.lower(path), F.lit(r"[\p{L}]+"), 0)


def word_counts(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """(word, n) over the text and the addresses of all pages."""
    text = F.regexp_replace(F.coalesce(F.col(html_col), F.lit("")), r"<[^>]*>", " ")
    both = F.lower(F.concat_ws(" ", text, F.col(url_col)))
    return (pages.select(F.explode(F.regexp_extract_all(both, F.lit(r"[\p{L}]+"), 0)).alias("word"))
            .where(F.length("word") <= MAX_WORD).groupBy("word").agg(F.count("*").alias("n")))


def _cell(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(CELLS)).cast("int")


def train_scores(addresses: DataFrame, unwanted: tuple[str, ...] = UNWANTED) -> tuple[np.ndarray, float]:
    """Log-odds to block by word cell, and of the prior, from (tokens, path_tokens) rows.

    Words share ``CELLS`` cells, which bounds what is collected and sent out.
    """
    blocked = F.arrays_overlap("tokens", F.array(*map(F.lit, unwanted)))
    examples = addresses.select(F.coalesce(blocked, F.lit(False)).alias("blocked"),
                                F.concat("tokens", "path_tokens").alias("words"), "n")
    rows = {r["blocked"]: r["n"] for r in examples.groupBy("blocked").agg(F.sum("n").alias("n")).collect()}
    counts = np.zeros((2, CELLS))
    for r in (examples.select("blocked", "n", F.explode("words").alias("word"))
              .groupBy("blocked", _cell(F.col("word")).alias("cell")).agg(F.sum("n").alias("n")).collect()):
        counts[int(r["blocked"]), r["cell"]] += r["n"]
    # Cells without an example say nothing and get no share of the smoothing.
    seen = counts.sum(axis=0) > 0
    counts[:, seen] += SMOOTHING
    odds = np.zeros(CELLS)
    odds[seen] = (np.log(counts[1, seen] / max(1, counts[1].sum()))
                  - np.log(counts[0, seen] / max(1, counts[0].sum())))
    return odds, log((rows.get(True, 0) + 1) / (rows.get(False, 0) + 1))


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", unwanted: tuple[str, ...] = UNWANTED) -> DataFrame:
    """(id, host, path, rule, verdict, score) for every page's address.

    ``rule`` is the longest of ``rules`` that fits the host or a parent domain and
    the start of the path, else null.  ``verdict`` is the rule's, or else
    ``block`` where ``score``, the words' log-odds to block, is above 0, and
    ``allow``.  A null address, or one without ``://``, has an empty host and path.
    """
    host, path = parts_of(F.col(url_col))
    located = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    hosts = stored(segment_hosts(located, stored(word_counts(pages, url_col, html_col), "url-words")),
                   "url-hosts")
    # One row for each host and set of path words, so that a busy host is joined once.
    kinds = (located.groupBy("host", _path_words(F.col("path")).alias("path_tokens"))
             .agg(F.count("*").alias("n")).join(hosts, "host", "left")
             .withColumn("tokens", F.coalesce("tokens", F.array().cast("array<string>"))))
    kinds = stored(kinds, "url-kinds")
    odds, prior = train_scores(kinds, unwanted)

    @F.pandas_udf("double")
    def score(words: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in words:
            yield pd.Series([prior + sum(odds[xxhash.xxh64_intdigest(w.encode(), 42) % CELLS] for w in ws)
                             for ws in batch], dtype=float)

    scored = stored(kinds.select("host", "path_tokens",
                                 score(F.concat("tokens", "path_tokens")).alias("score")), "url-scores")
    rule, verdict = matched_rule(F.col("host"), F.col("path"), rules)
    return (located.withColumn("path_tokens", _path_words(F.col("path")))
            .join(scored, ["host", "path_tokens"], "left")
            .select(id_col, "host", "path", rule.alias("rule"),
                    F.coalesce(verdict, F.when(F.col("score") > 0, "block").otherwise("allow"))
                    .alias("verdict"), "score"))
