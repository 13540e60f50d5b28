"""Personal data in text: patterns, and the terms that give a person away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form.  Other words can disclose whom a text is about as well: a nickname
that only ever stands in texts with one address says as much as the address.  How much
a term reveals is estimated from the whole corpus: the pointwise mutual
information of the term and an entity, as a share of the entity's own information,
is the share of it that the term discloses.  Terms above a threshold are
generalised (numbers keep their magnitude) or removed along with the entities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlytics.llm.storage import stored

KINDS = ("email", "ip", "card", "phone", "term")
# Different texts in which a term must meet an entity, and the share of the entity's
# information that it must disclose.
MIN_CONTEXTS = 3
DISCLOSURE = 0.8
SPAN_LIST = "array<struct<start: int, kind: int, end: int>>"
MARKS = f"entities {SPAN_LIST}, words array<struct<term: string, start: int, end: int>>"
MOST_FILTER_BITS = 1 << 25
PROBES = 4

_LOCAL_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive repeats and the look-behind match the same spans as plain repeats do, in linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W_]+")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def entity_spans(text: str) -> list[Span]:
    """(kind, start, end) of the entities found by form, in order of start and then kind."""
    spans = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if len(m[0]) <= 40 else ""
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def entity_mentions(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(text, entity), both as hashes, for each text and each entity found in it by form."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                [(key, entity) for key, text in zip(batch["key"], batch["text"])
                 for entity in {xxhash.xxh64_intdigest(text[start:end].lower()) >> 1
                                for _, start, end in entity_spans(text)}],
                columns=["text", "entity"])

    return (docs.where(F.col(text_col).isNotNull())
            .select(F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
            .mapInPandas(rows, "text long, entity long").distinct())


def _words_outside(texts: pd.Series) -> pd.Series:
    """The different lower-cased words of each text that are no part of an entity."""
    def outside(text: str) -> list[str]:
        words, at = set(), 0
        for _, start, end in [*entity_spans(text), ("", len(text), len(text))]:
            words.update(w.lower() for w in _WORD.findall(text[at:max(at, start)]))
            at = max(at, end)
        return list(words)
    return pd.Series([outside(t) for t in texts], dtype=object)


def _words(text_col: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(
        F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0))


def revealing_terms(docs: DataFrame, text_col: str = "text",
                    min_contexts: int = MIN_CONTEXTS, disclosure: float = DISCLOSURE) -> DataFrame:
    """(term): the words that disclose some entity wherever they stand.

    Of N different texts, let n(e) mention the entity, n(t) the term, and n(t,e) both.
    The term discloses log(N n(t,e) / (n(t) n(e))) of the entity's log(N / n(e)), so it
    reaches the share ``disclosure`` as long as n(t) is at most
    n(t,e) (N / n(e)) ^ (1 - disclosure).  It must meet the entity in ``min_contexts``
    texts; copies of a text count once, so they prove nothing.
    """
    key = F.xxhash64(text_col)
    copies = stored(docs.groupBy(key.alias("text")).agg(F.count("*").alias("copies")), "text-copies")
    total = float(copies.count())
    mentions = stored(entity_mentions(docs, text_col), "entity-mentions")
    # A term can't meet an entity in more texts than the entity stands in.
    entities = stored(mentions.groupBy("entity").agg(F.count("*").alias("n_entity"))
                      .where((F.col("n_entity") >= min_contexts) & (F.col("n_entity") < total)),
                      "entities")
    named = stored(mentions.join(entities, "entity").groupBy("text")
                   .agg(F.collect_list(F.struct("entity", "n_entity")).alias("entities")),
                   "entity-texts")
    pairs = (docs.select(key.alias("text"), F.col(text_col).alias("body")).join(named, "text")
             .dropDuplicates(["text"])
             .select("entities", F.explode(F.pandas_udf(_words_outside, "array<string>")("body"))
                     .alias("term"))
             .select("term", F.explode("entities").alias("e"))
             .groupBy("e", "term").agg(F.count("*").alias("both"))
             .where(F.col("both") >= min_contexts))
    most = F.col("both") * F.pow(total / F.col("e.n_entity"), 1 - disclosure)
    candidates = stored(pairs.groupBy("term").agg(F.max(most).alias("most")), "revealing-candidates")
    # Each of n copies counts as 1/n.  Counted before the join with the candidates, so that it
    # gets a row per word, not one per word and document.
    repeated = stored(copies.where("copies > 1"), "text-repeats")
    counts = (docs.select(key.alias("text"), F.col(text_col).alias("body")).join(repeated, "text", "left")
              .select(F.explode(_words("body")).alias("term"),
                      (1 / F.coalesce("copies", F.lit(1))).alias("share"))
              .groupBy("term").agg(F.round(F.sum("share")).alias("n_term")))
    return stored(counts.join(candidates, "term").where(F.col("n_term") <= F.col("most"))
                  .select("term"), "revealing-terms")


def term_filter(terms: DataFrame) -> np.ndarray:
    """A Bloom filter of the terms, packed into bytes: at most four megabytes, however many terms there are.

    A word that lacks one of its bits is no term; one that has them all may be, which a join then decides.
    """
    bits = min(MOST_FILTER_BITS, 1 << max(16, (64 * terms.count()).bit_length()))
    # Of both halves of the hash, as in ``filter_bits``.
    halves = terms.select(F.xxhash64("term").alias("h")).selectExpr(
        "h & 4294967295 AS low", "shiftrightunsigned(h, 32) | 1 AS high")
    set_bits = halves.select(F.explode(F.array(*[(F.col("low") + n * F.col("high")) % bits for n in range(PROBES)]))
                             .alias("bit"))
    found = (set_bits.groupBy(F.shiftright("bit", 6).alias("at"))
             .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("word")).toPandas())
    words = np.zeros(bits // 64, dtype="<i8")
    words[found["at"].to_numpy(dtype=np.int64)] = found["word"].to_numpy(dtype=np.int64)
    return words.view(np.uint8)


def filter_bits(word: str, bits: int) -> list[int]:
    """The bits of a word in a filter of so many."""
    h = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"), 42)
    low, high = h & 0xFFFFFFFF, h >> 32 | 1
    return [(low + n * high) % bits for n in range(PROBES)]


def words_between(text: str, entities: list[Span]) -> Iterator[tuple[str, int, int]]:
    """(lower-cased word, start, end) of the words that touch no entity."""
    taken = iter([*entities, ("", len(text), len(text))])
    free, (_, start, end) = 0, next(taken)
    for m in _WORD.finditer(text):
        while m.start() >= end and end < len(text):
            free = max(free, end)
            _, start, end = next(taken)
        if m.start() >= free and m.end() <= start:
            yield m[0].lower(), *m.span()


def _marks(filter_bytes: np.ndarray):
    """A function giving the entities of texts and their words that may be revealing terms."""
    size = 8 * len(filter_bytes)

    def marks(texts: pd.Series) -> pd.DataFrame:
        seen: dict[str, bool] = {}

        def may_reveal(word: str) -> bool:
            if word not in seen:
                seen[word] = all(filter_bytes[bit >> 3] >> (bit & 7) & 1 for bit in filter_bits(word, size))
            return seen[word]

        rows = []
        for text in texts:
            found = entity_spans(text or "")
            rows.append(([{"start": s, "kind": KINDS.index(kind), "end": e} for kind, s, e in found],
                         [{"term": w, "start": s, "end": e} for w, s, e in words_between(text or "", found)
                          if may_reveal(w)]))
        return pd.DataFrame(rows, columns=["entities", "words"])
    return marks


def _count(spans: Column, kind: str) -> Column:
    """How many of the spans are of a kind."""
    # A second parameter of the function, even one with a default, would get the place in the list.
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def _redacted(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def clean(text: str | None, listed: str) -> str | None:
        parts, at = [], 0
        for span in filter(None, listed.split(",")):
            kind, start, end = span.split(":")
            start, end = int(start), int(end)
            if end <= at:
                continue
            word = text[start:end]
            parts += [text[at:max(at, start)],
                      word[0] + "0" * (len(word) - 1) if kind == "term" and word.isdecimal()
                      else f"[{kind}]"]
            at = end
        return text and "".join(parts) + text[at:]
    return pd.Series([clean(t, s) for t, s in zip(texts, spans)], dtype=object)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       min_contexts: int = MIN_CONTEXTS,
                       disclosure: float = DISCLOSURE) -> DataFrame:
    """``docs`` with a struct ``personal``: counts of entities by kind and where they stand.

    ``personal.entities`` and ``personal.spans`` list kind:start:end in code
    points (end exclusive), in order of start; ``spans`` adds the revealing terms.
    Null texts count as empty and have no spans.  Rows that repeat an id are
    looked at one by one.
    """
    terms = revealing_terms(docs, text_col, min_contexts, disclosure)
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    marks = stored(docs.select(key.alias("doc"), F.pandas_udf(_marks(term_filter(terms)), MARKS)(text_col)
                               .alias("marks")).dropDuplicates(["doc"]), "personal-marks")
    # From here on only keys and places are shuffled, never texts.
    revealing = (marks.select("doc", F.inline("marks.words")).join(terms, "term").groupBy("doc")
                 .agg(F.collect_list(F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end")).alias("terms")))
    entities = F.col("marks.entities")
    spans = F.sort_array(F.concat(entities, F.coalesce("terms", F.array().cast(SPAN_LIST))))
    counts = [_count(entities, kind).alias(f"n_{kind}") for kind in KINDS[:4]]
    found = marks.join(revealing, "doc", "left").select(
        F.col("doc").alias("personal_of"),
        F.struct(*counts, _listed(entities).alias("entities"), _listed(spans).alias("spans")).alias("personal"))
    others = [F.col(f"`{c}`") for c in docs.columns if c != "personal"]
    return (docs.select(*others, key.alias("key of this row")).join(
        found, F.col("key of this row").eqNullSafe(F.col("personal_of"))).select(*others, found["personal"]))


def redact(found: DataFrame, text_col: str = "text") -> DataFrame:
    """The result of ``find_personal_data`` with its spans taken out of the text.

    Entities and terms are replaced by their kind in brackets; terms that are
    numbers keep their first digit and length.  Null texts stay null.
    """
    return found.withColumn(text_col, F.pandas_udf(_redacted, "string")(
        F.col(text_col), F.col("personal.spans")))
