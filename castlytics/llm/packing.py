"""Packing tokenised documents into training sequences by a grouping genetic algorithm.

Documents are tokenised and cut into pieces that fit a sequence.  The pieces are
dealt to islands, each the work of one task.  An island keeps a few packings of
its pieces and improves them by generations: crossover injects the fullest
sequences of one parent into another whole, removes the sequences that hold a
piece twice, and places the displaced pieces again by best fit.

Between epochs the islands exchange what they hold.  Full sequences are elite:
they are final and leave.  The pieces of the others migrate, mixed anew, to
fewer islands, where they meet pieces they can fill a sequence with.
"""

from __future__ import annotations

import os
from base64 import b64decode
from bisect import bisect_left, insort
from collections.abc import Iterator
from math import ceil
from random import Random
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlytics.llm.storage import stored

SEQUENCE_TOKENS = 2048
# Pieces aimed at for one island, packings it keeps, and generations of each epoch.
ISLAND_PIECES = 4_000
POPULATION = 4
GENERATIONS = 6
EPOCHS = 3
# Free tokens up to which a sequence counts as full before the last epoch.
SLACK = 8
CACHED_WORDS = 300_000
OUTPUT_ROWS = 5_000

# How the byte-level vocabulary splits text before it is encoded.
SPLIT = r"""'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


END_OF_DOCUMENT = 0


class _Unsplittable(Exception):
    """White space stands beside a space, so the words cannot be encoded apart."""


class WordIds(dict):
    """Token ids of text between single spaces, as little-endian bytes, kept from use to use.

    A space between two other characters always starts a token, so the text
    around it can be encoded apart.
    """

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Unsplittable
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = np.array(self.encode(" " + word), dtype="<u4").tobytes()
        return ids



class DocumentTokens:
    """Token ids of whole texts by a byte-level BPE vocabulary, as little-endian 32-bit integers.

    ``vocabulary`` is the vocabulary's ``tokenizers`` JSON and ``ranks`` the same
    vocabulary as ``tiktoken`` ranks, which encodes ordinary text faster.  Texts that spell
    out a special token go through the JSON, which knows what becomes of it.
    """

    def __init__(self, vocabulary: str, ranks: bytes):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        pairs = (line.split() for line in ranks.splitlines())
        self.plain = Encoding("byte-level", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
            b64decode(token): int(rank) for token, rank in pairs}).encode_ordinary
        self.full = Tokenizer.from_str(vocabulary)
        self.special = [t.content for t in self.full.get_added_tokens_decoder().values()]
        self.words = WordIds(self.plain)

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *rest = text.split(" ")
        try:
            if first[-1:].isspace():
                raise _Unsplittable
            start = np.array(self.plain(first), "<u4").tobytes()
            return start + b"".join(map(self.words.__getitem__, rest))
        except _Unsplittable:
            return np.array(self.plain(text), "<u4").tobytes()


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k") -> tuple[str, bytes]:
    """The two files of a vocabulary from ``folder``, by default the one in TOKENIZER_DIR."""
    base = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    with open(f"{base}.json", encoding="utf-8") as vocabulary, open(f"{base}.tiktoken", "rb") as ranks:
        return vocabulary.read(), ranks.read()


def cut(length: int, size: int = SEQUENCE_TOKENS) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all of ``size`` tokens but maybe the first."""
    first = (length - 1) % size + 1
    return [(0, first)] + [(start, size) for start in range(first, length, size)]


def tokenised_pieces(docs: DataFrame, vocabulary: tuple[str, bytes], id_col: str = "doc_id",
                     text_col: str = "text", size: int = SEQUENCE_TOKENS,
                     with_ids: bool = False) -> DataFrame:
    """(id, piece, start, length, ids_crc32[, ids]) for the pieces of every document."""
    columns = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    kind = dict(docs.dtypes)[id_col]

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = DocumentTokens(*vocabulary)
        rows = []
        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"]):
                ids = tokens.encode(text or "") + END_OF_DOCUMENT.to_bytes(4, "little")
                for piece, (start, length) in enumerate(cut(len(ids) // 4, size)):
                    own = ids[4 * start:4 * (start + length)]
                    rows.append((doc_id, piece, start, length, crc32(own),
                                 *[np.frombuffer(own, "<u4").astype(np.int32)] * with_ids))
                if len(rows) >= OUTPUT_ROWS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        yield pd.DataFrame(rows, columns=columns)

    # Ids go through pandas as text: numbers beside a null would turn into doubles.
    pieces = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).mapInPandas(
        tokenise, "id string, piece int, start long, length long, ids_crc32 long"
        + ", ids array<int>" * with_ids)
    return pieces.withColumn("id", F.col("id").cast(kind))


Bins = list[list[int]]


def best_fit(bins: Bins, items: list[int], lengths: list[int], size: int) -> Bins:
    """``bins`` with ``items`` added, longest first, each where it leaves the least space."""
    bins = [list(b) for b in bins]
    free = sorted((size - sum(lengths[i] for i in b), k) for k, b in enumerate(bins))
    for i in sorted(items, key=lengths.__getitem__, reverse=True):
        at = bisect_left(free, (lengths[i], -1))
        if at < len(free):
            space, k = free.pop(at)
            bins[k].append(i)
        else:
            space, k = size, len(bins)
            bins.append([i])
        if space > lengths[i]:
            insort(free, (space - lengths[i], k))
    return bins


def fill_exactly(items: list[int], lengths: list[int], size: int, random: Random) -> Bins:
    """New sequences for ``items``, each filled by the one or two pieces that leave the least space.

    Long pieces open sequences first; ``random`` varies their order a little.
    """
    stock = np.zeros(size + 1, np.int64)
    pieces: list[list[int]] = [[] for _ in range(size + 1)]
    for i in items:
        stock[lengths[i]] += 1
        pieces[lengths[i]].append(i)
    numbers, bins = np.arange(size + 1), []

    def take(length: int) -> int:
        stock[length] -= 1
        return pieces[length].pop()

    for i in sorted(items, key=lambda i: lengths[i] * random.uniform(0.9, 1), reverse=True):
        if not stock[lengths[i]]:
            continue
        members, free = [take(lengths[i])], size - lengths[i]
        while True:
            # The longest piece left of at most each length, and the best second piece for each first.
            longest = np.maximum.accumulate(np.where(stock[:free + 1] > 0, numbers[:free + 1], 0))
            first = np.flatnonzero(stock[:free + 1])
            if not len(first):
                break
            second = longest[free - first]
            alone = (second == first) & (stock[first] == 1)
            second[alone] = longest[first[alone] - 1]
            total = first + second
            best = len(total) - 1 - int(total[::-1].argmax())
            members += [take(n) for n in (int(first[best]), int(second[best])) if n]
            free -= int(total[best])
        bins.append(members)
    return bins


def _fitness(bins: Bins, lengths: list[int]) -> tuple[int, int]:
    """Fewer sequences first; among equals, space gathered in few of them."""
    return -len(bins), sum(sum(lengths[i] for i in b) ** 2 for b in bins)


def crossover(giver: Bins, taker: Bins, lengths: list[int], size: int, random: Random) -> Bins:
    """``taker`` with some of the fullest sequences of ``giver`` injected whole.

    Sequences of ``taker`` that hold an injected piece, or have space left, are taken
    apart.  Their other pieces are placed again where they leave the least space:
    one by one, or as new sequences filled by pairs, whichever packs better.
    """
    full = sorted(giver, key=lambda b: sum(lengths[i] for i in b), reverse=True)
    injected = random.sample(full[:len(full) // 2 + 1], len(full) // 4 + 1)
    taken = {i for b in injected for i in b}
    kept, displaced = list(injected), []
    for b in taker:
        if taken.isdisjoint(b) and sum(lengths[i] for i in b) == size:
            kept.append(b)
        else:
            displaced += [i for i in b if i not in taken]
    return max(best_fit(kept, displaced, lengths, size),
               kept + fill_exactly(displaced, lengths, size, random), key=lambda b: _fitness(b, lengths))


def evolve(lengths: list[int], size: int = SEQUENCE_TOKENS, generations: int = GENERATIONS,
           seed: int = 0, spare: int = 0) -> Bins:
    """The best packing of pieces with ``lengths`` that a small population reaches.

    The population starts with the best-fit packing, so the result is never worse, and
    ends early once no packing can save more than ``spare`` sequences.
    """
    random = Random(seed)
    whole = [[i] for i, n in enumerate(lengths) if n >= size]
    items = [i for i, n in enumerate(lengths) if n < size]
    enough = ceil(sum(lengths[i] for i in items) / size) + spare
    population = [best_fit([], items, lengths, size)]
    while len(population) < POPULATION and min(map(len, population)) > enough:
        population.append(fill_exactly(items, lengths, size, random))
    for _ in range(generations):
        population.sort(key=lambda b: _fitness(b, lengths), reverse=True)
        if len(population[0]) <= enough:
            break
        giver, taker = random.sample(population, 2)
        population[-1] = max((population[-1], crossover(giver, taker, lengths, size, random),
                              crossover(taker, giver, lengths, size, random)),
                             key=lambda b: _fitness(b, lengths))
    return whole + max(population, key=lambda b: _fitness(b, lengths))


def _pack_epoch(pieces: DataFrame, epoch: int, size: int, generations: int, last: bool) -> DataFrame:
    """``pieces`` with sequence_id, offset and free: every island's packing in one epoch.

    Before the last epoch one sequence too many will do, as pieces of unfilled ones migrate.
    """
    islands = max(1, ceil(pieces.count() / ISLAND_PIECES))

    def pack(island: pd.DataFrame) -> pd.DataFrame:
        island = island.sort_values(["length", "ids_crc32", "piece", "start"], ignore_index=True)
        lengths = island["length"].tolist()
        number = int(island["island"].iloc[0])
        sequence, offset, free = (np.zeros(len(island), np.int64) for _ in range(3))
        for k, members in enumerate(evolve(lengths, size, generations, seed=number, spare=0 if last else 1)):
            at = 0
            for i in members:
                sequence[i], offset[i] = (epoch << 56) + (number << 24) + k, at
                at += lengths[i]
            free[members] = size - at
        return island.drop(columns="island").assign(sequence_id=sequence, offset=offset, free=free)

    dealt = (pieces.withColumn("island", F.pmod(
                 F.xxhash64("id", "piece", "ids_crc32", F.lit(epoch)), F.lit(islands)))
             .withColumn("id", F.col("id").cast("string")))
    kinds = ", ".join(f"{name} {kind}" for name, kind in dealt.drop("island").dtypes)
    packed = dealt.groupBy("island").applyInPandas(pack, f"{kinds}, sequence_id long, offset long, free long")
    return stored(packed.withColumn("id", F.col("id").cast(dict(pieces.dtypes)["id"])), "packed")


def pack_documents(docs: DataFrame, vocabulary: tuple[str, bytes] | None = None,
                   id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE_TOKENS,
                   generations: int = GENERATIONS, epochs: int = EPOCHS) -> DataFrame:
    """Where every piece of every document stands in the training sequences.

    Returns (id, piece, start, length, ids_crc32, sequence_id, offset).  Each
    document ends with the end token, so null and empty texts are one token
    long.  Only documents longer than ``size`` are cut.  Rows that repeat an id are packed as
    documents of their own.  ``vocabulary`` is what ``read_vocabulary`` returns.
    """
    pieces = stored(tokenised_pieces(docs, vocabulary or read_vocabulary(), id_col, text_col, size),
                    "pieces")
    columns, done = pieces.columns, None
    for epoch in range(epochs):
        last = epoch == epochs - 1
        packed = _pack_epoch(pieces, epoch, size, generations, last)
        final = (packed if last else packed.where(F.col("free") <= SLACK)).drop("free")
        done = final if done is None else done.unionByName(final)
        pieces = packed.where(F.col("free") > SLACK).select(*columns)
    return done.withColumnRenamed("id", id_col)


def build_sequences(docs: DataFrame, packed: DataFrame, vocabulary: tuple[str, bytes] | None = None,
                    id_col: str = "doc_id", text_col: str = "text",
                    size: int = SEQUENCE_TOKENS) -> DataFrame:
    """(sequence_id, ids): the token ids of every sequence that ``pack_documents`` laid out."""
    same = ["id", "piece", "length", "ids_crc32"]
    tokens = (tokenised_pieces(docs, vocabulary or read_vocabulary(), id_col, text_col, size, True)
              .dropDuplicates(same).select(*[F.col(c).alias(f"_{c}") for c in same], "ids"))
    placed = packed.withColumnRenamed(id_col, "id")
    match = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same]
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (placed.join(tokens, match).groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("ids")))
