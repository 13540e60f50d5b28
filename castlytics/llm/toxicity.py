"""Toxic text by compression distance.

Two zstandard dictionaries are trained: one on the windows that set toxic
documents apart, one on the common windows of ordinary documents.  A window
(one word) is compressed with either; if the toxic dictionary makes it much
shorter, the window resembles toxic text.  The threshold on that difference and
the probabilities behind a document's score are calibrated on labelled documents.

A window is written twice before it is compressed.  Either dictionary then pays
for one back reference, and the difference in length is the text that only
one of them knew.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import log

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlytics.llm.labelled import training_texts
from castlytics.llm.storage import stored

# Labelled documents to learn from, and windows that either dictionary may hold.
TRAINING_ROWS = 20_000
TOXIC_WINDOWS = 4_000
ORDINARY_WINDOWS = 4_000
LEVEL = 19
# Distances kept in memory by each task; cleared when full.
CACHED_WINDOWS = 400_000
CHUNK_ROWS = 256
MAX_HITS = 3

_WORD = re.compile(r"\w+")


def windows(text: str | None) -> set[str]:
    """The distinct windows of a text: its lower-cased words."""
    return set(_WORD.findall((text or "").lower()))


def _written(window: str) -> bytes:
    return b" %b  %b " % ((window.encode("utf-8", "surrogatepass"),) * 2)


def _compressor(known: list[str]):
    """Compresses with a dictionary of ``known`` windows, the most telling at its end."""
    content = b"".join(map(_written, known)) or b" " * 8
    trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    trained.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=trained, write_content_size=False,
                                    write_checksum=False, write_dict_id=False).compress


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, the distance from which a window counts, and scores by such windows."""

    toxic: tuple[str, ...]
    ordinary: tuple[str, ...]
    threshold: float = 1.0
    scores: tuple[float, ...] = (0.0,) * (MAX_HITS + 1)

    def distances(self) -> "Distances":
        return Distances(_compressor(list(self.toxic)), _compressor(list(self.ordinary)))


class Distances(dict):
    """Compression distance by window, computed at first use: bytes saved per byte of the window."""

    def __init__(self, toxic, ordinary):
        super().__init__()
        self.toxic, self.ordinary = toxic, ordinary

    def __missing__(self, window: str) -> float:
        text = _written(window)
        saved = (len(self.ordinary(text)) - len(self.toxic(text))) * 2 / (len(text) - 4)
        if len(self) >= CACHED_WINDOWS:
            self.clear()
        self[window] = saved
        return saved


def _window_rows(texts: DataFrame) -> DataFrame:
    """(window, label, group) for each document's distinct windows.

    ``group`` is the document's smallest window hash: near copies mostly share
    it, so a window counts once for all copies of one text.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK_ROWS):
                part = batch.iloc[start:start + CHUNK_ROWS]
                found = [list(windows(t)) for t in part["text"]]
                groups = [min((xxhash.xxh32_intdigest(w.encode("utf-8", "surrogatepass"))
                               for w in ws), default=0) for ws in found]
                sizes = [len(ws) for ws in found]
                yield pd.DataFrame({"window": list(chain.from_iterable(found)),
                                    "label": np.repeat(part["label"].to_numpy(), sizes),
                                    "group": np.repeat(groups, sizes)})

    return texts.mapInPandas(rows, "window string, label int, group long")


def train_toxicity(docs: DataFrame, labels: DataFrame, keep: Column | None = None,
                   id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from the labelled documents that ``keep`` admits, at most ``training_rows``.

    A window enters the toxic dictionary if it stands in more groups of toxic
    documents than chance explains, given how many windows are looked at, and
    in next to no ordinary ones.  Without toxic documents every score is low.
    """
    texts = stored(training_texts(docs, labels, label_col, training_rows, keep, id_col, text_col),
                   "toxicity-training")
    counts = {r["label"]: r["n"] for r in texts.groupBy("label").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_ordinary = counts.get(1, 0), counts.get(0, 0)
    if not n_toxic:
        return ToxicityModel((), ())

    seen = stored(_window_rows(texts).groupBy("window").agg(
        F.countDistinct(F.when(F.col("label") == 1, F.col("group"))).alias("toxic"),
        F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).alias("ordinary")), "toxicity-windows")
    share = (n_toxic + 1) / (n_toxic + n_ordinary + 2)
    least = max(2.0, log(max(2, seen.count())) / -log(share))
    telling = (seen.where((F.col("toxic") >= least) & (F.col("ordinary") * 20 <= F.col("toxic")))
               .orderBy(F.desc("toxic"), "window").limit(TOXIC_WINDOWS).collect())
    common = (seen.where(F.col("ordinary") > F.col("toxic"))
              .orderBy(F.desc("ordinary"), "window").limit(ORDINARY_WINDOWS).collect())
    model = ToxicityModel(tuple(r["window"] for r in reversed(telling)),
                          tuple(r["window"] for r in reversed(common)))
    return _calibrate(model, texts)


def _calibrate(model: ToxicityModel, texts: DataFrame) -> ToxicityModel:
    """Set the threshold that parts the labelled documents best, and a probability per hit count."""
    steps = np.round(np.arange(0.5, 1.55, 0.05), 2)

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        distances = model.distances()
        for batch in batches:
            counts = np.zeros((2, len(steps), MAX_HITS + 1), dtype=np.int64)
            for text, label in zip(batch["text"], batch["label"]):
                found = np.array([distances[w] for w in windows(text)] or [0.0])
                over = (found >= steps[:, None]).sum(axis=1)
                counts[int(label == 1), range(len(steps)), np.minimum(over, MAX_HITS)] += 1
            toxic, step, n_hits = np.indices(counts.shape).reshape(3, -1)
            yield pd.DataFrame({"toxic": toxic, "step": step, "hits": n_hits, "n": counts.ravel()})

    table = np.zeros((len(steps), 2, MAX_HITS + 1))
    for r in (texts.mapInPandas(hits, "toxic int, step int, hits int, n long")
              .groupBy("toxic", "step", "hits").agg(F.sum("n").alias("n")).collect()):
        table[r["step"], r["toxic"], r["hits"]] = r["n"]
    wrong = table[:, 0, 1:].sum(axis=1) + table[:, 1, 0]
    # In the middle of the best thresholds, to leave room on both sides.
    best = np.flatnonzero(wrong == wrong.min())
    at = int(best[len(best) // 2])
    ordinary, toxic = table[at]
    rates = np.maximum.accumulate((toxic + 0.1) / (toxic + ordinary + 0.2 + (toxic + ordinary == 0)))
    return ToxicityModel(model.toxic, model.ordinary, float(steps[at]), tuple(map(float, rates)))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability that each whole text is toxic; null and empty texts score as one without hits."""
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        distances = model.distances()
        for batch in texts:
            yield pd.Series([model.scores[min(MAX_HITS, sum(
                distances[w] >= model.threshold for w in windows(t)))] for t in batch], dtype=float)
    return score(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
               threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; null and empty texts stay."""
    return docs.where(toxicity_score(F.col(text_col), model) < threshold)
