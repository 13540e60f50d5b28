"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text is cut into bins.  Boosting goes round the features in
turn; at each turn a shallow tree over one feature's bins is fitted to what is
still unexplained and a small part of it is added to the feature's lookup
table.  Then the pairs of features that explain most of the rest get
two-dimensional tables in the same way.  A score is the sum of one entry per
table, so every text is scored by a few vectorised lookups, and each table can be
read as the effect of its feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlytics.llm.labelled import training_texts

FEATURES = ("words", "word_length", "distinct_words", "repeated_next", "repeated_pairs", "upper",
            "symbols", "digits", "marks_per_word", "non_ascii", "words_per_line", "repeated_lines",
            "longest_word", "bars", "byte_entropy", "short_words")
TRAINING_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 10
ROUNDS = 150
RATE = 0.1

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_HIGH = _BYTES >= 128
_MARK = ~(_UPPER | _LOWER | _DIGIT | _SPACE | _HIGH)
_PLAIN_MARK = np.isin(_BYTES, [ord(c) for c in ".,;:'\"?-()"])


def text_features(text: str | None) -> list[float]:
    """The values of ``FEATURES`` for one whole text; all zero without words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n, size = len(words), len(data)
    letters = counts[_UPPER].sum() + counts[_LOWER].sum()
    lengths = np.fromiter(map(len, words), np.int64, n)
    pairs = list(zip(words, words[1:]))
    lines = [x for x in data.split(b"\n") if x.strip()]
    share = counts[counts > 0] / size
    return [
        np.log1p(n), lengths.mean(), len(set(words)) / n ** 0.8,
        sum(a == b for a, b in pairs) / n, 1 - len(set(pairs)) / max(1, len(pairs)),
        counts[_UPPER].sum() / max(1, letters), counts[_MARK & ~_PLAIN_MARK].sum() / size,
        counts[_DIGIT].sum() / size, counts[_MARK].sum() / n, counts[_HIGH].sum() / size,
        np.log1p(n / len(lines)), 1 - len(set(lines)) / len(lines), np.log1p(lengths.max()),
        counts[ord("|")] / n, -(share * np.log2(share)).sum(), (lengths <= 2).mean()]


@dataclass
class QualityModel:
    """Bin borders and lookup tables; the score is the logistic of the sum of their entries."""

    borders: list[np.ndarray]
    pair_borders: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def score(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.base)
        for values, borders, table in zip(features.T, self.borders, self.tables):
            total += table[np.searchsorted(borders, values)]
        coarse = [np.searchsorted(b, v) for v, b in zip(features.T, self.pair_borders)]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[i] * PAIR_BINS + coarse[j]]
        return 1 / (1 + np.exp(-total))


def _borders(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins))


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """The best step function over ordered bins with at most ``2 ** depth`` leaves, as one value a bin."""
    value = np.full(len(gradient), gradient.sum() / (weight.sum() + 1))
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        rest_g, rest_w = gradient.sum() - g, weight.sum() - w
        gain = g ** 2 / (w + 1) + rest_g ** 2 / (rest_w + 1)
        cut = int(gain.argmax()) + 1
        value = np.concatenate([_shallow_tree(gradient[:cut], weight[:cut], depth - 1),
                                _shallow_tree(gradient[cut:], weight[cut:], depth - 1)])
    return value


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree over two features' bins: cut along the better one first, then each part along the other."""
    def cut(g: np.ndarray, w: np.ndarray) -> tuple[float, np.ndarray]:
        rows = _shallow_tree(g.sum(axis=1), w.sum(axis=1), 1)
        value = np.empty_like(g)
        for leaf in np.unique(rows):
            part = rows == leaf
            value[part] = _shallow_tree(g[part].sum(axis=0), w[part].sum(axis=0), 1)
        return float((value * g).sum()), value

    (gain, value), (other_gain, other) = cut(gradient, weight), cut(gradient.T, weight.T)
    return value if gain >= other_gain else other.T


def fit(features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Boost the lookup tables on labelled rows (labels 0 and 1); with no rows every score is 0.5."""
    model = QualityModel([_borders(v, BINS) if len(v) else np.zeros(0) for v in features.T],
                         [_borders(v, PAIR_BINS) if len(v) else np.zeros(0) for v in features.T])
    model.tables = [np.zeros(len(b) + 1) for b in model.borders]
    if not len(labels):
        return model
    share = (labels.sum() + 1) / (len(labels) + 2)
    model.base = float(np.log(share / (1 - share)))
    total = np.full(len(labels), model.base)
    bins = [np.searchsorted(b, v) for v, b in zip(features.T, model.borders)]

    def state() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, np.maximum(chance * (1 - chance), 1e-6)

    for _ in range(ROUNDS):
        for at, table in zip(bins, model.tables):
            gradient, weight = state()
            step = RATE * _shallow_tree(np.bincount(at, gradient, len(table)),
                                        np.bincount(at, weight, len(table)))
            table += step
            total += step[at]

    coarse = [np.searchsorted(b, v) for v, b in zip(features.T, model.pair_borders)]
    cells = PAIR_BINS * PAIR_BINS

    def pair_step(at: np.ndarray) -> tuple[float, np.ndarray]:
        gradient, weight = state()
        g = np.bincount(at, gradient, cells).reshape(PAIR_BINS, PAIR_BINS)
        value = _pair_tree(g, np.bincount(at, weight, cells).reshape(PAIR_BINS, PAIR_BINS))
        return float((value * g).sum()), value.ravel()

    places = {(i, j): coarse[i] * PAIR_BINS + coarse[j]
              for i, j in combinations(range(features.shape[1]), 2)}
    gains = {pair: pair_step(at)[0] for pair, at in places.items()}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pair_tables = [np.zeros(cells) for _ in model.pairs]
    for _ in range(ROUNDS // 3):
        for pair, table in zip(model.pairs, model.pair_tables):
            step = RATE * pair_step(places[pair])[1]
            table += step
            total += step[places[pair]]
    return model


def train_quality(docs: DataFrame, labels: DataFrame, keep: Column | None = None,
                  id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from the labelled documents that ``keep`` admits, at most ``training_rows``.

    Features are computed on the executors; only they and the labels are collected.
    """
    texts = training_texts(docs, labels, label_col, training_rows, keep, id_col, text_col)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"],
                                "features": [text_features(t) for t in batch["text"]]})

    # In one order whatever the partitions, so that training sums run alike at each run.
    rows = sorted((tuple(r["features"]), r["label"]) for r in
                  texts.mapInPandas(measure, "label int, features array<double>").collect())
    features = np.array([r[0] for r in rows], dtype=float).reshape(-1, len(FEATURES))
    return fit(features, np.array([r[1] == 1 for r in rows], dtype=float))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability that each whole text is of good quality; null counts as the empty text."""
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            features = np.array([text_features(t) for t in batch], dtype=float)
            yield pd.Series(model.score(features.reshape(-1, len(FEATURES))))
    return score(text)
