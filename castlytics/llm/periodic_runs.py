"""Stretches of words that repeat with a fixed period, and texts without the repeats.

A run is a longest stretch of consecutive words in which words ``period`` apart
are equal, at least ``MIN_WORDS`` and two periods long.  Words are compared with
their earlier occurrences: an occurrence ``lag`` words before adds to the match
length on the diagonal of that lag, and a diagonal that ends long enough is a run.

Two things keep the diagonals few, so that texts of one word repeated stay cheap.
A run of a long period has as long a match, so for lags from ``2 * m`` on only
stretches of ``m`` words are looked up, at every ``m``-th place.  And a stretch
of m words has few occurrences within 4m words unless it repeats itself.  Work and
memory grow with n log n for a text of n words, whatever it holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12

# Texts with about this many words together are worked on at once.
CHUNK_WORDS = 400_000

WORD = re.compile(r"[^\x20\x09-\x0D]+")

RESULT = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def word_numbers(texts: Sequence[list[str]]) -> np.ndarray:
    """One number for each word of all texts in a row, equal only for equal words of one text."""
    numbers: list[int] = []
    for words in texts:
        known = {word: k for k, word in enumerate(dict.fromkeys(words), len(numbers))}
        numbers.extend(map(known.__getitem__, words))
    return repeated(np.array(numbers, dtype=np.int64))


def repeated(names: np.ndarray) -> np.ndarray:
    """``names`` numbered from 0, with -1 for those that stand there only once."""
    _, name, count = np.unique(names, return_inverse=True, return_counts=True)
    return np.where(count[name] > 1, name, -1)


def doubled(names: np.ndarray, m: int) -> np.ndarray:
    """Names for the stretches of 2m words from every place on, given those of m words."""
    out = np.full(len(names), -1)
    at = np.flatnonzero((names[:-m] >= 0) & (names[m:] >= 0))
    out[at] = repeated(names[at] * len(names) + names[at + m])
    return out


def earlier_occurrences(names: np.ndarray, m: int, lags: range) -> tuple[np.ndarray, np.ndarray]:
    """(place, lag) for each m-th place whose stretch also stands one of ``lags`` words before."""
    n = len(names)
    places = np.flatnonzero(names[::m] >= 0) * m
    known = np.flatnonzero(names >= 0)
    known = known[np.argsort(names[known], kind="stable")]
    keys = names[known] * n + known
    name = names[places] * n
    first = np.searchsorted(keys, name + np.maximum(places - lags[-1], 0))
    after = np.searchsorted(keys, name + places - lags[0], side="right")
    found = np.maximum(after - first, 0)
    nth = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
    at = np.repeat(places, found)
    return at, at - known[np.repeat(first, found) + nth]


def diagonals(at: np.ndarray, lag: np.ndarray, m: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(lag, start, end) of the matches that follow each other without a gap on one diagonal."""
    order = np.lexsort((at, lag))
    at, lag = at[order], lag[order]
    goes_on = (np.diff(lag) == 0) & (np.diff(at) == m)
    first, last = np.flatnonzero(np.r_[True, ~goes_on]), np.flatnonzero(np.r_[~goes_on, True])
    return lag[first], at[first], at[last] + m


def equal_stretches(names: np.ndarray, at: np.ndarray, lag: np.ndarray) -> np.ndarray:
    """Whether the stretch at each place is inside the texts and stands ``lag`` words before too."""
    inside = (at >= lag) & (at < len(names))
    here = names[np.where(inside, at, 0)]
    return inside & (here >= 0) & (here == names[np.where(inside, at - lag, 0)])


def find_runs(texts: Sequence[list[str]]) -> list[list[tuple[int, int, int]]]:
    """For each text, given as its words, the (start, length, period) of its runs in order."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    ends = np.cumsum([len(words) for words in texts])
    names = {1: word_numbers(texts)}
    for m in (1, 2):
        names[2 * m] = doubled(names[m], m)
    found, lags, m = [], range(1, 4), 4
    while (names[m] >= 0).any():
        at, lag = earlier_occurrences(names[m], m, lags)
        if len(at):
            lag, start, end = diagonals(at, lag, m)
            step = m // 2
            while step:
                start = start - step * equal_stretches(names[step], start - step, lag)
                end = end + step * equal_stretches(names[step], end, lag)
                step //= 2
            length = end - start + lag
            long = length >= np.maximum(MIN_WORDS, 2 * lag)
            found.append(np.stack([start - lag, length, lag])[:, long])
        lags = range(lags[-1] + 1, 2 * lags[-1] + 2)
        m = lags[0] // 2
        if m not in names:
            names[m] = doubled(names[m // 2], m // 2)
    if found:
        runs = np.concatenate(found, axis=1)
        # The same stretch also repeats with the multiples of its period.
        runs = runs[:, np.lexsort((runs[2], runs[1], runs[0]))]
        runs = runs[:, np.r_[True, (np.diff(runs[:2]) != 0).any(axis=0)][:runs.shape[1]]]
        runs = runs[:, np.lexsort((runs[2], runs[0]))]
        text = np.searchsorted(ends, runs[0], side="right")
        for k, start, length, period in zip(text.tolist(), *runs.tolist()):
            out[k].append((start - int(ends[k]) + len(texts[k]), length, period))
    return out


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, without what follows the first period of any run."""
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return " ".join(word for word, keep in zip(words, kept.tolist()) if keep)


def chunks(texts: pd.Series) -> Iterator[list[list[str]]]:
    """The words of the texts, in groups of about ``CHUNK_WORDS`` words."""
    group, size = [], 0
    for text in texts:
        group.append(WORD.findall(text or ""))
        size += len(group[-1])
        if size >= CHUNK_WORDS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _repeats(texts: pd.Series) -> pd.DataFrame:
    rows = [([{"start": s, "length": n, "period": p} for s, n, p in runs], without_repeats(words, runs))
            for group in chunks(texts) for words, runs in zip(group, find_runs(group))]
    return pd.DataFrame(rows, columns=["runs", "collapsed"])


def find_periodic_runs(docs: DataFrame, text_col: str = "text", out_col: str = "repeats") -> DataFrame:
    """``docs`` with a column ``out_col``: the text's ``runs`` and the ``collapsed`` text.

    ``runs`` lists (start, length, period), counted in words, by start and period.
    ``collapsed`` is every word but those that only repeat, joined by single
    spaces.  Null and blank texts have no run and an empty collapsed text.  Rows are
    taken one by one, so repeated rows and null ids stay as they are; a column
    named ``out_col`` is replaced.
    """
    return docs.withColumn(out_col, F.pandas_udf(_repeats, RESULT)(F.col(text_col)))


def longest_run(runs: Column) -> Column:
    """The run of greatest length, the earliest and then the shortest period among equals; or null."""
    key = F.transform(runs, lambda r: F.struct(-r["length"], r["start"], r["period"], r.alias("run")))
    return F.array_min(key)["run"]
