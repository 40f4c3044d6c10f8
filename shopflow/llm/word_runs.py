"""Finding words that repeat periodically, such as a phrase pasted again and again.

A run is a stretch of consecutive words with a smallest period q that holds at
least four periods and six words and that neither neighbour extends. Take the
suffixes that start at its first word and one period later: they agree up to
the end of the run, and the words to their left differ. Such a pair cannot be
extended to either side (a maximal pair). The other way round, every maximal
pair whose distance is at most a third of the common part spans a run. So the
runs are read off the pairs, without extending anything.

The pairs come from the tree of LCP intervals, worked through from the longest
common parts up. When two intervals merge, only neighbours in the text are
compared: were there another suffix between the two of a pair, the stretch
would have a smaller period.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.frames import as_bytes, free_name

LEAST_WORDS, LEAST_PERIODS = 6, 4
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")

FOUND = "struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def frequent_stretches(ids: np.ndarray, start: int = 0, rounds: int = 12) -> list[tuple[int, np.ndarray]]:
    """(start, words) of the stretches that can hold runs.

    A run holds each of its words at least four times, so it never crosses a
    word that occurs less often in the stretch. Looking again at what is left
    narrows it further; where to stop is a matter of speed only.
    """
    if len(ids) < LEAST_WORDS:
        return []
    _, number, counts = np.unique(ids, return_inverse=True, return_counts=True)
    rare = np.flatnonzero(counts[number] < LEAST_PERIODS)
    if not len(rare) or not rounds:
        return [(start, number)]
    edges = np.concatenate(([-1], rare, [len(ids)]))
    wide = np.flatnonzero(np.diff(edges) > LEAST_WORDS)
    return [found for k in wide.tolist()
            for found in frequent_stretches(number[edges[k] + 1:edges[k + 1]], start + int(edges[k]) + 1, rounds - 1)]


def suffix_order(ids: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by doubling the compared length."""
    n, rank, size = len(ids), ids.astype(np.int64), 1
    while True:
        after = np.zeros(n, np.int64)
        after[:max(0, n - size)] = rank[size:] + 1
        key = rank * (n + 2) + after
        order = np.argsort(key, kind="stable")
        rank[order] = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        if rank[order[-1]] == n - 1:
            return order
        size *= 2


def common_lengths(ids: list[int], order: list[int]) -> list[int]:
    """Number of words that each suffix in sorted order shares with the one before it."""
    before, shared, length = dict(zip(order[1:], order, strict=False)), [0] * len(ids), 0
    for i in range(len(ids)):
        j = before.get(i)
        if j is None:
            length = 0
            continue
        end = len(ids) - max(i, j)
        while length < end and ids[i + length] == ids[j + length]:
            length += 1
        shared[i] = length
        length = max(0, length - 1)  # without its first word, the next suffix shares at least this much
    return [shared[i] for i in order]


def maximal_pairs(ids: np.ndarray) -> dict[tuple[int, int], int]:
    """Runs as (start, end) -> period, from the maximal pairs at a distance of at most a third of their common part."""
    order, words = suffix_order(ids).tolist(), ids.tolist()
    left = [-1, *words]  # the word before each suffix is its class; there is none before the first
    found: dict[tuple[int, int], int] = {}

    def merge(some: list[int], others: list[int], common: int) -> list[int]:
        """Two lists of suffixes as one in text order, after looking at the pairs that become neighbours."""
        if len(some) > len(others):
            some, others = others, some
        furthest = common // (LEAST_PERIODS - 1)
        for i in some:
            at = bisect_left(others, i)
            for a, b in ((others[at - 1] if at else i, i), (i, others[at] if at < len(others) else i)):
                if 0 < b - a <= furthest and b - a + common >= LEAST_WORDS and left[a] != left[b]:
                    run = a, b + common
                    found[run] = min(b - a, found.get(run, b - a))
        for i in some:
            insort(others, i)
        return others

    intervals: list[tuple[int, list[int]]] = []  # unfinished ones: common part, rising, and suffixes so far
    for suffix, common in zip(order, [*common_lengths(words, order)[1:], 0], strict=True):
        inner = [suffix]
        while intervals and intervals[-1][0] >= common:
            depth, outer = intervals.pop()
            inner = merge(inner, outer, depth)
            if depth == common:
                break
        if common >= LEAST_PERIODS - 1:  # shorter common parts hold no run
            intervals.append((common, inner))
    return found


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period."""
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    return sorted((start + a, b - a, period) for start, stretch in frequent_stretches(ids)
                  for (a, b), period in maximal_pairs(stretch).items())


def first_periods(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


def _runs_of(text: pa.Array) -> pa.Array:
    n_words, runs, collapsed = [], [], []
    for data in as_bytes(text):
        words = _WORD.findall(data)
        own = find_runs(words)
        n_words.append(len(words))
        runs.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in own])
        collapsed.append(b" ".join(first_periods(words, own)).decode())
    return pa.StructArray.from_arrays(
        [pa.array(n_words, pa.int64()), pa.array(runs, pa.list_(_RUN)), pa.array(collapsed, pa.string())],
        names=["n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Add n_words, runs and collapsed to each document.

    `runs` lists (start, length, period) in words, by start and period.
    `collapsed` is the text's words joined by single spaces, without those that
    lie behind the first period of a run.

    A missing, empty or blank text has no words, no runs and an empty
    `collapsed`. Repeated rows are worked on one by one, and an empty table
    gives an empty result. Where the table has a column of one of these names,
    the new one gets underscores at its end.
    """
    found = free_name(docs, "found")
    names = {name: free_name(docs, name) for name in ("n_words", "runs", "collapsed")}
    return (docs.withColumn(found, F.arrow_udf(_runs_of, FOUND)(F.col("text").cast("string")))
            .select(*[F.col(f"`{c}`") for c in docs.columns], *[F.col(f"{found}.{n}").alias(new) for n, new in names.items()]))
