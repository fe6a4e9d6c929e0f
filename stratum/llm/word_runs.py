"""Periodic runs of words: stretches in which a phrase repeats several times in a row.

The words of many texts form one sequence with an enhanced suffix array: suffixes
in order (texts never mix), their ranks, and the common prefixes of neighbours.
A square, a phrase followed by itself, shows as two suffixes that lie one phrase
apart in the text and agree for exactly one phrase.  Such a pair parts at one
interval of common prefixes, so looking only at the suffixes on the smaller
side of each interval finds all squares.  Squares are then rotated to the left as
far as the period holds, and squares of one stretch are merged into its run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import slices

CHUNK = 1 << 21


class SuffixArray:
    """Suffixes of several sequences of numbers, sorted by sequence and then by content.

    ``names[k][i]`` stands for the 2**k numbers from place i on: equal names, equal
    numbers.  Stretches that reach over a sequence's end are equal to no other.
    """

    def __init__(self, numbers: np.ndarray, owner: np.ndarray):
        size = len(numbers)
        order = np.lexsort((numbers, owner))
        change = np.ones(size, dtype=bool)
        change[1:] = (numbers[order[1:]] != numbers[order[:-1]]) | (owner[order[1:]] != owner[order[:-1]])
        names = np.empty(size, dtype=np.int32)
        names[order] = np.maximum.accumulate(np.where(change, np.arange(size), 0))
        self.names, self.owner = [names], owner
        open_, length = order[self._shared(change)], 1
        while len(open_):
            # Only places whose name isn't unique are sorted again, by the name of what follows.
            after = open_ + length
            inside = after < size
            inside[inside] = owner[after[inside]] == owner[open_[inside]]
            following = np.full(len(open_), -1, dtype=np.int64)
            following[inside] = names[after[inside]]
            by = np.lexsort((following, names[open_]))
            open_, following = open_[by], following[by]
            group = names[open_]
            first = np.ones(len(open_), dtype=bool)
            first[1:] = group[1:] != group[:-1]
            change = first.copy()
            change[1:] |= following[1:] != following[:-1]
            counter = np.arange(len(open_))
            start = np.maximum.accumulate(np.where(first, counter, 0))
            names = names.copy()
            names[open_] = group + np.maximum.accumulate(np.where(change, counter, 0)) - start
            self.names.append(names)
            open_, length = open_[self._shared(change)], length * 2
        self.rank = names
        self.suffixes = np.empty(size, dtype=np.int64)
        self.suffixes[names] = np.arange(size)
        self.common = np.zeros(size, dtype=np.int64)
        self.common[1:] = self.agree(self.suffixes[:-1], self.suffixes[1:])

    @staticmethod
    def _shared(change: np.ndarray) -> np.ndarray:
        """Rows of groups with several rows, given where groups start."""
        return ~(change & np.append(change[1:], True))

    def agree(self, a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many numbers are equal from the places a and b on, or, backwards, before them."""
        a, b, total = a.copy(), b.copy(), np.zeros(len(a), dtype=np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            step, names = 1 << level, self.names[level]
            x, y = (a - step, b - step) if backwards else (a, b)
            possible = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(names))
            equal = np.flatnonzero(possible)
            equal = equal[names[x[equal]] == names[y[equal]]]
            move = -step if backwards else step
            a[equal] += move
            b[equal] += move
            total[equal] += step
        return total


def intervals(common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places where common prefixes part, with the first and the last suffix of the interval around each.

    Each part of an interval with equal minima is split at its first one.
    """
    parts = np.flatnonzero(common > 0)
    depth = common[parts]
    lows = [common]
    while 2 << len(lows) - 1 < len(common) and (lows[-1] > 0).any():
        step = 1 << len(lows) - 1
        lower = np.zeros_like(common)
        lower[step:] = np.minimum(lows[-1][step:], lows[-1][:-step])
        lows.append(lower)
    left, right = parts - 1, parts.copy()
    for level in range(len(lows) - 1, -1, -1):
        step, lower = 1 << level, lows[level]
        fits = lower[left] > depth
        left = np.where(fits, left - step, left)
        end = np.minimum(right + step, len(common) - 1)
        fits = (right + step < len(common)) & (lower[end] >= depth)
        right = np.where(fits, right + step, right)
    return parts, left, right


def squares(suffixes: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the phrase of every square that can't be moved to the right."""
    parts, left, right = intervals(suffixes.common)
    starts, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    smaller_left = parts - left <= right - parts + 1
    first, count = np.where(smaller_left, left, parts), np.minimum(parts - left, right - parts + 1)
    other = np.where(smaller_left, parts, left), np.where(smaller_left, right, parts - 1)
    total, begin = np.cumsum(count), 0
    while begin < len(parts):
        end = max(begin + 1, int(np.searchsorted(total, (total[begin - 1] if begin else 0) + CHUNK, side="right")))
        chosen = np.repeat(np.arange(begin, end), count[begin:end])
        offset = np.arange(len(chosen)) - np.repeat(np.cumsum(count[begin:end]) - count[begin:end], count[begin:end])
        place, depth = suffixes.suffixes[first[chosen] + offset], suffixes.common[parts[chosen]]
        for partner in (place + depth, place - depth):
            inside = np.flatnonzero((partner >= 0) & (partner < len(suffixes.rank)))
            rank = suffixes.rank[partner[inside]]
            inside = inside[(rank >= other[0][chosen[inside]]) & (rank <= other[1][chosen[inside]])]
            starts.append(np.minimum(place, partner)[inside])
            periods.append(depth[inside])
        begin = end
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(numbers: np.ndarray, owner: np.ndarray, repeats: int, shortest: int) -> np.ndarray:
    """Rows of start, length and smallest period of all runs, in order of start and period.

    A run has at least ``shortest`` numbers and ``repeats`` periods, and no neighbour continues it.
    """
    if not len(numbers):
        return np.zeros((0, 3), dtype=np.int64)
    suffixes = SuffixArray(numbers, owner)
    start, period = squares(suffixes)
    end = start + 2 * period
    start = start - suffixes.agree(start, start + period, backwards=True)
    wide = end - start >= np.maximum(shortest, repeats * period)
    start, end, period = start[wide], end[wide], period[wide]
    # Multiples of a run's period lead to the same stretch; the smallest comes first.
    order = np.lexsort((period, end, start))
    runs = np.stack([start, end - start, period], axis=1)[order]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(documents: DataFrame, repeats: int = 4, shortest: int = 6) -> DataFrame:
    """doc_id, runs (start, length and period in words, by start, then period) and collapsed of every document.

    ``collapsed`` holds the words joined by single spaces, without those that only
    repeat: each run keeps its first period.  Words are parted by spaces and the
    control characters 9 to 13.  A null text has no words, no runs, and an empty
    collapsed text.  Repeated rows give repeated results; other columns are ignored.
    """
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch):
                words = [(text or "").encode().split() for text in texts.column("text").to_pylist()]
                bounds = np.concatenate([[0], np.cumsum([len(own) for own in words])])
                number: dict[bytes, int] = {}
                numbers = np.fromiter((number.setdefault(word, len(number)) for own in words for word in own), np.int64, bounds[-1])
                owner = np.repeat(np.arange(len(words)), np.diff(bounds))
                runs = find_runs(numbers, owner, repeats, shortest)
                own = owner[runs[:, 0]]
                repeated = np.zeros(len(numbers) + 1, dtype=np.int64)
                np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
                np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(repeated)[:-1] == 0
                collapsed = []
                for i, text in enumerate(words):
                    keep = kept[bounds[i]:bounds[i + 1]]
                    collapsed.append(b" ".join(text if keep.all() else [word for word, stays in zip(text, keep) if stays]).decode())
                fields = [pa.array(runs[:, 0] - bounds[own]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
                offsets = np.searchsorted(own, np.arange(len(words) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    texts.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                    pa.array(collapsed, pa.string())], names=["doc_id", "runs", "collapsed"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        searched, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the run that repeats most often (null without runs), and
    SHA-256 digests of the list of runs and of the collapsed text.

    Of runs that repeat equally often the first counts, then the one with the smaller period.
    """
    runs = periodic_runs(documents)
    most = F.array_min(F.transform("runs", lambda run: F.struct((-run.length / run.period).alias("repeats"), run.start, run.period, run.length)))
    lines = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n"))), "")
    return (runs.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("most.start").alias("start"), F.col("most.length").alias("length"),
        F.col("most.period").alias("period"), F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
