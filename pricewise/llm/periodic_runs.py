"""Find stretches of words that repeat with a period, and collapse them to one copy.

Generated and scraped texts often get stuck in a loop. Many texts are searched at once as
one sequence of word numbers. A run of period p holds a block of half to all of p words,
at a place divisible by the block's length, that occurs again p words on. The block's
next occurrences come from a suffix array, whose places lie in a wavelet matrix; few or
evenly spaced ones leave one or two periods to try.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.text import WORD

# Words searched at once; a longer text is searched alone.
SEQUENCE_WORDS = 100_000
RUNS = "array<struct<start:long,length:long,period:long>>"


class WaveletMatrix:
    """Ranks and order statistics of any stretch of an array of numbers below ``2 ** bits``."""

    def __init__(self, values: np.ndarray, bits: int):
        self._levels = []
        for bit in reversed(range(bits)):
            ones = (values >> bit) & 1
            zeros = np.concatenate([[0], np.cumsum(1 - ones)])
            self._levels.append((bit, zeros))
            values = np.concatenate([values[ones == 0], values[ones == 1]])

    def count_below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values at places ``low`` to ``high`` (exclusive) are under ``limit``."""
        below = np.zeros(len(low), np.int64)
        for bit, zeros in self._levels:
            one = (limit >> bit) & 1 == 1
            a, b = zeros[low], zeros[high]
            below += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return below

    def smallest(self, low: np.ndarray, high: np.ndarray, nth: np.ndarray) -> np.ndarray:
        """The ``nth`` smallest value, counted from 0, at places ``low`` to ``high`` (exclusive)."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros in self._levels:
            a, b = zeros[low], zeros[high]
            one = nth >= b - a
            nth = np.where(one, nth - (b - a), nth)
            value |= one.astype(np.int64) << bit
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return value


class RepeatIndex:
    """Equal stretches of a sequence: names of all stretches of 2^k items, suffix array, wavelet matrix."""

    def __init__(self, sequence: np.ndarray):
        self.size = len(sequence)
        self.names = [np.unique(sequence, return_inverse=True)[1]]
        while 2 << len(self.names) <= 2 * self.size and self.names[-1].max() + 1 < self.size:
            left, step = self.names[-1], 1 << (len(self.names) - 1)
            right = np.zeros(self.size, np.int64)
            right[:-step] = left[step:] + 1
            self.names.append(np.unique(left * (self.size + 2) + right, return_inverse=True)[1])
        self.suffixes = np.argsort(self.names[-1], kind="stable")
        self._places = WaveletMatrix(self.suffixes, self.size.bit_length())

    def occurrences(self, at: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """The stretch of the suffix array that holds all places equal to those at ``at`` for 2^level items."""
        names = self.names[min(level, len(self.names) - 1)]
        ordered = names[self.suffixes]
        return np.searchsorted(ordered, names[at]), np.searchsorted(ordered, names[at], side="right")

    def in_window(self, low, high, start, end) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of occurrences at places ``start`` to ``end`` (exclusive): their number, the first, second and last."""
        before = self._places.count_below(low, high, start)
        count = self._places.count_below(low, high, np.minimum(end, self.size)) - before
        found = np.flatnonzero(count > 0)
        places = np.full((3, len(count)), -1)
        for row, nth in enumerate((np.zeros_like(count), np.minimum(count - 1, 1), count - 1)):
            places[row, found] = self._places.smallest(low[found], high[found], (before + nth)[found])
        return count, *places

    def equal_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items from ``a`` on equal those from ``b`` on."""
        return self._equal(a, b, 1)

    def equal_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items before ``a`` equal those before ``b``."""
        return self._equal(a, b, -1)

    def _equal(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        length = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.names))):
            step = 1 << level
            # Backwards, the stretch compared begins 2^level items earlier.
            x, y = (a + length, b + length) if way > 0 else (a - length - step, b - length - step)
            inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) + step <= self.size)
            same = inside & (self.names[level][np.where(inside, x, 0)] == self.names[level][np.where(inside, y, 0)])
            length += np.where(same, step, 0)
        return length


def periodic_runs(sequence: np.ndarray, min_length: int, min_periods: int) -> np.ndarray:
    """(start, length, period) of every maximal run, by start, then period.

    A run has at least ``min_length`` items and ``min_periods`` (3 or more) periods.
    """
    if len(sequence) < min_length:
        return np.zeros((0, 3), np.int64)
    index = RepeatIndex(sequence)
    # Blocks of this length or less lie whole in any run of min_length, with a copy one period on.
    least = max(0, (min_length // 3).bit_length() - 1)
    found = []
    for level in range(least, max(least + 1, (len(sequence) // 3).bit_length())):
        block = 1 << level
        at = np.arange(0, len(sequence) - block + 1, block)
        low, high = index.occurrences(at, level)
        again = high - low > 1
        at, low, high = at[again], low[again], high[again]
        windows = [(block, 2 * block)] if level > least else [(1, block), (block, 2 * block)]
        for nearest, farthest in windows:
            if len(at):
                found.append(_candidates(index, at, *index.in_window(low, high, at + nearest, at + farthest)))
    if not found:
        return np.zeros((0, 3), np.int64)
    at, period = (np.concatenate(parts) for parts in zip(*found))
    before, after = index.equal_before(at, at + period), index.equal_after(at, at + period)
    runs = np.stack([at - before, before + after + period, period], axis=1)
    runs = runs[(runs[:, 1] >= min_length) & (runs[:, 1] >= min_periods * period)]
    # Multiples of a period give the same stretch; the smallest comes first.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _candidates(index: RepeatIndex, at, count, first, second, last) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) to try for blocks with ``count`` occurrences in a window of their own length.

    Three or more are evenly spaced, by the block's own period. They lie in a stretch of
    that period, as does the block. Both stretches belong to a longer run only if their
    starts or their ends are one period of it apart.
    """
    few, many = (count > 0) & (count <= 2), count > 2
    places, periods = [at[few], at[few]], [first[few] - at[few], last[few] - at[few]]
    here, there, step = at[many], first[many], (second - first)[many]
    starts = [x - index.equal_before(x, x + step) for x in (here, there)]
    ends = [x + step + index.equal_after(x, x + step) for x in (here, there)]
    places += [here] * 3
    periods += [step, starts[1] - starts[0], ends[1] - ends[0]]
    place, period = np.concatenate(places), np.concatenate(periods)
    return place[period > 0], period[period > 0]


@dataclass(frozen=True)
class RunRule:
    """Which repetitions count: at least ``min_words`` long and ``min_periods`` periods."""

    min_words: int = 24
    min_periods: int = 3

    def __post_init__(self):
        if self.min_periods < 3 or self.min_words < 3:
            raise ValueError("runs need at least three periods and three words")


def _search(texts: list[list[str]], rule: RunRule) -> Iterator[tuple[np.ndarray, list[str]]]:
    """The runs of each text, with places counted in its words, and the words that are kept."""
    sizes = np.array([len(words) + 1 for words in texts])
    numbers: dict[str, int] = {}
    sequence = np.zeros(sizes.sum(), np.int64)
    ends = np.cumsum(sizes)
    # Every text ends in a number of its own, so no repetition spans two texts.
    sequence[ends - 1] = -1 - np.arange(len(texts))
    inside = np.ones(len(sequence), bool)
    inside[ends - 1] = False
    sequence[inside] = np.fromiter((numbers.setdefault(w, len(numbers)) for words in texts for w in words), np.int64)
    runs = periodic_runs(sequence, rule.min_words, rule.min_periods)
    change = np.zeros(len(sequence) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    owner = np.searchsorted(ends, runs[:, 0], side="right")
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    for i, words in enumerate(texts):
        start = ends[i] - sizes[i]
        own = runs[bounds[i]:bounds[i + 1]] - [start, 0, 0]
        yield own, [w for w, keep in zip(words, kept[start:]) if keep] if len(own) else words


def _parts(texts: Iterable[str | None]) -> Iterator[list[list[str]]]:
    """The words of the texts, in lists of texts that are searched together."""
    part: list[list[str]] = []
    size = 0
    for text in texts:
        words = WORD.findall(text) if text else []
        if part and size + len(words) > SEQUENCE_WORDS:
            yield part
            part, size = [], 0
        part.append(words)
        size += len(words)
    if part:
        yield part


def collapse_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` to texts.

    ``runs`` lists every maximal stretch of words with a smallest period that ``rule``
    counts, by start, then period. ``collapsed`` has the words left after all but the first
    period of each run is dropped, joined by single spaces. NULL and blank texts have no
    words. Columns of these names are replaced, others pass through.
    """

    @F.pandas_udf(f"struct<n_words:long,runs:{RUNS},collapsed:string>")
    def collapse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done: list[tuple] = []
            for part in _parts(batch):
                for words, (runs, kept) in zip(part, _search(part, rule)):
                    named = [dict(zip(("start", "length", "period"), run)) for run in runs.tolist()]
                    done.append((len(words), named, " ".join(kept)))
            yield pd.DataFrame(done, columns=["n_words", "runs", "collapsed"])

    found = docs.withColumn("collapsed", collapse("text"))
    return found.withColumns({name: F.col(f"collapsed.{name}") for name in ("n_words", "runs", "collapsed")})


def strongest_run(runs: Column) -> Column:
    """Of ``runs``, the one with most periods, compared exactly; the first of equals, NULL without any."""
    rest = F.slice(runs, 2, F.greatest(F.size(runs), F.lit(1)))
    return F.reduce(rest, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
