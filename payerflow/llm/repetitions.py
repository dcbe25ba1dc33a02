"""Periodic runs in texts: stretches of words that repeat themselves.

Stuck generators, broken crawls and copied table rows leave a phrase many times
in a row.  A run is such a stretch: words one period apart are equal all along,
and no neighbouring word goes on with it.

Runs are found by internal pattern matching.  A suffix array orders the places
of a text by what follows them; a wavelet tree over it answers where a block of
words comes next after a given place.  Blocks of 4, 8, 16 and more words, placed
half a block apart, are looked up in the windows that follow them: every run
holds a block that comes again one period later.  A block that comes three times
within its own length comes in even steps, so the first two places stand for
all, and the ends of the stretches that those steps cover give the possible
periods.  Each is then extended to both sides as far as it holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerflow.llm.words import WordHasher, mix, text_slices

#: Words that a run has at least.  The blocks below rely on it.
LEAST_WORDS = 12
#: The shortest blocks have 2**2 words.
_FIRST_LEVEL = 2


class _Text:
    """The words of one slice of texts, named so that equal stretches are found fast.

    ``names[k][i]`` names the 2**k words from place i: stretches of one text
    that are equal have equal names, and names rise in dictionary order.  A name
    is the number of stretches before it, so names at the last level, where no
    two are equal, are the places' ranks in the suffix array.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        self.n = n = len(words)
        self.bounds = np.concatenate([[0], np.cumsum(counts)])
        ends = np.repeat(self.bounds[1:], counts)
        # Words of different texts never count as equal.
        symbols = mix(words + mix(np.repeat(np.arange(1, len(counts) + 1, dtype=np.uint64), counts)))
        self.names = [np.zeros(n, np.int32)]
        repeated, width = self._split(self.names[0], np.arange(n), symbols), 1
        while len(repeated):
            names = self.names[-1]
            after = repeated + width
            inside = after < ends[repeated]
            follow = np.where(inside, names[np.minimum(after, n - 1)], -1).astype(np.int64)
            self.names.append(names.copy())
            repeated = self._split(self.names[-1], repeated, names[repeated] * np.int64(n + 1) + follow + 1)
            width *= 2

    @staticmethod
    def _split(names: np.ndarray, places: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Rename ``places``, whole groups of equal names, by their keys; returns those still equal to another."""
        order = np.argsort(keys)
        places, keys = places[order], keys[order]
        old = names[places]
        at = np.arange(len(places))
        new_key = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
        new_group = np.concatenate([[True], old[1:] != old[:-1]]) if len(keys) else new_key
        names[places] = old + np.maximum.accumulate(np.where(new_key, at, 0)) - np.maximum.accumulate(
            np.where(new_group, at, 0))
        alone = new_key & np.concatenate([new_key[1:], [True]]) if len(keys) else new_key
        return np.sort(places[~alone])

    def equal_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from place a on equal those from a later place b on."""
        length = np.zeros(len(a), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            x, y = a + length, b + length
            same = y < self.n
            same[same] = self.names[level][x[same]] == self.names[level][y[same]]
            length += same.astype(np.int64) << level
        return length

    def equal_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before place a equal those before a later place b."""
        length = np.zeros(len(a), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            x, y = a - length - (1 << level), b - length - (1 << level)
            same = x >= 0
            same[same] = self.names[level][x[same]] == self.names[level][y[same]]
            length += same.astype(np.int64) << level
        return length


class _WaveletTree:
    """Counts and finds values in ranges of an array, for many ranges at once."""

    def __init__(self, values: np.ndarray, limit: int):
        self.levels = []
        for shift in range(int(limit).bit_length() - 1, -1, -1):
            low = (values >> shift & 1) == 0
            zeros = np.zeros(len(values) + 1, np.int32)
            np.cumsum(low, out=zeros[1:])
            self.levels.append((shift, zeros))
            values = np.concatenate([values[low], values[~low]])

    def below(self, low, high, value):
        """How many values of the range low..high are below ``value``."""
        count = np.zeros(len(low), np.int64)
        for shift, zeros in self.levels:
            to_low, to_high = zeros[low], zeros[high]
            one = (value >> shift & 1) == 1
            count += np.where(one, to_high - to_low, 0)
            low, high = (np.where(one, zeros[-1] + low - to_low, to_low),
                         np.where(one, zeros[-1] + high - to_high, to_high))
        return count

    def at_rank(self, low, high, rank):
        """The value of the range that has ``rank`` smaller ones."""
        value = np.zeros(len(low), np.int64)
        for shift, zeros in self.levels:
            to_low, to_high = zeros[low], zeros[high]
            one = rank >= to_high - to_low
            rank = np.where(one, rank - (to_high - to_low), rank)
            value |= one.astype(np.int64) << shift
            low, high = (np.where(one, zeros[-1] + low - to_low, to_low),
                         np.where(one, zeros[-1] + high - to_high, to_high))
        return value


def _possible_periods(text: _Text):
    """Places of blocks, each with a period that a run around it may have."""
    if len(text.names) <= _FIRST_LEVEL + 1:
        return
    names = text.names[_FIRST_LEVEL]
    by_rank = np.argsort(text.names[-1])
    ordered = names[by_rank]
    again = np.concatenate([[False], ordered[1:] == ordered[:-1]])
    again[:-1] |= again[1:]
    # Only places whose block comes again can lie in a run.
    suffixes = by_rank[again]
    tree = _WaveletTree(suffixes, text.n)
    for level in range(_FIRST_LEVEL, len(text.names) - 1):
        size = 1 << level
        names = text.names[level]
        ordered = names[suffixes]
        place = np.arange(0, text.n, size // 2)
        low, high = (np.searchsorted(ordered, names[place], side) for side in ("left", "right"))
        several = high - low > 1
        place, low, high = place[several], low[several], high[several]

        def before_word(distance):
            return tree.below(low, high, np.minimum(place + distance, text.n))

        past = before_word(3 * size - 1)
        near = past - before_word(1) > 0
        place, low, high, past = place[near], low[near], high[near], past[near]
        if not len(place):
            continue
        # The window that follows a block is cut where the block could come in other steps.
        cuts = [before_word(1), before_word(size + 1), before_word(2 * size + 1), past]
        for before, after in zip(cuts, cuts[1:]):
            count = after - before
            met = count > 0
            at, lo, hi, rank = place[met], low[met], high[met], before[met]
            next_one = tree.at_rank(lo, hi, rank)
            yield at, next_one - at
            met = count[met] > 1
            at, lo, hi, rank, next_one = at[met], lo[met], hi[met], rank[met], next_one[met]
            second = tree.at_rank(lo, hi, rank + 1)
            yield at, second - at
            met = count[count > 1] > 2
            yield from _periods_of_steps(text, at[met], next_one[met], (second - next_one)[met])


def _periods_of_steps(text: _Text, place, other, step):
    """Periods that join two stretches, one around each place, that repeat every ``step`` words.

    A run that holds both and is longer than either has its period from one
    stretch's start to the other's, or from end to end, or the next value after
    those at which the steps of both agree.
    """
    def bounds(at):
        return at - text.equal_before(at, at + step), at + step + text.equal_after(at, at + step)

    (start, end), (other_start, other_end) = bounds(place), bounds(other)
    offset = other - place
    for apart in (other_start - start, other_end - end):
        period = offset - (offset - apart) // step * step
        fits = (period > 0) & (place + period < text.n)
        yield place[fits], period[fits]


def find_runs(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """All runs in a slice of texts: (text number, start, length, period), in that order.

    ``words`` holds the word hashes of all texts, ``counts`` the words of each.
    """
    text = _Text(words, counts)
    found = [np.zeros((3, 0), np.int64)]
    for place, period in _possible_periods(text):
        start = place - text.equal_before(place, place + period)
        end = place + period + text.equal_after(place, place + period)
        run = end - start >= np.maximum(LEAST_WORDS, 2 * period)
        one = np.array([start[run], end[run], period[run]], np.int64)
        # Blocks next to each other mostly lie in the same run.
        found.append(one[:, np.concatenate([[True], (one[:, 1:] != one[:, :-1]).any(axis=0)])] if run.any() else one)
    start, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # Multiples of a run's period hold for the same stretch.
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[smallest], end[smallest], period[smallest]
    number = np.searchsorted(text.bounds, start, "right") - 1
    order = np.lexsort((period, start, number))
    return number[order], (start - text.bounds[number])[order], (end - start)[order], period[order]


def _collapsed(texts: list[bytes], spans, kept: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Each text's kept words, with one space between them."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8).copy()
    starts, ends = spans[0][kept], spans[1][kept]
    data[ends] = 0x20
    edges = np.zeros(len(data) + 2, np.int8)
    edges[starts] += 1
    edges[ends + 1] -= 1
    out = data[np.cumsum(edges[:-2], dtype=np.int8) > 0].tobytes()
    sizes = np.concatenate([[0], np.cumsum(np.where(kept, spans[1] - spans[0] + 1, 0))])
    cuts = sizes[np.concatenate([[0], np.cumsum(counts)])].tolist()
    return [out[a: max(a, b - 1)] for a, b in zip(cuts, cuts[1:])]


def _run_batches(batches):
    hasher = WordHasher(fold_case=False)
    for batch in batches:
        for first, texts in text_slices(batch.column("text")):
            words, counts = hasher(texts)
            number, start, length, period = find_runs(words, counts)
            begins = np.concatenate([[0], np.cumsum(counts)])
            repeated = np.zeros(len(words) + 1, np.int64)
            np.add.at(repeated, begins[number] + start + period, 1)
            np.add.at(repeated, begins[number] + start + length, -1)
            kept = np.cumsum(repeated[:-1]) == 0
            runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start, length, period)],
                                              names=["start", "length", "period"])
            offsets = np.searchsorted(number, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(first, len(texts)),
                pa.array(counts, pa.int64()),
                pa.ListArray.from_arrays(offsets, runs),
                pa.array(_collapsed(texts, hasher.spans, kept, counts), pa.binary()).cast(pa.string()),
            ], names=["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs, and its text without the repetitions.

    ``docs`` needs doc_id and text; other columns are ignored, whatever their
    names.  Words are what ASCII white space separates; upper and lower case
    differ.  A run has at least 12 words and two whole periods, and its period
    is the smallest that holds.  Runs may overlap.

    Returns one row per input row: doc_id, n_words, runs (start, length and
    period in words, counted from 0, by start and period) and collapsed (the
    words outside any run's repetitions, with one space between: of every run
    its first period stays).  Null, empty and blank texts have no run and an
    empty collapsed text.  Rows that repeat an id each get a row.  An empty
    table gives an empty result.

    Texts are handled in slices of about a megabyte, a longer text by itself;
    memory is in proportion to the slice.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        _run_batches, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
                      "collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Every document's longest run, and digests by which two passes over a corpus can be compared.

    Returns one row per input row: doc_id, n_runs, start, length, period and
    exponent_milli (periods in the run, in thousandths) of the longest run (of
    equal ones the first, then the one with the shorter period; null without a
    run), runs_sha256 (of all runs as ``start,length,period`` lines) and
    collapsed_sha256 (of the text without repetitions).
    """
    run = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"),
                                                             (-r.period).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(r.start, F.lit(","), r.length, F.lit(","), r.period,
                                                                F.lit("\n"))), "")
    longest = periodic_runs(docs).withColumn("run", run)
    return longest.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("run.start")).alias("start"),
        F.col("run.length").alias("length"), (-F.col("run.period")).alias("period"),
        F.expr("run.length * 1000 div -run.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
