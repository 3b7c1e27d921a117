"""Periodic runs of words, found by the branching-tandem test on an enhanced suffix array.

A run is a stretch of words that repeats with a period, such as a phrase that a page holds ten
times in a row.  Many texts are searched at once: their words stand in one array, and suffixes
are sorted by text first, so no repeat joins two texts.

1. Prefix doubling sorts the suffixes.  Only those that share a prefix with another one go on to
   the next round, and nearly all are told apart by their first few words.
2. Every LCP interval of depth d is a repeated passage of d words with all its occurrences.  For
   the suffixes i of all children but the largest, the inverse suffix array tells whether i + d or
   i - d is in the interval too.  If so, the passage stands twice in a row there and the next word
   breaks the pattern: the last square of a run.
3. A square is rotated to the left, word by word, as long as the period holds.  That gives the
   run.  Squares of several periods of the same run merge into the one with the smallest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that are searched at once, about; a longer text is searched alone.
TOGETHER = 200_000
#: Suffixes that are tested at once.
TESTED = 1_000_000


@dataclass(frozen=True)
class Repetition:
    """Runs of ``times`` periods or more (2 at least) with at least ``words`` words."""

    times: int = 4
    words: int = 6


def sorted_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(suffix array, LCP array) of ``codes``.

    ``codes`` ends in a code that no other place has.  The LCP array holds at j what suffixes j - 1 and j share.
    """
    size = len(codes)
    order = np.argsort(codes, kind="stable")
    first = np.flatnonzero(np.diff(codes[order], prepend=-1))
    rank = np.empty(size, np.int64)
    rank[order] = np.repeat(first, np.diff(first, append=size))
    levels, width = [rank.copy()], 1
    # a rank is the place of the first suffix of equal beginning; those with such company are open
    shared = np.diff(first, append=size) > 1
    places = np.flatnonzero(np.repeat(shared, np.diff(first, append=size)))
    while len(places):
        suffixes = order[places]
        key = rank[suffixes] * size + rank[suffixes + width]
        by_key = np.argsort(key, kind="stable")
        suffixes, key = suffixes[by_key], key[by_key]
        order[places] = suffixes
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        lengths = np.diff(starts, append=len(key))
        rank[suffixes] = np.repeat(places[starts], lengths)
        places = places[np.repeat(lengths > 1, lengths)]
        width *= 2
        levels.append(rank.copy())
    common = np.zeros(size, np.int64)
    open_places = np.arange(1, size)
    open_places = open_places[levels[0][order[1:]] == levels[0][order[:-1]]]
    a, b = order[open_places - 1], order[open_places]
    found = np.zeros(len(open_places), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        equal = levels[level][a + found] == levels[level][b + found]
        found += equal * 2 ** level
    common[open_places] = found
    return order, common


def nearest_lower(values: np.ndarray, equal: bool) -> np.ndarray:
    """For each place with a value above 0, the last place before it with a lower value (or an equal one, if so asked).

    The first value is 0.  Places jump on from the places where others have stopped so far, so few rounds are needed.
    """
    before = np.maximum(np.arange(-1, len(values) - 1), 0)
    open_places = np.flatnonzero(values)
    while len(open_places):
        there = values[before[open_places]]
        passed = there > values[open_places] if equal else there >= values[open_places]
        open_places = open_places[passed]
        before[open_places] = before[before[open_places]]
    return before


def last_squares(codes: np.ndarray, times: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(start, period) of the last square of each run with ``times`` periods or more."""
    order, common = sorted_suffixes(codes)
    size = len(codes)
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    bounds = np.flatnonzero(common)
    # a 0 at both ends closes all intervals
    values = np.append(common, 0)
    low, left = nearest_lower(values, False), nearest_lower(values, True)
    high, right = ((size - nearest_lower(values[::-1], equal))[::-1] for equal in (False, True))
    # the child left of every boundary, and the last child of each interval
    last = bounds[values[right[bounds]] < values[bounds]]
    boundary = np.concatenate([bounds, last])
    start = np.concatenate([left[bounds], last])
    length = np.concatenate([bounds, right[last]]) - start
    # an interval is known by its first place and depth; its largest child is spared
    interval = low[boundary] * size + common[boundary]
    by_size = np.lexsort((length, interval))
    largest = np.diff(interval[by_size], append=-1) != 0
    # the interval holds one suffix for each period of the run
    enough = (high[boundary] - low[boundary])[by_size] >= times
    kept = by_size[~largest & enough]
    ends = np.cumsum(length[kept])
    done = 0
    while done < len(kept):
        upto = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + TESTED, "right")))
        some = kept[done:upto]
        done = upto
        n = length[some]
        suffix = order[np.repeat(start[some] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        depth, least, most = (np.repeat(x[boundary[some]], n) for x in (common, low, high))

        def inside(at: np.ndarray) -> np.ndarray:
            found = place[np.clip(at, 0, size - 1)]
            return (at >= 0) & (at < size) & (found >= least) & (found < most)

        for first in (suffix, suffix - depth):
            square = inside(first) & inside(first + depth)
            for back in range(1, times - 1):
                square &= inside(first - back * depth)
            at, period = first[square], depth[square]
            breaks = codes[at + period] != codes[at + 2 * period]
            yield at[breaks], period[breaks]


def period_start(codes: np.ndarray, start: int, period: int) -> int:
    """The first place from which the period holds without a break up to ``start``."""
    step = 64
    while start > 0:
        low = max(0, start - step)
        differ = np.flatnonzero(codes[low:start] != codes[low + period:start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, step = low, 2 * step
    return 0


def periodic_runs(codes: np.ndarray, wanted: Repetition) -> list[tuple[int, int, int]]:
    """(start, length, period) of all wanted runs in ``codes``, by start, then period."""
    squares = [np.stack(found) for found in last_squares(codes, wanted.times)]
    if not squares:
        return []
    at, period = np.concatenate(squares, axis=1)
    by_end = np.lexsort((period, at + 2 * period))
    runs, end = [], -1
    for start, p in zip(at[by_end].tolist(), period[by_end].tolist()):
        if start + 2 * p != end:
            end, here = start + 2 * p, []
        # a square of several periods lies within the run already found for one
        if any(p % q == 0 and first <= start for first, q in here):
            continue
        first = period_start(codes, start, p)
        here.append((first, p))
        if end - first >= max(wanted.words, wanted.times * p):
            runs.append((first, end - first, p))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def searched(texts: list[str | None], wanted: Repetition) -> tuple[list[list[tuple[int, int, int]]], list[str]]:
    """For each text its runs and the text without repetitions."""
    words = [(text or "").encode().split() for text in texts]
    lengths = np.array([len(w) for w in words])
    starts = np.cumsum(lengths + 1) - lengths - 1
    names: dict[bytes, int] = {}
    # the text's number comes first in every code; 0 ends a text
    codes = np.concatenate([np.fromiter((*(names.setdefault(w, len(names) + 1) for w in own), 0), np.int64, len(own) + 1) for own in words])
    codes += np.repeat(np.arange(len(words)), lengths + 1) * (len(names) + 1)
    runs = [[] for _ in words]
    repeated = np.zeros(len(codes) + 1, np.int64)
    for start, length, period in periodic_runs(codes, wanted):
        text = int(np.searchsorted(starts, start, "right")) - 1
        runs[text].append((start - int(starts[text]), length, period))
        repeated[start + period] += 1
        repeated[start + length] -= 1
    kept = np.cumsum(repeated) == 0
    return runs, [b" ".join(own if not found else [w for w, k in zip(own, kept[start:start + len(own)]) if k]).decode()
                  for own, found, start in zip(words, runs, starts)]


def periodic_passages(docs: DataFrame, wanted: Repetition = Repetition()) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, runs and collapsed.

    Words stand between blanks and are numbered from 0.  ``runs`` lists all runs (start, length, period),
    in words, by start and then period; none can be made longer, and each has its smallest period.  ``collapsed`` holds
    the text's words, joined by single blanks, without those that a run repeats after its first period.
    Null and empty texts have no words and no runs.  Rows are independent: repeated rows repeat
    their result, a null doc_id stays null, other columns are ignored, and an empty table gives an empty one.
    """
    run = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            done = 0
            while done < batch.num_rows:
                # a word takes about six bytes
                upto = max(done + 1, int(np.searchsorted(sizes, (sizes[done - 1] if done else 0) + 6 * TOGETHER, "right")))
                part = batch.slice(done, upto - done)
                done = upto
                texts = part.column(1).to_pylist()
                runs, collapsed = searched(texts, wanted)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len((t or "").encode().split()) for t in texts], pa.int64()),
                    pa.array([[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs], run),
                    pa.array(collapsed, pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        search, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(docs: DataFrame, wanted: Repetition = Repetition()) -> DataFrame:
    """Per row of ``docs``: number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs, the first by start and period counts; its exponent is in thousandths.
    """
    # the greatest (length, -start, -period)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return periodic_passages(docs, wanted).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
