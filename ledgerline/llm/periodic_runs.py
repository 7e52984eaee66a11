"""Stretches of a text in which a few words repeat over and over.

The words of a text go one by one through a suffix automaton.  Its states form a tree in which the
path from a state to the root holds all suffixes of the words so far.  Every state remembers where
its words last ended.  A new word recolours its path with the new end, as the access step of a
link-cut tree does: the path falls into segments with one previous end each.  If a segment with
previous end ``j`` has suffixes of length ``i - j``, the last ``i - j`` words before the new end
``i`` repeat the ones before them.  Such a square is extended both ways to the whole run.

Most text has no runs.  A run of at least four periods repeats its own phrases of five words at a
distance of one period, so the automaton only reads stretches where phrases return soon enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import text as T

#: A run has at least so many periods and so many words.
PERIODS = 4
WORDS = 6
#: Words of the phrases that must return; a run of one repeated word has six words at least.
PHRASE = 5


def squares(words: list[int]) -> Iterator[tuple[int, int]]:
    """``(end, period)`` for every place where the last ``period`` words equal those before them.

    Only periods that have no smaller period themselves are given, for each end all of them.
    """
    step: list[dict[int, int]] = [{}]
    link, length, ends, last = [-1], [0], [], 0
    for word in words:
        state = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        ends.append(state)
        at, last = last, state
        while at >= 0 and word not in step[at]:
            step[at][word] = state
            at = link[at]
        if at < 0:
            continue
        target = step[at][word]
        if length[target] > length[at] + 1:
            split = len(step)
            step.append(dict(step[target]))
            length.append(length[at] + 1)
            link.append(link[target])
            link[target] = split
            while at >= 0 and step[at].get(word) == target:
                step[at][word] = split
                at = link[at]
            target = split
        link[state] = target

    # The tree is cut into chains, each going on in the largest branch, so that every path to the
    # root meets few of them.
    order = np.argsort(np.array(length), kind="stable").tolist()
    below, branch, head = [1] * len(step), [0] * len(step), list(range(len(step)))
    for state in reversed(order[1:]):
        above = link[state]
        below[above] += below[state]
        if not branch[above] or below[state] > below[branch[above]]:
            branch[above] = state
    for state in order[1:]:
        if branch[link[state]] == state and link[state]:
            head[state] = head[link[state]]

    # For each chain its segments (longest suffix, last end), the one nearest to the root on top.
    segments: dict[int, list[tuple[int, int]]] = {}
    for end, state in enumerate(ends):
        while state > 0:
            top, longest = head[state], length[state]
            chain = segments.setdefault(top, [])
            shorter = length[link[top]]
            while chain and shorter < longest:
                reach, before = chain[-1]
                if shorter < end - before <= min(reach, longest):
                    yield end, end - before
                if reach > longest:
                    break
                shorter = reach
                chain.pop()
            chain.append((longest, end))
            state = link[top]


def _equal_steps(words: np.ndarray, place: int, period: int, step: int) -> int:
    """How many words from ``place`` on, going by ``step``, equal those one period before."""
    count, size = 0, 64
    while True:
        if step > 0:
            new, old = words[place : place + size], words[place - period : place - period + size]
        else:
            first = max(place - size + 1, period)
            new, old = words[first : place + 1][::-1], words[first - period : place - period + 1][::-1]
        size_here = min(len(new), len(old))
        differ = np.flatnonzero(new[:size_here] != old[:size_here])
        if len(differ):
            return count + int(differ[0])
        count += size_here
        if size_here < size:
            return count
        place += step * size
        if place < period:
            return count
        size *= 2


def _candidates(words: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of words that hold all runs; each run starts and ends within one of them."""
    if len(words) < WORDS:
        return []
    size = len(words) - PHRASE + 1
    phrase = np.zeros(size, np.uint64)
    for place in range(PHRASE):
        phrase = T.mixed(phrase + words[place : place + size].astype(np.uint64) + np.uint64(1))
    order = np.argsort(phrase, kind="stable")
    back = np.full(size, len(words))
    same = phrase[order[1:]] == phrase[order[:-1]]
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    # Phrases that return in a row, and the longest period that so many of them allow.
    returns = np.concatenate([[False], back < len(words), [False]])
    edges = np.flatnonzero(returns[1:] != returns[:-1])
    ranges: list[tuple[int, int]] = []
    for first, last in zip(edges[::2].tolist(), edges[1::2].tolist()):
        longest = (last - first + PHRASE) // (PERIODS - 1) + 1
        if back[first:last].min() > longest:
            continue
        begin, end = max(0, first - longest), last + PHRASE - 1
        if ranges and begin <= ranges[-1][1]:
            ranges[-1] = (min(begin, ranges[-1][0]), end)
        else:
            ranges.append((begin, end))
    return ranges


def runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in a list of word numbers, by start and period."""
    found = set()
    for begin, end in _candidates(words):
        reached: dict[int, int] = {}
        for place, period in squares(words[begin:end].tolist()):
            place += begin
            if place <= reached.get(period, -1):
                continue
            last = place + _equal_steps(words, place + 1, period, 1)
            first = place + 1 - period - _equal_steps(words, place, period, -1)
            reached[period] = last
            length = last - first + 1
            if length >= max(WORDS, PERIODS * period):
                found.add((first, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _collapse(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    words = (text or "").encode().split()
    numbers: dict[bytes, int] = {}
    found = runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64))
    if found:
        kept = np.ones(len(words), bool)
        for start, length, period in found:
            kept[start + period : start + length] = False
        words = [words[k] for k in np.flatnonzero(kept)]
    return found, b" ".join(words).decode()


RUNS = "array<struct<start: long, length: long, period: long>>"


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Find the runs of every text, and shorten each to its first period.

    Words are what white space (space, tab, line and page breaks) separates.  A run is a stretch of
    at least six words and four periods in which words one period apart are equal; the period is
    its smallest one, and no word next to the run continues it.

    ``documents`` needs ``text`` and keeps its other columns.  Adds ``runs``, an array of start (a
    word number from 0), length and period in words, by start and period; and ``collapsed``, the
    words that no run holds after its first period, joined by blanks.  Columns of these names are
    replaced.  A missing text counts as empty; it has no runs and an empty ``collapsed``.  Rows do
    not influence each other.  A task holds the words of one text at a time.
    """
    names = [c for c in documents.columns if c not in ("runs", "collapsed")]
    schema = documents.select(*names).withColumns({"runs": F.lit(None).cast(RUNS), "collapsed": F.lit("")}).schema
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in T.pieces(batch, "text"):
                found, texts = zip(*(_collapse(t) for t in piece.column("text").to_pylist()))
                found = [[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in found]
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns, pa.array(found, kind), pa.array(texts, pa.string())], names=[*names, "runs", "collapsed"]
                )

    return documents.select(*names).mapInArrow(run, schema)
