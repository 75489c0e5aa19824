"""Periodic runs of words: stretches in which the same words come round again and again.

The words of many texts become one array of numbers, in which each text ends with a number of
its own, so that no match crosses texts.  A run of four periods or more covers at least four
neighbouring multiples of its period, so each period only looks at its own multiples (a harmonic
grid: n/1 + n/2 + ... places) for four equal words.  From such places, the longest common
extensions to both sides give the run.

Extensions are answered from a difference cover: three of every seven suffixes are sorted, any two
places reach sorted suffixes after the same few words, and a table of range minima over the
neighbours' common lengths does the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from trendspark.llm.text import documents

#: A run repeats its period at least so often, and has at least so many words.
REPEATS, SHORTEST = 4, 6

#: The differences of these places, modulo CYCLE, are all numbers below CYCLE.
COVER, CYCLE = (0, 1, 3), 7
#: After how many words two places, modulo CYCLE, both stand in the cover.
_STEPS = np.array(
    [[next(s for s in range(CYCLE) if {(a + s) % CYCLE, (b + s) % CYCLE} <= set(COVER)) for b in range(CYCLE)]
     for a in range(CYCLE)]
)
_SLOT = np.array([COVER.index(r) if r in COVER else -1 for r in range(CYCLE)])

#: Texts are searched together up to about so many words, and extended from so many places at once.
_GROUP_WORDS = 1 << 20
_PLACES = 1 << 20


def _ranks(keys_in_order: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The rank of each entry, equal for equal keys; keys stand in columns, sorted by ``order``."""
    changed = (keys_in_order[..., 1:] != keys_in_order[..., :-1]).reshape(-1, len(order) - 1).any(axis=0)
    ranks = np.zeros(len(order), np.int64)
    ranks[order[1:]] = np.cumsum(changed)
    return ranks


class Extensions:
    """How many words agree from two places on, for many pairs of places at once.

    No two suffixes of ``codes`` may agree to their end: each text closes with a number of its own.
    """

    def __init__(self, codes: np.ndarray):
        own = codes.max(initial=0) + 1 + np.arange(CYCLE + -len(codes) % CYCLE)
        self._codes = np.concatenate([codes, own, np.zeros(CYCLE, codes.dtype)])
        self._columns = (len(codes) + len(own)) // CYCLE
        size = self._columns * CYCLE
        blocks = np.stack(
            [np.concatenate([self._codes[r + t : r + t + size : CYCLE] for r in COVER]) for t in range(CYCLE)]
        )
        order = np.lexsort(blocks[::-1])
        levels = [_ranks(blocks[:, order], order)]
        while levels[-1].max() < len(order) - 1:  # twice as many words each time
            ranks = levels[-1].reshape(len(COVER), -1)
            ahead = np.zeros_like(ranks)
            step = 1 << (len(levels) - 1)
            ahead[:, :-step] = ranks[:, step:] + 1
            keys = (ranks * (len(order) + 1) + ahead).ravel()
            order = np.argsort(keys, kind="stable")
            levels.append(_ranks(keys[order], order))
        self._rank = levels[-1]
        self._minima = self._range_minima(self._neighbours(order, levels))

    def _neighbours(self, order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """The words that each sorted suffix shares with the next one."""
        a, b = order[:-1].copy(), order[1:].copy()
        for k in reversed(range(len(levels) - 1)):
            same = (levels[k][a] == levels[k][b]).astype(np.int64) << k
            a += same
            b += same
        shared = (a - order[:-1]) * CYCLE
        places = [np.array(COVER)[x // self._columns] + x % self._columns * CYCLE for x in (a, b)]
        going = np.ones(len(a), bool)
        for t in range(CYCLE):
            going &= self._codes[places[0] + t] == self._codes[places[1] + t]
            shared += going
        return shared

    @staticmethod
    def _range_minima(values: np.ndarray) -> np.ndarray:
        """Row k holds the least of the 2^k values from each place on."""
        table = np.zeros((max(1, len(values)).bit_length(), len(values)), np.int32)
        table[0] = values
        for k in range(1, len(table)):
            half = 1 << (k - 1)
            table[k] = table[k - 1]
            np.minimum(table[k - 1, :-half], table[k - 1, half:], out=table[k, :-half])
        return table

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The words on which the suffixes at ``a`` and at ``b`` agree; ``a`` and ``b`` differ."""
        steps = _STEPS[a % CYCLE, b % CYCLE]
        length = steps.copy()
        for t in reversed(range(_STEPS.max())):
            length[(t < steps) & (self._codes[a + t] != self._codes[b + t])] = t
        whole = np.flatnonzero(length == steps)
        ends = [x[whole] + steps[whole] for x in (a, b)]
        ranks = [self._rank[_SLOT[x % CYCLE] * self._columns + x // CYCLE] for x in ends]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        k = np.frexp(high - low)[1] - 1
        length[whole] += np.minimum(self._minima[k, low], self._minima[k, high - (1 << k)])
        return length


def _grid(codes: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, int]]:
    """For each period, its multiples from which on REPEATS neighbouring ones hold one word."""
    for period in range(1, longest // REPEATS + 1):
        words = codes[::period]
        same = words[1:] == words[:-1]
        found = np.flatnonzero(same[:-2] & same[1:-1] & same[2:])
        if len(found):
            yield found * period, period


def _extended(forward: Extensions, backward: Extensions, size: int, places: list, periods: list) -> np.ndarray:
    """``start, end, period`` of the runs through the given places."""
    at, period = np.concatenate(places), np.concatenate(periods)
    end = at + period + forward.common(at, at + period)
    start = at.copy()
    inner = np.flatnonzero(at > 0)
    start[inner] -= backward.common(size - at[inner], size - at[inner] - period[inner])
    long = end - start >= np.maximum(REPEATS * period, SHORTEST)
    return np.unique(np.stack([start[long], end[long], period[long]], axis=1), axis=0)


def find_runs(codes: np.ndarray, longest: int) -> np.ndarray:
    """``start, end, period`` of every run in ``codes``, by start, then period.

    Each text of at most ``longest`` words closes with a number of its own.  Places are grid places
    of some period; a run found under a multiple of its period counts under the smallest alone.
    """
    forward, backward = Extensions(codes), Extensions(np.concatenate([codes[::-1], [codes.max() + 1]]))
    found, places, periods, waiting = [np.zeros((0, 3), np.int64)], [], [], 0
    for at, period in _grid(codes, longest):
        for k in range(0, len(at), _PLACES):
            places.append(at[k : k + _PLACES])
            periods.append(np.full(len(places[-1]), period))
            waiting += len(places[-1])
            if waiting >= _PLACES:
                found.append(_extended(forward, backward, len(codes), places, periods))
                places, periods, waiting = [], [], 0
    if places:
        found.append(_extended(forward, backward, len(codes), places, periods))
    runs = np.unique(np.concatenate(found), axis=0)  # by start, end, period
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _joined(texts: list[np.ndarray], words: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each closed by a number of its own, and where each text starts."""
    parts = [part for k, text in enumerate(texts) for part in (text, np.array([words + k], np.int64))]
    starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return np.concatenate(parts), starts


def runs_of_texts(texts: list[np.ndarray], words: int) -> list[np.ndarray]:
    """The runs of each text, an array of word numbers below ``words``: ``start, end, period``."""
    none = np.zeros((0, 3), np.int64)
    result = [none] * len(texts)
    longest = max(map(len, texts), default=0)
    if longest < SHORTEST:
        return result
    codes, starts = _joined(texts, words)
    touched = np.zeros(len(texts), bool)
    for at, _ in _grid(codes, longest):
        touched[np.searchsorted(starts, at, "right") - 1] = True
    chosen = np.flatnonzero(touched)
    if len(chosen):
        codes, starts = _joined([texts[k] for k in chosen], words)
        runs = find_runs(codes, max(len(texts[k]) for k in chosen))
        owners = np.searchsorted(starts, runs[:, 0], "right") - 1
        edges = np.searchsorted(owners, np.arange(len(chosen) + 1))
        for k, text in enumerate(chosen):
            result[text] = runs[edges[k] : edges[k + 1]] - [starts[k], starts[k], 0]
    return result


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by one space, with only the first period of each run."""
    kept = np.ones(len(words), bool)
    for start, end, period in runs.tolist():
        kept[start + period : end] = False
    return b" ".join(words if kept.all() else [words[k] for k in np.flatnonzero(kept).tolist()])


def _groups(texts: Iterator[bytes]) -> Iterator[tuple[np.ndarray, bytes]]:
    """The runs of each text and what is left of it, searching some texts at a time."""
    group, numbers, waiting = [], {}, 0

    def searched():
        found = runs_of_texts([codes for _, codes in group], len(numbers))
        yield from ((runs, collapse(data.split(), runs)) for (data, _), runs in zip(group, found, strict=True))

    for data in texts:
        codes = np.array([numbers.setdefault(word, len(numbers)) for word in data.split()], np.int64)
        group.append((data, codes))
        waiting += len(codes) + 1
        if waiting >= _GROUP_WORDS:
            yield from searched()
            group, numbers, waiting = [], {}, 0
    yield from searched()


_RUN_TYPE = "struct<start:bigint,length:bigint,period:bigint>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, collapsed = [], []
        for runs, left in _groups(text.as_py().encode() for text in batch.column("text")):
            found.append(runs)
            collapsed.append(left)
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        start, end, period = np.concatenate([np.zeros((0, 3), np.int64), *found]).T
        values = pa.StructArray.from_arrays([pa.array(x) for x in (start, end - start, period)], fields=list(_RUN))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.ListArray.from_arrays(pa.array(ends), values),
                pa.array(collapsed, pa.binary()).cast(pa.string()),
            ],
            ["doc_id", "runs", "collapsed"],
        )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs``.

    Words are separated by ASCII white space.  A run is a stretch of at least SHORTEST words and
    REPEATS periods in which words one period apart are identical, with no smaller period, and
    which no neighbouring word extends.  ``runs`` lists ``start, length, period`` by start, then
    period; ``collapsed`` holds the words, joined by one space, without those a run repeats.

    A null text or one without words has no runs and collapses to an empty text.  Repeated rows
    and null ids are treated like any other row, an empty table gives an empty result, and other
    columns of ``docs`` are left behind.  A text is searched whole, in memory that grows with
    the longest text.
    """
    texts = documents(docs)
    results = T.StructType([texts.schema["doc_id"]])
    results.add("runs", T.DataType.fromDDL(f"array<{_RUN_TYPE}>")).add("collapsed", "string")
    return texts.mapInArrow(_search, results)


def strongest(runs: Column) -> Column:
    """The run that repeats its period most often, the first of equals; null without runs."""
    none = F.lit(None).cast(_RUN_TYPE)
    return F.aggregate(
        runs,
        none,
        lambda best, run: F.when(
            best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
        ).otherwise(best),
    )
