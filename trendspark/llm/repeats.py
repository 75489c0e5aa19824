"""Removing passages that stand anywhere else in the corpus, byte for byte.

Each document is parsed at content-defined triggers: the smallest rolling hash within reach.
Every window of the wanted length holds such a trigger, and equal windows hold the same
one, so the corpus falls into phrases that can be compared by trigger alone.  Most phrases occur
once and are done with; equal phrases are repeated as a whole.  Where phrases with one trigger differ,
each also tells how the text goes on around it, by hashes of four stretches.  Any window belongs to one of
four groups by the place of the trigger in it, and holds the stretch of its group.  So only the groups whose stretch
another phrase shares have their windows compared one by one.

Strings that a task finds several times leave it as one row that lists their places, so a passage
that very many documents share stays a few rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from trendspark.llm.hashes import SpanHashes
from trendspark.llm.text import documents, stored

#: So many strings at least are gathered before equal ones are put together.
_GATHERED = 1 << 20
#: Windows fall into so many groups by the place of the trigger in them.
_GROUPS = 4
_STRINGS = """trigger long, content long, inner boolean, at int, around long, key long, first int, last int,
others array<struct<key:long,first:int,last:int>>"""


def _bytes(texts: pa.Array) -> Iterator[bytes]:
    """The texts one at a time, so that a batch is never held twice."""
    return (text.as_py() for text in texts.cast(pa.binary()))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    span, least = 1, values
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = width - span
    return np.minimum(least[:-rest], least[rest:]) if rest else least


def _group_size(length: int) -> int:
    """How many neighbouring places of the trigger make a group."""
    return -(-(length - length // 2) // _GROUPS)


def phrases(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """``trigger, phrase, inner, at, around, first, last`` of each phrase of a text.

    A phrase is a run of windows (first to last start) with one trigger; ``phrase`` is the hash of
    the bytes they cover.  ``inner`` marks triggers found more than once in this text; the others start
    at ``at``.  ``around`` has 16 bits for the stretch of each group, 0 where the text ends before it.
    """
    hashes, seed = SpanHashes(data), length // 2
    grams = hashes.windows(seed)
    least = _sliding_min(grams, length - seed + 1)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.concatenate([first[1:], [len(least)]]) - 1
    triggers = least[first]
    known, counts = np.unique(triggers, return_counts=True)
    place = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    hits = np.flatnonzero(known[place] == grams)
    found = np.bincount(place[hits], minlength=len(known))
    where = np.zeros(len(known), np.int64)
    where[place[hits]] = hits
    own = np.searchsorted(known, triggers)
    at, around = where[own], np.zeros(len(first), np.uint64)
    reach, step = length - seed, _group_size(length)
    for group in range(_GROUPS):
        start, end = at - group * step, at + seed + max(0, reach - (group + 1) * step)
        inside = (start >= 0) & (end <= len(data))
        part = hashes.of(np.where(inside, start, 0), np.where(inside, end, 0)) >> np.uint64(48)
        around |= np.where(inside, part, np.uint64(0)) << np.uint64(16 * group)
    content = hashes.of(first, last + length)
    inner = np.maximum(found, counts)[own] > 1
    return triggers.view(np.int64), content.view(np.int64), inner, at, around.view(np.int64), first, last


def _parsed(data: bytes, length: int, piece: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The phrases of each piece of a text.

    A phrase that a piece cuts in two may equal no other, but its windows still do.
    """
    for start in range(0, len(data) - length + 1, piece):
        *strings, at, around, first, last = phrases(data[start : start + piece + length - 1], length)
        yield *strings, at + start, around, first + start, last + start


def _windows(data: bytes, runs: list[dict], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The single windows of the open groups in ``runs``, in the form of phrases."""
    for run in runs:
        starts = np.arange(run["first"], run["last"] + 1)
        found = SpanHashes(data[run["first"] : run["last"] + length]).windows(length).view(np.int64)
        if not all(run["open"]):
            group = np.clip((run["at"] - starts) // _group_size(length), 0, _GROUPS - 1)
            chosen = np.array(run["open"])[group]
            starts, found = starts[chosen], found[chosen]
        none = np.zeros(len(starts), np.int64)
        yield np.full(len(starts), run["trigger"]), found, none > 0, none, none, starts, starts


def _together(triggers, content, inner, at, around, first, last, keys) -> pa.RecordBatch:
    """One row for each different string: its first place and the ``others``."""
    order = np.lexsort((content, triggers))
    triggers, content = triggers[order], content[order]
    new = np.concatenate([[True], (triggers[1:] != triggers[:-1]) | (content[1:] != content[:-1])])
    groups = np.flatnonzero(new)
    places = [pa.array(keys[order]), pa.array(first[order].astype(np.int32)), pa.array(last[order].astype(np.int32))]
    heads, rest = pa.array(groups), pa.array(np.flatnonzero(~new))
    more = np.concatenate([[0], np.cumsum(np.diff(np.append(groups, len(new))) - 1)]).astype(np.int32)
    names = ["key", "first", "last"]
    others = pa.ListArray.from_arrays(pa.array(more), pa.StructArray.from_arrays([p.take(rest) for p in places], names))
    columns = [
        triggers[groups], content[groups], np.logical_or.reduceat(inner[order], groups),
        at[order][groups].astype(np.int32), around[order][groups],
    ]
    return pa.RecordBatch.from_arrays(
        [*map(pa.array, columns), *(p.take(heads) for p in places), others],
        ["trigger", "content", "inner", "at", "around", *names, "others"],
    )


def _gathered(found: Iterable[tuple[int, Iterable[tuple[np.ndarray, ...]]]]) -> Iterator[pa.RecordBatch]:
    """The strings of many texts, given with the key of each text, with equal ones put together."""
    parts, size = [], 0
    for key, pieces in found:
        for piece in pieces:
            parts.append((*piece, np.full(len(piece[0]), key, np.int64)))
            size += len(piece[0])
            if size >= _GATHERED:
                yield _together(*map(np.concatenate, zip(*parts)))
                parts, size = [], 0
    if parts:
        yield _together(*map(np.concatenate, zip(*parts)))


def _spans(strings: DataFrame, length: int) -> DataFrame:
    """``key, span`` of every place of ``strings``; a span is one number, its start in the upper half and its end in the lower."""
    first = F.array(F.struct("key", "first", "last"))
    places = strings.select(F.inline(F.concat(first, "others")))
    start, end = F.col("first").cast("long"), F.col("last").cast("long") + length
    return places.select("key", F.shiftleft(start, 32).bitwiseOR(end).alias("span"))


def remove_spans(data: bytes, spans: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The bytes outside ``spans``, and the starts and ends of the spans merged where they touch or overlap."""
    if not len(spans):
        return data, spans, spans
    spans = np.sort(spans)
    starts, reach = spans >> 32, np.maximum.accumulate(spans & 0xFFFFFFFF)
    apart = starts[1:] > reach[:-1]
    starts, ends = starts[np.append(True, apart)], reach[np.append(apart, True)]
    edges = [0, *np.stack([starts, ends], axis=1).ravel().tolist(), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), starts, ends


def remove_repeats(docs: DataFrame, length: int = 200, piece: int = 1 << 20) -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` for every row of ``docs``.

    ``spans`` are the maximal runs of bytes covered by a ``length``-byte string that also starts
    elsewhere, in this document or another; ``kept`` is the rest.  Null counts as empty, and texts under
    ``length`` bytes stay whole.  Repeated rows repeat each other's text and lose it.  An empty table
    gives an empty result, and other columns of ``docs`` are left behind.

    Texts are parsed in pieces of ``piece`` windows, which bounds the memory that a long one takes.
    """
    texts = documents(docs).withColumn("key", F.xxhash64("text", F.md5("text")))

    def parse(batches):
        yield from _gathered(
            (key, _parsed(text, length, piece))
            for batch in batches
            for key, text in zip(batch.column(0).to_pylist(), _bytes(batch.column(1)), strict=True)
        )

    parsed = texts.where(F.octet_length("text") >= length).select("key", "text").mapInArrow(parse, _STRINGS)
    same_trigger, same_string = Window.partitionBy("trigger"), Window.partitionBy("trigger", "content")
    stretches = [F.shiftrightunsigned("around", 16 * group).bitwiseAND(0xFFFF) for group in range(_GROUPS)]
    same_stretch = [Window.partitionBy("trigger", f"stretch_{group}") for group in range(_GROUPS)]
    several = (F.count("*").over(same_string) > 1) | (F.size("others") > 0)
    shared = stored(
        parsed.withColumn("differ", F.min("content").over(same_trigger) != F.max("content").over(same_trigger))
        .withColumn("repeated", several)
        .where("differ or repeated or inner")
        .withColumn("one", F.min(F.struct("key", "first")).over(same_string))
        .withColumn("all", F.max("inner").over(same_trigger))
        .withColumns({f"stretch_{group}": stretch for group, stretch in enumerate(stretches)})
        .withColumn("open", F.array(*(F.col("all") | (F.min("content").over(w) != F.max("content").over(w)) for w in same_stretch)))
        # Of equal phrases, one shows its windows to the phrases that differ.
        .withColumn("shown", F.exists("open", lambda o: o) & (F.col("one") == F.struct("key", "first")))
        .where("repeated or shown")
        .select("trigger", "at", "key", "first", "last", "others", "repeated", "open", "shown"),
        "repeats",
    )
    opened = shared.where("shown").groupBy("key").agg(F.collect_set(F.struct("trigger", "at", "first", "last", "open")).alias("runs"))

    def windows(batches):
        def shown():
            before = None
            for batch in batches:
                keys, texts, runs = (batch.column(c) for c in ("key", "text", "runs"))
                for key, text, found in zip(keys.to_pylist(), _bytes(texts), runs, strict=True):
                    if key != before:  # equal texts follow each other, and one shows the windows of all
                        yield key, _windows(text, found.as_py(), length)
                    before = key

        yield from _gathered(shown())

    # Both joins read the same columns of the texts in the same order, so that the texts are shuffled once.
    compared = (
        texts.join(opened.hint("merge"), "key")
        .select("doc_id", "key", "text", "runs")
        .mapInArrow(windows, _STRINGS)
        .withColumn("repeated", several)
        .where("repeated")
    )
    spans = (
        _spans(shared.where("repeated"), length)
        .union(_spans(compared.withColumn("last", F.col("first")), length))
        .groupBy("key")
        .agg(F.collect_set("span").alias("spans"))
    )

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        edges, found = spans.offsets.to_numpy(), spans.values.to_numpy()
        kept, starts, ends = zip(*(
            remove_spans(text, found[a:b]) for text, a, b in zip(_bytes(texts), edges[:-1], edges[1:], strict=True)
        ))
        upto = np.cumsum([0, *map(len, starts)]).astype(np.int32)
        merged = [pa.array(np.concatenate(part).astype(np.int32)) for part in (starts, ends)]
        runs = pa.ListArray.from_arrays(pa.array(upto), pa.StructArray.from_arrays(merged, ["start", "end"]))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), runs], ["kept", "spans"])

    result = F.arrow_udf(cut, "struct<kept:binary,spans:array<struct<start:int,end:int>>>")
    return (
        texts.join(spans.hint("merge"), "key", "left")
        .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), result("text", "spans").alias("cut"))
        .select("doc_id", "n_bytes", "cut.spans", "cut.kept")
    )
