"""Mixing overlapping sources to target weights as a flow of words at least cost.

Documents that belong to the same sources form a pattern.  Words flow from patterns to the
quotas of their sources; the first pass over a pattern is free and each repetition costs more
than the one before, so nothing is repeated while fresh text is left.  Only the totals of the
patterns reach the driver.  Documents are then picked in an order fixed by a seed.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from trendspark.llm.text import SPACES

#: Documents of a pattern are spread over this many slots of the seeded order; only the slot in
#: which the quota runs out is sorted.
SLOTS = 4096


def source_targets(
    sizes: dict[str | None, int], weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> dict[str | None, float]:
    """The words wanted of each source.

    Sources in order of code points, null last, weigh ``weights`` in turn and divide ``share``
    of all words.  None gets over ``most`` times its own size; what is over goes to the others
    by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, open_sources, targets = share * sum(sizes.values()), set(order), {}
    while open_sources:
        total = sum(weight[s] for s in order if s in open_sources)
        full = [s for s in order if s in open_sources and left * weight[s] / total > most * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / total for s in order if s in open_sources}
        for s in full:
            targets[s] = most * sizes[s]
            open_sources.discard(s)
        left -= sum(targets[s] for s in full)
    return targets


def route(
    patterns: dict[tuple, int], quotas: dict[str | None, int], passes: int = 2
) -> dict[tuple, int]:
    """The words to take of each pattern, by successive cheapest paths.

    ``patterns`` maps the sources of a pattern to its words.  Pass k over a pattern costs k.
    """
    taken = dict.fromkeys(patterns, 0)
    flow = {(p, s): 0 for p in patterns for s in p}
    open_quota = dict(quotas)
    members: dict[str | None, list[tuple]] = {s: [] for s in quotas}
    for p in patterns:
        for s in p:
            members[s].append(p)
    for level in range(1, passes + 1):
        for start, words in patterns.items():
            while taken[start] < level * words:
                # Breadth first from the pattern to a source with an open quota; a full source
                # may hand a pattern's words on to another of that pattern's sources.
                came: dict = {("pattern", start): None}
                queue, end = [("pattern", start)], None
                for node in queue:
                    kind, name = node
                    if kind == "source" and open_quota[name] > 0:
                        end = node
                        break
                    following = (
                        [("source", s) for s in name]
                        if kind == "pattern"
                        else [("pattern", p) for p in members[name] if flow[p, name] > 0]
                    )
                    for after in following:
                        if after not in came:
                            came[after] = node
                            queue.append(after)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                amount = min(level * words - taken[start], open_quota[end[1]])
                for a, b in zip(path, path[1:]):
                    if a[0] == "source":
                        amount = min(amount, flow[b[1], a[1]])
                for a, b in zip(path, path[1:]):
                    if a[0] == "pattern":
                        flow[a[1], b[1]] += amount
                    else:
                        flow[b[1], a[1]] -= amount
                taken[start] += amount
                open_quota[end[1]] -= amount
    return taken


def mix_documents(docs: DataFrame, seed: int = 0, passes: int = 2, carried: Sequence[str] = ()) -> DataFrame:
    """``doc_id, sources, size, source_size, target, copies, taken`` for every row of ``docs``.

    The columns of ``docs`` named in ``carried`` follow unchanged.

    ``docs`` has ``doc_id``, ``text`` and ``sources``, an array of the sources a row belongs to.
    ``size`` counts words (0 for null or empty texts), ``source_size`` and ``target`` belong to
    the first source.  ``copies`` says how often the mix repeats the whole document, so a quota
    is met to within half a document.  Repeated rows are mixed one by one; the same rows and
    seed always give the same mix.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.size(F.split(text, SPACES)) - F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    words = words - F.when(text.rlike(r"[\x20\x09-\x0D]\z"), 1).otherwise(0)
    sized = docs.select(
        "doc_id",
        F.array_sort(F.array_distinct("sources")).alias("sources"),
        F.when(text.rlike(r"[^\x20\x09-\x0D]"), words).otherwise(0).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        *carried,
    ).withColumn("slot", F.pmod("draw", F.lit(SLOTS)).cast("int"))
    spark = docs.sparkSession
    slots = sized.groupBy("sources", "slot").agg(F.sum("size").alias("words")).checkpoint()
    totals = {tuple(r.sources): r.words for r in slots.groupBy("sources").agg(F.sum("words").alias("words")).collect()}
    sizes: dict[str | None, int] = {}
    for pattern, n in totals.items():
        for source in pattern:
            sizes[source] = sizes.get(source, 0) + n
    targets = source_targets(sizes)
    taken = route(totals, {s: round(t) for s, t in targets.items()}, passes)
    # As an Arrow table, the plan needs no Python process on the executors.
    plan = spark.createDataFrame(
        pa.Table.from_pylist(
            [
                {
                    "sources": list(p), "source_size": sizes[p[0]], "target": float(targets[p[0]]),
                    "whole": taken[p] // n if n else 0, "rest": taken[p] % n if n else 0,
                }
                for p, n in totals.items()
                if p
            ],
            pa.schema([
                ("sources", pa.list_(pa.string())), ("source_size", pa.int64()), ("target", pa.float64()),
                ("whole", pa.int64()), ("rest", pa.int64()),
            ]),
        )
    )
    before = F.sum("words").over(Window.partitionBy("sources").orderBy("slot")) - F.col("words")
    edges = (
        slots.withColumn("before", before)
        .join(F.broadcast(plan), "sources")
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select("sources", F.col("slot").alias("edge"), (F.col("rest") - F.col("before")).alias("open"))
    )
    planned = sized.join(F.broadcast(plan.join(edges, "sources", "left")), "sources", "left")
    at_edge = F.col("slot") == F.col("edge")
    sorted_edge = (
        planned.where(at_edge)
        .withColumn(
            "upto",
            F.sum("size").over(
                Window.partitionBy("sources").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn("extra", (F.col("upto") - F.col("size") / 2 <= F.col("open")).cast("long"))
        .drop("upto")
    )
    others = planned.where(~F.coalesce(at_edge, F.lit(False))).withColumn(
        "extra", F.coalesce((F.col("slot") < F.col("edge")).cast("long"), F.lit(0).cast("long"))
    )
    copies = F.when(F.col("size") > 0, F.coalesce("whole", F.lit(0)) + F.col("extra")).otherwise(0)
    return (
        others.unionByName(sorted_edge)
        .withColumn("copies", F.least(copies, F.lit(passes)).cast("long"))
        .select(
            "doc_id", "sources", "size", "source_size", "target", "copies",
            (F.col("copies") * F.col("size")).alias("taken"), *carried,
        )
    )
