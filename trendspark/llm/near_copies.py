"""Near copies: documents whose sets of word n-grams have a high Jaccard similarity.

The similarities are entries of the product of the document by n-gram incidence matrix with its
transpose.  Equal rows of the matrix are taken once.  An entry can only reach the
threshold if the two rows share one of their first few n-grams in a common order, if their
sizes are close, if enough n-grams follow the first shared one in both rows, and if
the parities of both rows, a few bits each, do not already differ in more places than the
sets may; only such entries are computed, in blocks of documents.  The order puts n-grams from
well-filled frequency buckets last, so passages that many documents share propose few pairs.

Inside a group of near copies not every pair is needed to know the group.  Each list of
documents that share an n-gram first compares its members with one of them; later, only
members still in different groups are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from trendspark.llm.components import connected_components
from trendspark.llm.hashes import SpanHashes, mix
from trendspark.llm.text import documents, stored

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: N-grams fall into this many buckets by hash, and each bucket is counted over all documents.
_BUCKET_BITS = 18
#: The table that tells which texts are needed again has a place for so many leading bits of a digest.
_MARK_BITS = 22
#: A set is summed up by whether the number of its n-grams is odd in each of so many buckets, or more for a larger set.
_PARITIES = 512
#: So many texts are turned into sets at a time; the sets of a whole batch would take several times its memory.
_TEXTS = 500


def ngram_set(text: str, n: int) -> np.ndarray:
    """The hashes of the distinct n-grams of a text, sorted; a shorter text is one n-gram."""
    data = text.encode().lower()
    space = np.concatenate([[True], _SPACE[np.frombuffer(data, np.uint8)], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    if not len(edges):
        return np.zeros(0, np.int64)
    words = SpanHashes(data).of(edges[::2], edges[1::2])
    length = min(n, len(words))
    grams = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        grams = mix(grams + words[k : len(words) - length + 1 + k])
    return np.unique(grams.view(np.int64))


def _set_key(grams: np.ndarray) -> int:
    """One hash for a whole set."""
    unsigned = grams.view(np.uint64)
    total = np.add.reduce(mix(unsigned + np.uint64(len(grams))), dtype=np.uint64)
    return int(mix(np.array([total]))[0].astype(np.int64))


def _parities(grams: np.ndarray) -> np.ndarray:
    """One bit for each bucket, as 64-bit numbers.  Two sets differ in at least as many n-grams as bits.

    There are as many buckets as n-grams, rounded up to a power of two.
    """
    buckets = max(_PARITIES, 1 << max(0, len(grams) - 1).bit_length())
    odd = np.bincount(grams & (buckets - 1), minlength=buckets) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _xor(left: Column | str, right: Column | str) -> Column:
    return F.zip_with(left, right, lambda x, y: x.bitwiseXOR(y))


def _as_long(parities: str, other: str) -> Column:
    """``parities`` over half as many buckets if it has more than ``other``."""
    half = F.floor(F.size(parities) / 2).cast("int")
    halved = _xor(F.slice(parities, F.lit(1), half), F.slice(parities, half + 1, half))
    return F.when(F.size(parities) > F.size(other), halved).otherwise(F.col(parities))


def _bucket(grams: np.ndarray) -> np.ndarray:
    return (grams.view(np.uint64) >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)


def _row_key() -> list[Column]:
    """What finds a text again: its id, which may be null or repeated, and a hash of the text."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(0).cast("long")).alias("id"), F.xxhash64("text").alias("digest")]


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of few texts."""
    for batch in batches:
        for k in range(0, batch.num_rows, _TEXTS):
            yield batch.slice(k, _TEXTS)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, str]]:
    for batch in _few(batches):
        yield from zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)


def _whole_sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """The set of every text, with its key."""
    for batch in _few(batches):
        grams = [ngram_set(text, n) for text in batch.column("text").to_pylist()]
        keys = pa.array([_set_key(g) if len(g) else None for g in grams], pa.int64())
        yield pa.RecordBatch.from_arrays([keys, pa.array(grams, pa.list_(pa.int64()))], ["set", "grams"])


def _bucket_counts(texts: DataFrame, n: int) -> np.ndarray:
    """How many n-grams of all documents fall into each bucket."""

    def count(batches):
        counts = np.zeros(1 << _BUCKET_BITS, np.int64)
        for _, text in _texts(batches):
            np.add.at(counts, _bucket(ngram_set(text, n)), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << _BUCKET_BITS, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _marked(rows: DataFrame) -> np.ndarray:
    """A table of fixed size that marks the places of all digests in ``rows``."""
    table = np.zeros(1 << _MARK_BITS, bool)
    place = F.shiftrightunsigned("digest", 64 - _MARK_BITS).alias("place")
    table[rows.select(place).distinct().toArrow()["place"].to_numpy()] = True
    return table


def _likely(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """``text, id, digest`` of the rows in ``chosen`` and of a few others, found without moving any text.

    The more rows are chosen, the more others come along, so an exact join has to follow.
    """
    marks = texts.sparkSession.sparkContext.broadcast(_marked(chosen))

    def keep(batches):
        for batch in batches:
            places = batch.column("digest").to_numpy().view(np.uint64) >> np.uint64(64 - _MARK_BITS)
            yield batch.filter(pa.array(marks.value[places]))

    return texts.select("text", *_row_key()).mapInArrow(keep, "text string, id long, digest long")


def _close(size: Column, other: Column, percent: int) -> Column:
    """Whether sets of these sizes can reach the threshold at all; null if either size is."""
    return (100 * size >= percent * other) & (100 * other >= percent * size)


def _enough(size: Column, pos: Column, other: Column, percent: int) -> Column:
    """Whether the n-grams of a set from place ``pos`` on suffice to reach the threshold with a set of size ``other``."""
    return (100 + percent) * (size - pos) >= percent * (size + other)


def _possible(size: str, pos: str, other_size: str, other_pos: str, percent: int) -> Column:
    """Whether two sets can reach the threshold if the n-gram at these places is the first they share."""
    a, b = F.col(size), F.col(other_size)
    return (
        _close(a, b, percent)
        & _enough(a, F.col(pos), b, percent)
        & _enough(b, F.col(other_pos), a, percent)
    )


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that may reach the threshold by the sizes and parities in ``sets``."""
    left, right = (
        sets.select(F.col("set").alias(name), F.col("size").alias(f"{name}_size"), F.col("parities").alias(f"{name}_parities"))
        for name in ("a", "b")
    )
    one, other = _as_long("a_parities", "b_parities"), _as_long("b_parities", "a_parities")
    differing = F.aggregate(_xor(one, other), F.lit(0), lambda total, x: total + F.bit_count(x))
    # Below 50%, lengths may still differ; such pairs stay.
    least = F.when(F.size(one) == F.size(other), differing).otherwise(0)
    possible = (100 + percent) * least <= (100 - percent) * (F.col("a_size") + F.col("b_size"))
    return pairs.join(left, "a").join(right, "b").where(possible).select("a", "b")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets reach the threshold."""
    left = sets.select(F.col("set").alias("a"), F.col("grams").alias("left"))
    right = sets.select(F.col("set").alias("b"), F.col("grams").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - shared
    return pairs.join(left, "a").join(right, "b").where(100 * shared.cast("long") >= percent * union).select("a", "b")


def near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Documents are linked when the Jaccard similarity of their sets of ``n``-word shingles is at
    least ``percent`` per cent; ``component_id`` is the smallest ``doc_id`` that links reach.  A text
    with fewer words is one shingle; a null text or one without words has none and is linked
    with nothing.  Repeated rows get the same component, and so do null ids with linked text.
    """
    texts = documents(docs)
    counts = texts.sparkSession.sparkContext.broadcast(_bucket_counts(texts, n).astype(np.int32))

    def rarest(batches):
        for batch in _few(batches):
            rows = []
            for doc_id, text in _texts([batch]):
                grams = ngram_set(text, n)
                size = len(grams)
                first = size - (percent * size + 99) // 100 + 1 if size else 0
                order = np.lexsort((grams, counts.value[_bucket(grams)]))[:first]
                rows.append((doc_id, size, _set_key(grams) if size else None, grams[order], _parities(grams)))
            ids, sizes, keys, prefixes, parities = zip(*rows) if rows else ((), (), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(parities, pa.list_(pa.int64())),
                 batch.column(2), batch.column(3)],
                ["doc_id", "n_shingles", "set", "prefix", "parities", "id", "digest"],
            )

    keyed = stored(
        texts.select(F.col("doc_id").cast("long"), "text", *_row_key()).mapInArrow(
            rarest, "doc_id long, n_shingles long, set long, prefix array<long>, parities array<long>, id long, digest long"
        ),
        "near_copies",
    )
    members = keyed.select("doc_id", "n_shingles", "set")
    one_each = keyed.where("set is not null").groupBy("set").agg(
        F.first("n_shingles").alias("size"), F.first("prefix").alias("prefix")
    )
    postings = one_each.select("set", "size", F.posexplode("prefix").alias("pos", "gram"))
    same_gram = Window.partitionBy("gram")
    # In order of size, whoever has a partner of a close size has one right beside it.
    by_size = same_gram.orderBy("size", "set")
    beside = [F.coalesce(_close(F.col("size"), f("size").over(by_size), percent), F.lit(False)) for f in (F.lag, F.lead)]
    least_partner = F.greatest(F.first("size").over(by_size), F.ceil(F.col("size") * percent / 100))
    lists = stored(
        postings.select("*", (beside[0] | beside[1]).alias("beside"), least_partner.alias("partner"))
        .where(F.col("beside") & _enough(F.col("size"), F.col("pos"), F.col("partner"), percent))
        # The member with the fewest rarer n-grams is the likeliest centre of its group.
        .withColumn("lead", F.min(F.struct("pos", "set", "size")).over(same_gram))
        .drop("beside", "partner"),
        "near_copies",
    )
    # One row is chosen for each set.
    summary = keyed.groupBy("set").agg(
        F.min(F.struct("id", "digest")).alias("row"), F.first("n_shingles").alias("size"), F.first("parities").alias("parities")
    )
    chosen = stored(
        lists.select("set").distinct().join(summary, "set").select("set", "row.*", "size", "parities"), "near_copies"
    )

    def linked(pairs):
        """The links among ``pairs``; only the texts in them are read into whole sets."""
        pairs = stored(_alike(pairs, chosen, percent), "near_copies")
        members = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
        rows = stored(chosen.join(members, "set", "left_semi").select("id", "digest"), "near_copies")
        sets = stored(
            _likely(texts, rows)
            .join(rows, ["id", "digest"], "left_semi")
            .dropDuplicates(["id", "digest"])  # rows that repeat both id and text count once
            .select("text")
            .mapInArrow(lambda batches: _whole_sets(batches, n), "set long, grams array<long>"),
            "near_copies",
        )
        return stored(_linked(pairs, sets, percent), "near_copies")

    stars = (
        lists.where(F.col("set") != F.col("lead.set"))
        .where(_possible("size", "pos", "lead.size", "lead.pos", percent))
        .select(F.least("set", "lead.set").alias("a"), F.greatest("set", "lead.set").alias("b"))
        .distinct()
    )
    links = linked(stars)
    groups = connected_components(links)

    grouped = (
        lists.join(groups.withColumnRenamed("node", "set"), "set", "left")
        .select("gram", "set", "size", "pos", F.coalesce("component", "set").alias("group"))
        .withColumn("several", F.min("group").over(same_gram) != F.max("group").over(same_gram))
        .where("several")
        .drop("several")
    )
    other = grouped.select("gram", *(F.col(c).alias(f"other_{c}") for c in ("set", "size", "pos", "group")))
    rest = (
        grouped.join(other, "gram")
        .where((F.col("set") < F.col("other_set")) & (F.col("group") != F.col("other_group")))
        .where(_possible("size", "pos", "other_size", "other_pos", percent))
        .select(F.col("set").alias("a"), F.col("other_set").alias("b"))
        .distinct()
    )
    groups = connected_components(links.union(linked(rest)))
    placed = members.join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "group", F.coalesce("component", "set")
    )
    smallest = placed.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )
