"""Importance resampling: draw the documents that read most like a target collection.

The features of a text are its words and pairs of neighbouring words, hashed into buckets.  How
much more often the target uses a bucket than the corpus is the bucket's gain; a document's weight
is its mean gain, and random numbers fixed by its id turn weights into a draw without replacement.

Words and pairs have a long tail, so buckets are found in two tiers.  Every task gets the
CRC states of the most frequent words and the buckets of all pairs of them; the CRC of
anything else is computed where it is met.  Both tiers give the same buckets, so the totals are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from trendspark.llm.text import documents, stored

#: Lower-cases A-Z and turns every ASCII byte that is no letter or digit into a space.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """The lower-case words of a text in UTF-8: runs of ASCII letters, digits and any other letters."""
    return (text or "").encode().translate(_FOLD).split()


class Head:
    """CRC states of frequent words and the buckets of all pairs of them."""

    def __init__(self, words: list[bytes], buckets: int):
        self.buckets = buckets
        self.numbers = {word: k for k, word in enumerate(words)}
        # One entry more than there are words, for the number -1 of a word that is missing here.
        self.states = np.array([*map(crc32, words), 0], np.int64)
        spaced = [b" " + word for word in words]
        self.pairs = np.array(
            [[crc32(word, state) % buckets for word in spaced] for state in map(crc32, words)], np.int32
        ).reshape(len(words), len(words))

    def features(self, words: list[bytes]) -> np.ndarray:
        """The bucket of every word, then of every pair of neighbouring words joined by a space."""
        number = self.numbers.get
        numbers = np.array([number(word, -1) for word in words], np.int64)
        states = self.states[numbers]
        tail = np.flatnonzero(numbers < 0)
        states[tail] = [crc32(words[k]) for k in tail.tolist()]
        left, right = numbers[:-1], numbers[1:]
        pairs = np.empty(max(len(words) - 1, 0), np.int64)
        known = (left >= 0) & (right >= 0)
        pairs[known] = self.pairs[left[known], right[known]]
        rest = np.flatnonzero(~known)
        pairs[rest] = [
            crc32(b" " + words[k + 1], state) % self.buckets
            for k, state in zip(rest.tolist(), states[rest].tolist())
        ]
        return np.concatenate([states % self.buckets, pairs])


def frequent_words(docs: DataFrame, limit: int) -> list[bytes]:
    """About the ``limit`` most frequent words of all documents.

    Tasks count all of their documents but let go of rare words when they hold very many, so
    counts can be a little low.  That changes how much time the head saves, and no result.
    """
    most = 64 * limit

    def count(batches):
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(words_of(text.as_py()))
                if len(seen) > most:
                    seen = Counter(dict(seen.most_common(most // 4)))
        top = seen.most_common(2 * limit)
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())], ["word", "n"]
        )

    counted = documents(docs).select("text").mapInArrow(count, "word binary, n bigint")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(limit)
    return [bytes(row.word) for row in top.collect()]


def bucket_totals(docs: DataFrame, head) -> np.ndarray:
    """How many features of all documents fall into each bucket; ``head`` is a broadcast Head."""

    def count(batches):
        totals = np.zeros(head.value.buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                totals += np.bincount(head.value.features(words_of(text.as_py())), minlength=len(totals))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    counted = documents(docs).select("text").mapInArrow(count, "bucket bigint, n bigint")
    totals = np.zeros(head.value.buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket the logarithm, in thousandths, of its share of the target over that of the corpus."""
    all_corpus, all_target = (float(totals.sum() + len(totals)) for totals in (corpus, target))
    return np.array(
        [
            math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
            for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def weigh(docs: DataFrame, head, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` for every row of ``docs``."""

    def weights(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = words_of(text.as_py())
            features = head.value.features(words)
            mean = int(gains[features].sum()) // len(features) if len(features) else 0
            rows.append((len(words), len(features), mean))
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    weighed = F.arrow_udf(weights, "struct<n_words:bigint,n_features:bigint,weight:bigint>")
    return documents(docs).select("doc_id", weighed("text").alias("w")).select("doc_id", "w.*")


def noise(doc_id: Column, seed: int) -> Column:
    """A Gumbel random number in thousandths, fixed by the id: the highest sums of weight and noise
    are a draw without replacement in proportion to the exponential of the weights."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(2.0**32)
    return F.floor(-1000 * F.log(-F.log(share)))


def ranked(scored: DataFrame, drawn: int) -> DataFrame:
    """``scored`` with ``rank``: 1 for the highest score among the ``eligible``, null beyond ``drawn``.

    Ties go to the smaller ``doc_id``.  Scores are whole numbers in a narrow range, so the rows above
    each score come from a small table of counts, and only rows of equal score are sorted together.
    """
    counts = scored.where("eligible").groupBy("score").agg(F.count("*").alias("n"))
    above = F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1))
    places = counts.select(
        "score", F.lit(True).alias("eligible"), F.coalesce(above, F.lit(0)).alias("above")
    ).where(F.col("above") < drawn)
    within = F.row_number().over(
        Window.partitionBy("score", "eligible").orderBy(F.asc_nulls_last("doc_id"), "weight", "n_features")
    )
    rank = F.col("above") + within
    return scored.join(places, ["score", "eligible"], "left").withColumn("rank", F.when(rank <= drawn, rank))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    buckets: int = 10_000,
    seed: int = 7,
    head_words: int = 1000,
) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` for every row of ``docs``.

    ``target`` holds texts in a column ``text``.  Of the documents with at least ``min_words``
    words, ``percent`` in a hundred are drawn; ``rank`` counts them from the highest score, ties to
    the smaller id (null last), and is null for the others.  The draw depends on ids and ``seed``
    alone, so reruns agree.

    A null or empty text has no features and weight 0.  Repeated rows are scored alike and drawn one
    by one.  An empty table gives an empty result; an empty target favours what the corpus lacks.
    Other columns of both tables are left behind.
    """
    head = docs.sparkSession.sparkContext.broadcast(Head(frequent_words(docs, head_words), buckets))
    texts = target.select(F.lit(None).cast("bigint").alias("doc_id"), "text")
    gains = bucket_gains(bucket_totals(docs, head), bucket_totals(texts, head))
    scored = weigh(docs, head, gains).select(
        "*",
        (F.col("weight") + noise(F.col("doc_id"), seed)).alias("score"),
        (F.col("n_words") >= min_words).alias("eligible"),
    )
    scored = stored(scored, "resampling")
    drawn = percent * scored.where("eligible").count() // 100
    return ranked(scored, drawn).select("doc_id", "n_words", "n_features", "weight", "score", "rank")
