"""Importance resampling against plain counts.  All texts are made up for the tests."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, odd_rows
from trendspark.llm.resampling import Head, bucket_gains, resample, words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))]


def plain_resample(rows, target, percent, min_words):
    corpus, wanted = Counter(), Counter()
    for _, text, *_ in rows:
        corpus.update(crc32(f.encode()) % 10_000 for f in features(text)[1])
    for text in target:
        wanted.update(crc32(f.encode()) % 10_000 for f in features(text)[1])
    corpus_total, target_total = corpus.total() + 10_000, wanted.total() + 10_000
    scored = []
    for doc_id, text, *_ in rows:
        n_words, found = features(text)
        gains = [
            math.floor(1000 * math.log((wanted[b] + 1) * corpus_total / ((corpus[b] + 1) * target_total)))
            for b in (crc32(f.encode()) % 10_000 for f in found)
        ]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        share = (int(digest[:8], 16) + 0.5) / 2**32
        scored.append((doc_id, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(share)))))
    eligible = [row for row in scored if row[1] >= min_words]
    order = sorted(eligible, key=lambda r: (-r[4], math.inf if r[0] is None else r[0], r[3], r[2]))
    drawn = order[: percent * len(eligible) // 100]
    left = Counter(scored) - Counter(drawn)
    return [(*row, k + 1) for k, row in enumerate(drawn)] + [(*row, None) for row in left.elements()]


@pytest.mark.parametrize("head_words", [0, 5, 1000])
def test_draw_equals_plain_counts(spark, docs, head_words):
    target = [odd_rows()[k][1] for k in (1, 4, 9)] + [None, "The Déjà-vu of 42 cats"]
    texts = spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")
    clashing = docs.withColumn("score", F.lit("x")).withColumn("rank", F.lit("y"))
    got = resample(clashing, texts, percent=40, min_words=5, head_words=head_words)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(plain_resample(odd_rows(), target, 40, 5), key=repr)


def test_both_tiers_give_the_same_buckets():
    words = words_of("The cat, the CAT and été; x" * 3)
    plain = [crc32(f) % 97 for f in [*words, *(a + b" " + b for a, b in zip(words, words[1:]))]]
    for head in ([], [b"the"], words[:3], list(dict.fromkeys(words))):
        assert Head(head, 97).features(words).tolist() == plain
        assert Head(head, 97).features([]).tolist() == []


def test_documents_like_the_target_are_drawn_first(spark, docs):
    rows = [(k, " ".join([("apple pear" if k % 4 else "stone rock") + f" w{k}"] * 10)) for k in range(400)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([("stone rock " * 50,)], "text string")
    drawn = resample(corpus, target, percent=20).where("rank is not null").collect()
    assert sorted(r["rank"] for r in drawn) == list(range(1, 81))
    # A draw that ignored the target would take about 20 of these.
    assert sum(r.doc_id % 4 == 0 for r in drawn) > 40


def test_empty_tables(spark, docs):
    empty = spark.createDataFrame([], SCHEMA)
    assert resample(empty, docs).count() == 0
    assert resample(docs, empty).count() == docs.count()
