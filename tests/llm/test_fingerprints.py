"""Fingerprints of closed syncmers.  All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, odd_rows
from trendspark.llm.fingerprints import K, anchors, document_anchors, fingerprint, likeness, shared_passages


def hashes(spark, groups):
    """Spark's hash of each group of values."""
    frame = spark.createDataFrame([(g,) for g in groups], "g array<string>")
    width = len(groups[0]) if groups else 0
    return [r[0] for r in frame.select(F.hash(*(F.col("g")[k] for k in range(width)))).collect()]


def test_anchors_are_the_stretches_with_their_least_pair_at_an_end(spark):
    rng = random.Random(2)
    words = rng.choices(["a", "b", "Cé", "dd", "e", "ff"], k=300)
    inner = hashes(spark, [words[i : i + 2] for i in range(len(words) - 1)])
    expected = [
        i for i in range(len(words) - K + 1) if min(inner[i : i + 4]) in (inner[i], inner[i + 3])
    ]
    frame = spark.createDataFrame([(" \n".join(words),)], "text string")
    found = frame.select(anchors(F.col("text")).alias("a")).first().a
    assert [a.place for a in found] == expected
    by_words = {}
    for a in found:
        assert by_words.setdefault(tuple(words[a.place : a.place + K]), a.hash) == a.hash
    assert len(set(by_words.values())) == len(by_words)


def test_an_edit_changes_only_the_anchors_it_touches(spark):
    words = [f"w{i}" for i in range(4000)]
    edited = words[:1000] + ["new"] + words[1003:]
    frame = spark.createDataFrame([(1, " ".join(words), 2, " ".join(edited))], "a_id int, a string, b_id int, b string")
    pairs = frame.select("a_id", "b_id", anchors(F.col("a")).alias("a"), anchors(F.col("b")).alias("b"))
    assert pairs.select(likeness(F.col("a.hash"), F.col("b.hash"))).first()[0] > 0.99
    before, after = sorted(shared_passages(pairs).collect(), key=lambda r: r.a_start)
    assert before.a_start == before.b_start and before.a_start + before.n_words <= 1000
    assert after.a_start == after.b_start + 2 >= 1003 and after.a_start + after.n_words > 3980


def test_odd_rows_have_defined_fingerprints(spark, docs):
    clashing = docs.withColumn("anchors", F.lit(1))
    found = document_anchors(clashing).select("doc_id", "anchors", fingerprint(F.col("anchors.hash")).alias("f")).collect()
    assert len(found) == len(odd_rows())
    texts = {doc_id: text for doc_id, text, *_ in odd_rows()}
    known = {}
    for row in found:
        words = (texts.get(row.doc_id) or "").split()
        if row.doc_id is not None:
            assert (row.f == "") == (not words)
            assert len(row.f) == 8 * len(row.anchors)
            assert known.setdefault(texts[row.doc_id], row.f) == row.f
    empty = spark.createDataFrame([], SCHEMA)
    assert document_anchors(empty).count() == 0


def test_likeness_of_texts_without_common_words_is_nil(spark):
    rows = [("a b c d e f g h", "i j k l m n o p", 0.0), ("", None, 1.0), ("a", "", 0.0), ("a b", "a\tb ", 1.0)]
    frame = spark.createDataFrame(rows, "a string, b string, expected double")
    for row in frame.select(likeness(anchors(F.col("a"))["hash"], anchors(F.col("b"))["hash"]).alias("got"), "expected").collect():
        assert row.got == row.expected
