"""Periodic runs against a plain search of every period.  All texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, odd_rows
from trendspark.llm import runs as library
from trendspark.llm.runs import Extensions, periodic_runs, runs_of_texts, strongest


def plain_runs(words):
    """Every stretch on which words one period apart agree, under its smallest period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            equal = i + period < len(words) and words[i] == words[i + period]
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                length = i + period - start
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_words(rng, n, letters):
    """Random words with a few periodic stretches, some of them inside others."""
    words = rng.choices(letters, k=n)
    for _ in range(rng.randint(0, 4)):
        at, period = rng.randrange(n), rng.randint(1, max(1, n // 6))
        for i in range(at + period, min(n, at + period * rng.randint(3, 9))):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("group", [1, 50, 1 << 20])
def test_runs_equal_plain_search(monkeypatch, group):
    monkeypatch.setattr(library, "_PLACES", group)
    rng = random.Random(group)
    texts = [made_up_words(rng, rng.randint(1, 120), "ab" if k % 3 else "abcdefgh") for k in range(300)]
    texts += [[], ["a"] * 500, ["a", "b"] * 100, list("aab" * 40)]
    codes = [np.array([ord(w) - 97 for w in words], np.int64) for words in texts]
    found = [[(s, e - s, p) for s, e, p in runs.tolist()] for runs in runs_of_texts(codes, 8)]
    assert found == [plain_runs(words) for words in texts]


def test_extensions_equal_word_by_word_comparison():
    rng = np.random.default_rng(3)
    codes = np.concatenate([rng.integers(0, 2, 300), [9], np.tile([0, 1, 1], 60), [10]])
    a, b = rng.integers(0, len(codes), (2, 2000))
    a, b = a[a != b], b[a != b]
    expected = []
    for i, j in zip(a, b):
        n = 0
        while max(i, j) + n < len(codes) and codes[i + n] == codes[j + n]:
            n += 1
        expected.append(n)
    assert Extensions(codes).common(a, b).tolist() == expected


def test_every_row_has_its_runs_and_what_is_left(spark):
    rng = random.Random(8)
    rows = odd_rows()
    rows += [(900 + k, "\t ".join(made_up_words(rng, 80, ["ab", "é", "C"])), "en", None, 1, "clash") for k in range(20)]
    rows += [(990, " ".join(f"w{i}" for i in range(60_000)) + " x y" * 30_000, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("runs", F.lit(1)).withColumn("collapsed", F.lit(2))
    found = periodic_runs(docs).withColumn("best", strongest(F.col("runs")))
    assert found.columns == ["doc_id", "runs", "collapsed", "best"]
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed, r.best and tuple(r.best)) for r in found.collect()]
    expected = []
    for doc_id, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(60_000, 60_000, 2)] if doc_id == 990 else plain_runs(words)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        expected.append((doc_id, runs, plain_collapse(words, runs), best))
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
