"""The text operators against plain versions on small rows.  All texts are made up for the tests."""

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from corpus_pipeline import known_language, mixed_sources
from tests.llm.rows import SCHEMA, odd_rows
from trendspark.llm.exact_dedup import exact_duplicates
from trendspark.llm.language import equal_share, identify_documents, learn_dictionaries
from trendspark.llm.language_model import Model, score_texts
from trendspark.llm.licenses import license_labels, scan_licenses
from trendspark.llm.mixing import mix_documents, route, source_targets
from trendspark.llm.near_copies import _alike, _bucket_counts, _parities, _whole_sets, near_copies
from trendspark.llm.pretokens import PieceCache
from trendspark.llm.quality import apply_policy, quality_ledger
from trendspark.llm.repeats import remove_repeats, remove_spans
from trendspark.llm.text import stored


def pairs(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_repeats_equal_brute_force(docs):
    data = [(r[0], (r[1] or "").encode()) for r in odd_rows()]
    seen = {}
    for _, text in data:
        for k in range(len(text) - 199):
            seen[text[k : k + 200]] = seen.get(text[k : k + 200], 0) + 1
    expected = []
    for doc_id, text in data:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 199):
            if seen[text[k : k + 200]] > 1:
                gone[k : k + 200] = True
        expected.append((doc_id, hashlib.sha256(bytes(b for b, g in zip(text, gone) if not g)).hexdigest()))
    found = [(r.doc_id, hashlib.sha256(bytes(r.kept)).hexdigest()) for r in remove_repeats(docs).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("piece", [90, 1 << 20])
def test_repeats_around_shared_strings_of_any_length(spark, piece):
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = letters(700)
    texts = []
    for _ in range(60):  # made up for the test: parts of one passage, some just under or over the length
        start, n = rng.randrange(400), rng.choice([120, 198, 199, 200, 201, 230, 300])
        texts.append(letters(rng.randrange(260)) + passage[start : start + n] + letters(rng.randrange(260)))
    seen = {}
    for text in texts:
        for k in range(len(text) - 199):
            seen[text[k : k + 200]] = seen.get(text[k : k + 200], 0) + 1
    expected = []
    for number, text in enumerate(texts):
        gone = {k + j for k in range(len(text) - 199) if seen[text[k : k + 200]] > 1 for j in range(200)}
        expected.append((number, "".join(c for k, c in enumerate(text) if k not in gone)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in remove_repeats(docs, piece=piece).collect()) == expected
    assert any(len(kept) < len(text) for (_, kept), text in zip(expected, texts))


def test_very_many_spans_of_a_text_take_little_memory():
    text, starts = bytes(range(250)) * 4000, np.arange(100, 900_000)
    spans = np.append(starts << 32 | starts + 200, [20 << 32 | 30, 30 << 32 | 40, 950_000 << 32 | 950_001])
    tracemalloc.start()
    kept, first, last = remove_spans(text, spans)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert list(zip(first.tolist(), last.tolist())) == [(20, 40), (100, 900_199), (950_000, 950_001)]
    assert kept == text[:20] + text[40:100] + text[900_199:950_000] + text[950_001:]
    assert peak < 50 * len(spans)


def test_a_stored_table_leaves_no_shuffle_files(docs):
    disk = docs.sparkSession.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        return {name for k in range(files.size()) if (name := files.apply(k).getName()).startswith("shuffle_")}

    before = shuffled()
    counts = stored(docs.groupBy("doc_id").count(), "counts")
    assert not shuffled() - before
    assert counts.count() == docs.select("doc_id").distinct().count()


def test_counts_of_many_ngrams_take_little_memory(spark):
    texts = spark.range(400).selectExpr("id", "array_join(transform(sequence(1, 1000), k -> id * 1000 + k), ' ') AS text")
    tracemalloc.start()
    counts = _bucket_counts(texts, 4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts.sum() == 400 * 997
    assert peak < 50 * len(counts)


def test_near_copies_equal_brute_force(docs):
    sets = []
    for row in odd_rows():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row[1] or ""))
        sets.append((row[0], {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()))
    group = list(range(len(sets)))
    for _ in sets:
        for i, (_, a) in enumerate(sets):
            for j, (_, b) in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[g] == g for g in group):
            break
    smallest = {g: min(d for (d, _), h in zip(sets, group) if h == g and d is not None) for g in set(group)}
    expected = sorted(((d, len(s), smallest[g]) for (d, s), g in zip(sets, group)), key=repr)
    assert pairs(near_copies(docs, 4, 85), "doc_id", "n_shingles", "component_id") == expected


def test_near_copies_of_one_text_near_the_threshold(spark):
    draw = random.Random(5)
    base = [f"w{k}" for k in range(150)]
    texts = []
    for k in range(240):  # made up for the test: copies with up to nine words replaced, some cut short
        words = list(base[: draw.choice([150, 150, 140, 128])])
        for place in draw.sample(range(len(words)), draw.randrange(10)):
            words[place] = f"x{draw.randrange(400)}"
        texts.append(words)
    sets = [{tuple(t[k : k + 4]) for k in range(len(t) - 3)} for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < len(group)
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_copies(docs, 4, 85).collect()} == dict(enumerate(group))


@pytest.mark.parametrize("size", [600, 1030, 9000])
def test_only_sets_that_may_be_close_are_compared_in_full(spark, size):
    rng = np.random.default_rng(2)
    fresh = lambda n: rng.integers(-(2**63), 2**63 - 1, n)
    base, some = fresh(size), size * 8 // 100
    # Made up for the test: the first two others are just within 85%, the rest share too few n-grams.
    sets = [base, np.append(base[some:], fresh(some)), base[some:], np.append(base[: size // 20], fresh(size)), np.append(base[: size // 3], fresh(size // 2))]
    rows = [(k, len(grams), _parities(grams).tolist()) for k, grams in enumerate(sets)]
    summary = spark.createDataFrame(rows, "set long, size long, parities array<long>")
    candidates = spark.createDataFrame([(0, k) for k in range(1, 5)], "a long, b long")
    assert pairs(_alike(candidates, summary, 85), "a", "b") == [(0, 1), (0, 2)]


def test_sets_of_a_large_batch_take_little_memory_at_a_time():
    texts = [" ".join(f"w{j}x{k}" for k in range(300)) for j in range(5000)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    tracemalloc.start()
    found = sum(len(grams) for part in _whole_sets(iter([batch]), 4) for grams in part["grams"].to_numpy(zero_copy_only=False))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 5000 * 297
    assert peak < 8_000_000  # all sets together take 12 MB


def test_near_copies_link_through_a_text_without_id(spark):
    words = [f"w{k}" for k in range(100)]
    changed = lambda *places: " ".join("x" if k in places else w for k, w in enumerate(words))
    # Each end is close to the middle only.
    rows = [(1, changed(30)), (None, changed()), (2, changed(60)), (3, "some other text of six words")]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    assert pairs(found, "doc_id", "component_id") == sorted([(1, 1), (None, 1), (2, 1), (3, 3)], key=repr)


def test_exact_duplicates_keep_the_longest_then_the_smallest_id(docs):
    groups = {}
    for row in odd_rows():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", row[1] or ""), []).append((row[0], row[1] or ""))
    expected = []
    for members in groups.values():
        best = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))[0]
        expected += [(doc_id, best, len(members)) for doc_id, _ in members]
    result = exact_duplicates(docs)
    assert pairs(result, "doc_id", "keep_id", "group_size") == sorted(expected, key=repr)
    assert result.where("kept").count() == len(groups)


def test_quality_measurements_equal_a_plain_count(docs):
    expected = []
    for row in odd_rows():
        text = row[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected.append((row[0], len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)))
    ledger = apply_policy(quality_ledger(docs))
    assert pairs(ledger, "doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words") == sorted(expected, key=repr)


def test_license_notices_with_and_without_errors(spark):
    rows = [(1, "Released UNDER the MIT-License."), (2, "released undre the mit licence ok"), (3, None), (4, "a b")]
    found = license_labels(scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert pairs(found, "doc_id", "n_base", "first_word", "base_labels") == [
        (1, 1, 1, "mit"), (2, 0, None, ""), (3, 0, None, ""), (4, 0, None, "")
    ]
    found = license_labels(scan_licenses(spark.createDataFrame([(1, "x under the mitt license y")], "doc_id long, text string")))
    row = found.first()
    assert (row.labels, row.fuzzy[0].first_word, row.fuzzy[0].last_word, row.fuzzy[0].edits) == ("mit", 1, 4, 1)


def test_names_and_numbers_tell_licences_apart(spark):
    expected = {
        "under the mpl license": "",
        "Apache License, Version 1.1": "",
        "Apache Licence, Version 2.0": "apache-2",
        "BSD 2-Clause License": "bsd-2-clause",
        "BSD 3-Clause Licence": "bsd-3-clause",
        "GNU Lesser General Public License": "lgpl",
        "the GNU Genral Public License": "",
        "GNU General Pubic Licence": "gpl",
        "Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc",
        "Creative Common Attribution 4.0": "cc-by",
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in license_labels(scan_licenses(docs)).collect()}
    assert found == dict(enumerate(expected.values()))


def test_licence_places_equal_a_plain_search(spark):
    rng = random.Random(4)
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    texts = []
    for _ in range(60):  # made up for the test: phrases and parts of them in random order
        parts = rng.choices([*phrases, "under the", "MIT license", "Version 2", "cc", "by-nc", "word", "é"], k=rng.randrange(12))
        texts.append(rng.choice([" ", ", ", "\n"]).join(parts))
    expected = []
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        at = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in at]
        labels = ",".join(sorted({label for _, label in at}))
        expected.append((k, len(words), len(at), min(starts, default=None), max(starts, default=None), labels))
    found = license_labels(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    columns = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]
    assert pairs(found, *columns) == sorted(expected, key=repr)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in found.collect())


def test_targets_and_flow():
    assert source_targets({"a": 10, "b": 90}) == {"a": 20.0, "b": 130.0}
    # Only the shared pattern can serve source b, so source a takes its own words first.
    assert route({("a",): 10, ("a", "b"): 10}, {"a": 10, "b": 10}) == {("a",): 10, ("a", "b"): 10}
    assert route({("a",): 10}, {"a": 15}) == {("a",): 15}


def test_mix_is_repeatable_and_bounded(docs):
    mixed = docs.selectExpr("doc_id", "text", "array(source) as sources")
    first, again = (pairs(mix_documents(mixed), "doc_id", "size", "taken") for _ in range(2))
    assert first == again
    assert all(0 <= taken <= 2 * size for _, size, taken in first)


def test_mix_keeps_documents_without_id(docs):
    rows = [(None, f"word{k} and more", "a") for k in range(5)] + [(7, "a text", None)]
    few = docs.sparkSession.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixed_sources(docs.sparkSession, few, "")
    assert taken.columns == few.columns
    expected = sum(r.copies for r in mix_documents(few.withColumn("sources", F.array("source"))).collect())
    assert taken.count() == expected
    assert taken.where("doc_id is null").count() > 0


def test_languages_on_held_out_texts(spark):
    rng = random.Random(1)
    stems = {"xx": ["the", "and", "tion", "ing", "her"], "yy": ["der", "und", "ung", "sch", "lich"]}
    make = lambda lang, n: " ".join("".join(rng.choices(stems[lang], k=2)) for _ in range(n))
    rows = [(k, make(lang, 80), lang) for k in range(40) for lang in stems]
    dictionaries = learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(k, make(lang, 20), lang) for k, lang in enumerate(["xx", "yy"] * 10)] + [(20, None, "und"), (21, "12 ,", "und")]
    found = identify_documents(spark.createDataFrame(tests, "doc_id long, text string, lang string"), dictionaries)
    assert pairs(found, "doc_id", "lang_pred") == sorted(((k, lang) for k, _, lang in tests), key=repr)


def test_languages_learn_from_short_texts_and_need_letters(spark):
    rng = random.Random(6)
    stems = {"xx": ["the", "and", "tion", "ing", "her"], "yy": ["der", "und", "ung", "sch", "lich"]}
    make = lambda lang, n: " ".join("".join(rng.choices(stems[lang], k=2)) for _ in range(n))
    # Every text of yy is short; one row stands twice.
    rows = [(2 * k, make("xx", 80), "xx") for k in range(40)] + [(2 * k + 1, make("yy", 6), "yy") for k in range(60)]
    dictionaries = learn_dictionaries(spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string"))
    assert {lang for lang, _ in dictionaries} == {"xx", "yy"}
    texts = [make("yy", 15), make("xx", 15), "½", "²", "①", "Ⅷ", "", "12 ,", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in identify_documents(docs, dictionaries).collect()}
    assert [found[k].lang_pred for k in range(len(texts))] == ["yy", "xx"] + ["und"] * 7
    assert all(0 <= r.score <= 1 for r in found.values())
    assert identify_documents(docs.limit(0), learn_dictionaries(docs.limit(0).withColumn("lang", F.lit("xx")))).count() == 0


def test_equal_shares():
    assert [equal_share(x, 100) for x in ([], [10, 20], [10, 100, 100], [300, 300])] == [0, 20, 45, 50]


def test_texts_in_no_learned_language_are_rejected(spark):
    rng = random.Random(2)
    stems = {"xx": ["the", "and", "tion", "ing", "her"], "yy": ["der", "und", "ung", "sch", "lich"]}
    make = lambda stems, n: " ".join("".join(rng.choices(stems, k=2)) for _ in range(n))
    rows = [(k * 2 + j, make(stems[lang], 80), lang) for k in range(40) for j, lang in enumerate(stems)]
    # Made up for the test: random letters, a third language, and short clean texts.
    noise = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz  ", k=2000))
    rows += [(100, noise, None), (101, make(["ovi", "kaz", "pmo", "ajq"], 200), None), (102, "Theand.", None), (103, make(stems["yy"], 8), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in known_language(spark, docs, "").collect()}
    assert kept == {r[0] for r in rows} - {100, 101}


def test_the_plan_of_a_mix_needs_no_python_process(docs):
    rows = docs.sparkSession.range(20).selectExpr("id AS doc_id", "repeat('word ', int(id)) AS text", "array('s' || id % 3) AS sources")
    mixed = mix_documents(rows)
    assert "PythonRDD" not in mixed._jdf.queryExecution().toRdd().toDebugString()


def test_language_model_learns_order_and_normalises(docs):
    counts = np.array([10.0] * 150)
    model = Model(counts)
    cycle = np.array([[1, 2], [2, 3], [3, 1]])
    for k in range(300):
        model.learn(np.repeat(cycle, 50, axis=1), np.random.default_rng(k))
    after = model.log_probabilities(np.array([[1] * 150, [2] * 150, range(150)]))
    assert np.isclose((10.0**after).sum(), 1, atol=1e-3)
    assert after[3] > -0.1
    rows = {r.doc_id: r for r in score_texts(docs, docs).collect()}
    tokens = [(r[1] or "").encode().lower().split() for r in odd_rows()]
    total = sum(map(len, tokens)) + len(tokens)
    assert len(rows) == len({r[0] for r in odd_rows()})
    assert all(r.train_tokens == total and r.n_known == r.n_tokens for r in rows.values())


def test_language_model_knows_the_order_of_less_frequent_words(spark):
    rng = random.Random(3)
    pairs_of = [(f"a{k}q", f"b{k}q") for k in range(150)]
    texts = [" ".join(w for p in rng.choices(pairs_of, k=40) for w in p) for _ in range(300)]
    tests = [(0, " ".join(w for p in pairs_of for w in p)), (1, " ".join(w for a, b in pairs_of for w in (b, a)))]
    learned = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(tests, learned.schema), learned).collect()}
    assert scores[0] > scores[1] + 100


@pytest.mark.parametrize("operator", [near_copies, remove_repeats, exact_duplicates, quality_ledger, scan_licenses])
def test_empty_tables(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_a_full_cache_is_looked_up_not_walked():
    class Unwalkable(PieceCache):
        def __iter__(self):
            raise AssertionError("walked the cache")

    lengths = Unwalkable(lambda pieces: map(len, pieces), {f"w{k}": 2 for k in range(10)}, limit=3)
    for text in (["w1", "abc", "abc"], ["abc", "x", "y", "z", "xyz"], ["xyz", "w1", "new"]):
        assert list(lengths.values_of(text)) == [len(piece) for piece in text]
