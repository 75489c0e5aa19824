"""The stages of the corpus pipeline on small rows.  All texts are made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, encoded, mixed_sources, without_copies, without_near_copies
from tests.llm.rows import odd_rows


def test_one_of_each_group_of_equal_texts_stays(spark, docs):
    kept = without_copies(spark, docs, "")
    assert kept.columns == docs.columns
    plain = lambda text: re.sub(r"[\x20\x09-\x0D]", "", text or "")
    texts = [plain(row.text) for row in kept.collect()]
    assert sorted(texts) == sorted({plain(row[1]) for row in odd_rows()})


def test_the_first_of_each_group_of_near_copies_stays(spark):
    words = [f"w{k}" for k in range(100)]
    close = " ".join(["x", *words[1:]])
    rows = [(1, " ".join(words)), (2, close), (3, "another text of six short words"), (4, None), (5, ""), (None, "no id here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {tuple(row) for row in without_near_copies(spark, docs, "").collect()}
    assert kept == {rows[k] for k in (0, 2, 3, 4, 5)}


def test_the_mix_leaves_a_column_named_sources_as_it_was(spark, docs):
    own = docs.withColumn("sources", F.concat(F.lit("own "), F.col("text")))
    mixed = mixed_sources(spark, own, "")
    assert mixed.columns == own.columns
    rows = mixed.select("text", "sources").collect()
    assert rows and all(row.sources == "own " + row.text for row in rows)


def test_ids_decode_to_the_text(spark, docs):
    rows = encoded(spark, docs, "").collect()
    assert len(rows) == len(odd_rows()) and all(row.round_trip for row in rows)


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES], ids=[name for name, _ in STAGES])
def test_stages_take_empty_tables(spark, docs, stage):
    assert stage(spark, docs.limit(0), "").count() == 0
