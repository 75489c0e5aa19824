"""The text operators applied to the ``documents`` table of a folder, with their usual parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from trendspark.llm.bpe import encode_documents
from trendspark.llm.exact_dedup import exact_duplicates
from trendspark.llm.language import Dictionaries, identify_documents, learn_dictionaries
from trendspark.llm.language_model import score_texts
from trendspark.llm.licenses import license_labels, scan_licenses
from trendspark.llm.mixing import mix_documents
from trendspark.llm.near_copies import near_copies
from trendspark.llm.quality import apply_policy, quality_ledger
from trendspark.llm.repeats import remove_repeats
from trendspark.llm.resampling import resample


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def fold(folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(folds))


def language_dictionaries(docs: DataFrame) -> Dictionaries:
    """Dictionaries learned from three of four folds."""
    return learn_dictionaries(docs.where(fold(4) != 2))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; one fold of four is held out from learning."""
    docs = read_documents(spark, root)
    found = identify_documents(docs, language_dictionaries(docs))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "margin", "accepted")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of every document, and which one stays."""
    return exact_duplicates(read_documents(spark, root))


def with_sources(docs: DataFrame) -> DataFrame:
    """Each document with the list of sources it belongs to: here the one it came from."""
    return docs.withColumn("sources", F.array("source"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    mixed = mix_documents(with_sources(read_documents(spark, root)))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    encoded = encode_documents(read_documents(spark, root), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measurements of every document and whether it is kept."""
    ledger = apply_policy(quality_ledger(read_documents(spark, root)))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    return license_labels(scan_licenses(read_documents(spark, root)))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of every document: 4-word shingles, similarity of 0.85 or more."""
    return near_copies(read_documents(spark, root), n=4, percent=85)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of every document; one fold of ten is held out from training."""
    docs = read_documents(spark, root)
    scored = score_texts(docs, docs.where(fold(10) != 0))
    return scored.select("doc_id", (fold(10) == 0).alias("held_out"), *scored.columns[1:])


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that stand elsewhere."""
    return remove_repeats(read_documents(spark, root)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def target_resample(spark: SparkSession, root: str) -> DataFrame:
    """The quarter of all documents that reads most like the ``benchmark`` texts, in order of the draw."""
    target = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    return resample(read_documents(spark, root), target).select("doc_id", "n_features", "weight", "score", "rank")
