"""From raw documents to token ids: identify languages, drop copies, mix sources, encode.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; ``run`` writes each result
as Parquet and hands what it reads back to the next stage.  All stages but the last
return the columns of ``docs``.  Rows with a null text count as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from trendspark.llm.bpe import decode, encode
from trendspark.llm.exact_dedup import exact_duplicates, normalised_digest
from trendspark.llm.language import identify
from trendspark.llm.mixing import mix_documents
from trendspark.llm.near_copies import near_copies
from trendspark.llm.queries import language_dictionaries, read_documents, tokenizer_file, with_sources
from trendspark.session import run_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that ``docs`` teaches; empty texts and texts without letters go too."""
    found = identify(F.col("text"), language_dictionaries(docs))
    return docs.withColumn("_found", found).where("_found.accepted").select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest"))
    keyed = docs.withColumn("_digest", normalised_digest(F.col("text"))).withColumn("_length", F.length("text"))
    same = keyed["doc_id"].eqNullSafe(kept["_id"]) & (keyed["_digest"] == kept["_digest"])
    return (
        keyed.join(kept, same, "left_semi")
        .groupBy("_digest")
        .agg(F.max_by(F.struct(*docs.columns), F.coalesce("_length", F.lit(0))).alias("_row"))
        .select("_row.*")
    )


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = near_copies(docs)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them."""
    packed = docs.withColumn("_row", F.struct(*docs.columns))  # as it was, also with a column ``sources`` of its own
    taken = mix_documents(with_sources(packed), carried=["_row"]).where("copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("_row.*")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, the token ids of the text, and whether they decode to it."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ids = docs.select("doc_id", "text", encode(F.col("text"), ranks).alias("ids"))
    same = decode(F.col("ids"), ranks) == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return ids.select("doc_id", "ids", same.alias("round_trip"))


STAGES = [
    ("language", known_language),
    ("exact_copies", without_copies),
    ("near_copies", without_near_copies),
    ("source_mix", mixed_sources),
    ("encode", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``."""
    docs, folder = read_documents(spark, sf_dir), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
