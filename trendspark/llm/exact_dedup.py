"""Exact deduplication in DataFrame operations only.

Rows are grouped by the 128-bit hash of their normalised text and, inside a group, by its
bytes, so that texts whose hashes collide stay apart.  The grouping combines copies in each
map task, so a text copied any number of times crosses the network once per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from trendspark.llm.text import SPACES, documents

#: One number that orders the rows of a group: more code points first, then the smaller id.
#: It holds length * 2^65 + (2^63 - id); a null id counts as larger than any.
_ORDER = "decimal(38,0)"
_STEP = 2**65
_TOP = 2**63 - 1


def _number(value: int) -> Column:
    return F.lit(str(value)).cast("decimal(20,0)")


def _preference(length: Column, doc_id: Column) -> Column:
    # The rank starts at 1 for the largest id; 0 stands for no id.
    rank = F.coalesce(_number(_TOP + 1) - doc_id.cast("decimal(20,0)"), _number(0))
    return (length.cast("decimal(10,0)") * _number(_STEP) + rank).cast(_ORDER)


def normalised_digest(text: Column) -> Column:
    """The SHA-256 digest of a text without white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, ""), 256)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when they are identical without white space; null counts as empty.  Of
    equal texts the row with the most code points stays, then the smallest ``doc_id`` (null
    last).  Of rows that repeat both id and text, one stays.  ``text_sha256`` is the digest of
    the text without white space.  An empty table gives an empty result.
    """
    texts = documents(docs).select(
        "doc_id", F.length("text").alias("length"), F.regexp_replace("text", SPACES, "").alias("bare")
    )
    keys = {"hash": F.unhex(F.md5("bare")), "text_sha256": F.sha2("bare", 256)}
    classes = (
        texts.groupBy(keys["hash"].alias("hash"), "bare")
        .agg(F.count("*").alias("group_size"), F.max(_preference(F.col("length"), F.col("doc_id"))).alias("best"))
        .select("hash", keys["text_sha256"].alias("text_sha256"), "group_size", "best")
    )
    # Copies of one row (same id, same text) are counted together, then told apart by number.
    rows = (
        texts.select("doc_id", "length", *(c.alias(n) for n, c in keys.items()))
        .groupBy("doc_id", "length", "hash", "text_sha256")
        .agg(F.count("*").alias("copies"))
    )
    rank = F.pmod(F.col("best"), _number(_STEP))
    return (
        rows.join(classes, ["hash", "text_sha256"])
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .select(
            "doc_id",
            F.when(rank != 0, (_number(_TOP + 1) - rank).cast("long")).alias("keep_id"),
            "group_size",
            ((F.col("copy") == 1) & (_preference(F.col("length"), F.col("doc_id")) == F.col("best"))).alias("kept"),
            "text_sha256",
        )
    )
