"""Shared pieces of the text operators: white space, words and document columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from trendspark.session import run_dir

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

#: Whether the shuffle files of a query go as soon as it ends; else they stay until the driver collects garbage.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays."""
    return F.translate(text, _UPPER, _UPPER.lower())


def words_of(text: Column) -> Column:
    """The words of a text in order, as an array (empty without words)."""
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def documents(docs: DataFrame, *columns: str) -> DataFrame:
    """``doc_id``, ``text`` (null read as empty) and ``columns``; other columns are left behind,
    so that their names cannot clash with those an operator adds."""
    return docs.select("doc_id", text_of().alias("text"), *columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read again, so that it is never recomputed.

    What was shuffled to make it is removed from the disks at once.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, name)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
