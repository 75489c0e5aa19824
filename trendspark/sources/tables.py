"""Read landed tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table under ``root``, read with its declared schema (no inference)."""
    return spark.read.schema(schemas.LANDED[name]).parquet(table_path(root, name))


def read_bars(spark: SparkSession, root: str, symbols, fmt: str = "parquet") -> DataFrame:
    """Landed bars of the chosen symbols, unchanged: copies and revisions stay.

    ``symbols`` is a list of exact symbol strings or a one-column DataFrame of
    them.  A list becomes an ``IN`` filter that reaches the scan; a DataFrame
    becomes a left semi join, which Spark turns into a runtime filter on the scan
    and broadcasts only when its measured size allows.
    """
    bars = spark.read.schema(schemas.PRICE_BARS).format(fmt).load(table_path(root, "price_bars"))
    if isinstance(symbols, DataFrame):
        wanted = symbols.select(F.col(symbols.columns[0]).alias("symbol")).where(
            F.col("symbol").isNotNull()
        )
        return bars.join(wanted.distinct(), "symbol", "left_semi")
    return bars.where(F.col("symbol").isin(list(symbols)))
