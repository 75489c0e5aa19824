"""Merge landed bars into a keyed bars table, one ingest day after another.

The table is keyed by (symbol, ts).  A landed row is inserted when its key is
new and replaces the stored row only when its ``ingested_at`` is greater.  That
merge is associative and idempotent: applying ingest days one by one gives the
same table as applying them together, and applying a day again changes nothing.
So a run merges all pending ingest days, or ``days_per_commit`` of them per
commit, in one shuffle per commit.

Layout under the table folder: ``v=<n>/`` holds version n of the table and
``_progress/`` one row per committed version with the last ingest day it
contains.  A version becomes current only once its progress row is written, so
a run stopped part-way restarts from the last merged day and rewrites the
unfinished version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendspark import schemas
from trendspark.sinks import path_exists

KEY = ("symbol", "ts")
VALUE_COLS = ("open", "high", "low", "close", "volume", "ingested_at")

PROGRESS = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("last_day", T.DateType()),
])

TABLE = T.StructType([f for f in schemas.PRICE_BARS.fields])


def merge_bars(current: DataFrame, landed: DataFrame) -> DataFrame:
    """Keyed merge: per (symbol, ts) the row with the greatest ``ingested_at``."""
    rows = current.select(*TABLE.fieldNames()).unionByName(landed.select(*TABLE.fieldNames()))
    # One max_by per column: rows tied on ingested_at are identical copies, and
    # scalar buffers keep the merge a hash aggregation.
    newest = [F.max_by(c, "ingested_at").alias(c) for c in VALUE_COLS if c != "ingested_at"]
    return rows.groupBy(*KEY).agg(*newest, F.max("ingested_at").alias("ingested_at"))


def progress(spark: SparkSession, table: str):
    """(version, last merged ingest day) of the current version, or (0, None)."""
    path = f"{table}/_progress"
    if not path_exists(spark, path):
        return 0, None
    row = spark.read.schema(PROGRESS).parquet(path).orderBy(F.desc("version")).limit(1).collect()
    return (row[0].version, row[0].last_day) if row else (0, None)


def current_table(spark: SparkSession, table: str) -> DataFrame:
    version, _ = progress(spark, table)
    if version == 0:
        return spark.createDataFrame([], TABLE)
    return spark.read.schema(TABLE).parquet(f"{table}/v={version}")


def upsert_by_ingest_day(spark: SparkSession, landed: DataFrame, table: str, days_per_commit: int | None = None,
                         max_commits: int | None = None) -> DataFrame:
    """Merge the landed bars from the last merged ingest day on into ``table``.

    The last merged day is read again, for bars that landed later on it; merging a bar twice
    changes nothing, and a day that brings nothing new gives no commit.

    ``days_per_commit=None`` merges every pending day in one commit.
    ``max_commits`` stops early (the next run continues from the last merged day).
    Returns the current table.
    """
    version, last_day = progress(spark, table)
    day = F.to_date("ingested_at")
    pending = landed.where(day >= F.lit(last_day)) if last_day is not None else landed
    # The pending ingest days: at most one per calendar day.
    days = [r[0] for r in pending.select(day.alias("d")).distinct().orderBy("d").collect()]
    step = days_per_commit or max(len(days), 1)
    commits = 0
    for start in range(0, len(days), step):
        if max_commits is not None and commits >= max_commits:
            break
        chunk = days[start:start + step]
        batch = pending.where(day.between(F.lit(chunk[0]), F.lit(chunk[-1])))
        current = current_table(spark, table)
        merged = merge_bars(current, batch)
        if chunk[-1] == last_day and merged.exceptAll(current).isEmpty():
            continue
        version += 1
        merged.write.mode("overwrite").parquet(f"{table}/v={version}")
        marker = spark.createDataFrame([(version, chunk[-1])], PROGRESS)
        marker.coalesce(1).write.mode("append").parquet(f"{table}/_progress")
        commits += 1
    return current_table(spark, table)
