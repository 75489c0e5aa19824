"""Structured Streaming jobs: incremental EMA state, cross alerts and hourly bars.

Each job reads landed files as a file stream, keeps its progress and state in a
checkpoint folder, and writes through an exactly-once file sink, so a stopped
job restarts where it left off without losing or repeating output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.functions import ntz_literal

_EPOCH = dt.datetime(1970, 1, 1)


def landed_stream(spark: SparkSession, source: str, schema, base_path: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of landed Parquet files, oldest first.

    ``source`` is a folder or a glob; each new file is a landing.  With
    ``max_files_per_trigger`` set, micro-batches follow the landing order file
    by file.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def instant(ts_ntz) -> F.Column:
    """A zone-less UTC timestamp as an instant (``TIMESTAMP``), independent of the session zone.

    Watermarks need instants; the landed tables store zone-less times.
    """
    col = F.col(ts_ntz) if isinstance(ts_ntz, str) else ts_ntz
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", ntz_literal(_EPOCH), col))


def run_to_completion(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
