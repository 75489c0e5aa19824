"""Writing tables: replace one table, or publish several with a status each.

A table is replaced in two steps.  Its new rows are first written beside it, once, where no reader
looks.  Only when all of them are there does the table change, in one step that moves no data: a folder is
renamed, or a catalog table is pointed at its new files.  A failure before that leaves the old
table as it was, and so does an empty result.

Replaced rows are not deleted, since readers may still use them: folders move to ``_replaced``
beside the tables, and files of catalog tables stay where they were, for the retention rules of
the storage to remove.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trendspark import schemas
from trendspark.session import shared_dir

log = logging.getLogger(__name__)

WRITTEN, SKIPPED_EMPTY, FAILED = "written", "skipped_empty", "failed"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write ``df`` to ``path``; ``overwrite`` replaces whatever the table held."""
    df.write.format(fmt).mode(mode).save(path)


def read_table_back(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a written table with its declared schema."""
    return spark.read.schema(schema).format(fmt).load(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _storage(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it knows it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    files, where = _storage(spark, path)
    return files.exists(where)


def _rename(spark: SparkSession, old: str, new: str) -> None:
    files, source = _storage(spark, old)
    _, goal = _storage(spark, new)
    files.mkdirs(goal.getParent())
    if files.exists(goal) or not files.rename(source, goal):
        raise OSError(f"could not rename {old} to {new}")


def _write_new(df: DataFrame, path: str, fmt: str) -> int:
    """Write ``df`` to a new folder and count its rows; without any, or after a failure, the folder goes."""
    rows = 0
    try:
        df.write.format(fmt).mode("errorifexists").save(path)
        rows = read_table_back(df.sparkSession, path, df.schema, fmt).count()
    finally:
        if not rows:
            files, where = _storage(df.sparkSession, path)
            files.delete(where, True)
    return rows


def replace_folder(df: DataFrame, name: str, target: str, fmt: str = "parquet") -> int:
    """Replace table ``name`` under folder ``target`` unless ``df`` is empty; returns the rows written."""
    target, version = target.rstrip("/"), f"{name}-{uuid.uuid4().hex[:12]}"
    spark, table = df.sparkSession, f"{target}/{name}"
    rows = _write_new(df, f"{target}/_incoming/{version}", fmt)
    if rows:
        aside = f"{target}/_replaced/{version}" if path_exists(spark, table) else None
        if aside:
            _rename(spark, table, aside)
        try:
            _rename(spark, f"{target}/_incoming/{version}", table)
        except Exception:
            if aside:
                _rename(spark, aside, table)
            raise
    return rows


def replace_catalog_table(df: DataFrame, name: str, schema: str, fmt: str = "parquet") -> int:
    """Replace table ``name`` of catalog schema ``schema`` unless ``df`` is empty; returns the rows written.

    The table is created when it is missing.  A table with other columns is left alone, with an error.
    """
    spark, table = df.sparkSession, f"`{schema}`.`{name}`"
    exists = spark.catalog.tableExists(table)
    if exists and [(f.name, f.dataType) for f in spark.table(table).schema] != [(f.name, f.dataType) for f in df.schema]:
        raise ValueError(f"{table} has other columns than its new rows")
    home = spark.catalog.getDatabase(schema).locationUri.rstrip("/")
    path = f"{home}/{name}-{uuid.uuid4().hex[:12]}"
    rows = _write_new(df, path, fmt)
    if rows and exists:
        quoted = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{quoted}'")
        spark.catalog.refreshTable(table)
    elif rows:
        spark.catalog.createTable(table, path=path, source=fmt, schema=df.schema)
    return rows


def _publish_one(name: str, df: DataFrame, replace) -> tuple[str, str, int]:
    try:
        rows = replace(df, name)
        return name, WRITTEN if rows else SKIPPED_EMPTY, rows
    except Exception as exc:  # a failed table must not stop the others
        log.warning("publishing %s failed: %s", name, exc)
        return name, FAILED, 0


def _publish_all(spark: SparkSession, tables: dict, replace, parallel: int) -> DataFrame:
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        futures = [pool.submit(_publish_one, name, df, replace) for name, df in tables.items()]
        statuses = [f.result() for f in futures]
    return spark.createDataFrame(statuses, schemas.PUBLISH_STATUS)


def publish(spark: SparkSession, tables: dict, target: str, fmt: str = "parquet", parallel: int = 4) -> DataFrame:
    """Replace each table under folder ``target``; returns (table_name, status, rows) per table.

    A non-empty table is replaced whole ('written', rows written).  An empty one
    is not written, so the previous table stays ('skipped_empty', 0).  A table
    whose computation or write fails is reported ('failed', 0), keeps its previous
    rows, and the others are still written.  Tables are independent, so up to ``parallel``
    of them are published at once as concurrent Spark jobs.  Writes are not atomic
    across tables.
    """
    return _publish_all(spark, tables, partial(replace_folder, target=target, fmt=fmt), parallel)


def publish_to_schema(spark: SparkSession, tables: dict, schema: str, fmt: str = "parquet",
                      parallel: int = 4) -> DataFrame:
    """Like :func:`publish`, into a schema of the catalog, where any reader finds the tables by name."""
    return _publish_all(spark, tables, partial(replace_catalog_table, schema=schema, fmt=fmt), parallel)
