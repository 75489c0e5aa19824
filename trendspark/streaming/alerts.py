"""Cross alerts as bars land, retracting alerts that later landings invalidate.

Each micro-batch (one ``foreachBatch`` call) does three Spark jobs:

1. append the landed rows to the stream's bar history, in a folder per batch;
2. recompute the events of the series the batch touched, over their whole
   history, with the same operators as the batch jobs (latest versions, EMAs,
   kept bars, strict crosses);
3. compare them with the alerts currently standing for those series and append
   the difference to the alert changelog: ``add`` for a new or changed alert,
   ``retract`` for one that no longer holds.

Every write goes to a folder named by the batch id and replaces it, and a batch
only reads changelog entries of earlier batches, so a batch replayed after a
restart produces the same output: no alert appears twice.
:func:`current_alerts` folds the changelog into the standing alert table.
Optional snapshots of the standing alerts, written every few batches, let a
batch start from the newest snapshot and read only newer changelog folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendspark import schemas
from trendspark.plans.pipelines import cluster_by_series, cross_events
from trendspark.sinks import path_exists
from trendspark.sources.bars import normalize_bars
from trendspark.streaming import landed_stream, run_to_completion

ALERT_KEY = ("symbol", "ts", "category")

CHANGELOG = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("category_num", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("op", T.StringType()),
    T.StructField("batch", T.LongType()),
])


# The standing alerts as of a batch, written every few batches.
_SNAPSHOT = T.StructType(CHANGELOG.fields[:6])

# Landed rows kept by the stream, one folder per batch.
_HISTORY = T.StructType(schemas.PRICE_BARS.fields + [T.StructField("batch", T.LongType())])


def read_changelog(spark: SparkSession, alerts: str) -> DataFrame:
    if not path_exists(spark, alerts):
        return spark.createDataFrame([], CHANGELOG)
    return spark.read.schema(CHANGELOG).option("basePath", alerts).parquet(f"{alerts}/batch=*")


def _snapshot_ids(spark: SparkSession, snapshots: str | None) -> list[int]:
    """Batch ids of the written snapshots, from their folder names."""
    if not snapshots or not path_exists(spark, snapshots):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(snapshots)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch=") and fs.exists(
            jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def current_alerts(spark: SparkSession, alerts: str, before_batch: int | None = None,
                   snapshots: str | None = None) -> DataFrame:
    """The standing alerts: the newest changelog entry per key, when it is an ``add``.

    With ``snapshots``, reading starts from the newest snapshot older than
    ``before_batch`` and only later changelog folders are read.
    """
    log = read_changelog(spark, alerts)
    if before_batch is not None:
        log = log.where(F.col("batch") < before_batch)
    base = [i for i in _snapshot_ids(spark, snapshots) if before_batch is None or i < before_batch]
    if base:
        start = base[-1]
        snap = spark.read.schema(_SNAPSHOT).parquet(f"{snapshots}/batch={start}")
        log = log.where(F.col("batch") > start).unionByName(
            snap.withColumn("op", F.lit("add")).withColumn("batch", F.lit(start).cast("long"))
        )
    newest = F.max_by(F.struct("event_date", "category_num", "price", "op"), "batch").alias("n")
    return (
        log.groupBy(*ALERT_KEY).agg(newest)
        .where(F.col("n.op") == "add")
        .select("symbol", "ts", F.col("n.event_date").alias("event_date"), "category",
                F.col("n.category_num").alias("category_num"), F.col("n.price").alias("price"))
    )


def _apply_batch(history: str, alerts: str, snapshots: str | None = None, snapshot_every: int | None = None):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{history}/batch={batch_id}")
        touched = batch.select("symbol").distinct()
        landed = (
            spark.read.schema(_HISTORY)
            .option("basePath", history).parquet(f"{history}/batch=*")
            .where(F.col("batch") <= batch_id).drop("batch")
            .join(touched, "symbol", "left_semi")
        )
        fresh = cross_events(cluster_by_series(normalize_bars(landed))).select(
            "symbol", "ts", "event_date", "category", "category_num", "price"
        )
        standing = current_alerts(spark, alerts, batch_id, snapshots).join(touched, "symbol", "left_semi")
        adds = fresh.join(standing, [*ALERT_KEY, "price"], "left_anti").withColumn("op", F.lit("add"))
        retracts = standing.join(fresh, list(ALERT_KEY), "left_anti").withColumn("op", F.lit("retract"))
        adds.unionByName(retracts).write.mode("overwrite").parquet(f"{alerts}/batch={batch_id}")
        if snapshots and snapshot_every and (batch_id + 1) % snapshot_every == 0:
            current_alerts(spark, alerts, batch_id + 1, snapshots).write.mode("overwrite").parquet(
                f"{snapshots}/batch={batch_id}"
            )

    return apply


def start_alert_stream(spark: SparkSession, source: str, alerts: str, history: str, checkpoint: str,
                       base_path: str | None = None, max_files_per_trigger=None, available_now: bool = True,
                       snapshots: str | None = None, snapshot_every: int | None = None):
    """Start the alert stream over landed bar files at ``source``; returns the query.

    With ``snapshots`` and ``snapshot_every``, the standing alerts are written
    every ``snapshot_every`` batches so later batches read only newer changes.
    """
    bars = landed_stream(spark, source, schemas.PRICE_BARS, base_path, max_files_per_trigger)
    apply = _apply_batch(history, alerts, snapshots, snapshot_every)
    writer = bars.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def crossover_alert_stream(spark: SparkSession, source: str, alerts: str, history: str, checkpoint: str,
                           base_path: str | None = None, max_files_per_trigger=None,
                           snapshots: str | None = None, snapshot_every: int | None = None) -> DataFrame:
    """Process everything landed so far, then return the standing alerts."""
    run_to_completion(start_alert_stream(spark, source, alerts, history, checkpoint, base_path,
                                         max_files_per_trigger, snapshots=snapshots, snapshot_every=snapshot_every))
    return current_alerts(spark, alerts, snapshots=snapshots)
