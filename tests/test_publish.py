import os
import tempfile

from pyspark.sql import functions as F

from trendspark.sinks import publish, publish_to_schema


def test_publish_replaces_skips_empty_and_survives_a_failure(spark):
    target = tempfile.mkdtemp(prefix="publish-test-")
    first = spark.range(5).withColumn("v", F.col("id") * 2)
    status = {r.table_name: (r.status, r.rows) for r in publish(spark, {"a": first, "b": first}, target).collect()}
    assert status == {"a": ("written", 5), "b": ("written", 5)}

    second = spark.range(3).withColumn("v", F.col("id"))
    empty = first.where("id < 0")
    broken = spark.range(2).withColumn("v", F.raise_error(F.lit("made-up failure for the test")))
    status = {r.table_name: (r.status, r.rows) for r in
              publish(spark, {"a": empty, "c": broken, "b": second}, target).collect()}
    assert status == {"a": ("skipped_empty", 0), "c": ("failed", 0), "b": ("written", 3)}
    assert spark.read.parquet(os.path.join(target, "a")).count() == 5
    assert spark.read.parquet(os.path.join(target, "b")).count() == 3
    assert not os.path.exists(os.path.join(target, "c"))


def failing(spark):
    return spark.range(2).withColumn("v", F.raise_error(F.lit("made-up failure for the test")).cast("long"))


def test_a_failed_write_keeps_the_old_rows(spark, tmp_path):
    first, second = (spark.range(n).withColumn("v", F.col("id") * 2) for n in (5, 3))
    target, schema = str(tmp_path / "tables"), "made_up_failures"
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{tmp_path}/catalog'")
    places = {
        "folder": (lambda tables: publish(spark, tables, target), lambda name: spark.read.parquet(f"{target}/{name}")),
        "catalog": (lambda tables: publish_to_schema(spark, tables, schema), lambda name: spark.table(f"{schema}.{name}")),
    }
    for write, read in places.values():
        write({"a": first, "b": first}).collect()
        status = {r.table_name: (r.status, r.rows) for r in write({"a": failing(spark), "b": second}).collect()}
        assert status == {"a": ("failed", 0), "b": ("written", 3)}
        assert (read("a").count(), read("b").count()) == (5, 3)
        # A table can be replaced by rows that are read from it.
        write({"a": read("a").where("id > 0")}).collect()
        assert read("a").count() == 4
    assert publish_to_schema(spark, {"a": first.drop("v")}, schema).first().status == "failed"
    assert not [p for p in os.listdir(f"{target}/_incoming")]
