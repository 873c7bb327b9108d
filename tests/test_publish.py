"""Atomic, versioned publishing."""

import tempfile

import pytest
from pyspark.sql import functions as F

from dailygrid.plans import publish as publishing
from dailygrid.plans.publish import publish, published_versions, read_published, replace_from_query, stamp


def test_publish_replaces_and_failure_keeps_previous(spark):
    root = tempfile.mkdtemp(prefix="dailygrid-pub-") + "/table"
    first = spark.range(10).withColumnRenamed("id", "n")
    assert publish(first, root) == 10
    assert publish(spark.range(5).withColumnRenamed("id", "n"), root) == 5
    assert read_published(spark, root).count() == 5
    failing = spark.range(100).select(
        F.when(F.col("id") == 77, F.raise_error(F.lit("injected failure"))).otherwise(F.col("id")).alias("n")
    )
    with pytest.raises(Exception, match="injected failure"):
        publish(failing, root)
    assert read_published(spark, root).count() == 5
    assert len(published_versions(spark, root)) == 2


def test_catalog_table_follows_each_publish(spark):
    root = tempfile.mkdtemp(prefix="dailygrid-pub-") + "/table"
    publish(spark.range(3), root, table="published_numbers")
    publish(spark.range(4), root, table="published_numbers")
    assert spark.table("published_numbers").count() == 4
    spark.sql("DROP VIEW published_numbers")


def test_new_columns_replace_the_old_ones_in_one_step(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="dailygrid-pub-") + "/table"
    replace_from_query(spark, "SELECT id FROM {numbers}", root, "renamed_numbers", numbers=spark.range(3))
    renamed = "SELECT id AS n, 'x' AS kind FROM {numbers}"
    with monkeypatch.context() as stopped:
        stopped.setattr(publishing, "_point_catalog_table", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            replace_from_query(spark, renamed, root, "renamed_numbers", numbers=spark.range(4))
    # The job stopped before the switch: readers by name still have the whole old table.
    assert spark.table("renamed_numbers").columns == ["id"] and spark.table("renamed_numbers").count() == 3
    replace_from_query(spark, renamed, root, "renamed_numbers", numbers=spark.range(4))
    assert spark.table("renamed_numbers").columns == ["n", "kind"] and spark.table("renamed_numbers").count() == 4
    spark.sql("DROP VIEW renamed_numbers")


def test_a_stored_table_of_that_name_is_kept(spark):
    root = tempfile.mkdtemp(prefix="dailygrid-pub-")
    spark.range(2).write.parquet(root + "/own")
    spark.sql(f"CREATE TABLE own_numbers USING parquet LOCATION '{root}/own'")
    publish(spark.range(5), root + "/table", "own_numbers")
    assert spark.table("own_numbers").count() == 5
    with pytest.raises(ValueError, match="own_numbers is a stored table"):
        publish(spark.range(6).toDF("n"), root + "/table", "own_numbers")
    assert spark.table("own_numbers").count() == 5
    spark.sql("DROP TABLE own_numbers")


def test_stamp_is_last_and_constant(spark):
    stamped = stamp(spark.range(3), "2025-02-10 06:00:00")
    assert stamped.columns[-1] == "insert_timestamp_utc"
    assert stamped.select("insert_timestamp_utc").distinct().count() == 1
    assert dict(stamped.dtypes)["insert_timestamp_utc"] == "timestamp_ntz"
