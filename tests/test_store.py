"""Versioned publishing: a table is visible only once completely written."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from yardstar import store


def test_readers_see_the_latest_complete_version(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    store.publish(spark.range(3), table)
    first = store.read(spark, table)
    store.publish(spark.range(5), table)
    assert store.read(spark, table).count() == 5
    # A plan holding the older version still reads it unchanged.
    assert first.count() == 3


def test_failed_write_leaves_previous_version(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    store.publish(spark.range(4), table)
    failing = spark.range(10).select(
        F.when(F.col("id") == 7, F.raise_error(F.lit("made-up failure for the test")))
        .otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.publish(failing, table)
    assert store.read(spark, table).count() == 4


def test_missing_table_is_an_error(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "none")
    assert not store.exists(spark, table)
    with pytest.raises(FileNotFoundError):
        store.read(spark, table)
