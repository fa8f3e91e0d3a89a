"""Versioned current-state tables: commits, failed writes and replayed batches."""

import pytest
from pyspark.sql import functions as F

from tidewater.sinks.versioned import VersionedTable


def test_commit_read_and_replay(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/t")
    assert not t.exists()
    t.commit(spark.range(3), batch="b1")
    assert t.read().count() == 3 and t.applied("b1") and not t.applied("b2")
    t.commit(t.read().union(spark.range(3, 5)), batch="b2")
    assert t.read().count() == 5 and t.version() == 2


def test_failed_write_leaves_previous_version(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/t")
    t.commit(spark.range(4), batch=1)
    bad = spark.range(10).select(F.assert_true(F.col("id") < 5).alias("x"))
    with pytest.raises(Exception):
        t.commit(bad, batch=2)
    assert t.read().count() == 4 and t.version() == 1 and not t.applied(2)
    t.commit(spark.range(6), batch=2)
    assert t.read().count() == 6 and t.version() > 1
