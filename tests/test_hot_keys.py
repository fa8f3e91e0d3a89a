"""Joins with per-key facts and the key filter against plain joins, and their plans."""

from pyspark.sql import functions as F

from tidewater.operators import cdc
from tidewater.operators.hot_keys import join_facts
from tidewater.operators.key_filter import maybe_in, surely_not_in


def skewed(spark, n=30000):
    """A third of all rows has key 0, a few have none, the rest share thousands of keys."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 1000 == 1, None).otherwise(F.col("id") % 5003)
    return spark.range(n).select(key.cast("string").alias("k"), F.col("id").alias("v"))


def test_facts_reach_every_row_once(spark):
    rows = skewed(spark)
    facts = rows.groupBy("k").agg(F.count("*").alias("n"), F.max("v").alias("top")).where("n > 2")
    got = {(r.k, r.v): (r.n, r.top) for r in join_facts(rows, facts, ["k"], "n").collect()}
    want, per_key = {}, {}
    for r in rows.collect():
        per_key.setdefault(r.k, []).append(r.v)
    for k, vs in per_key.items():
        want.update({(k, v): (len(vs), max(vs)) for v in vs if len(vs) > 2})
    assert got == want


def test_rows_of_a_hot_key_are_spread(spark):
    rows = skewed(spark)
    facts = rows.groupBy("k").agg(F.count("*").alias("n"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        tasks = (join_facts(rows, facts, ["k"], "n").where("k = '0'")
                 .groupBy(F.spark_partition_id()).count().collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(tasks) == 8 and max(t["count"] for t in tasks) < 2 * 10000 / 8


def test_key_filter_splits_rows_and_keeps_all_matches(spark):
    stored = skewed(spark)
    batch = spark.createDataFrame([("0",), ("17",), ("17",), ("absent",), (None,)], "k string")
    kept, left = maybe_in(stored, batch, ["k"]).collect(), surely_not_in(stored, batch, ["k"]).collect()
    assert sorted(r.v for r in kept + left) == list(range(30000))
    assert {r.k for r in kept} >= {"0", "17"} and len({r.k for r in kept}) < 10
    assert maybe_in(stored, batch.limit(0), ["k"]).count() == 0


def test_every_bit_of_a_word_is_found(spark):
    rows = spark.range(20000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("j"))
    assert maybe_in(rows, rows, ["k", "j"]).count() == 20000


def test_new_keys_and_replace_equal_plain_joins(spark):
    stored, incoming = skewed(spark), skewed(spark, 9000).withColumn("k", F.concat("k", F.lit("0")))
    keys = {r.k for r in stored.collect()} - {None}
    fresh = cdc.new_keys(incoming, stored, ["k"])
    assert sorted(r.v for r in fresh.collect()) == sorted(r.v for r in incoming.collect() if r.k not in keys)
    taken = {r.k for r in incoming.collect()} - {None}
    replaced = cdc.upsert_replace(stored, incoming, ["k"]).collect()
    want = [(r.k, r.v) for r in stored.collect() if r.k not in taken] + [(r.k, r.v) for r in incoming.collect()]
    assert sorted(map(repr, map(tuple, replaced))) == sorted(map(repr, want))
