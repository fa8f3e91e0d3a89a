"""Properties of the change-capture operators on random rows with nulls and ties,
checked against brute-force Python."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators import cdc
from tidewater.plans.catalog import merge_loads

KEYS = st.sampled_from(["a", "b", "c", None])
VERSIONS = st.sampled_from(["1", "2", "3", None])
ROWS = st.lists(st.tuples(KEYS, VERSIONS), min_size=0, max_size=12)
SCHEMA = "k string, v string, t long"


def frame(spark, rows, offset=0):
    return spark.createDataFrame([(k, v, offset + i) for i, (k, v) in enumerate(rows)], SCHEMA)


def newest_python(rows):
    """Newest row per key: version descending with null oldest, then t descending."""
    best = {}
    for k, v, t in rows:
        rank = (v is not None, v or "", t)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, (k, v, t))
    return sorted((r for _, r in best.values()), key=repr)


def collect(df):
    return sorted((tuple(r) for r in df.select("k", "v", "t").collect()), key=repr)


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_latest_per_key_matches_python(spark, rows):
    df = frame(spark, rows)
    got = collect(cdc.latest_per_key(df, ["k"], cdc.newest_first("v", ["t"])))
    assert got == newest_python([(k, v, i) for i, (k, v) in enumerate(rows)])


@settings(max_examples=15, deadline=None)
@given(ROWS, ROWS)
def test_upsert_latest_is_newest_over_both_and_idempotent(spark, stored, incoming):
    s = cdc.latest_per_key(frame(spark, stored), ["k"], cdc.newest_first("v", ["t"]))
    i = frame(spark, incoming, offset=100)
    once = cdc.upsert_latest(s, i, ["k"], "v", ["t"])
    # Incoming rows carry larger t, so "incoming wins ties" equals "larger t wins".
    everything = [(k, v, n) for n, (k, v) in enumerate(stored)] + [(k, v, 100 + n) for n, (k, v) in enumerate(incoming)]
    assert collect(once) == newest_python(everything)
    assert collect(cdc.upsert_latest(once, i, ["k"], "v", ["t"])) == collect(once)


@settings(max_examples=15, deadline=None)
@given(ROWS, ROWS)
def test_merged_loads_equal_upsert_for_non_null_keys(spark, stored, incoming):
    s, i = frame(spark, stored), frame(spark, incoming, offset=100)
    s, i = (cdc.latest_per_key(side, ["k"], cdc.newest_first("v", ["t"])) for side in (s, i))
    loads = s.withColumn("load_seq", F.lit(1)).union(i.withColumn("load_seq", F.lit(2)))
    named = loads.select(F.lit("c").alias("category"), F.col("k").alias("id"), F.col("v").alias("ProcessedTimestamp"),
                         "t", "load_seq")
    merged = merge_loads(named).select(F.col("id").alias("k"), F.col("ProcessedTimestamp").alias("v"), "t")
    upserted = cdc.upsert_latest(s, i, ["k"], "v", ["t"])
    assert collect(merged.where(F.col("k").isNotNull())) == collect(upserted.where(F.col("k").isNotNull()))
    # Null keys never match across loads: one newest row per load that has any.
    null_loads = {load for load, rows in ((1, stored), (2, incoming)) if any(k is None for k, _ in rows)}
    assert merged.where(F.col("k").isNull()).count() == len(null_loads)


@settings(max_examples=15, deadline=None)
@given(ROWS, ROWS)
def test_replace_and_new_keys(spark, stored, incoming):
    s, i = frame(spark, stored), frame(spark, incoming, offset=100)
    incoming_keys = {k for k, _ in incoming if k is not None}
    stored_keys = {k for k, _ in stored if k is not None}
    replaced = collect(cdc.upsert_replace(s, i, ["k"]))
    want = [(k, v, n) for n, (k, v) in enumerate(stored) if k is None or k not in incoming_keys] + \
           [(k, v, 100 + n) for n, (k, v) in enumerate(incoming)]
    assert replaced == sorted(want, key=repr)
    fresh = collect(cdc.new_keys(i, s, ["k"]))
    assert fresh == sorted([(k, v, 100 + n) for n, (k, v) in enumerate(incoming)
                            if k is None or k not in stored_keys], key=repr)
