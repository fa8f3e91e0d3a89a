"""Change-capture operators on small hand-built rows, one case per rule."""

from pyspark.sql import functions as F

from tidewater.operators import cdc
from tidewater.operators.ordering import number_rows
from tidewater.plans.catalog import merge_loads

SCHEMA = "k string, v string, t long, x string"


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_latest_per_key_ties_nulls_and_null_keys(spark):
    df = spark.createDataFrame([
        ("a", "2", 1, "old-tie"), ("a", "2", 2, "new-tie"), ("a", "1", 9, "older"),
        ("b", None, 5, "null-version"), ("b", "0", 1, "versioned"),
        ("c", None, 1, "alone"), (None, "5", 1, "n1"), (None, "6", 1, "n2"),
    ], SCHEMA)
    got = cdc.latest_per_key(df, ["k"], cdc.newest_first("v", ["t"]))
    assert rows(got, "k", "x") == sorted([("a", "new-tie"), ("b", "versioned"), ("c", "alone"), (None, "n2")], key=repr)


def test_latest_per_key_ignores_partitioning(spark):
    df = spark.range(2000).select((F.col("id") % 13).cast("string").alias("k"),
                                  (F.col("id") % 7).cast("string").alias("v"), F.col("id").alias("t"),
                                  F.lit("r").alias("x"))
    a = cdc.latest_per_key(df, ["k"], cdc.newest_first("v", ["t"]))
    b = cdc.latest_per_key(df.repartition(5).orderBy(F.rand(3)), ["k"], cdc.newest_first("v", ["t"]))
    assert rows(a, "k", "v", "t") == rows(b, "k", "v", "t")


def test_latest_with_ties_equals_max_join(spark):
    df = spark.createDataFrame([("a", "2", 1, "p"), ("a", "2", 2, "q"), ("a", "1", 3, "r"),
                                ("b", None, 1, "s"), (None, "9", 1, "t"), ("c", "3", 1, "u")], SCHEMA)
    got = cdc.latest_with_ties(df, ["k"], "v")
    maxima = cdc.max_version_per_key(df, ["k"], "v", "m")
    joined = df.join(maxima, ["k"]).where(F.col("v") == F.col("m"))
    assert rows(got, "k", "x") == rows(joined, "k", "x") == [("a", "p"), ("a", "q"), ("c", "u")]


def test_flag_latest(spark):
    df = spark.createDataFrame([("a", "2", 1, "p"), ("a", "2", 2, "q"), ("a", "1", 3, "r"),
                                ("a", None, 4, "s"), (None, "1", 1, "t"), (None, "0", 1, "u")], SCHEMA)
    got = cdc.flag_latest(df, ["k"], "v")
    assert rows(got, "x", "latest") == [("p", True), ("q", True), ("r", False), ("s", None),
                                        ("t", True), ("u", False)]


def test_upsert_latest_rules_and_idempotence(spark):
    stored = spark.createDataFrame([("a", "2", 0, "stored-a"), ("b", "5", 0, "stored-b"),
                                    ("c", "1", 0, "untouched"), ("d", None, 0, "stored-null")], SCHEMA)
    incoming = spark.createDataFrame([("a", "2", 1, "incoming-tie"), ("b", "4", 1, "stale"),
                                      ("d", None, 1, "incoming-null"), ("e", "1", 1, "new")], SCHEMA)
    once = cdc.upsert_latest(stored, incoming, ["k"], "v", ["t"])
    assert rows(once, "k", "x") == [("a", "incoming-tie"), ("b", "stored-b"), ("c", "untouched"),
                                    ("d", "incoming-null"), ("e", "new")]
    twice = cdc.upsert_latest(once, incoming, ["k"], "v", ["t"])
    assert rows(twice, "k", "x") == rows(once, "k", "x")


def test_upsert_replace_and_new_keys(spark):
    stored = spark.createDataFrame([("a", "9", 0, "stored-a"), ("b", "1", 0, "stored-b"),
                                    (None, "1", 0, "stored-null")], SCHEMA)
    incoming = spark.createDataFrame([("a", "1", 1, "older-wins"), ("a", "2", 1, "both-kept"),
                                      (None, "3", 1, "incoming-null")], SCHEMA)
    assert rows(cdc.upsert_replace(stored, incoming, ["k"]), "x") == sorted(
        [("stored-b",), ("stored-null",), ("older-wins",), ("both-kept",), ("incoming-null",)])
    assert rows(cdc.new_keys(incoming, stored, ["k"]), "x") == [("incoming-null",)]


def test_merged_loads_keep_the_newest_row(spark):
    loads = spark.createDataFrame(
        [("c", "a", "2", 1, "stored-newer"), ("c", "b", "1", 1, "stored-b"), (None, "a", "1", 1, "stored-null"),
         ("c", "a", "1", 2, "incoming-older"), ("c", "b", "1", 2, "incoming-tie"), (None, "a", "9", 2, "incoming-null")],
        "category string, id string, ProcessedTimestamp string, load_seq int, x string")
    assert rows(merge_loads(loads), "x") == sorted(
        [("stored-newer",), ("incoming-tie",), ("stored-null",), ("incoming-null",)])


def test_outer_align_sides(spark):
    stored = spark.createDataFrame([("a", "1", 0, "s"), (None, "1", 0, "sn")], SCHEMA)
    incoming = spark.createDataFrame([("a", "2", 1, "i"), ("b", "1", 1, "ib"), (None, "2", 1, "in")], SCHEMA)
    got = cdc.outer_align(stored, incoming, ["k"])
    assert rows(got, "k", "side") == sorted([("a", "both"), ("b", "incoming"), (None, "stored"),
                                             (None, "incoming")], key=repr)


def test_number_rows_matches_python_sort(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7919 % 1000).alias("a"), F.col("id").alias("b"))
    got = number_rows(df, [F.col("a").asc(), F.col("b").desc()], "seq", partitions=7).collect()
    want = sorted(((r["a"], r["b"]) for r in df.collect()), key=lambda p: (p[0], -p[1]))
    assert [r["seq"] for r in got] == list(range(1, 3001))
    assert [(r["a"], r["b"]) for r in got] == want


def test_create_or_upsert_parts_follow_load_order(spark, scratch):
    from tidewater.plans.catalog import create_or_upsert, read_current
    from tidewater.sinks.versioned import VersionedTable
    loads = [
        [("a", "2", 0, "first"), ("b", "1", 0, "b-first"), (None, "1", 0, "null-first")],
        [("a", "2", 1, "tie-later-load"), ("b", "0", 1, "stale"), ("c", None, 1, "c")],
        [("a", "1", 2, "older"), (None, "1", 2, "null-tie-later"), ("c", None, 2, "c-later")],
    ]
    results = {}
    for max_parts in (16, 2, 1):
        path = f"{scratch}/t{max_parts}"
        for n, rows in enumerate(loads):
            create_or_upsert(spark.createDataFrame(rows, SCHEMA), path, ["k"], "v", batch=n, max_parts=max_parts)
        create_or_upsert(spark.createDataFrame(loads[2], SCHEMA), path, ["k"], "v", batch=2, max_parts=max_parts)
        results[max_parts] = rows_of(read_current(VersionedTable(spark, path), ["k"], "v"))
    assert results[16] == results[2] == results[1] == sorted(
        [("a", "tie-later-load"), ("b", "b-first"), ("c", "c-later"), (None, "null-tie-later")], key=repr)


def rows_of(df):
    return sorted(((r["k"], r["x"]) for r in df.collect()), key=repr)
