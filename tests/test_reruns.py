"""Stores after retries, second sources and days that arrive in halves."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidewater.plans import catalog, stock
from tidewater.sinks.files import write_by_category
from tidewater.sinks.versioned import VersionedTable
from tidewater.sources.feed import document_status, feed_entries
from tidewater.streaming import products as streaming

META = json.dumps({"Books": {"attributes": {"title": ""}}})


def feed(spark, *docs):
    """Made-up landed documents of (doc_id, day, products)."""
    return spark.createDataFrame(
        [(i, dt.datetime(2024, 3, day, 9), json.dumps({"products": products})) for i, day, products in docs],
        "doc_id long, landed_at timestamp, body string")


def book(key, price, stamp="2024-03-01 00:00:00"):
    return {"id": key, "category": "Books", "isCategoryValid": True, "price": price, "ProcessedTimestamp": stamp}


@pytest.fixture(scope="module")
def meta(spark):
    return spark.createDataFrame([(1, dt.datetime(2024, 1, 1), META)], "meta_id long, published_at timestamp, body string")


def prices(df):
    return sorted((r["id"], r["price"]) for r in df.collect())


def test_one_day_gives_one_row_per_key_and_a_late_half_is_loaded(spark, meta, scratch):
    first = feed(spark, (1, 1, [book("b1", 1), book("b1", 2, "2024-03-01 01:00:00")]))
    assert prices(streaming.incremental_cleansing(first, meta, f"{scratch}/s")) == [("b1", 2)]
    both = first.union(feed(spark, (2, 1, [book("b2", 5)])))
    assert prices(streaming.incremental_cleansing(both, meta, f"{scratch}/s")) == [("b1", 2), ("b2", 5)]


def test_repeated_keys_of_a_first_load_are_merged_on_read(spark, scratch):
    rows = spark.createDataFrame([("Books", "b1", "1"), ("Books", "b1", "2")], "category string, id string, v string")
    catalog.create_or_upsert(rows, f"{scratch}/t", ["category", "id"], "v")
    found = catalog.read_current(VersionedTable(spark, f"{scratch}/t"), ["category", "id"], "v")
    assert [tuple(r) for r in found.collect()] == [("Books", "b1", "2")]


def test_two_landing_folders_feed_one_stock_table(spark, scratch):
    for k in (1, 2):
        (spark.createDataFrame([(k, f"s{k}.csv", dt.datetime(2024, 3, k), f"S{k},A,1,2,x")],
                               "file_id long, file_name string, landed_at timestamp, content string")
         .write.parquet(f"{scratch}/in{k}"))
        out = stock.stock_stream_append(spark, f"{scratch}/in{k}", f"{scratch}/stock", f"{scratch}/check{k}")
    assert sorted(r["sku"] for r in out.collect()) == ["S1", "S2"]


def test_published_values_outlive_archived_files(spark, meta, scratch):
    for k, item in ((1, book("b1", 1) | {"title": "One"}), (2, book("b2", 2))):
        feed(spark, (k, k, [item])).write.parquet(f"{scratch}/in{k}")
        streaming.feed_stream_ingest(spark, f"{scratch}/in{k}", meta, f"{scratch}/store", f"{scratch}/check{k}",
                                     publish_to=f"{scratch}/tables")
    out = catalog.read_category_tables(spark, f"{scratch}/tables", ["Books"])
    assert sorted((r["id"], r["title"]) for r in out.collect()) == [("b1", "One"), ("b2", None)]
    parts = VersionedTable(spark, catalog.category_folder(f"{scratch}/tables", "Books")).parts()
    assert [spark.read.parquet(p).count() for p in parts] == [1, 1]


def test_unfinished_marker_leaves_the_table_readable(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.commit(spark.range(3))
    open(f"{scratch}/t/_commits/_0000000002-left", "w").close()  # what a crash while writing leaves
    again = VersionedTable(spark, f"{scratch}/t")
    assert again.read().count() == 3
    again.commit(spark.range(2))
    assert VersionedTable(spark, f"{scratch}/t").read().count() == 2


def test_a_retried_merge_writes_its_ratings_once(spark, scratch, monkeypatch):
    entries = feed_entries(feed(spark, (1, 1, [book("b1", 1) | {"reviews": [{"content": "ok"}]}])))
    with monkeypatch.context() as m:
        m.setattr(VersionedTable, "commit", lambda *a, **k: (_ for _ in ()).throw(OSError("disk")))
        with pytest.raises(OSError):
            catalog.cdc_merge_job(spark, entries, f"{scratch}/s", batch="one")
    catalog.cdc_merge_job(spark, entries, f"{scratch}/s", batch="one")
    assert catalog.read_ratings(spark, f"{scratch}/s/ratings").count() == 1


@pytest.mark.parametrize("kept, written", [("", None), (None, "")])
def test_empty_and_null_categories_do_not_replace_each_other(spark, scratch, kept, written):
    for value in (kept, written):
        write_by_category(spark.createDataFrame([(value, "x")], "category string, id string"), f"{scratch}/c")
    assert {r["category"] for r in catalog.read_categories(spark, f"{scratch}/c").collect()} == {"", None}


def test_text_that_looks_like_an_array_is_no_product_list(spark):
    docs = spark.createDataFrame([(1, dt.datetime(2024, 3, 1), json.dumps({"products": '[{"id": "b1"}]'}))],
                                 "doc_id long, landed_at timestamp, body string")
    assert feed_entries(docs).count() == 0
    assert document_status(docs).select("reason").first()[0] == "empty"


def test_first_seen_ids_of_every_stream_are_kept(spark, scratch):
    import os
    for k in (1, 2):
        feed(spark, (k, k, [book(f"b{k}", 1), book("both", 1)])).write.parquet(f"{scratch}/in{k}")
        out = streaming.first_seen_stream(spark, f"{scratch}/in{k}", f"{scratch}/seen", f"{scratch}/check{k}")
    firsts = [("b1", 1), ("b2", 2), ("both", 1)]
    assert sorted((r["id"], r["first_doc_id"]) for r in out.collect()) == firsts
    os.remove(f"{scratch}/check2/commits/0")  # as after a stop between load and commit: the batch is replayed
    os.remove(f"{scratch}/check2/commits/.0.crc")
    again = streaming.first_seen_stream(spark, f"{scratch}/in2", f"{scratch}/seen", f"{scratch}/check2")
    assert sorted((r["id"], r["first_doc_id"]) for r in again.collect()) == firsts


def test_a_document_that_lands_again_adds_nothing(spark, meta, scratch):
    import os
    reviewed = (1, 1, [book("b1", 1) | {"reviews": [{"content": "ok"}]}])
    load = lambda: streaming.feed_stream_ingest(spark, f"{scratch}/in", meta, f"{scratch}/s", f"{scratch}/check")
    for docs in ([reviewed], [reviewed, (2, 2, [book("b2", 2)])]):
        feed(spark, *docs).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        found = prices(load())
    assert found == [("b1", 1), ("b2", 2)]
    contents = lambda: sorted(r["content"] or "" for r in catalog.read_ratings(spark, f"{scratch}/s/ratings").collect())
    assert contents() == ["", "ok"]
    for name in ("1", ".1.crc"):
        os.remove(f"{scratch}/check/commits/{name}")
    assert prices(load()) == found and contents() == ["", "ok"]


def test_publishing_goes_on_where_it_stopped(spark, meta, scratch):
    docs = feed(spark, (1, 1, [book("b1", 1)]), (2, 2, [book("b2", 2)]))
    docs.write.parquet(f"{scratch}/in")
    load = lambda **to: streaming.feed_stream_ingest(spark, f"{scratch}/in", meta, f"{scratch}/s", f"{scratch}/check", **to)
    load()  # loaded, then stopped before publishing
    load(publish_to=f"{scratch}/tables")
    published = lambda root: prices(catalog.read_category_tables(spark, root, ["Books"]))
    assert published(f"{scratch}/tables") == [("b1", 1), ("b2", 2)]
    streaming.incremental_cleansing(docs, meta, f"{scratch}/daily", documents_per_commit=1)
    assert len(VersionedTable(spark, f"{scratch}/daily/products").parts()) == 2
    streaming.incremental_cleansing(docs, meta, f"{scratch}/daily", publish_to=f"{scratch}/days")
    assert published(f"{scratch}/days") == [("b1", 1), ("b2", 2)]


def test_a_merge_whose_ratings_fail_is_complete_after_a_retry(spark, scratch, monkeypatch):
    entries = feed_entries(feed(spark, (1, 1, [book("b1", 1) | {"reviews": [{"content": "ok"}]}])))
    with monkeypatch.context() as m:
        m.setattr(catalog, "write_batch_ratings", lambda *a: (_ for _ in ()).throw(OSError("disk")))
        with pytest.raises(OSError):
            catalog.cdc_merge_job(spark, entries, f"{scratch}/s", batch="one")
    catalog.cdc_merge_job(spark, entries, f"{scratch}/s", batch="one")
    assert catalog.read_ratings(spark, f"{scratch}/s/ratings").count() == 1
    assert catalog.read_cdc_store(VersionedTable(spark, f"{scratch}/s/products", fmt="json")).count() == 1
