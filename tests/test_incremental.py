"""Incremental loads: restarts, replays and resumes change nothing in the final rows."""

import os
from datetime import datetime, timezone

from tidewater.plans import catalog
from tidewater.sinks.versioned import VersionedTable
from tidewater.streaming import products as streaming

META = ('{"Beauty": {"attributes": {"Type": ""}}, "Mobiles": {"attributes": {"Brand": "", "RAM": ""}, '
        '"revision": "7"}, "Toys": {"attributes": {"AgeGroup": ""}}}')


def doc(products):
    import json
    return json.dumps({"products": products})


# Product documents made up for the test: three landing days, a tie, a late older
# version, an invalid newest version, an undeclared category and a malformed body.
DOCS = [
    (1, datetime(2024, 1, 1, 5, tzinfo=timezone.utc), doc([
        {"id": "b1", "category": "Beauty", "ProcessedTimestamp": "2024-01-01 01:00:00", "isCategoryValid": True,
         "Type": "Herbal", "Brand": "x", "price": 10},
        {"id": "m1", "category": "Mobiles", "ProcessedTimestamp": "2024-01-01 02:00:00", "isCategoryValid": True,
         "Brand": "N", "RAM": "4 GB", "popular": None}])),
    (2, datetime(2024, 1, 2, 5, tzinfo=timezone.utc), doc([
        {"id": "b1", "category": "Beauty", "ProcessedTimestamp": "2024-01-02 01:00:00", "isCategoryValid": False,
         "price": 11},
        {"id": "m1", "category": "Mobiles", "ProcessedTimestamp": "2024-01-01 02:00:00", "isCategoryValid": True,
         "Brand": "tie-later", "popular": True},
        {"id": "g1", "category": "Garden", "ProcessedTimestamp": "2024-01-02 00:00:00", "isCategoryValid": True}])),
    (3, datetime(2024, 1, 3, 5, tzinfo=timezone.utc), '{"products": [{"id": "b2"'),
    (4, datetime(2024, 1, 3, 6, tzinfo=timezone.utc), doc([
        {"id": "m1", "category": "Mobiles", "ProcessedTimestamp": "2023-12-31 00:00:00", "isCategoryValid": True,
         "Brand": "late-older"},
        {"id": None, "category": "Beauty", "ProcessedTimestamp": None, "isCategoryValid": True, "Type": "x"}])),
]


def frames(spark):
    feed = spark.createDataFrame([(d, f"f{d}", t, b) for d, t, b in DOCS],
                                 "doc_id long, source_file string, landed_at timestamp, body string")
    meta = spark.createDataFrame([(1, datetime(2024, 1, 1, tzinfo=timezone.utc), META)],
                                 "meta_id long, published_at timestamp, body string")
    return feed, meta


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_day_by_day_equals_whole_feed_and_resumes(spark, scratch):
    feed, meta = frames(spark)
    whole = catalog.cleanse(catalog.feed_entries(feed, catalog.FLAT_FIELDS), catalog.declared_attribute_map(meta))
    expected = rows(whole.select(*catalog.CLEANSED_COLUMNS))
    store = f"{scratch}/store"
    # Stop after the first two days, then resume with the whole feed.
    early = feed.where("landed_at < timestamp'2024-01-02 12:00:00'")
    streaming.incremental_cleansing(early, meta, store)
    resumed = streaming.incremental_cleansing(feed, meta, store)
    assert rows(resumed) == expected
    table = VersionedTable(spark, f"{store}/products")
    version = table.version()
    assert rows(streaming.incremental_cleansing(feed, meta, store)) == expected
    assert table.version() == version
    assert {b.split()[0] for b in table.info()["batches"]} == {"2024-01-01", "2024-01-02", "2024-01-03"}
    m1 = [r for r in expected if r[1] == "m1"][0]
    assert m1[CLEANSED_INDEX["Brand"]] == "tie-later" and m1[CLEANSED_INDEX["popular"]] is True


CLEANSED_INDEX = {c: i for i, c in enumerate(catalog.CLEANSED_COLUMNS)}


def test_replayed_batch_is_skipped(spark, scratch):
    feed, meta = frames(spark)
    attrs = catalog.declared_attribute_map(meta)
    store = f"{scratch}/store"
    streaming.load_feed_batch(feed, attrs, store, 0)
    table = VersionedTable(spark, f"{store}/products")
    first = rows(streaming.read_store(spark, store))
    streaming.load_feed_batch(feed, attrs, store, 0)
    assert table.version() == 1 and rows(streaming.read_store(spark, store)) == first


def test_stream_restart_reads_nothing_twice(spark, data_dir, scratch):
    d = os.path.join(data_dir, "sf0.001")
    meta = spark.read.parquet(f"{d}/category_meta.parquet")
    args = (spark, d, meta, f"{scratch}/store", f"{scratch}/ckpt")
    first = rows(streaming.feed_stream_ingest(*args, file_glob="product_feed.parquet"))
    version = VersionedTable(spark, f"{scratch}/store/products").version()
    again = rows(streaming.feed_stream_ingest(*args, file_glob="product_feed.parquet"))
    assert again == first and VersionedTable(spark, f"{scratch}/store/products").version() == version


def test_first_seen_restart(spark, data_dir, scratch):
    d = os.path.join(data_dir, "sf0.001")
    args = (spark, d, f"{scratch}/t", f"{scratch}/ckpt")
    first = rows(streaming.first_seen_stream(*args, file_glob="product_feed.parquet"))
    assert rows(streaming.first_seen_stream(*args, file_glob="product_feed.parquet")) == first


def test_compaction_keeps_the_same_rows(spark, scratch):
    feed, meta = frames(spark)
    for day in (2, 3):  # one part for each run that finds new documents
        streaming.incremental_cleansing(feed.where(f"landed_at < timestamp'2024-01-0{day}'"), meta, f"{scratch}/plain")
    expected = rows(streaming.incremental_cleansing(feed, meta, f"{scratch}/plain"))
    compacted = streaming.incremental_cleansing(feed, meta, f"{scratch}/compacted", max_parts=1)
    assert rows(compacted) == expected
    table = VersionedTable(spark, f"{scratch}/compacted/products")
    assert len(table.info()["parts"]) == 1
    assert {b.split()[0] for b in table.info()["batches"]} == {"2024-01-01", "2024-01-02", "2024-01-03"}
    assert len(VersionedTable(spark, f"{scratch}/plain/products").info()["parts"]) == 3


def test_published_tables_match_cleansing_layout(spark, data_dir, scratch):
    from tidewater.plans.catalog import CLEANSED_COLUMNS, category_folder, read_category_tables, read_current
    d = os.path.join(data_dir, "sf0.001")
    meta = spark.read.parquet(f"{d}/category_meta.parquet")
    current = streaming.feed_stream_ingest(spark, d, meta, f"{scratch}/store", f"{scratch}/ckpt",
                                           file_glob="product_feed.parquet", publish_to=f"{scratch}/pub")
    cleansing_out = f"{scratch}/cleansing"
    feed = spark.read.parquet(f"{d}/product_feed.parquet")
    cats = catalog.product_cleansing_job(spark, feed, meta, cleansing_out)
    for cat in cats:
        published = read_current(VersionedTable(spark, category_folder(f"{scratch}/pub", cat)),
                                 ("category", "id"), "ProcessedTimestamp")
        batch = read_current(VersionedTable(spark, category_folder(cleansing_out, cat)),
                             ("category", "id"), "ProcessedTimestamp")
        assert published.columns == batch.columns
        assert rows(published) == rows(batch)
    assert rows(read_category_tables(spark, f"{scratch}/pub", cats)) == rows(current.select(*CLEANSED_COLUMNS))
