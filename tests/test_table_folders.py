"""Streams over tables that are stored as a folder of part files instead of as one file."""

import json
from datetime import datetime, timezone

from tidewater.plans import customers, stock
from tidewater.streaming import products as streaming


def at(day):
    return datetime(2024, 1, day, 5, tzinfo=timezone.utc)


def add_parts(spark, rows, schema, path):
    """Add the rows to the table folder, each as a part file of its own."""
    for row in rows:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(path)


FILES = "file_id long, file_name string, landed_at timestamp, content string"


def test_customer_load_reads_every_part_once_in_landing_order(spark, scratch):
    # Customers made up for the test; the part written first holds the file that landed last.
    add_parts(spark, [(2, "b.csv", at(2), "customer_id,customer_name\n1,Ann B\n2,Bob\n"),
                      (1, "a.csv", at(1), "customer_id,customer_name\n1,Ann A\n3,Cy\n")],
              FILES, f"{scratch}/customer_files.parquet")
    loaded = {r["customer_id"]: (r["customer_name"], r["effective_date"])
              for r in customers.customer_incremental_load(spark, scratch).collect()}
    first, second = datetime(2024, 7, 1, 12), datetime(2024, 7, 2)
    assert loaded == {"1": ("Ann B", second), "2": ("Bob", second), "3": ("Cy", first)}

    def load():
        table = customers.customer_incremental(spark, scratch, f"{scratch}/table", f"{scratch}/checkpoint",
                                               file_glob="customer_files.parquet")
        return {r["customer_id"]: (r["customer_name"], r["effective_date"]) for r in table.collect()}

    assert load() == loaded
    add_parts(spark, [(3, "c.csv", at(3), "customer_id,customer_name\n3,Cy C\n")], FILES, f"{scratch}/customer_files.parquet")
    assert load() == {**loaded, "3": ("Cy C", datetime(2024, 7, 3))}
    assert load() == {**loaded, "3": ("Cy C", datetime(2024, 7, 3))}


FEED = "doc_id long, source_file string, landed_at timestamp, body string"


def document(number, day, *products):
    return number, f"{number}.json", at(day), json.dumps({"products": list(products)})


def test_first_seen_counts_every_part_and_late_documents(spark, scratch):
    feed = f"{scratch}/product_feed.parquet"
    add_parts(spark, [document(2, 2, {"id": "a", "category": "Toys"}, {"id": "b", "category": "Toys"}),
                      document(1, 1, {"id": "a", "category": "Beauty"})], FEED, feed)
    assert {tuple(r) for r in streaming.first_seen_products(spark, scratch).collect()} == {
        ("a", 1, datetime(2024, 1, 1, 5), "Beauty"), ("b", 2, datetime(2024, 1, 2, 5), "Toys")}

    def seen():
        table = streaming.first_seen_stream(spark, scratch, f"{scratch}/table", f"{scratch}/checkpoint",
                                            file_glob="product_feed.parquet")
        return {r["id"]: (r["first_doc_id"], r["first_category"]) for r in table.collect()}

    assert seen() == {"a": (1, "Beauty"), "b": (2, "Toys")}
    add_parts(spark, [document(3, 1, {"id": "b", "category": "Beauty"}, {"id": "c", "category": "Toys"})], FEED, feed)
    assert seen() == {"a": (1, "Beauty"), "b": (3, "Beauty"), "c": (3, "Toys")}
    assert seen() == {"a": (1, "Beauty"), "b": (3, "Beauty"), "c": (3, "Toys")}


def test_feed_ingest_applies_each_document_of_every_part_once(spark, scratch):
    meta = json.dumps({"Toys": {"attributes": {"Type": ""}}})
    spark.createDataFrame([(1, at(1), meta)], "meta_id long, published_at timestamp, body string").write.parquet(
        f"{scratch}/category_meta.parquet")

    def toy(key, version, title):
        return {"id": key, "category": "Toys", "ProcessedTimestamp": version, "isCategoryValid": True, "title": title}

    feed = f"{scratch}/product_feed.parquet"
    add_parts(spark, [document(2, 2, toy("a", "2024-01-02", "new"), toy("b", "2024-01-02", "b")),
                      document(1, 1, toy("a", "2024-01-01", "old"))], FEED, feed)
    titles = lambda table: sorted((r["id"], r["title"]) for r in table.collect())
    assert titles(streaming.product_feed_stream_ingest(spark, scratch)) == [("a", "new"), ("b", "b")]

    def ingest():
        return titles(streaming.feed_stream_ingest(
            spark, scratch, spark.read.parquet(f"{scratch}/category_meta.parquet"), f"{scratch}/store",
            f"{scratch}/checkpoint", file_glob="product_feed.parquet", publish_to=f"{scratch}/published"))

    assert ingest() == [("a", "new"), ("b", "b")]
    # The second document lands again in a later part, beside a new one.
    add_parts(spark, [document(2, 2, toy("a", "2024-01-02", "new"), toy("b", "2024-01-02", "b")),
                      document(3, 3, toy("b", "2024-01-03", "b3"))], FEED, feed)
    assert ingest() == [("a", "new"), ("b", "b3")]
    ratings = spark.read.option("header", True).csv(f"{scratch}/store/ratings")
    assert sorted(r["id"] for r in ratings.collect()) == ["a", "a", "b", "b"]


def test_stock_append_reads_every_part_once(spark, scratch):
    table = f"{scratch}/stock_files.parquet"
    add_parts(spark, [(1, "a.csv", at(1), "s1,W1,5,1.50,x\ns1,W1,5,1.50,x\n"), (2, "b.csv", at(2), "s2,W1,7\n")], FILES, table)
    rows = [("s1", "W1", "5", "1.50", "x"), ("s1", "W1", "5", "1.50", "x"), ("s2", "W1", "7", None, None)]
    assert sorted(tuple(r) for r in stock.stock_files_stream_append(spark, scratch).collect()) == rows

    def append():
        stored = stock.stock_stream_append(spark, scratch, f"{scratch}/stock", f"{scratch}/checkpoint",
                                           file_glob="stock_files.parquet")
        return sorted(tuple(r) for r in stored.select(*stock.STOCK_COLUMNS).collect())

    assert append() == rows
    add_parts(spark, [(3, "c.csv", at(3), "s3,W2,1,2,y\n")], FILES, table)
    assert append() == [*rows, ("s3", "W2", "1", "2", "y")]
    assert append() == [*rows, ("s3", "W2", "1", "2", "y")]
