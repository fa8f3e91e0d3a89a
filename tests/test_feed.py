"""Parsing landed product documents, including malformed and unusual envelopes."""

from tidewater.sources.feed import document_status, feed_entries

# Documents made up for the test.
DOCS = [
    (1, '{"products": [{"id": "a", "eta": 3}, null, {"id": "b", "category": "X"}]}'),
    (2, '{"Products": [{"id": "c"}]}'),
    (3, '{"PRODUCTS": [{"id": "d"}]}'),
    (4, '{"products": [{"id": "e"'),
    (5, '[{"products": [{"id": "f"}]}]'),
    (6, '{"products": null}'),
    (7, '{"products": []}'),
    (8, '{"products": [null]}'),
    (9, '{"products": {"id": "g"}}'),
    (1, '{"products": [{"id": "a", "eta": 3}, null, {"id": "b", "category": "X"}]}'),
    (10, '{"other": 1}'),
]


def feed(spark):
    return spark.createDataFrame([(d, b, "f", None) for d, b in DOCS],
                                 "doc_id long, body string, source_file string, landed_at timestamp")


def test_entries(spark):
    got = feed_entries(feed(spark), ("id", "eta", "category")).select("doc_id", "pos", "id", "eta", "category")
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 0, "a", 3, None), (1, 2, "b", None, "X"), (2, 0, "c", None, None), (3, 0, "d", None, None)]


def test_entries_without_document_dedup_keeps_copies(spark):
    got = feed_entries(feed(spark), ("id",), distinct_documents=False)
    assert got.where("doc_id = 1").count() == 4


def test_document_status(spark):
    got = {r["doc_id"]: r["reason"] for r in document_status(feed(spark)).collect()}
    assert got == {1: "ok", 2: "ok", 3: "ok", 4: "malformed", 5: "malformed", 6: "empty", 7: "empty",
                   8: "empty", 9: "empty", 10: "empty"}
