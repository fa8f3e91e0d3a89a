"""Histories, totals and audits against plain Python over the stored tables."""

import json
import os
import re
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from tidewater.plans import catalog, customers, products, stock
from test_landed_csv_jobs import COLS, null, records


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def entries(folder):
    found = []
    for doc in {d["doc_id"]: d for d in table(folder, "product_feed")}.values():
        try:
            body = json.loads(doc["body"])
        except ValueError:
            continue
        items = next((v for k, v in body.items() if k.lower() == "products"), None) or []
        found += [((doc["landed_at"], doc["doc_id"], pos), item) for pos, item in enumerate(items) if item is not None]
    return found


def newest(entry):
    place, item = entry
    return item.get("ProcessedTimestamp") or "", place


def test_price_history(spark, folder, entries):
    versions = defaultdict(dict)
    for place, e in sorted(entries, key=lambda x: x[0]):
        if None not in (e.get("id"), e.get("ProcessedTimestamp"), e.get("price")):
            versions[e["id"]][e["ProcessedTimestamp"]] = e["price"]
    want = []
    for key, prices in versions.items():
        before = None
        for price, run in groupby(sorted(prices.items()), key=lambda x: x[1]):
            stamps = [s for s, _ in run]
            want.append((key, stamps[0], stamps[-1], price, before, len(stamps)))
            before = price
    assert rows(products.product_price_history(spark, folder)) == Counter(want)


def test_price_periods_span_days_without_a_change(spark):
    prices = [("a", "2024-01-01 10", 5), ("a", "2024-01-02 10", 5), ("a", "2024-01-03 10", 5), ("a", "2024-01-03 11", 6),
              ("a", "2024-01-05 10", 6), ("a", "2024-01-06 10", 5)]
    found = products.price_periods(spark.createDataFrame(prices, "id string, ProcessedTimestamp string, price long"))
    assert sorted(tuple(r) for r in found.select("first_version", "last_version", "price", "previous_price", "versions").collect()) == [
        ("2024-01-01 10", "2024-01-03 10", 5, None, 3), ("2024-01-03 11", "2024-01-05 10", 6, 5, 2),
        ("2024-01-06 10", "2024-01-06 10", 5, 6, 1)]


def test_review_scores(spark, folder, entries):
    reviews = defaultdict(set)
    for _, e in entries:
        if e.get("isCategoryValid"):
            for r in e.get("reviews") or []:
                if r is not None:
                    reviews[e.get("id")].add(tuple(r.get(k) for k in ("content", "name", "rating", "title")))
    got = {r["id"]: (r["reviews"], r["rated"], r["avg_rating"]) for r in products.product_review_scores(spark, folder).collect()}
    assert set(got) == set(reviews)
    for key, found in reviews.items():
        rated = [int(r[2]) for r in found if re.fullmatch("[0-9]+", r[2] or "")]
        mean = pytest.approx(sum(rated) / len(rated)) if rated else None
        assert got[key] == (len(found), len(rated), mean)


def test_entry_audit(spark, folder, entries):
    declared = set(json.loads(table(folder, "category_meta")[0]["body"]))
    best = {}
    for entry in entries:
        e = entry[1]
        if e.get("isCategoryValid") and e.get("category") in declared:
            key = e["category"], e.get("id")
            best[key] = max(best.get(key, entry), entry, key=newest)
    want = []
    for place, e in entries:
        row = (*place[1:], e.get("category"), e.get("id"))
        if not e.get("isCategoryValid"):
            want.append((*row, "invalid", None, None))
        elif e.get("category") not in declared:
            want.append((*row, "undeclared", None, None))
        elif best[e["category"], e.get("id")][0] == place:
            want.append((*row, "current", None, None))
        else:
            want.append((*row, "superseded", *best[e["category"], e.get("id")][0][1:]))
    assert rows(catalog.product_entry_audit(spark, folder)) == Counter(want)


def test_merge_ratings_are_those_of_all_entries(spark, folder):
    got = catalog.category_cdc_merge_ratings(spark, folder)
    assert {r["load"] for r in got.select("load").distinct().collect()} == {1, 2}
    assert rows(got.drop("load")) == rows(catalog.category_split_ratings(spark, folder))


def test_category_tables(spark, folder):
    got = catalog.product_cleansing_category_tables(spark, folder).collect()
    layout = catalog.category_table_columns(spark, folder)
    assert {(r["category"], r["column_name"], r["ordinal"]) for r in got} == {tuple(r) for r in layout.collect()}
    current = catalog.product_cleansing(spark, folder).collect()
    for r in got:
        values = [c[r["column_name"]] for c in current if c["category"] == r["category"]]
        filled = [v for v in values if v is not None]
        assert (r["row_count"], r["filled"], r["distinct_values"]) == (len(values), len(filled), len(set(filled)))


def customer_files(folder):
    for f in sorted(table(folder, "customer_files"), key=lambda f: (f["landed_at"], f["file_id"])):
        found = records(f["content"])
        header = [h.strip() for h in found[0]] if found else []
        yield f, [{**dict.fromkeys(COLS), **{h: null(v) for h, v in zip(header, r)}} for r in found[1:]]


def test_customer_history(spark, folder):
    periods = defaultdict(list)
    for f, recs in customer_files(folder):
        for key, r in {r["customer_id"]: r for r in recs}.items():
            values = tuple(r[c] for c in COLS)
            if not periods[key] or periods[key][-1][0] != values:
                periods[key].append((values, f["file_id"], f["landed_at"].replace(tzinfo=None)))
    want = [(*p[0], *p[1:], after[2] if after else None)
            for found in periods.values() for p, after in zip(found, [*found[1:], None])]
    assert rows(customers.customer_history(spark, folder)) == Counter(want)


def test_inferred_key_check(spark, folder):
    want = []
    for f, recs in customer_files(folder):
        numeric = {c for c in COLS if all(re.fullmatch(" *[+-]?[0-9]+ *", r[c]) for r in recs if r[c] is not None)}
        for n, r in enumerate(recs, start=1):
            values = [str(int(r[c])) if c in numeric and r[c] is not None else r[c] for c in COLS]
            want.append((f["file_id"], n, *values, None not in (r["customer_id"], r["customer_name"])))
    assert rows(customers.customer_key_check_inferred(spark, folder)) == Counter(want)


def test_plain_numbers(spark):
    texts = {"00000311": "311", " 00000311 ": "311", "+311": "311", "-0031": "-31", "000": "0", "-0": "0", "1000": "1000"}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r["t"]: r["n"] for r in df.select("t", customers.plain_number(df["t"]).alias("n")).collect()} == texts


def test_inferred_customer_types(spark, folder):
    out = customers.customer_csv_inferred(spark, folder)
    assert out.columns == list(COLS) and out.count() == customers.customer_rows(spark, folder).count()


def test_incomplete_customers(spark, folder):
    want = [(f["file_id"], n, r["customer_id"], r["customer_name"], "missing_name" if r["customer_id"] else "missing_id")
            for f, recs in customer_files(folder) for n, r in enumerate(recs, start=1)
            if None in (r["customer_id"], r["customer_name"])]
    assert rows(customers.customer_incomplete_rows(spark, folder)) == Counter(want)


def test_stock_on_hand(spark, folder):
    totals = defaultdict(lambda: [0, 0, 0])
    for f in table(folder, "stock_files"):
        for rec in records(f["content"]):
            sku, warehouse, qty = (rec + [""] * 3)[:3]
            total = totals[null(sku), null(warehouse.strip(" ").upper())]
            if re.fullmatch("-?[0-9]+", qty):
                total[0] += int(qty)
                total[1] += 1
            else:
                total[2] += 1
    assert rows(stock.stock_on_hand(spark, folder)) == Counter((*k, *v) for k, v in totals.items())
