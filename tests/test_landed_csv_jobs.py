"""Customer and stock jobs against a brute-force reading of the landed files with Python's csv module."""

import csv
import io
import os
from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tidewater.plans import customers, stock

COLS = ("customer_id", "customer_name", "mobile_number", "email", "address", "zip_code", "age")


def records(content):
    return [r for r in csv.reader(io.StringIO(content, newline="")) if r != []]


def null(v):
    return None if v == "" else v


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def customer_files(folder):
    rows = pq.read_table(os.path.join(folder, "customer_files.parquet")).to_pylist()
    out = []
    for f in rows:
        recs = records(f["content"])
        header = [h.strip() for h in recs[0]] if recs else []
        for n, rec in enumerate(recs[1:], start=1):
            values = {h: null(v) for h, v in zip(header, rec)}
            out.append({"file_id": f["file_id"], "landed_at": f["landed_at"].replace(tzinfo=None),
                        "line_no": n, **{c: values.get(c) for c in COLS}})
    return rows, out


def test_customer_rows(spark, folder, customer_files):
    _, recs = customer_files
    got = Counter(tuple(r) for r in customers.customer_rows(spark, folder).collect())
    assert got == Counter(tuple(r[c] for c in ("file_id", "line_no", *COLS)) for r in recs)


def latest_by_id(recs):
    best = {}
    for r in recs:
        k = r["customer_id"]
        rank = (r["landed_at"], r["file_id"], r["line_no"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def test_customer_latest_record(spark, folder, customer_files):
    _, recs = customer_files
    want = Counter(tuple(r[c] for c in (*COLS, "file_id")) for r in latest_by_id(recs).values())
    got = Counter(tuple(r) for r in customers.customer_latest_record(spark, folder).collect())
    assert got == want


def effective_dates(files, recs):
    counts = Counter(r["file_id"] for r in recs)
    now = datetime(2024, 7, 1, 12, 0, 0)
    out, current = {}, None
    for f in sorted(files, key=lambda f: (f["landed_at"], f["file_id"])):
        if counts[f["file_id"]] == 0:
            out[f["file_id"]] = (0, None)
            continue
        current = now if current is None else datetime.combine(current.date() + timedelta(days=1), datetime.min.time())
        out[f["file_id"]] = (counts[f["file_id"]], current)
    return out


def test_customer_batch_effective_dates(spark, folder, customer_files):
    files, recs = customer_files
    want = effective_dates(files, recs)
    got = {r["file_id"]: (r["records"], r["effective_date"])
           for r in customers.customer_batch_effective_dates(spark, folder).collect()}
    assert got == want


def test_customer_incremental_load(spark, folder, customer_files):
    files, recs = customer_files
    dates = effective_dates(files, recs)
    want = Counter(tuple(r[c] for c in COLS) + (dates[r["file_id"]][1],) for r in latest_by_id(recs).values())
    got = Counter(tuple(r) for r in customers.customer_incremental_load(spark, folder).collect())
    assert got == want


def test_customer_batch_diff(spark, folder, customer_files):
    files, recs = customer_files
    nonempty = sorted({(r["landed_at"], r["file_id"]) for r in recs})
    last = nonempty[-1]
    before = latest_by_id([r for r in recs if (r["landed_at"], r["file_id"]) < last])
    batch = latest_by_id([r for r in recs if (r["landed_at"], r["file_id"]) == last])
    want = {}
    for k, r in batch.items():
        if k not in before:
            want[k] = "new"
        else:
            want[k] = "unchanged" if all(r[c] == before[k][c] for c in COLS[1:]) else "changed"
    got = {r["customer_id"]: r["status"] for r in customers.customer_batch_diff(spark, folder).collect()}
    assert got == want


def test_customer_duplicates_and_first_appearance(spark, folder, customer_files):
    files, recs = customer_files
    groups = {}
    for r in recs:
        groups.setdefault((r["file_id"], r["customer_id"]), []).append(tuple(r[c] for c in COLS))
    want = {k: (len(v), len(set(v))) for k, v in groups.items() if len(v) > 1}
    got = {(r["file_id"], r["customer_id"]): (r["records"], r["distinct_records"])
           for r in customers.customer_duplicate_ids_in_file(spark, folder).collect()}
    assert got == want
    firsts = {}
    for r in sorted(recs, key=lambda r: (r["landed_at"], r["file_id"])):
        firsts.setdefault(r["customer_id"], (r["file_id"], r["landed_at"], set()))[2].add(r["file_id"])
    want = {k: (v[0], v[1], len(v[2])) for k, v in firsts.items()}
    got = {r["customer_id"]: (r["first_file_id"], r["first_landed_at"], r["files"])
           for r in customers.customer_first_appearance(spark, folder).collect()}
    assert got == want


def test_stock_jobs(spark, folder):
    files = pq.read_table(os.path.join(folder, "stock_files.parquet")).to_pylist()
    rows, bad = [], set()
    for f in files:
        for n, rec in enumerate(records(f["content"]), start=1):
            rows.append(tuple(null(v) for v in (rec + [""] * 5)[:5]))
            if len(rec) != 5:
                bad.add((f["file_id"], n, len(rec)))
    assert Counter(tuple(r) for r in stock.stock_csv_to_table(spark, folder).collect()) == Counter(rows)
    assert {tuple(r) for r in stock.stock_malformed_lines(spark, folder).collect()} == bad


def test_a_repeated_stock_load_adds_nothing(spark, folder, scratch, monkeypatch):
    table, write = os.path.join(scratch, "stock"), stock.write_load

    def fail_on_rows(rows, load, path):
        if not path.endswith("_quarantine"):
            raise OSError("made-up failure")
        write(rows, load, path)

    monkeypatch.setattr(stock, "write_load", fail_on_rows)
    with pytest.raises(OSError):
        stock.stock_csv_to_table(spark, folder, table)
    monkeypatch.setattr(stock, "write_load", write)
    once = stock.stock_csv_to_table(spark, folder, table).count()
    assert stock.stock_csv_to_table(spark, folder, table).count() == once
    malformed = stock.stock_malformed_lines(spark, folder).count()
    assert spark.read.parquet(f"{table}_quarantine").count() == malformed


def test_no_stock_files_make_an_empty_table(spark, scratch):
    none = spark.createDataFrame([], "file_id string, file_name string, landed_at timestamp, content string")
    none.write.parquet(os.path.join(scratch, "stock_files.parquet"))
    assert stock.stock_csv_to_table(spark, scratch).columns == ["sku", "warehouse", "qty", "unit_cost", "note"]
    assert stock.stock_csv_to_table(spark, scratch).count() == 0
