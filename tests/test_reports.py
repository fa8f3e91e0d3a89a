"""Reports, customer identities and category suggestions against plain Python over the stored tables."""

import datetime as dt
import json
from collections import Counter, defaultdict

from tidewater.plans import customers, reports
from test_histories import entries, folder, newest, rows, table
from test_landed_csv_jobs import records


def current(found):
    """Newest valid entry by category and id."""
    best = {}
    for entry in sorted(found, key=newest):
        if entry[1].get("isCategoryValid") is True:
            best[entry[1].get("category"), entry[1].get("id")] = entry[1]
    return best


def metadata(folder):
    return json.loads(max(table(folder, "category_meta"), key=lambda r: (r["published_at"], r["meta_id"]))["body"])


def test_filter_values(spark, folder, entries):
    prices = defaultdict(list)
    declared = {(c, a) for c, spec in metadata(folder).items() for o in spec.values() if isinstance(o, dict) for a in o}
    for (category, _), e in current(entries).items():
        for name, value in e.items():
            if (category, name) in declared and value is not None:
                prices[category, name, value].append(e.get("price"))
    want = Counter()
    for key, found in prices.items():
        given = [p for p in found if p is not None]
        want[(*key, len(found), min(given, default=None), max(given, default=None))] += 1
    assert rows(reports.category_filter_values(spark, folder)) == want


def test_month_end_stock(spark, folder, entries):
    landed = [d["landed_at"] for d in table(folder, "product_feed")]
    month, want = min(landed).replace(day=1, hour=0, minute=0, second=0, microsecond=0), Counter()
    while month <= max(landed):
        after = (month + dt.timedelta(days=32)).replace(day=1)
        totals = defaultdict(lambda: [0, 0, 0])
        for (category, _), e in current([e for e in entries if e[0][0] < after]).items():
            if category in metadata(folder):
                units = e.get("inStock") or 0
                totals[category] = [a + b for a, b in zip(totals[category], (1, units, (e.get("price") or 0) * units))]
        want.update((month.date(), c, *t) for c, t in totals.items())
        month = after
    assert rows(reports.category_month_end_stock(spark, folder)) == want


def test_customer_identities(spark, folder):
    found = []
    for f in table(folder, "customer_files"):
        header, *lines = records(f["content"])
        for i, r in enumerate((defaultdict(str, zip(header, line)) for line in lines), start=1):
            found.append(((f["landed_at"], f["file_id"], i), r["customer_id"].strip(" "), r["email"].strip(" ").lower()))
    group = {place: place for place, _, _ in found}
    changed = True
    while changed:
        changed, least = False, {}
        for place, key, email in found:
            for value in filter(lambda v: v[1], (("id", key), ("email", email))):
                least[value] = min(least.get(value, group[place]), group[place])
        for place, key, email in found:
            first = min([group[place], *(least[v] for v in (("id", key), ("email", email)) if v[1])])
            changed |= first != group[place]
            group[place] = first
    ids = defaultdict(set)
    for place, key, _ in found:
        ids[group[place]].update([key] if key else [])
    want = Counter((p[1], p[2], group[p][1], group[p][2], min(ids[group[p]], default=None)) for p, _, _ in found)
    assert rows(customers.customer_identities(spark, folder)) == want


def test_chained_customers_are_one(spark, scratch):
    # made-up records: 1 and 3 share nothing, but both share something with 2
    text = "customer_id,email\r\n 1 ,a@x\r\n2,A@x \r\n2,b@x\r\n,\r\n,b@x\r\n"
    files = spark.createDataFrame([(7, "f", dt.datetime(2024, 1, 1), text)], "file_id long, file_name string, landed_at timestamp, content string")
    files.write.parquet(f"{scratch}/customer_files.parquet")
    found = customers.customer_identities(spark, scratch).orderBy("line_no").collect()
    assert [tuple(r)[1:] for r in found] == [(1, 7, 1, "1"), (2, 7, 1, "1"), (3, 7, 1, "1"), (4, 7, 4, None), (5, 7, 1, "1")]
