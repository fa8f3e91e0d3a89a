"""Near-duplicates and repeated passages against brute force."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.llm import near_duplicates as near
from tidewater.llm import repeats

SCHEMA = "doc_id long, text string"


def words(draw, n):
    return [draw.choice("abcdefghij") + str(draw.randrange(300)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies with few or many changed words, common passages, odd rows."""
    draw = random.Random(5)
    base, passage, rows = words(draw, 120), " ".join(words(draw, 60)), []
    for i in range(60):
        own = list(base) if i % 2 else words(draw, 80)
        for _ in range(draw.randrange(9)):
            own[draw.randrange(len(own))] = "x" + str(draw.randrange(99))
        rows.append((i, " ".join(own) + (" " + passage if i % 5 == 0 else "")))
    return rows + [(60, None), (61, ""), (62, "  \n"), (63, "One two"), (64, "one TWO"), (65, rows[1][1]),
                   (65, rows[1][1]), (66, "é" * 300), (67, "ab" * 400)]


def brute_components(rows, size):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(s), root[i]) for i, s in sets.items()}


@pytest.mark.parametrize("group", [2000, 5])
def test_components_equal_brute_force(spark, texts, group):
    found = near.near_duplicates(spark.createDataFrame(texts, SCHEMA), near.Settings(words=4, group=group)).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(texts, 4)


def test_one_of_each_group_stays_with_all_columns(spark, texts):
    docs = spark.createDataFrame(texts, SCHEMA).withColumn("leaves", F.lit(1)).withColumn("text_hash", F.lit("own"))
    kept = near.drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    expected = sorted(i for i, (_, root) in brute_components(texts, 5).items() if i == root)
    assert sorted(r.doc_id for r in kept.collect()) == expected


def brute_kept(rows, length):
    data = [(t or "").encode() for _, t in rows]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = {p for i in range(len(d) - length + 1) if seen[d[i:i + length]] > 1 for p in range(i, i + length)}
        out.append(hashlib.sha256(bytes(b for p, b in enumerate(d) if p not in gone)).hexdigest())
    return sorted(out)


@pytest.mark.parametrize("group", [5000, 1])
def test_what_repeats_leave_equals_brute_force(spark, texts, group):
    left = repeats.remove_repeats(spark.createDataFrame(texts, SCHEMA), 200, group).collect()
    assert sorted(hashlib.sha256(r.kept).hexdigest() for r in left) == brute_kept(texts, 200)


def test_intervals_list_every_common_prefix():
    found = sorted(repeats.intervals([b"ab", b"abc", b"abd", b"b", b"bx"]))
    assert found == [(1, 3, 5), (2, 0, 3)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near.near_duplicates(none).count() == 0
    assert near.drop_near_duplicates(spark, none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
