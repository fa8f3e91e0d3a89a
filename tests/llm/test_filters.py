"""Benchmark passages, secrets, toxicity and languages on made-up texts."""

import random
import re

from pyspark.sql import functions as F

from tidewater.llm import contamination, language, secret_scan, toxicity

SCHEMA = "doc_id long, text string"


def test_benchmark_windows_equal_brute_force(spark):
    draw = random.Random(3)
    text = lambda n: " ".join(draw.choice(["a", "b", "É", "c1"]) for _ in range(n))
    items = [(1, text(14)), (2, text(12).upper()), (3, "b, a! c1"), (4, None), (5, "..."), (None, text(11))]
    docs = [(i, text(40) + ". " + (items[i % 2][1] if i % 3 else "")) for i in range(60)] + [(60, None), (61, "")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for size in (1 << 20, 20):  # all items at once, and in several blocks
        found = contamination.find_benchmark(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(
            items, "item_id long, text string"), "found", block_chars=size).collect()
        for row in found:
            words, hit, held = split(row.text), set(), set()
            for item, benchmark in items:
                own = split(benchmark)
                n = min(10, len(own))
                for window in {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else ():
                    for k in range(len(words) - n + 1):
                        if tuple(words[k:k + n]) == window:
                            hit |= set(range(k, k + n))
                            held |= {str(item)} - {"None"}
            assert {p for s in row.found.spans for p in range(s.first, s.last)} == hit
            assert row.found.items == sorted(held)


def test_secrets_are_found_and_masked(spark):
    key = "AKIA" + "Q7" * 8  # made-up credentials
    rows = [(1, f"é key {key}. Token: 'abc123xyz'"), (2, "password = short"), (3, "secret: token: abcdefgh"),
            (4, "0123456789abcdef" * 2), (5, None), (6, ""), (1, f"é key {key}. Token: 'abc123xyz'")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("rules", F.lit(0))
    spans = {r.doc_id: [(s.name, s.start, s.end) for s in r.f] for r in secret_scan.find_secrets(docs, "f").collect()}
    assert spans == {1: [("access", 6, 26), ("assign", 28, 45)], 2: [], 3: [], 4: [("hex", 0, 32)], 5: [], 6: []}
    masked = secret_scan.mask_secrets(spark, docs)
    assert masked.columns == docs.columns and masked.count() == len(rows)
    assert {r.text for r in masked.where("doc_id = 1").collect()} == {"é key [SECRET]. [SECRET]'"}


def test_secrets_equal_a_plain_search(spark):
    draw = random.Random(6)  # made-up credentials and pieces of some
    bits = ["password", "Token", "api_key", '"', " ", ":", "=", "abc", "Z9/", "AKIA", "Q7" * 8, "0123456789abcdef" * 2, "é", "\ufeff", "🙂\n", "x"]
    texts = ["".join(draw.choices(bits, k=draw.randrange(60))) for _ in range(300)] + ["é token=abcdef;" * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    found = {r.doc_id: [(s.start, s.kind, s.end) for s in r.f] for r in secret_scan.find_secrets(docs, "f").collect()}
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(spark, docs).collect()}
    for i, text in enumerate(texts):
        want = sorted((m.start(), k, m.end()) for k, rule in enumerate(secret_scan.RULES)
                      for m in re.finditer(rule.pattern, text) if len(m[rule.group]) >= rule.least)
        assert found[i] == want
        parts, at = [], 0
        for start, _, end in want:
            parts += [text[at:start], "[SECRET]"] if start >= at else []
            at = max(at, end)
        assert masked[i] == "".join(parts) + text[at:]


def test_trigram_queries():
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == []
    (sets,) = secret_scan.trigram_query("x?abcd(efg|hij)[0-9]+")
    assert sorted(map(sorted, sets)) == [["abc", "bcd", "cde", "def", "efg"], ["abc", "bcd", "cdh", "dhi", "hij"]]
    for rule in secret_scan.RULES:
        for sets in secret_scan.trigram_query(rule.pattern):
            assert all(len(g) == 3 for s in sets for g in s)


def test_a_text_counts_a_word_once(spark):
    rows = [("bad bad bad day", 1), ("a day", 0), (None, 0), ("", 1)]
    counts = {r.slot: (r.toxic, r.seen) for r in toxicity.count_words(spark.createDataFrame(rows, "text string, toxic int")).collect()}
    slot = lambda word: toxicity._slots(word)[-1]
    assert (counts[slot(b"bad")], counts[slot(b"day")], counts[-1]) == ((1, 1), (1, 2), (2, 4))


def test_segments_are_maximal():
    assert toxicity.segments([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5]) == [(0, 1, 4), (2, 3, 3), (4, 11, 7)]
    assert toxicity.segments([]) == toxicity.segments([-1, 0]) == []


def test_toxicity_on_unseen_texts(spark):
    draw = random.Random(1)
    plain = lambda: [f"w{draw.randrange(200)}" for _ in range(40)]
    rows = []
    for i in range(600):
        words = plain()
        if i % 5 == 0:
            words[draw.randrange(40)] = draw.choice(["slurry", "slurred"])  # stand for insults
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.where("doc_id < 450").select("doc_id", "toxic"))
    odd = spark.createDataFrame([(1000, None, 0), (1001, "", 0)], table.schema)
    scored = table.where("doc_id >= 450").union(odd).withColumn("f", toxicity.toxicity(F.col("text"), toxicity.share(spark, model)))
    assert all((r.f.score >= 0.5) == bool(r.toxic) for r in scored.collect())


def test_languages_on_unseen_texts(spark):
    draw = random.Random(2)
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "er"]}
    text = lambda lang: " ".join("".join(draw.choices(sounds[lang], k=3)) for _ in range(20))
    rows = [(lang, text(lang)) for lang in sounds for _ in range(60)]
    model = language.train(spark.createDataFrame(rows + [(None, "x"), ("aa", None)], "lang string, text string"))
    new = [("aa", text("aa")), ("bb", text("bb")), ("und", None), ("und", "12 !"), ("und", ""), ("und", "½ ²")]
    found = spark.createDataFrame(new, "lang string, text string").withColumn(
        "f", language.language(F.col("text"), language.share_model(spark, model))).collect()
    assert all(r.f.language == r.lang and 0 <= r.f.score <= 1 for r in found)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert contamination.find_benchmark(docs, spark.createDataFrame([], "item_id long, text string"), "f").count() == 0
    assert secret_scan.find_secrets(docs, "f").count() == 0
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    one = spark.createDataFrame([(1, "any words")], SCHEMA)
    assert one.select(toxicity.toxicity(F.col("text"), toxicity.share(spark, model)).alias("f")).first().f.score < 0.5
    empty = language.train(spark.createDataFrame([], "lang string, text string"))
    assert one.select(language.language(F.col("text"), language.share_model(spark, empty)).alias("f")).first().f.language == "und"
