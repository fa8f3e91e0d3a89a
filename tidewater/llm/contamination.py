"""Benchmark passages in training documents, found with a Wu-Manber search over words.

Every run of ten consecutive words of a benchmark item is a test string.  The search looks at
the last two words of each possible position: pairs that end no test string say how far to
jump, so most words are never compared; the rest pick the few test strings to compare in full.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import free_name, letter_words, stage
from tidewater.session import read_table

FOUND = "struct<words:int,spans:array<struct<first:int,last:int>>,items:array<string>>"


class WuManber:
    """Test strings of one length, as tuples of words."""

    def __init__(self, length: int, strings: dict[tuple[bytes, ...], set[str]]):
        self.length, self.strings = length, strings
        self.block = block = min(2, length)
        self.jump: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple, dict[tuple, list]] = defaultdict(lambda: defaultdict(list))
        for string in strings:
            for end in range(block, length + 1):
                pair = string[end - block:end]
                self.jump[pair] = min(self.jump.get(pair, length), length - end)
            self.buckets[string[-block:]][string[:block]].append(string)
        self.buckets = {k: dict(v) for k, v in self.buckets.items()}

    def find(self, words: list[bytes]):
        """(first word, test string) of every occurrence."""
        length, block, jump, end, n = self.length, self.block, self.jump.get, self.length, len(words)
        far = length - block + 1
        while end <= n:
            pair = tuple(words[end - block:end])
            step = jump(pair, far)
            if step:
                end += step
                continue
            first = end - length
            for string in self.buckets[pair].get(tuple(words[first:first + block]), ()):
                if tuple(words[first:end]) == string:
                    yield first, string
            end += 1


def test_strings(items: list[tuple[str | None, str | None]], window: int) -> list[tuple[int, dict]]:
    """Windows of the items' words with the items that hold them, by window length."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = letter_words(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            by_length[size][tuple(words[i:i + size])].update([item] if item is not None else [])
    return [(size, dict(strings)) for size, strings in sorted(by_length.items())]


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open spans, touching ones joined."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _search(shared, text: Column, found: Column) -> Column:
    """``found`` (null at first) with what the shared test strings add to it."""
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        if "search" not in shared.value:  # built once per worker
            shared.value["search"] = [WuManber(size, strings) for size, strings in shared.value["strings"]]
        out = []
        for text, old in zip(texts, before):
            words, old = letter_words(text.as_py()), old.as_py() or {"spans": [], "items": []}
            spans, items = [(s["first"], s["last"]) for s in old["spans"]], set(old["items"])
            for search in shared.value["search"]:
                for first, string in search.find(words):
                    spans.append((first, first + search.length))
                    items |= search.strings[string]
            out.append({"words": len(words), "spans": [{"first": a, "last": b} for a, b in merge(spans)],
                        "items": sorted(items)})
        return pa.array(out, pa.struct([
            ("words", pa.int32()), ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
            ("items", pa.list_(pa.string()))]))
    return search(text, found)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, name: str, window: int = 10,
                   block_chars: int = 1 << 20) -> DataFrame:
    """Add struct column ``name`` to ``docs`` (text, ...): words, spans (word positions inside any
    occurrence of a test string, end exclusive) and items (ids, as strings) with occurrences.

    ``benchmark`` has item_id and text; an item shorter than ``window`` words is one test string.
    It is searched in blocks of about ``block_chars`` characters, so its size is no limit: every
    further block reads the texts again and writes only what it finds.  Null and wordless texts hold
    nothing; an item without id marks words but is not listed.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))

    def search(k: int, text: Column, found: Column) -> Column:
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        return _search(spark.sparkContext.broadcast({"strings": test_strings([tuple(r) for r in block], window)}), text, found)

    nothing = F.lit(None).cast(FOUND)
    if blocks == 1:
        return docs.withColumn(name, search(0, F.col("text"), nothing))
    hits = []
    for k in range(1, blocks):  # one block's test strings in memory at a time
        found = docs.select(F.md5("text").alias("_text"), search(k, F.col("text"), nothing).alias("_found"))
        hits.append(stage(found.where(F.size("_found.spans") > 0).groupBy("_text").agg(F.first("_found").alias("_found")),
                          "benchmark-hits"))
    earlier = reduce(DataFrame.union, hits).groupBy("_text").agg(F.struct(
        F.lit(0).alias("words"), F.flatten(F.collect_list("_found.spans")).alias("spans"),
        F.flatten(F.collect_list("_found.items")).alias("items")).alias("_found"))
    digest, same, before = (free_name(docs, stem) for stem in ("text_digest", "hit_digest", "hit_before"))
    marked = docs.withColumn(digest, F.md5("text"))
    marked = marked.join(earlier.toDF(same, before), F.col(digest) == F.col(same), "left")
    return marked.select(*docs.columns, search(0, F.col("text"), F.col(before)).alias(name))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats ten-word passages of the benchmark, and of which items."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = find_benchmark(docs, read_table(spark, tables, "benchmark"), "found")
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return found.select(
        "doc_id", F.col("found.words").cast("long").alias("n_words"), hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns.  Null and wordless texts
    hold none; repeated rows stay or go together."""
    name = free_name(docs, "found")
    found = find_benchmark(docs, read_table(spark, tables, "benchmark"), name)
    return found.where(F.size(F.col(name)["spans"]) == 0).drop(name)
