"""Passages that repeat anywhere in a corpus, removed byte by byte.

A sorted array of all suffixes of a large corpus is out of reach, and most of it is not needed.
Every window of ``length`` bytes has an anchor, its least-hashed short string; equal windows have
the same anchor at the same place.  So only windows around anchors that occur more than once can
repeat, and only suffixes that start at those anchors need sorting:

1. List the anchors of all texts with a print of the stretch whose windows they anchor.
2. Where all stretches around an anchor are alike, they repeat as a whole.
3. Elsewhere the texts behind the anchors are sorted, and a stack scan over the common prefixes of
   neighbours yields the tree of intervals with a common continuation.  Within each interval, the
   texts before the anchors tell how far each occurrence extends to the left in common with
   another one.  Together they give the maximal repeats with all their occurrences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import stage, utf8
from tidewater.operators.hot_keys import join_facts
from tidewater.session import read_table

#: Length of an anchor in bytes, and of the stretches that long texts are listed in.
ANCHOR, BLOCK = 64, 1 << 18
_BASE = 0x5851F42D4C957F2D


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int) -> np.ndarray:
    if base not in _POWERS:
        powers = np.full(BLOCK + 4096, base, np.uint64)
        powers[0] = 1
        _POWERS[base] = np.multiply.accumulate(powers)
    return _POWERS[base]


def anchors(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all windows of ``length`` bytes: hash, print of the stretch, place, and the first
    and last window start that the anchor stands for."""
    n, width = len(data), length - ANCHOR + 1
    up, down = _powers(_BASE), _powers(pow(_BASE, -1, 2 ** 64))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])

    def mix(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        return x ^ (x >> np.uint64(29))
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[:n - ANCHOR + 1])
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < width:
        least = np.minimum(least[:size - width], least[width - size:])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    last, at = np.append(first[1:], len(at)) - 1, at[first]
    shape = ((at - first) * 65_536 + last - first).astype(np.uint64)
    prints = mix((sums[last + length] - sums[first]) * down[first] + mix(shape))
    return hashes[at], prints, at, first, last


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length() + 7) // 8


def intervals(rights: list[bytes]):
    """(common prefix length, first, end) of every interval of the common-prefix tree over sorted
    strings: the strings from first to end share that prefix, and no neighbour does."""
    stack: list[tuple[int, int]] = []
    for i in range(1, len(rights) + 1):
        shared, first = common(rights[i - 1], rights[i]) if i < len(rights) else 0, i - 1
        while stack and stack[-1][0] > shared:
            depth, first = stack.pop()
            yield depth, first, i
        if shared and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))


def repeats(lefts: list[bytes], rights: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """For each occurrence of an anchor, sorted by the text from there on (``rights``): stretches of
    at least ``length`` bytes, as bytes before and after the anchor's start, that another one shares.
    ``lefts`` holds the text before, backwards."""
    found: list[list[tuple[int, int]]] = [[] for _ in rights]
    for depth, first, end in intervals(rights):
        order = sorted(range(first, end), key=lefts.__getitem__)
        shared = [0, *(common(lefts[a], lefts[b]) for a, b in zip(order, order[1:])), 0]
        for k, i in enumerate(order):
            left = max(shared[k], shared[k + 1]) if len(order) > 1 else 0
            if left + depth >= length:
                found[i].append((left, depth))
    return found


_KEY = ["doc_id", "text_hash"]


def _list_anchors(texts: DataFrame, length: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            docs, parts = [], []
            for i, text in enumerate(batch.column(2)):
                data = utf8(text.as_py() or "")
                for start in range(0, len(data) - length + 1, BLOCK):
                    part = anchors(data[start:start + BLOCK + length - 1], length)
                    docs.append(np.full(len(part[0]), i))
                    parts.append((part[0].view(np.int64), part[1].view(np.int64), *(p + start for p in part[2:])))
            if parts:
                rows = pa.array(np.concatenate(docs))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), *(pa.array(np.concatenate(c)) for c in zip(*parts))],
                    [*_KEY, "anchor", "print", "at", "first", "last"])
    return stage(texts.mapInArrow(run, "doc_id long, text_hash long, anchor long, print long, at long, first long, last long"),
                 "anchors")


def find_repeats(texts: DataFrame, length: int = 200, group: int = 5000) -> DataFrame:
    """Stretches (doc_id, text_hash, spans: array of first and end byte) covered by strings of
    ``length`` bytes that also start elsewhere in ``texts`` (doc_id, text_hash, text)."""
    listed = _list_anchors(texts, length)
    often = (listed.groupBy("anchor").agg(F.count("*").alias("n"), F.min("print").alias("low"), F.max("print").alias("high"))
             .where("n > 1").select("anchor", "n", (F.col("low") == F.col("high")).alias("alike")))
    seen = stage(join_facts(listed, often, ["anchor"], "n").drop("n"), "repeated-anchors")
    whole = seen.where("alike").select(*_KEY, F.col("first"), (F.col("last") + length).alias("end"))

    # One text stands for all equal stretches around an anchor.
    mixed = seen.where("not alike")
    stretches = mixed.groupBy("anchor", "print").agg(
        F.count("*").alias("copies"), F.min(F.struct(*_KEY, "at", "first", "last")).alias("one"))
    crowded = stretches.groupBy("anchor").count().where(F.col("count") > group).select("anchor", F.lit(True).alias("crowded"))
    wanted = (stretches.join(crowded, "anchor", "left")
              .groupBy(F.col("one.doc_id").alias("_id"), F.col("one.text_hash").alias("_hash"))
              .agg(F.collect_list(F.struct("anchor", "print", "copies", "one.at", "one.first", "one.last",
                                           F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("stretches")))
    same = texts["doc_id"].eqNullSafe(wanted["_id"]) & (texts["text_hash"] == wanted["_hash"])
    held = stage(_cut(texts.join(wanted, same).select("text", "stretches"), length), "stretches")
    shared = stage(_sorted_repeats(held.where("not crowded"), length).union(_window_repeats(held.where("crowded"), length))
                   .groupBy("anchor", "print").agg(F.max("copies").alias("copies"), F.flatten(F.collect_list("found")).alias("found")),
                   "shared-stretches")
    placed = join_facts(mixed.select(*_KEY, "anchor", "print", "at"), shared, ["anchor", "print"], "copies")
    partly = (placed.select(*_KEY, "at", F.explode("found").alias("f"))
              .select(*_KEY, (F.col("at") - F.col("f.before")).alias("first"), (F.col("at") + F.col("f.after")).alias("end")))
    return whole.union(partly).groupBy(*_KEY).agg(F.collect_set(F.struct("first", "end")).alias("spans"))


def _cut(rows: DataFrame, length: int) -> DataFrame:
    """The bytes of the wanted stretches, before (backwards) and from their anchors on."""
    def run(batches):
        for batch in batches:
            out = []
            for text, stretches in zip(batch.column(0), batch.column(1)):
                data = utf8(text.as_py())
                for s in stretches.as_py():
                    out.append((s["anchor"], s["print"], s["copies"], data[s["first"]:s["at"]][::-1],
                                data[s["at"]:s["last"] + length], s["crowded"]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                                 ["anchor", "print", "copies", "before", "behind", "crowded"])
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.bool_()]
    return rows.mapInArrow(run, "anchor long, print long, copies long, before binary, behind binary, crowded boolean")


_FOUND = "anchor long, print long, copies long, found array<struct<before:int,after:int>>"


def _sorted_repeats(held: DataFrame, length: int) -> DataFrame:
    """Shared stretches by the common-prefix tree of each anchor's occurrences."""
    def solve(rows):
        lefts, rights = [r[3] for r in rows], [r[4] for r in rows]
        for (anchor, mark, copies, left, right), found in zip(rows, repeats(lefts, rights, length)):
            found = [(len(left), len(right))] if copies > 1 else found
            if found:
                yield anchor, mark, copies, [{"before": a, "after": b} for a, b in set(found)]

    def run(batches):
        rows, out = [], []
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if rows and rows[0][0] != row[0]:
                    out += solve(rows)
                    rows = []
                rows.append(row)
            yield _found_batch(out)
            out = []
        yield _found_batch(list(solve(rows)))
    return (held.drop("crowded").repartition("anchor").sortWithinPartitions("anchor", "behind").mapInArrow(run, _FOUND))


def _found_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32())]))]
    columns = zip(*rows) if rows else ([], [], [], [])
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], ["anchor", "print", "copies", "found"])


def _window_repeats(held: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many different stretches for one task: their windows are
    counted one by one, wherever they are."""
    def run(batches):
        from xxhash import xxh3_128_digest
        for batch in batches:
            out = []
            for anchor, mark, copies, left, right in zip(*(batch.column(i).to_pylist() for i in range(5))):
                data = left[::-1] + right
                out += [(anchor, mark, copies, len(left) - i, xxh3_128_digest(data[i:i + length]))
                        for i in range(len(data) - length + 1)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["anchor", "print", "copies", "before", "window"])
    rows = held.drop("crowded").mapInArrow(run, "anchor long, print long, copies long, before long, window binary")
    often = rows.groupBy("anchor", "before", "window").agg(F.sum("copies").alias("times")).where("times > 1")
    return (rows.join(often, ["anchor", "before", "window"])
            .select("anchor", "print", "copies", F.array(F.struct(F.col("before").cast("int").alias("before"),
                                                        (length - F.col("before")).cast("int").alias("after"))).alias("found")))


def remove_repeats(docs: DataFrame, length: int = 200, group: int = 5000) -> DataFrame:
    """Remove from every text of ``docs`` (doc_id, text) the bytes covered by repeated strings.

    Texts are UTF-8 bytes and null ones empty; matches never cross texts, may overlap, and count
    within one text too.  Repeated rows repeat each other.  Returns doc_id, n_bytes, spans (the
    removed stretches, first and end byte) and kept (what is left, as binary).
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    spans = find_repeats(texts, length, group).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "spans")

    @F.arrow_udf("struct<n_bytes:long,spans:array<struct<first:long,end:long>>,kept:binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, spans):
            data, removed, kept, at = utf8(text.as_py() or ""), [], [], 0
            for first, end in sorted((s["first"], s["end"]) for s in found.as_py() or ()):
                if removed and first <= removed[-1]["end"]:
                    removed[-1]["end"] = max(end, removed[-1]["end"])
                else:
                    removed.append({"first": first, "end": end})
            for s in removed:
                kept.append(data[at:s["first"]])
                at = s["end"]
            out.append({"n_bytes": len(data), "spans": removed, "kept": b"".join([*kept, data[at:]])})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct(
            [("first", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())]))

    same = texts["doc_id"].eqNullSafe(spans["_id"]) & (texts["text_hash"] == spans["_hash"])
    return texts.join(spans, same, "left").select("doc_id", cut("text", "spans").alias("cut")).select("doc_id", "cut.*")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without 200-byte passages that occur more than once."""
    left = remove_repeats(read_table(spark, tables, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
