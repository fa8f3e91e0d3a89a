"""Collocations: phrases whose words occur together far more often than apart.

Two passes find every phrase that reaches the least count.  The first sends keys of all n-grams, 4
bytes each, to hash partitions of bounded size.  Each partition merges what the blocks send into a
Misra-Gries summary.  Its capacity exceeds the partition's occurrences divided by the least count, so
no frequent phrase can drop out of it.  The second pass counts the surviving phrases exactly, by their
words, so keys that collide cost time and never change a result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.blocks import by_block, stage_blocks
from tidewater.llm.common import stage, utf8
from tidewater.session import read_table

_END = 10
#: Lower-cases A-Z, turns tabs to blanks and the marks between pieces of text to line ends.
_CHARACTERS = bytes(_END if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Any fixed random numbers: one for each byte, and the powers of an odd number by place in a word.
_BYTES = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64)
_PLACES = np.cumprod(np.full(1 << 12, 0xD1342543DE82EF95, np.uint64))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _ODD
    return h ^ (h >> np.uint64(29))


class WordRuns:
    """The words of some texts, and 64-bit hashes of the phrases that they form."""

    def __init__(self, langs: list[str], texts: list[str]):
        parts = [utf8(t).translate(_CHARACTERS) for t in texts]
        self.data = b"\n".join(parts) + b"\n"
        points = np.frombuffer(self.data, np.uint8)
        word = (points != 32) & (points != _END)
        edges = np.flatnonzero(np.diff(word, prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(points == _END, dtype=np.int64)[self.starts]
        text_ends = np.cumsum([len(p) + 1 for p in parts])
        self.text = np.searchsorted(text_ends, self.starts, "right")
        names = {lang: int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(langs)}
        self.lang = np.array([names[lang] for lang in langs], np.uint64)[self.text]
        if len(self.starts):
            inside = np.flatnonzero(word)
            sizes = self.ends - self.starts
            first = np.cumsum(sizes) - sizes
            place = (np.arange(len(inside)) - np.repeat(first, sizes)) % len(_PLACES)
            self.hashes = _mix(np.add.reduceat(_BYTES[points[inside]] * _PLACES[place], first))
        else:
            self.hashes = np.zeros(0, np.uint64)

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """By number of words: first words of all phrases, their hashes."""
        at, hashes = np.arange(len(self.starts)), _mix(self.hashes ^ self.lang)
        for size in range(1, longest + 1):
            if size > 1:
                fits = np.flatnonzero(at + size - 1 < len(self.starts))
                fits = fits[self.piece[at[fits]] == self.piece[at[fits] + size - 1]]
                at, hashes = at[fits], _mix(hashes[fits] * _ODD + self.hashes[at[fits] + size - 1])
            yield size, at, hashes


def _columns(piece: pa.RecordBatch) -> tuple[list[str], list[str]]:
    return piece.column("lang").to_pylist(), piece.column("text").to_pylist()


def send_keys(blocks: DataFrame, longest: int, bits: int) -> DataFrame:
    """(part, block, keys, counts): the distinct keys of each block by hash partition (``bits`` bits)."""
    def send(batches):
        for block, pieces in by_block(batches):
            for piece in pieces:
                hashes = np.sort(np.concatenate([h for _, _, h in WordRuns(*_columns(piece)).phrases(longest)]))
                hashes >>= np.uint64(32 - bits)
                first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
                keys, counts = hashes[first], np.diff(first, append=len(hashes)).astype("<u4")
                parts = (keys >> np.uint64(32)).astype(np.int64)
                cuts = np.flatnonzero(np.diff(parts, prepend=-1))
                low = keys.astype("<u4")
                yield pa.RecordBatch.from_arrays([
                    pa.array(parts[cuts].astype(np.int32)), pa.array([block] * len(cuts), pa.int64()),
                    *(pa.array([a[i:j].tobytes() for i, j in zip(cuts, [*cuts[1:], len(a)])], pa.binary()) for a in (low, counts))],
                    ["part", "block", "keys", "counts"])

    return blocks.select("block", "lang", "text").mapInArrow(send, "part int, block long, keys binary, counts binary")


class MisraGries:
    """Mergeable summary of weighted keys: at most ``capacity`` keys stay, and no count falls short of
    the truth by more than ``missed``, which stays below the total weight divided by the capacity."""

    def __init__(self, capacity: int):
        self.capacity, self.missed = max(1, capacity), 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray, missed: int = 0) -> None:
        """Take in the keys and counts of another summary, or of an exact count."""
        keys, counts = np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        self.missed += missed
        over = len(self.keys) - self.capacity
        if over > 0:
            cut = int(np.partition(self.counts, over - 1)[over - 1])  # the largest count that finds no room
            left = self.counts > cut
            self.keys, self.counts, self.missed = self.keys[left], self.counts[left] - cut, self.missed + cut

    def at_least(self, times: int) -> np.ndarray:
        """Every key that can have ``times`` occurrences, sorted."""
        return self.keys[self.counts + self.missed >= times]


def surviving_keys(sent: DataFrame, least_count: int) -> DataFrame:
    """(block, part, keys): those keys of each block that can occur ``least_count`` times in the corpus."""
    def survive(group: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k.as_py(), "<u4") for k in group["keys"]]
        counts = [np.frombuffer(c.as_py(), "<u4") for c in group["counts"]]
        weight = sum(int(c.sum()) for c in counts)
        summary = MisraGries(weight // least_count + 1)
        waiting = size = 0
        for i in range(len(keys)):
            size += len(keys[i])
            if size > summary.capacity or i == len(keys) - 1:  # merge in large steps
                summary.merge(np.concatenate(keys[waiting:i + 1]), np.concatenate(counts[waiting:i + 1]).astype(np.int64))
                waiting, size = i + 1, 0
        frequent = summary.at_least(least_count)
        found = [k[_among(k, frequent)].tobytes() for k in keys]
        return pa.table({"block": group["block"], "part": group["part"], "keys": pa.array(found, pa.binary())})

    return sent.groupBy("part").applyInArrow(survive, "block long, part int, keys binary").where(F.length("keys") > 0)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), value_set=pa.array(known)).to_numpy(False)


def count_phrases(blocks: DataFrame, survivors: DataFrame, longest: int, bits: int) -> DataFrame:
    """(lang, phrase, times) of the phrases with surviving keys; the null phrase counts all words."""
    def count(texts: pa.Table, replies: pa.Table) -> pa.Table:
        known = [np.frombuffer(k.as_py(), "<u4") | np.uint64(p.as_py()) << np.uint64(32)
                 for p, k in zip(replies["part"], replies["keys"])]
        known = np.unique(np.concatenate([np.zeros(0, np.uint64), *known]))
        found: dict[str, Counter] = {}
        for _, pieces in by_block(iter(texts.combine_chunks().to_batches())):
            for piece in pieces:
                langs, rows = _columns(piece)
                runs = WordRuns(langs, rows)
                for lang, words in zip(langs, np.bincount(runs.text, minlength=len(rows)).tolist()):
                    found.setdefault(lang, Counter())[None] += words
                for size, at, hashes in runs.phrases(longest):
                    at = at[_among(hashes >> np.uint64(32 - bits), known)]
                    spans = zip(runs.starts[at].tolist(), runs.ends[at + size - 1].tolist())
                    text, data = runs.text[at], runs.data
                    phrases = [data[i:j] for i, j in spans]
                    cuts = np.flatnonzero(np.diff(text, prepend=-1)).tolist()
                    for i, j in zip(cuts, [*cuts[1:], len(text)]):
                        found[langs[text[i]]].update(phrases[i:j])
        rows = [(lang, phrase and b" ".join(phrase.split()), n) for lang, c in found.items() for phrase, n in c.items()]
        lang, phrase, times = zip(*rows) if rows else ((), (), ())
        return pa.table({"lang": pa.array(lang, pa.string()), "phrase": pa.array(phrase, pa.binary()).cast(pa.string()),
                         "times": pa.array(times, pa.int64())})

    counted = blocks.select("block", "lang", "text").groupBy("block").cogroup(survivors.groupBy("block")).applyInArrow(
        count, "lang string, phrase string, times long")
    return counted.groupBy("lang", "phrase").agg(F.sum("times").alias("times"))


def frequent_phrases(docs: DataFrame, longest: int = 3, least_count: int = 10, part_bytes: int = 16 << 20) -> DataFrame:
    """(lang, phrase, times): every phrase of up to ``longest`` words with at least ``least_count``
    occurrences in ``docs`` (lang, text), and each language's number of words under a null phrase.
    About ``part_bytes`` of text fall to one hash partition of the keys."""
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    blocks, size = stage_blocks(rows)
    bits = min(31, (size // part_bytes).bit_length())
    survivors = surviving_keys(send_keys(blocks, longest, bits), least_count)
    return count_phrases(blocks, survivors, longest, bits).where((F.col("times") >= least_count) | F.col("phrase").isNull())


def collocations(docs: DataFrame, top: int = 2000, longest: int = 3, least_count: int = 10,
                 contained_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of every language in ``docs`` (lang, text) whose words attract each other most:
    lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase; ``l`` and ``r`` count the two parts at its weakest cut, the one of the lowest
    score (a * a in millionths of l * r, rounded down); ``n`` counts the language's words.  A phrase within
    a longer one that has ``contained_percent`` of its occurrences gives way to it.  A null lang counts as
    ``und``, a null text as empty; repeated rows count each time; without rows the result is empty.
    """
    counts = stage(frequent_phrases(docs, longest, least_count), "phrases")
    parts = counts.where("phrase is not null")
    words = F.split("phrase", " ")
    several = parts.withColumn("words", words).where(F.size("words") > 1)
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    sides = several.select("lang", "phrase", F.col("times").alias("a"), "words", cut).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        sides = sides.join(parts.select("lang", F.col("phrase").alias(side), F.col("times").alias(name)), ["lang", side])
    exact = [f"cast({c} as decimal(19,0))" for c in "alr"]
    score = F.expr("cast({0} * {0} * 1000000 as decimal(38,0)) div cast({1} * {2} as decimal(38,0))".format(*exact))
    weakest = sides.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = several.where(F.size("words") > 2).select("lang", "times", "words", F.explode(
        F.sequence(F.lit(2), F.size("words") - 1)).alias("size")).select("lang", "times", F.explode(F.transform(
            F.sequence(F.lit(1), F.size("words") - F.col("size") + 1),
            lambda i: F.array_join(F.slice("words", i, F.col("size")), " "))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("times").alias("longer"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < contained_percent * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("phrase is null").select("lang", F.col("times").alias("n"))  # a row per language
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest collocations of every language of the documents."""
    return collocations(read_table(spark, tables, "documents"))
