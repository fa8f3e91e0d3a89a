"""Fill-in-the-middle training texts: a text is cut in three, and its middle moves to the end.

Cuts fall between units of a text (runs of letters and single other characters).  A wavelet matrix
over the character classes of many texts at once answers how many characters of a class precede a
place; the ranks of the classes that begin a unit add up to a count of units, and bisection on that
count finds both cuts.  The cuts are numbers: the texts themselves are taken apart, put together
and restored by Spark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import read_table

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Character classes: a letter behind another one, the first letter of a run, a blank, anything else.
INNER, FIRST, BLANK, OTHER = range(4)
#: The classes whose characters begin a unit.
UNITS = {"token": (FIRST, BLANK, OTHER), "word": (FIRST,), "character": (INNER, FIRST, BLANK, OTHER)}
CUTS = "struct<units:long,first:long,second:long>"


class WaveletMatrix:
    """Ranks in a sequence of numbers below ``2 ** bits``: one bit vector for each bit, highest first,
    each over the numbers sorted by the bits before it (those with a 0 in front)."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (values >> bit & 1).astype(bool)
            padded = np.concatenate([ones, np.zeros(64 + -len(ones) % 64, bool)])
            words = np.packbits(padded, bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            values = np.concatenate([values[~ones], values[ones]])
            self.levels.append((bit, words, before, len(ones) - int(before[-1])))

    def rank(self, value: int, ends: np.ndarray) -> np.ndarray:
        """Occurrences of ``value`` before each of the places ``ends``."""
        start = np.zeros(1, np.int64)
        for bit, words, before, zeros in self.levels:
            at, to = (_ones(words, before, places) for places in (start, ends))
            start, ends = (zeros + at, zeros + to) if value >> bit & 1 else (start - at, ends - to)
        return ends - start


def _ones(words: np.ndarray, before: np.ndarray, places: np.ndarray) -> np.ndarray:
    low = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
    return before[places >> 6] + np.bitwise_count(words[places >> 6] & low)


def character_classes(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Class of every code point; texts begin at ``starts``."""
    letter = (points | 32) - np.uint32(97) < 26
    follows = np.concatenate([[False], letter[:-1]])
    follows[starts[starts < len(points)]] = False
    blank = (points == 32) | (points >= 9) & (points <= 13)
    return np.where(letter, np.where(follows, INNER, FIRST), np.where(blank, BLANK, OTHER)).astype(np.uint8)


def find_cuts(texts: Sequence[str], draws: np.ndarray, unit: str = "token") -> np.ndarray:
    """Units of every text and the places (code points) of its two cuts, which follow
    ``draw % (units + 1)`` units for both of its ``draws``.  Characters before the first unit
    belong to the first part."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    starts = ends - sizes
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    matrix = WaveletMatrix(character_classes(points, starts), 2)

    def units_before(places: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(c, places) for c in UNITS[unit])

    first = units_before(starts)
    units = units_before(ends) - first
    wanted = np.sort(draws % (units + 1)[:, None], axis=1)
    found = [units]
    for k in range(2):
        low, high = starts, ends  # the last place with no more than the wanted units before it
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = units_before(middle) - first <= wanted[:, k]
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        found.append(low - starts)
    return np.stack(found)


def _pieces(texts: list[str], most: int = 4_000_000) -> Iterator[slice]:
    """Runs of texts with about ``most`` characters, or one longer text."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield slice(first, i)
            first, size = i, 0
        size += len(text)
    yield slice(first, len(texts))


def cuts(text: Column, one: Column, other: Column, unit: str = "token") -> Column:
    """Column of the units of a text and the places of the cuts drawn by two whole numbers."""
    @F.arrow_udf(CUTS)
    def find(texts: pa.Array, ones: pa.Array, others: pa.Array) -> pa.Array:
        rows = texts.to_pylist()
        draws = np.stack([ones.to_numpy(False), others.to_numpy(False)], 1)
        found = [find_cuts(rows[part], draws[part], unit) for part in _pieces(rows)]
        return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(found, 1)], ["units", "first", "second"])
    return find(text, one, other)


def restore(output: Column, form: Column, marks: Sequence[str] = MARKS) -> Column:
    """The text that an output of ``infill_documents`` was made from."""
    parts = F.split(output, "|".join(re.escape(m) for m in marks))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def infill_documents(docs: DataFrame, seed: str = "1", plain_percent: int = 10, suffix_first_percent: int = 20,
                     marks: Sequence[str] = MARKS, unit: str = "token") -> DataFrame:
    """(doc_id, units, form, prefix_chars, middle_chars, output) for every row of ``docs`` (doc_id, text).

    Cuts and forms are drawn by a hash of ``seed`` and the id, so a rerun gives the same rows.  Forms
    are ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) and ``plain``, the unchanged
    text: ``plain_percent`` of all, and every text that is empty or holds a mark.  A null text counts as
    empty and a null id as an empty one; repeated rows give equal rows; other columns are not read.
    """
    heads = {m[:1] for m in marks}
    if len(set(marks)) < 3 or "" in heads or any(h in m[1:] for h in heads for m in marks):
        raise ValueError("marks must differ, and their first characters may not occur further on in any of them")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *[d.alias(f"draw{k}") for k, d in enumerate(draw)])
    text = F.col("text")
    marked = F.lit(False)
    for mark in marks:
        marked = marked | text.contains(mark)
    form = (F.when((text == "") | marked | (F.col("draw2") % 100 >= 100 - plain_percent), "plain")
            .when(F.col("draw3") % 100 < suffix_first_percent, "spm").otherwise("psm"))
    rows = rows.select("doc_id", "text", form.alias("form"), cuts(text, F.col("draw0"), F.col("draw1"), unit).alias("cut"))
    first, second, moved = F.col("cut.first"), F.col("cut.second"), F.col("form") != "plain"
    prefix = F.substring(text, F.lit(1), first.cast("int"))
    middle = F.substring(text, (first + 1).cast("int"), (second - first).cast("int"))
    suffix = F.substring(text, (second + 1).cast("int"), F.length(text))
    p, s, m = map(F.lit, marks)
    output = (F.when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle))
              .when(F.col("form") == "spm", F.concat(s, suffix, p, prefix, m, middle)).otherwise(text))
    return rows.select("doc_id", F.col("cut.units").alias("units"), "form", F.when(moved, first).alias("prefix_chars"),
                       F.when(moved, second - first).alias("middle_chars"), output.alias("output"))


def infilled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How every document is rearranged, with digests of the output and of the text restored from it."""
    rows = infill_documents(read_table(spark, tables, "documents").select("doc_id", "text"))
    return rows.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
