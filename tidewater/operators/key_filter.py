"""A Bloom filter of a batch's keys, which thins a large table before it is shuffled.

The filter is a bit map with one hash function, kept as a table of 64-bit words: at most a million
rows, whatever the batch holds, so it can always be broadcast.  A key of the batch always passes.
Other keys pass with a chance of about (keys in the batch) / 64 million, so an exact join has to follow;
a batch of many more keys than that makes the filter useless, not wrong.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20


def _place(keys: Sequence[str]) -> tuple[Column, Column]:
    """Word and bit of a key."""
    hashed = F.xxhash64(*keys)
    return F.pmod(hashed, F.lit(WORDS)), F.shiftrightunsigned(hashed, 58).cast("int")


def _apply(rows: DataFrame, batch: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    word, bit = _place(keys)
    one = F.expr("shiftleft(1L, _bit)")
    words = (batch.dropna(subset=list(keys)).select(word.alias("_word"), bit.alias("_bit"))
             .groupBy("_word").agg(F.bit_or(one).alias("_bits")))
    return rows.join(F.broadcast(words), (word == F.col("_word")) & (F.getbit(F.col("_bits"), bit) == 1), how)


def maybe_in(rows: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All rows whose key is in ``batch``, and a few others.  Both sides need equal key types."""
    return _apply(rows, batch, keys, "left_semi")


def surely_not_in(rows: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that ``maybe_in`` leaves out."""
    return _apply(rows, batch, keys, "left_anti")
