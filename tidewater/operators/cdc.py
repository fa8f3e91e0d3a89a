"""Change-data-capture operators: newest row per key, upserts, key diffs and alignment.

Versions are compared with ``desc_nulls_last`` so a null version is the oldest.  A
tie-break list of columns (compared descending) makes "newest" a total order, so
the surviving row never depends on partitioning or input order.

Skew: a single key may hold a large share of all rows.  Top-1-per-key operators
use ``row_number``/``rank`` filters, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle, so a hot key sends at most one row (or
its tied rows) per map task.  Per-key maxima use partial aggregation, and joining
them back spreads the rows of hot keys (``hot_keys``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .hot_keys import join_facts
from .key_filter import maybe_in, surely_not_in


def newest_first(version: str, tiebreak: Sequence[str] = ()) -> list[Column]:
    """Sort order "newest first": version descending with nulls last, then each
    tie-break column descending."""
    return [F.col(version).desc_nulls_last(), *[F.col(c).desc() for c in tiebreak]]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Exactly one row per key: the first row in ``order``.  Null key parts form one group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def latest_with_ties(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Every row at its key's greatest version, ties all kept.  Rows with a null key part
    or a null version are dropped first."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*keys, version]])
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return (df.where(present).withColumn("_rank", F.rank().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def max_version_per_key(df: DataFrame, keys: Sequence[str], version: str,
                        alias: str = "latest_timestamp") -> DataFrame:
    """Greatest non-null version per key (null when a key has none)."""
    return df.groupBy(*keys).agg(F.max(version).alias(alias))


def high_water_mark(df: DataFrame, column: str, alias: str = "high_water_mark") -> DataFrame:
    """One-row DataFrame holding the global maximum of ``column`` (null when empty)."""
    return df.agg(F.max(column).alias(alias))


def flag_latest(df: DataFrame, keys: Sequence[str], version: str, flag: str = "latest") -> DataFrame:
    """Add ``flag``: true when the row's version equals its key's greatest version, false
    when smaller, null when the row's version is null.  Null key parts form one group.

    The per-key maximum is a partial aggregation joined back on the key, so no task has to
    hold all rows of a hot key.
    """
    maxima = df.groupBy(*keys).agg(F.max(version).alias("_max_version"), F.count(F.lit(1)).alias("_key_rows"))
    return (join_facts(df, maxima, keys, "_key_rows").withColumn(flag, F.col(version) == F.col("_max_version"))
            .drop("_max_version", "_key_rows"))


def union_batches(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; columns missing on one side are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def upsert_latest(existing: DataFrame, incoming: DataFrame, keys: Sequence[str], version: str,
                  tiebreak: Sequence[str] = ()) -> DataFrame:
    """Latest-record-wins upsert: per key the row with the greatest version survives; on
    equal versions the incoming row wins; keys absent from ``incoming`` stay.  Whole
    rows win, nulls included.  Idempotent: upserting the same incoming rows again
    changes nothing."""
    sides = union_batches(existing.withColumn("_side", F.lit(0)), incoming.withColumn("_side", F.lit(1)))
    order = [F.col(version).desc_nulls_last(), F.col("_side").desc(), *[F.col(c).desc() for c in tiebreak]]
    return latest_per_key(sides, keys, order).drop("_side")


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct key tuples (partially aggregated before the shuffle, so hot keys shrink)."""
    return df.select(*keys).distinct()


def upsert_replace(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows replace stored rows with the same key whatever their versions; stored
    keys absent from ``incoming`` stay.  A key with a null part never matches.

    Only stored rows that may have a key of ``incoming`` are shuffled; for that, the stored
    side is read twice."""
    doubtful = maybe_in(existing, incoming, keys).join(distinct_keys(incoming, keys), list(keys), "left_anti")
    return union_batches(surely_not_in(existing, incoming, keys), doubtful.select(*existing.columns), incoming)


def new_keys(incoming: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key is not stored; a key with a null part always counts as new.
    Stored rows that cannot have a key of ``incoming`` are left out before the shuffle."""
    return incoming.join(distinct_keys(maybe_in(existing, incoming, keys), keys), list(keys), "left_anti")


def outer_align(existing: DataFrame, incoming: DataFrame, keys: Sequence[str],
                stored_alias: str = "stored", incoming_alias: str = "incoming") -> DataFrame:
    """Full outer equi-join by key: one row per key on either side, each side's row kept
    whole as a struct (null for a missing side).  Keys with a null part never match."""
    left = existing.select(*[F.col(k).alias(f"_s_{k}") for k in keys],
                           F.struct(*existing.columns).alias(stored_alias))
    right = incoming.select(*[F.col(k).alias(f"_i_{k}") for k in keys],
                            F.struct(*incoming.columns).alias(incoming_alias))
    cond = reduce(lambda a, b: a & b, [left[f"_s_{k}"] == right[f"_i_{k}"] for k in keys])
    joined = left.join(right, cond, "full_outer")
    side = (F.when(F.col(stored_alias).isNotNull() & F.col(incoming_alias).isNotNull(), F.lit("both"))
            .when(F.col(stored_alias).isNotNull(), F.lit("stored")).otherwise(F.lit("incoming")))
    return joined.select(*[F.coalesce(F.col(f"_s_{k}"), F.col(f"_i_{k}")).alias(k) for k in keys],
                         side.alias("side"), stored_alias, incoming_alias)
