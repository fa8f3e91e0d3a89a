"""Joins of rows with facts about their keys, safe for keys that hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most keys that are broadcast.  Any other key holds less than a thousandth of the rows.
HOT_KEYS = 1000
#: Join partitions that the rows of one hot key are spread over.
SPREAD = 1024


def join_facts(rows: DataFrame, facts: DataFrame, keys: Sequence[str], rows_per_key: str) -> DataFrame:
    """Add the columns of ``facts`` to the rows whose key it holds; null key parts equal each other.

    ``facts`` has one row per key, with the number of rows of that key in column ``rows_per_key``.  The
    facts of the most frequent keys are broadcast, and their rows are dealt evenly over the join's
    tasks; the other keys meet their facts in a shuffle.  No task gets all rows of a hot key, and
    ``rows`` is read once.
    """
    added = [c for c in facts.columns if c not in keys]
    hot = facts.orderBy(F.col(rows_per_key).desc()).limit(HOT_KEYS)
    hot = hot.select(*[F.col(k).alias(f"_hot_{k}") for k in keys], F.struct(*added).alias("_hot"))
    # Always 0, but no literal: the optimizer would take that out of the join's keys.
    zero = F.least(F.col(rows_per_key), F.lit(0)).cast("int")
    rest = facts.select(*[F.col(k).alias(f"_rest_{k}") for k in keys], F.struct(*added).alias("_rest"),
                        zero.alias("_rest_share"))

    def same(prefix: str) -> Column:
        return reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"{prefix}{k}")) for k in keys])

    share = F.when(F.col("_hot").isNull(), 0).otherwise(
        1 + F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD)).cast("int"))
    marked = rows.join(F.broadcast(hot), same("_hot_"), "left").withColumn("_share", share)
    joined = marked.join(rest, same("_rest_") & (F.col("_share") == F.col("_rest_share")), "left")
    fact = F.coalesce("_hot", "_rest")
    return (joined.withColumn("_fact", fact).where(F.col("_fact").isNotNull())
            .select(*rows.columns, *[F.col("_fact")[c].alias(c) for c in added]))
