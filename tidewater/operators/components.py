"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b: numbers or text) that is not its component's least.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to its least neighbour.  Components end as stars around their least node after
    a number of rounds that grows with the logarithm of their size.  Minima are combined before
    shuffling, no node's neighbours meet in one task, and every round is written to the shared folder.
    """
    spark = edges.sparkSession

    def written(df: DataFrame) -> DataFrame:
        path = scratch_path(spark, "stars")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def mark(df: DataFrame):
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())

    stars = written(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                    .where("node <> root").distinct())
    before = mark(stars)
    while before[0]:
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = (both.join(least, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node").where("root <> least")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).union(least).distinct())
        stars = written(small)
        after = mark(stars)
        if after == before:
            break
        before = after
    return stars
