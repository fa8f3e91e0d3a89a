"""A learned guess of the category that a product belongs in, made without the category it is filed in.

The model is a short list of clues, best first: the letters that the product's id begins with, then the
last word of its title, which names the kind of product.  Each clue's values point to the category in which
most of their training entries are; entries without a known clue get the most common category.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path

MIN_SUPPORT = 3
CLUES = {"id": F.nullif(F.regexp_extract("id", "^[A-Za-z]+", 0), F.lit("")),
         "title": F.nullif(F.lower(F.regexp_extract("title", r"(\w+)\W*$", 1)), F.lit(""))}


def learn_filing(entries: DataFrame) -> DataFrame:
    """(clue, value, suggested) from entries (id, title, category) known to be filed right.  The row without
    a clue holds the most common category."""
    spark = entries.sparkSession
    clues = F.explode(F.array(F.struct(F.lit("").alias("clue"), F.lit("").alias("value")), *[
        F.struct(F.lit(name).alias("clue"), value.alias("value")) for name, value in CLUES.items()]))
    counts = (entries.select("category", clues.alias("_clue")).select("_clue.*", "category").where("value is not null")
              .groupBy("clue", "value", "category").agg(F.count(F.lit(1)).alias("n")))
    best = counts.groupBy("clue", "value").agg(F.sum("n").alias("n"), F.max_by("category", F.struct("n", "category")).alias("suggested"))
    path = scratch_path(spark, "filing")
    best.where((F.col("n") >= MIN_SUPPORT) | (F.col("clue") == "")).drop("n").write.parquet(path)
    # Its size is then known, and only a small model is sent to every task.
    return spark.read.schema("clue string, value string, suggested string").parquet(path)


def suggest_category(entries: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``suggested`` to entries (id, title); never null once the model has seen an entry."""
    common = model.where("clue = ''").first()
    found = entries
    for name, value in CLUES.items():
        known = model.where(F.col("clue") == name).select(F.col("value").alias(f"_{name}"), F.col("suggested").alias(f"_by_{name}"))
        found = found.withColumn(f"_{name}", value).join(known, f"_{name}", "left")
    guesses = [F.col(f"_by_{name}") for name in CLUES]
    return found.withColumn("suggested", reduce(F.coalesce, [*guesses, F.lit(common["suggested"] if common else "")])).drop(
        *[f"_{name}" for name in CLUES], *[f"_by_{name}" for name in CLUES])
