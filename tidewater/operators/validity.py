"""A small learned model of the upstream category-validity flag.

The flag is mostly a function of whether an entry's category agrees with the
product family encoded in its id prefix (``bt`` for one family, ``mb`` for
another, ...).  The model learns, from labelled training entries only:

* the dominant category of each id prefix,
* the validity rate of each (prefix, category) pair, and
* the validity rate of each coarse cell (category matches the prefix's dominant
  category?, category null?),

and predicts with the most specific cell that has enough support, backing off to
coarser cells and finally the overall majority.  Training and scoring are
aggregations and equi-joins on small lookup tables, so they scale with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

MIN_SUPPORT = 5


def _features(df: DataFrame) -> DataFrame:
    return df.withColumn("_prefix", F.coalesce(F.regexp_extract(F.col("id"), r"^[A-Za-z]+", 0), F.lit("")))


def train_validity_model(labelled: DataFrame) -> dict[str, DataFrame]:
    """Fit the lookup tables from entries with a non-null ``isCategoryValid``.  All follow from the
    counts per (prefix, category), which are kept so that the entries are read once."""
    ensure_checkpoint_dir(labelled.sparkSession)
    pairs = (_features(labelled).groupBy("_prefix", "category")
             .agg(F.count(F.lit(1)).alias("_n"), F.count_if("isCategoryValid").alias("_valid")).checkpoint())
    w = Window.partitionBy("_prefix").orderBy(F.desc("_n"), F.asc_nulls_last("category"))
    dominant = (pairs.where(F.col("category").isNotNull())
                .withColumn("_r", F.row_number().over(w)).where("_r = 1")
                .select("_prefix", F.col("category").alias("_dominant")))
    rate = F.sum("_valid") / F.sum("_n")
    coarse = _cells(pairs, dominant).groupBy("_match", "_null").agg(F.sum("_n").alias("_cn"), rate.alias("_crate"))
    return {"pairs": pairs.withColumn("_rate", F.col("_valid") / F.col("_n")), "dominant": dominant,
            "coarse": coarse, "overall": pairs.agg(rate.alias("_orate"))}


def _cells(f: DataFrame, dominant: DataFrame) -> DataFrame:
    j = f.join(dominant, "_prefix", "left")
    return j.withColumn("_match", F.coalesce(F.col("category") == F.col("_dominant"), F.lit(False))) \
            .withColumn("_null", F.col("category").isNull())


def predict_validity(df: DataFrame, model: dict[str, DataFrame], column: str = "predicted") -> DataFrame:
    """Add a never-null boolean prediction ``column`` to entries."""
    f = _cells(_features(df), model["dominant"])
    pairs = model["pairs"].select(F.col("_prefix").alias("_pp"), F.col("category").alias("_pc"), "_n", "_rate")
    f = f.join(pairs, (f["_prefix"] == pairs["_pp"]) & f["category"].eqNullSafe(pairs["_pc"]), "left")
    f = f.join(model["coarse"], ["_match", "_null"], "left")
    overall = model["overall"].first()["_orate"]
    rate = (F.when(F.col("_n") >= MIN_SUPPORT, F.col("_rate"))
            .when(F.col("_cn") >= MIN_SUPPORT, F.col("_crate"))
            .otherwise(F.lit(overall if overall is not None else 1.0)))
    helper = ["_prefix", "_dominant", "_match", "_null", "_pp", "_pc", "_n", "_rate", "_cn", "_crate"]
    return f.withColumn(column, rate >= F.lit(0.5)).drop(*helper)


def fill_validity(df: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    """Entries with a null ``isCategoryValid`` filled by the model's prediction; adds ``predicted``
    and ``was_filled``."""
    scored = predict_validity(df, model).withColumn("was_filled", F.col("isCategoryValid").isNull())
    return scored.withColumn("isCategoryValid", F.coalesce("isCategoryValid", "predicted"))
