"""Reports on the current products: filter lists of the shop and stock at each month's end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.utc import utc_text
from ..session import read_table
from ..sources.feed import FLAT_FIELDS
from ..sources.metadata import declared_attributes
from .catalog import declared_attribute_map
from .products import FEED, META, PRODUCT_KEY, VERSION, current, entries


def category_filter_values(spark: SparkSession, tables: str) -> DataFrame:
    """Per category and declared attribute, each value of the current products with their number and
    price range."""
    rows = current(entries(spark, tables, FLAT_FIELDS, distinct_documents=False).where("isCategoryValid"))
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value"))
                                 for c in FLAT_FIELDS])).alias("_cell")
    cells = rows.select("category", F.col("price").alias("_price"), values).select("category", "_cell.*", "_price")
    counted = cells.where("value is not null").groupBy("category", "attribute", "value").agg(
        F.count(F.lit(1)).alias("products"), F.min("_price").alias("min_price"), F.max("_price").alias("max_price"))
    declared = F.broadcast(declared_attributes(read_table(spark, tables, META)))  # from one metadata document
    return counted.join(declared, ["category", "attribute"]).select(
        "category", "attribute", "value", "products", "min_price", "max_price")


def category_month_end_stock(spark: SparkSession, tables: str) -> DataFrame:
    """Products, units and stock value of every category as its table stood at each month's end.

    A product counts from the month in which an entry first makes it current.  Later months add only the
    change that a newer entry makes, so the work follows the entries, not products times months."""
    feed = read_table(spark, tables, FEED)
    declared = sorted(declared_attribute_map(read_table(spark, tables, META)))
    month = F.to_date(F.concat(utc_text(F.col("landed_at"), "yyyy-MM"), F.lit("-01")))
    held = F.struct(VERSION, "landed_at", "doc_id", "pos", F.lit(1).cast("long").alias("products"),
                    F.coalesce("inStock", F.lit(0)).cast("long").alias("units"),
                    (F.coalesce("price", F.lit(0)) * F.coalesce("inStock", F.lit(0))).cast("long").alias("stock_value"))
    valid = entries(spark, tables, (*PRODUCT_KEY, VERSION, "isCategoryValid", "price", "inStock"), distinct_documents=False)
    newest = (valid.where("isCategoryValid").where(F.col("category").isin(declared))
              .groupBy(*PRODUCT_KEY, month.alias("month")).agg(F.max(held).alias("held")))
    by_product = Window.partitionBy(*PRODUCT_KEY).orderBy("month")  # a row per product and month
    now = F.max("held").over(by_product.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    states = newest.select(*PRODUCT_KEY, "month", now.alias("now"))
    states = states.withColumn("before", F.lag("now").over(by_product))
    measures = ("products", "units", "stock_value")
    change = lambda m: F.sum(F.col(f"now.{m}") - F.coalesce(F.col(f"before.{m}"), F.lit(0))).alias(m)
    changes = states.groupBy("category", "month").agg(*[change(m) for m in measures])
    months = feed.agg(F.min(month).alias("first"), F.max(month).alias("last")).select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    grid = months.select("month", F.explode(F.array(*[F.lit(c) for c in declared]).cast("array<string>")).alias("category"))
    so_far = Window.partitionBy("category").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = grid.join(changes, ["month", "category"], "left").select(
        "month", "category", *[F.coalesce(F.sum(m).over(so_far), F.lit(0)).cast("long").alias(m) for m in measures])
    return totals.where("products > 0")
