"""Product-feed jobs: unnest, newest versions, upserts and change review.

Entries are the non-null elements of landed product documents.  The product key is
(category, id); the version is the ``ProcessedTimestamp`` text (its text order is
time order, null oldest); equal versions go to the later landed entry
(landed_at, then doc_id, then array position).  For change review the feed is
split at a landing cut-off into a stored side (already loaded) and an incoming
side (the next batch).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.utc import parse_utc
from ..operators import cdc
from ..operators.ordering import number_rows
from ..session import read_table
from ..sources.feed import ALL_FIELDS, FLAT_FIELDS, feed_entries
from ..sources.metadata import declared_categories

FEED = "product_feed"
META = "category_meta"
VERSION = "ProcessedTimestamp"
PRODUCT_KEY = ("category", "id")
LANDING_ORDER = ("landed_at", "doc_id", "pos")
# Documents landed before this instant form the stored side; the rest are incoming.
STORED_BEFORE = datetime(2024, 4, 1, tzinfo=timezone.utc)


def newest() -> list:
    """Newest-first order of product entries: version, then the later landed entry."""
    return cdc.newest_first(VERSION, LANDING_ORDER)


def entries(spark: SparkSession, tables_dir: str, fields=ALL_FIELDS, distinct_documents: bool = True) -> DataFrame:
    """Product entries of the stored feed (see ``sources.feed.feed_entries``)."""
    return feed_entries(read_table(spark, tables_dir, FEED), fields, distinct_documents)


def split_sides(df: DataFrame, cutoff: datetime = STORED_BEFORE) -> tuple[DataFrame, DataFrame]:
    """(stored, incoming): entries of documents landed before / at-or-after ``cutoff``."""
    before = F.col("landed_at") < F.lit(cutoff)
    return df.where(before), df.where(~before)


def current(df: DataFrame) -> DataFrame:
    """Newest entry per product key (null key parts form one group)."""
    return cdc.latest_per_key(df, PRODUCT_KEY, newest())


def feed_products(spark: SparkSession, tables: str) -> DataFrame:
    """Every product entry with all of its fields, one row per (doc_id, pos)."""
    return entries(spark, tables).select("doc_id", "landed_at", "pos", *ALL_FIELDS)


def latest_product_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Exactly one newest entry per (category, id) over the whole feed, valid or not."""
    # Copies of a document tie on every sort column and are identical, so the
    # document de-duplication shuffle is unnecessary here.
    e = entries(spark, tables, (*FLAT_FIELDS,), distinct_documents=False)
    return current(e).select(*FLAT_FIELDS, "doc_id", "pos")


def latest_product_with_ties(spark: SparkSession, tables: str) -> DataFrame:
    """Every entry at its id's greatest version across categories, ties all kept."""
    cols = ("id", "category", VERSION, "price", "inStock", "isCategoryValid")
    e = entries(spark, tables, cols)
    return cdc.latest_with_ties(e, ["id"], VERSION).select("doc_id", "pos", *cols)


def product_max_version(spark: SparkSession, tables: str) -> DataFrame:
    """Greatest version per product id (one row for a null id)."""
    e = entries(spark, tables, ("id", VERSION), distinct_documents=False)
    return cdc.max_version_per_key(e, ["id"], VERSION, "latest_timestamp")


def feed_high_water_mark(spark: SparkSession, tables: str) -> DataFrame:
    """The feed's greatest version and greatest landing time, in one aggregation pass."""
    from ..sources.feed import parse_products, product_struct
    feed = read_table(spark, tables, FEED)
    products = parse_products(F.col("body"), product_struct([VERSION]))
    doc_max = F.array_max(F.transform(products, lambda p: p[VERSION]))
    return feed.agg(F.max(doc_max).alias("high_water_mark"), F.max("landed_at").alias("max_landed_at"))


def flag_latest_product_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Every entry, flagged ``latest`` when it carries its key's greatest version."""
    e = entries(spark, tables, ("category", "id", VERSION))
    flagged = cdc.flag_latest(e, PRODUCT_KEY, VERSION, "latest")
    return flagged.select("doc_id", "pos", "category", "id", VERSION, "latest")


def product_versions_ordered(spark: SparkSession, tables: str) -> DataFrame:
    """All entries sorted by id (nulls first), newest version first, numbered by ``seq``."""
    e = entries(spark, tables, ("id", VERSION, "category", "price"))
    order = [F.col("id").asc_nulls_first(), *newest()]
    return number_rows(e, order, "seq").select("seq", "id", VERSION, "doc_id", "pos", "category", "price")


def product_upsert_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the incoming side into the stored current-state table; newer version wins,
    incoming wins ties, untouched keys stay."""
    e = entries(spark, tables, FLAT_FIELDS, distinct_documents=False)
    stored, incoming = split_sides(e)
    merged = cdc.upsert_latest(current(stored), incoming, PRODUCT_KEY, VERSION, LANDING_ORDER)
    return merged.select(*FLAT_FIELDS)


def product_upsert_replace(spark: SparkSession, tables: str) -> DataFrame:
    """Every incoming entry replaces the stored row with the same key, whatever its age."""
    e = entries(spark, tables, FLAT_FIELDS)
    stored, incoming = split_sides(e)
    replaced = cdc.upsert_replace(current(stored), incoming, PRODUCT_KEY)
    return replaced.select(*FLAT_FIELDS, "doc_id", "pos")


def new_product_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Incoming entries whose (category, id) is not stored; null key parts always new."""
    e = entries(spark, tables, ("category", "id", VERSION))
    stored, incoming = split_sides(e)
    return cdc.new_keys(incoming, stored, PRODUCT_KEY).select("doc_id", "pos", "category", "id", VERSION)


def product_outer_align(spark: SparkSession, tables: str) -> DataFrame:
    """Stored and incoming newest versions side by side per key, for change review."""
    e = entries(spark, tables, ("category", "id", VERSION, "price"), distinct_documents=False)
    stored, incoming = split_sides(e)
    aligned = cdc.outer_align(current(stored), current(incoming), PRODUCT_KEY)
    return aligned.select("category", "id", "side",
                          F.col(f"stored.{VERSION}").alias("stored_version"),
                          F.col(f"incoming.{VERSION}").alias("incoming_version"),
                          F.col("stored.price").alias("stored_price"),
                          F.col("incoming.price").alias("incoming_price"))


def stale_product_updates(spark: SparkSession, tables: str) -> DataFrame:
    """Incoming entries older than the stored current version of the same key."""
    e = entries(spark, tables, ("category", "id", VERSION))
    stored, incoming = split_sides(e)
    now = current(stored).select(*[F.col(k).alias(f"_s_{k}") for k in PRODUCT_KEY],
                                 F.col(VERSION).alias("stored_version"))
    cond = (incoming["category"] == now["_s_category"]) & (incoming["id"] == now["_s_id"])
    joined = incoming.join(now, cond, "inner")
    older = (F.col(VERSION) < F.col("stored_version")) | (
        F.col(VERSION).isNull() & F.col("stored_version").isNotNull())
    return joined.where(older).select("doc_id", "pos", "category", "id",
                                      F.col(VERSION).alias("incoming_version"), "stored_version")


def category_snapshot_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Per category of the incoming batch: new keys and newer/equal/older matched versions."""
    e = entries(spark, tables, ("category", "id", VERSION), distinct_documents=False)
    stored, incoming = split_sides(e)
    s = current(stored).select(*[F.col(k).alias(f"_s_{k}") for k in PRODUCT_KEY], F.col(VERSION).alias("_sv"))
    i = current(incoming)
    cond = (i["category"] == s["_s_category"]) & (i["id"] == s["_s_id"])
    j = i.join(s, cond, "left")
    matched = F.col("_s_id").isNotNull()
    iv, sv = F.col(VERSION), F.col("_sv")
    newer = matched & ((iv > sv) | (iv.isNotNull() & sv.isNull()))
    equal = matched & iv.eqNullSafe(sv)
    older = matched & ((iv < sv) | (iv.isNull() & sv.isNotNull()))

    def count_if(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")
    return j.groupBy("category").agg(count_if(~matched).alias("new_keys"), count_if(newer).alias("newer"),
                                     count_if(equal).alias("equal_version"), count_if(older).alias("older"))


def invalid_newest_products(spark: SparkSession, tables: str) -> DataFrame:
    """Keys whose newest entry is not valid while an older valid entry exists."""
    e = entries(spark, tables, ("category", "id", VERSION, "isCategoryValid"), distinct_documents=False)
    newest_rows = current(e).select(*PRODUCT_KEY, F.col(VERSION).alias("newest_version"),
                                    F.col("isCategoryValid").alias("newest_valid"))
    valid = current(e.where(F.col("isCategoryValid"))).select(
        *[F.col(k).alias(f"_v_{k}") for k in PRODUCT_KEY], F.col(VERSION).alias("current_valid_version"))
    cond = newest_rows["category"].eqNullSafe(valid["_v_category"]) & newest_rows["id"].eqNullSafe(valid["_v_id"])
    joined = newest_rows.join(valid, cond, "inner")
    return joined.where(~F.coalesce(F.col("newest_valid"), F.lit(False))).select(
        *PRODUCT_KEY, "newest_version", "newest_valid", "current_valid_version")


def products_in_many_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Ids filed under two or more exact category values, with those values sorted."""
    e = entries(spark, tables, ("category", "id"), distinct_documents=False)
    pairs = e.where(F.col("id").isNotNull() & F.col("category").isNotNull()).select("id", "category").distinct()
    return (pairs.groupBy("id").agg(F.sort_array(F.collect_list("category")).alias("categories"))
            .where(F.size("categories") >= 2))


def feed_distinct_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct exact category values among entries (null included) with entry counts."""
    e = entries(spark, tables, ("category",))
    return e.groupBy("category").agg(F.count(F.lit(1)).alias("entries"))


def undeclared_category_entries(spark: SparkSession, tables: str) -> DataFrame:
    """Entries whose category is null or not exactly a declared metadata category."""
    e = entries(spark, tables, ("id", "category"))
    declared = declared_categories(read_table(spark, tables, META))
    # The metadata is a single configuration document, so its category list is tiny.
    return e.join(F.broadcast(declared), "category", "left_anti").select("doc_id", "pos", "id", "category")


def late_product_entries(spark: SparkSession, tables: str) -> DataFrame:
    """Entries landed more than 24 hours after their processing time."""
    e = entries(spark, tables, ("id", VERSION))
    processed = parse_utc(F.col(VERSION))
    lag_us = F.unix_micros("landed_at") - F.unix_micros(processed)
    late = e.withColumn("_lag", lag_us).where(F.col("_lag") > F.lit(24 * 3600 * 1_000_000))
    return late.select("doc_id", "pos", "id", VERSION, "landed_at",
                       (F.col("_lag") / F.lit(3600 * 1_000_000.0)).alias("lag_hours"))


def price_periods(versions: DataFrame) -> DataFrame:
    """Unbroken runs of equal price per id, from one row per (id, version) with its price.

    One product may have a large share of all versions, so its versions are compared day by day, and
    only one row per day is carried across days: the price it ends with and the last period it starts.
    """
    day = ["id", "_day"]
    rows = versions.withColumn("_day", F.substring(VERSION, 1, 10))
    by_day, in_day = Window.partitionBy("id").orderBy("_day"), Window.partitionBy(*day).orderBy(VERSION)
    closing = rows.groupBy(*day).agg(F.max_by("price", VERSION).alias("_close"))
    opening = closing.select(*day, F.lag("_close").over(by_day).alias("_open"))
    rows = rows.join(opening, day).withColumn("_before", F.coalesce(F.lag("price").over(in_day), "_open"))
    starts = F.when(F.col("_before").isNull() | (F.col("_before") != F.col("price")), F.col(VERSION))
    rows = rows.withColumn("_start", starts)
    last_starts = rows.groupBy(*day).agg(F.max("_start").alias("_last"))
    running = by_day.rowsBetween(Window.unboundedPreceding, -1)
    carried = last_starts.select(*day, F.last("_last", ignorenulls=True).over(running).alias("_carried"))
    rows = rows.join(carried, day).withColumn("first_version", F.coalesce(
        F.last("_start", ignorenulls=True).over(in_day), "_carried"))
    return rows.groupBy("id", "first_version").agg(
        F.max(VERSION).alias("last_version"), F.min("price").alias("price"),
        F.max(F.when(F.col("_start").isNotNull(), F.col("_before"))).alias("previous_price"),
        F.count(F.lit(1)).alias("versions"))


def product_price_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each price of a product with the first and last version that had it and the price before."""
    e = entries(spark, tables, ("id", VERSION, "price"), distinct_documents=False).dropna(subset=["id", VERSION, "price"])
    versions = e.groupBy("id", VERSION).agg(F.max_by("price", F.struct(*LANDING_ORDER)).alias("price"))
    return price_periods(versions).select("id", "first_version", "last_version", "price", "previous_price", "versions")


def product_review_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Number of different reviews per product over its valid entries, and their mean rating.  Versions
    repeat their reviews, so equal ones count once; a digest stands for the text in the shuffle."""
    e = entries(spark, tables, ("id", "isCategoryValid", "reviews"), distinct_documents=False)
    reviews = (e.where("isCategoryValid").select("id", F.explode("reviews").alias("_review"))
               .where(F.col("_review").isNotNull()))
    rating = F.when(F.col("_review.rating").rlike(r"^[0-9]+\z"), F.col("_review.rating").cast("double"))
    different = reviews.select("id", F.sha2(F.to_json("_review"), 256).alias("_digest"), rating.alias("_rating")).distinct()
    return different.groupBy("id").agg(F.count(F.lit(1)).alias("reviews"), F.count("_rating").alias("rated"),
                                       F.avg("_rating").alias("avg_rating"))
