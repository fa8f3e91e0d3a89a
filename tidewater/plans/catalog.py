"""Per-category product tables: cleansing, category split, merges and layout checks.

The category metadata document declares which categories exist and which
attribute columns each category's table carries.  Cleansing keeps valid entries
of declared categories, reduces them to the newest entry per (category, id),
fills a missing ``popular`` with false and blanks attributes the category does
not declare.  Tables are written one folder per category under ``products/``
(full, escaped category names) with the review table beside them in ``ratings/``.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import cdc
from ..operators.nested import extract_child_table
from ..session import read_table, scratch_path
from ..sinks.files import (CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, EXACT_SUFFIX, restore_exact, with_exact_copy,
                           write_by_category, write_csv)
from ..sinks.versioned import VersionedTable
from ..sources.feed import (ALL_FIELDS, FLAT_FIELDS, entry_key_maps, feed_entries, product_struct,
                            stage_entries)
from ..sources.metadata import declared_attributes, declared_categories
from .products import FEED, META, PRODUCT_KEY, VERSION, current, entries, newest, split_sides

# Columns every category table may carry besides its declared attributes.
FIXED_COLUMNS = ("category", "eta", "id", "inStock", "popular", "price", "rating", "specs", "title",
                 "ProcessedTimestamp")
# Product fields that are category attributes (kept only where declared).
ATTRIBUTE_FIELDS = tuple(f for f in FLAT_FIELDS if f not in FIXED_COLUMNS and f != "isCategoryValid")
# Column order of the cleansed product rows returned across all categories.
CLEANSED_COLUMNS = ("category", "id", "ProcessedTimestamp", "title", "price", "eta", "inStock", "popular",
                    "rating", "specs", "Brand", "RAM", "Type", "Genre", "Language", "For", "DisplaySize",
                    "HasSSD")
REVIEW_COLUMNS = ("id", "content", "name", "rating", "title")
REVIEW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in REVIEW_COLUMNS])


def category_folder(root: str, category: str) -> str:
    """Folder of one category's table: the full category name, URL-escaped."""
    return f"{root.rstrip('/')}/products/{quote(category, safe='')}"


def attribute_lists(meta: DataFrame) -> DataFrame:
    """Per declared category, the array of its declared attribute names (tiny)."""
    cats = declared_categories(meta)
    attrs = declared_attributes(meta).groupBy("category").agg(F.collect_set("attribute").alias("attributes"))
    return cats.join(attrs, "category", "left").select(
        "category", F.coalesce("attributes", F.array().cast("array<string>")).alias("attributes"))


def declared_attribute_map(meta: DataFrame) -> dict[str, list[str]]:
    """Declared category -> its attribute names, read from the single metadata document
    (configuration-sized, so it is brought to the driver once per job)."""
    return {r["category"]: sorted(r["attributes"]) for r in attribute_lists(meta).collect()}


def table_column_names(attributes: dict[str, list[str]]) -> list[str]:
    """Every column that some category table may have."""
    return sorted({*FIXED_COLUMNS, *(name for names in attributes.values() for name in names)})


def cleanse_rows(entries_df: DataFrame, attributes: dict[str, list[str]],
                 attribute_columns: Sequence[str] = ATTRIBUTE_FIELDS) -> DataFrame:
    """The row-wise part of cleansing: entries with ``isCategoryValid`` true (false and
    null dropped) whose category is declared exactly, ``popular`` null made false, and
    each attribute kept only where the entry's category declares it.  ``attributes``
    maps each declared category to its attribute names (see ``declared_attribute_map``)
    and is applied as a literal map, so no join is needed."""
    pairs = []
    for cat, names in attributes.items():
        pairs += [F.lit(cat), F.array(*[F.lit(n) for n in names]).cast("array<string>")]
    declared = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,array<string>>")
    tagged = entries_df.where(F.col("isCategoryValid")).withColumn(
        "_attributes", F.try_element_at(declared, F.col("category")))
    out = []
    for c in entries_df.columns:
        if c == "popular":
            out.append(F.coalesce(F.col(c), F.lit(False)).alias(c))
        elif c in attribute_columns:
            out.append(F.when(F.array_contains("_attributes", c), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return tagged.where(F.col("_attributes").isNotNull()).select(*out)


def cleanse(entries_df: DataFrame, attributes: dict[str, list[str]],
            attribute_columns: Sequence[str] = ATTRIBUTE_FIELDS) -> DataFrame:
    """Current valid entry per (category, id) of each declared category: ``cleanse_rows``
    then the newest entry per key (version, then later landed).  Validity is applied
    before de-duplication, so an invalid newest version leaves the older valid one
    current."""
    return cdc.latest_per_key(cleanse_rows(entries_df, attributes, attribute_columns), PRODUCT_KEY, newest())


def feed_keys(feed: DataFrame) -> DataFrame:
    """Distinct entry keys (exact case) that occur in at least one entry of the feed."""
    maps = entry_key_maps(feed, distinct_documents=False)
    return maps.select(F.explode(F.map_keys("fields")).alias("column_name")).distinct()


def key_frame(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Names of entry keys as ``table_columns`` takes them."""
    return spark.createDataFrame([(n,) for n in names], "column_name string")


def table_columns(keys: DataFrame, meta: DataFrame) -> DataFrame:
    """Per declared category: its table's columns - declared attributes plus the fixed
    columns that occur as a key in some entry (``keys``, from ``feed_keys``) - with their
    1-based code-point rank."""
    from pyspark.sql import Window
    allowed = (declared_categories(meta)
               .select("category", F.explode(F.array(*[F.lit(c) for c in FIXED_COLUMNS])).alias("column_name"))
               .unionByName(declared_attributes(meta).withColumnRenamed("attribute", "column_name"))
               .distinct())
    present = allowed.join(keys, "column_name", "inner")
    w = Window.partitionBy("category").orderBy("column_name")
    return present.select("category", "column_name", F.row_number().over(w).cast("int").alias("ordinal"))


def ratings(entries_df: DataFrame) -> DataFrame:
    """Review table: one row per review of every given entry; an entry without reviews
    gives one row of nulls."""
    return extract_child_table(entries_df, ["id"], "reviews").select(*REVIEW_COLUMNS)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REVIEW_SCHEMA).options(**CSV_READ_OPTIONS).csv(path).select(*REVIEW_COLUMNS)


def write_batch_ratings(e: DataFrame, store: str) -> None:
    """Ratings of entries that carry a ``batch``, each batch in a folder of its own: writing a
    batch again replaces its rows."""
    rows = e.select("id", "batch", F.inline_outer("reviews")).select(*REVIEW_COLUMNS, "batch")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
     .options(**CSV_WRITE_OPTIONS).csv(f"{store.rstrip('/')}/ratings"))


def read_category_tables(spark: SparkSession, root: str, categories: Sequence[str]) -> DataFrame:
    """Union of the per-category tables, by column name."""
    frames = []
    for cat in categories:
        table = VersionedTable(spark, category_folder(root, cat))
        if table.exists():
            frames.append(read_current(table, PRODUCT_KEY, VERSION))
    out = cdc.union_batches(*frames)
    missing = [c for c in CLEANSED_COLUMNS if c not in out.columns]
    types = {f: t for f, t in zip(FLAT_FIELDS, product_struct(FLAT_FIELDS).fields)}
    for c in missing:
        out = out.withColumn(c, F.lit(None).cast(types[c].dataType))
    return out.select(*CLEANSED_COLUMNS)


def product_cleansing_job(spark: SparkSession, feed: DataFrame, meta: DataFrame, output: str) -> list[str]:
    """Cleansing job: write the ratings of all valid entries as CSV, then create or upsert
    one table per declared category.  Returns the declared categories.

    Every body is parsed once; both outputs are then written at the same time."""
    attributes = declared_attribute_map(meta)
    found, seen = stage_entries(feed, table_column_names(attributes))
    cleansed = cleanse(found.select(*FLAT_FIELDS, "landed_at", "doc_id", "pos"), attributes)
    _, categories = run_concurrently(
        lambda: write_csv(ratings(found.where("isCategoryValid")), f"{output.rstrip('/')}/ratings"),
        lambda: publish_category_tables(cleansed, key_frame(spark, seen), meta, output))
    return categories


# Parts a category table may hold before a load compacts them into one.
MAX_PARTS = 16


def publish_category_tables(current_rows: DataFrame, keys: DataFrame, meta: DataFrame, output: str,
                            parallel_writes: int = 4) -> list[str]:
    """Write current cleansed rows into one table per declared category under
    ``output/products/``, each holding only its declared attributes plus the fixed
    columns among ``keys``, those seen in entries, upserting into tables that
    exist.  Returns the declared categories.

    The rows are computed once and staged in a folder per category, so each table reads its own."""
    from concurrent.futures import ThreadPoolExecutor
    spark = current_rows.sparkSession
    categories = [r["category"] for r in declared_categories(meta).collect()]
    if not categories:
        return []
    folder = scratch_path(spark, "cleansed")
    place = F.array_position(F.array(*[F.lit(c) for c in categories]), F.col("category")).cast("int")
    staged = current_rows.withColumn("_table", place)
    _, layout = run_concurrently(lambda: staged.write.partitionBy("_table").parquet(folder),
                                 lambda: table_columns(keys, meta).collect())   # metadata-sized
    staged = spark.read.schema(staged.schema).parquet(folder)

    def load(place: int, cat: str) -> None:
        cols = [r["column_name"] for r in sorted((r for r in layout if r["category"] == cat),
                                                 key=lambda r: r["ordinal"])]
        rows = staged.where(F.col("_table") == place).select(*(cols or ["category", "id"]))
        create_or_upsert(rows, category_folder(output, cat), PRODUCT_KEY, VERSION)

    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        for done in [pool.submit(load, i, cat) for i, cat in enumerate(categories, start=1)]:
            done.result()
    return categories


def create_or_upsert(incoming: DataFrame, path: str, keys: Sequence[str], version: str, batch=None,
                     max_parts: int = MAX_PARTS) -> None:
    """Create the table at ``path`` on the first load, otherwise upsert: per key the newer
    version wins and a later load wins ties (whole rows, nulls included).

    A load adds its rows as a new part, which costs what the load holds; readers
    (``read_current``) apply the rule across parts in commit order, and once
    ``max_parts`` parts accumulate the load compacts them into one.  A batch id already
    applied is skipped."""
    table = VersionedTable(incoming.sparkSession, path)
    if batch is not None and table.applied(batch):
        return
    parts = table.info()["parts"]
    if not parts:
        table.commit(incoming, batch=batch)
    elif len(parts) < max_parts:
        table.append(incoming, batch=batch)
    else:
        merged = cdc.upsert_latest(read_current(table, keys, version), incoming, keys, version)
        table.commit(merged, batch=batch)


def read_current(table: VersionedTable, keys: Sequence[str], version: str) -> DataFrame:
    """Current rows of an upserted table: per key, the newest version, later parts winning ties."""
    rows = table.read_ordered("_part")
    order = [F.col(version).desc_nulls_last(), F.col("_part").desc()]
    return cdc.latest_per_key(rows, keys, order).drop("_part")


def product_cleansing(spark: SparkSession, tables: str) -> DataFrame:
    """Current valid version of every product in each declared category, one table per
    category; returns the union of the written tables."""
    out = scratch_path(spark, "cleansing")
    feed, meta = read_table(spark, tables, FEED), read_table(spark, tables, META)
    categories = product_cleansing_job(spark, feed, meta, out)
    return read_category_tables(spark, out, categories)


def product_cleansing_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Review table of all valid entries as written by the cleansing job (CSV read back)."""
    out = scratch_path(spark, "cleansing-ratings")
    e = entries(spark, tables, ("id", "isCategoryValid", "reviews"))
    write_csv(ratings(e.where(F.col("isCategoryValid"))), f"{out}/ratings")
    return read_ratings(spark, f"{out}/ratings")


def current_product_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews of the current cleansed version of each product only."""
    e = entries(spark, tables, (*FLAT_FIELDS, "reviews"), distinct_documents=False)
    chosen = cleanse(e, declared_attribute_map(read_table(spark, tables, META)))
    return chosen.select("category", "id", F.inline("reviews")).select(
        "category", "id", "content", "name", "rating", "title")


def category_table_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Column layout of each per-category table."""
    return table_columns(feed_keys(read_table(spark, tables, FEED)), read_table(spark, tables, META))


def metadata_attribute_check(spark: SparkSession, tables: str) -> DataFrame:
    """Each declared (category, attribute): present in that category's entries, or only
    under another letter case."""
    feed, meta = read_table(spark, tables, FEED), read_table(spark, tables, META)
    maps = entry_key_maps(feed, distinct_documents=False)
    kv = maps.select(F.col("fields")["category"].alias("category"), F.explode("fields").alias("key", "value"))
    stats = kv.groupBy("category", "key").agg(F.max(F.col("value").isNotNull()).alias("has_value"))
    attrs = declared_attributes(meta)
    joined = attrs.join(stats, "category", "left")
    exact = F.col("key") == F.col("attribute")
    variant = (F.lower("key") == F.lower("attribute")) & ~exact
    agg = joined.groupBy("category", "attribute").agg(
        F.coalesce(F.max(F.when(exact, F.col("has_value"))), F.lit(False)).alias("present"),
        F.min(F.when(variant, F.col("key"))).alias("_variant"))
    return agg.select("category", "attribute", "present",
                      F.when(~F.col("present"), F.col("_variant")).alias("case_variant"))


def run_concurrently(*jobs):
    """Run independent Spark actions from a small thread pool so they share the cluster;
    returns their results in order and re-raises the first failure."""
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]


def category_split_job(feed: DataFrame, output: str) -> None:
    """Category split: the ratings of every entry as CSV, and every entry (no validity
    filter, no de-duplication) as JSON lines per exact category value, replacing only
    the categories present in this run; null categories keep their own folder.  Every
    body is parsed once."""
    found, _ = stage_entries(feed)
    run_concurrently(
        lambda: write_csv(ratings(found), f"{output.rstrip('/')}/ratings"),
        lambda: write_by_category(found.select(*FLAT_FIELDS), f"{output.rstrip('/')}/categories"))


def flat_schema() -> T.StructType:
    return product_struct(FLAT_FIELDS)


def read_categories(spark: SparkSession, root: str) -> DataFrame:
    """Per-category JSON output read back with the product schema, exact category values."""
    schema = T.StructType([*flat_schema().fields, T.StructField(f"category{EXACT_SUFFIX}", T.StringType())])
    return restore_exact(spark.read.schema(schema).json(root), "category").select(*FLAT_FIELDS)


def category_split(spark: SparkSession, tables: str) -> DataFrame:
    """Every product entry split into per-category JSON outputs; returns them read back."""
    out = scratch_path(spark, "category-split")
    category_split_job(read_table(spark, tables, FEED), out)
    return read_categories(spark, f"{out}/categories")


def category_split_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Review table of every entry, valid or not (CSV read back)."""
    out = scratch_path(spark, "split-ratings")
    e = entries(spark, tables, ("id", "reviews"))
    write_csv(ratings(e), f"{out}/ratings")
    return read_ratings(spark, f"{out}/ratings")


def category_partition_overwrite(spark: SparkSession, tables: str) -> DataFrame:
    """A category store built from the stored side, refreshed with the incoming side:
    categories in the run are replaced, all others stay."""
    out = f"{scratch_path(spark, 'category-store')}/categories"
    stored, incoming = split_sides(entries(spark, tables, FLAT_FIELDS))
    write_by_category(stored.select(*FLAT_FIELDS), out)
    write_by_category(incoming.select(*FLAT_FIELDS), out)
    return read_categories(spark, out)


def cdc_merge_job(spark: SparkSession, incoming_entries: DataFrame, store: str, batch=None,
                  max_parts: int = MAX_PARTS) -> None:
    """Merge a batch of entries into the category store: write its ratings as CSV, in a folder
    of the batch that a retry replaces, and add its newest row per (category, id) to the store, JSON partitioned by category.

    Readers (``read_cdc_store``) keep, per key, the whole row of the newest version, a
    later load winning ties; a key with a null part never matches across loads, so each
    load's such rows stay.  Every row carries its load number, so this holds across
    parts and after compaction (every ``max_parts`` loads).  A missing store is empty; a
    failed write leaves the previous store readable; a batch id already applied is
    skipped.  The store is committed last, so a batch counts as applied only once all of its
    rows are written.  Both outputs read the entries, which should therefore be stored ones."""
    table = VersionedTable(spark, f"{store.rstrip('/')}/products", fmt="json")
    if batch is not None and table.applied(batch):
        return
    info = table.info()
    load = len(info["batches"]) + 1
    write_batch_ratings(incoming_entries.withColumn("batch", F.lit(str(load if batch is None else batch))), store)
    fresh = current(incoming_entries.select(*FLAT_FIELDS, "landed_at", "doc_id", "pos")).withColumn("load_seq", F.lit(load))
    parts = info["parts"]
    if parts and len(parts) < max_parts:
        table.append(with_exact_copy(fresh, "category"), batch=batch, partition_by=("category",))
        return
    rows = merge_loads(cdc.union_batches(read_store_rows(table), fresh)) if parts else fresh
    table.commit(with_exact_copy(rows, "category"), batch=batch, partition_by=("category",))


def merge_loads(rows: DataFrame) -> DataFrame:
    """Newest row per (category, id) by version, later load winning ties; rows whose key
    has a null part are kept apart per load."""
    has_null = F.col("category").isNull() | F.col("id").isNull()
    apart = rows.withColumn("_apart", F.when(has_null, F.col("load_seq")))
    order = [F.col(VERSION).desc_nulls_last(), F.col("load_seq").desc()]
    return cdc.latest_per_key(apart, [*PRODUCT_KEY, "_apart"], order).drop("_apart")


def _store_schema() -> T.StructType:
    extra = [T.StructField("landed_at", T.TimestampType()), T.StructField("doc_id", T.LongType()),
             T.StructField("pos", T.IntegerType()), T.StructField("load_seq", T.IntegerType()),
             T.StructField(f"category{EXACT_SUFFIX}", T.StringType())]
    return T.StructType(list(flat_schema().fields) + extra)


def read_store_rows(table: VersionedTable) -> DataFrame:
    return restore_exact(table.read(schema=_store_schema()), "category")


def read_cdc_store(table: VersionedTable) -> DataFrame:
    """Current rows of the category store (parts merged)."""
    return merge_loads(read_store_rows(table))


def category_cdc_merge(spark: SparkSession, tables: str) -> DataFrame:
    """The category store after loading the stored side and then merging the incoming side."""
    store = scratch_path(spark, "cdc-store")
    stored, incoming = split_sides(stage_entries(read_table(spark, tables, FEED))[0])
    cdc_merge_job(spark, stored, store, batch="stored")
    cdc_merge_job(spark, incoming, store, batch="incoming")
    return read_cdc_store(VersionedTable(spark, f"{store}/products", fmt="json")).select(*FLAT_FIELDS)


REPLACE_FIELDS = tuple(f for f in ALL_FIELDS if f != "reviews")


def latest_of_category(df: DataFrame, category: str) -> DataFrame:
    """Entries at their id's greatest version across categories (ties kept), then those
    filed exactly under ``category``."""
    return cdc.latest_with_ties(df, ["id"], VERSION).where(F.col("category") == category)


def category_cdc_replace_job(stored: DataFrame, incoming: DataFrame, category: str,
                             key: Sequence[str] = ("id",)) -> tuple[DataFrame, DataFrame]:
    """(snapshot, new_products) for one category: the incoming latest versions replace
    stored ones whatever their age; nothing is written."""
    s, i = latest_of_category(stored, category), latest_of_category(incoming, category)
    return cdc.upsert_replace(s, i, key), cdc.new_keys(i, s, key)


def category_cdc_replace(spark: SparkSession, tables: str, category: str = "Beauty") -> DataFrame:
    """Snapshot of one category after replacing stored products with incoming latest versions."""
    stored, incoming = split_sides(entries(spark, tables, REPLACE_FIELDS))
    snapshot, _ = category_cdc_replace_job(stored, incoming, category)
    return snapshot.select(*REPLACE_FIELDS)


def category_new_products(spark: SparkSession, tables: str, category: str = "Beauty") -> DataFrame:
    """Incoming latest products of one category whose id is not stored."""
    stored, incoming = split_sides(entries(spark, tables, REPLACE_FIELDS))
    _, fresh = category_cdc_replace_job(stored, incoming, category)
    return fresh.select(*REPLACE_FIELDS)


def category_cdc_merge_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews that the category merge appends: the stored side as load 1, the incoming side as load 2."""
    store = scratch_path(spark, "cdc-ratings")
    for load, side in enumerate(split_sides(entries(spark, tables, ("id", "reviews"))), start=1):
        write_batch_ratings(side.withColumn("batch", F.lit(load)), store)
    schema = T.StructType([*REVIEW_SCHEMA.fields, T.StructField("batch", T.IntegerType())])
    rows = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(f"{store}/ratings")
    return rows.select(F.col("batch").alias("load"), *REVIEW_COLUMNS)


def product_entry_audit(spark: SparkSession, tables: str) -> DataFrame:
    """What cleansing makes of every entry: ``invalid``, ``undeclared``, ``superseded`` by a newer
    entry of its key (named beside it) or ``current``."""
    e = entries(spark, tables, ("category", "id", VERSION, "isCategoryValid"))
    # The declared categories come from one configuration document.
    declared = [r["category"] for r in declared_categories(read_table(spark, tables, META)).collect()]
    dropped = (F.when(~F.coalesce("isCategoryValid", F.lit(False)), "invalid")
               .when(~F.coalesce(F.col("category").isin(declared), F.lit(False)), "undeclared"))
    e = e.withColumn("_dropped", dropped)
    newest_entry = F.max(F.struct(VERSION, "landed_at", "doc_id", "pos"))
    winners = e.where(F.col("_dropped").isNull()).groupBy(
        F.col("category").alias("_category"), F.col("id").alias("_id")).agg(newest_entry.alias("_newest"))
    same_key = (F.col("_dropped").isNull() & (F.col("category") == F.col("_category"))
                & F.col("id").eqNullSafe(F.col("_id")))
    is_current = (F.col("doc_id") == F.col("_newest.doc_id")) & (F.col("pos") == F.col("_newest.pos"))
    outcome = F.coalesce("_dropped", F.when(is_current, "current").otherwise("superseded"))
    replaced = outcome == "superseded"
    return e.join(winners, same_key, "left").select(
        "doc_id", "pos", "category", "id", outcome.alias("outcome"),
        F.when(replaced, F.col("_newest.doc_id")).alias("current_doc_id"),
        F.when(replaced, F.col("_newest.pos")).alias("current_pos"))


def table_profile(rows: DataFrame, category: str) -> DataFrame:
    """Per column of a category table: its values, the filled ones and the different ones.  Values are
    counted first, so a frequent one shrinks before it is shuffled."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in rows.columns])).alias("_cell")
    counts = rows.select(cells).groupBy("_cell.column_name", "_cell.value").agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy("column_name").agg(
        F.sum("_n").alias("row_count"), F.sum(F.when(F.col("value").isNotNull(), F.col("_n"))).alias("filled"),
        F.count("value").alias("distinct_values")).withColumn("category", F.lit(category))


def product_cleansing_category_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Columns and contents of every table that the cleansing job writes, each read back by itself."""
    out = scratch_path(spark, "cleansing-tables")
    categories = product_cleansing_job(spark, read_table(spark, tables, FEED), read_table(spark, tables, META), out)
    stored = {c: read_current(VersionedTable(spark, category_folder(out, c)), PRODUCT_KEY, VERSION) for c in categories}
    layout = [(c, name, k, rows.schema[name].dataType.simpleString())
              for c, rows in stored.items() for k, name in enumerate(sorted(rows.columns), start=1)]
    columns = spark.createDataFrame(layout, "category string, column_name string, ordinal int, column_type string")
    if not stored:
        return columns.select("*", *[F.lit(0).cast("bigint").alias(c) for c in ("row_count", "filled", "distinct_values")])
    profile = cdc.union_batches(*[table_profile(rows, c) for c, rows in stored.items()])
    return columns.join(profile, ["category", "column_name"], "left").select(
        *columns.columns, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "filled", "distinct_values")])
