"""Continuous and day-by-day loads of landed product documents.

The current-state store keeps, per (category, id), the newest valid entry together
with its landing coordinates (landed_at, doc_id, pos).  Merging is "newest wins by
(version, landed_at, doc_id, pos)", which is commutative and idempotent: the final
store equals cleansing the whole feed at once, whatever the batch boundaries,
restarts or replays.

Because the merge is order-free the store is merge-on-read: each batch commits only
its own cleansed rows as a new part (cost proportional to the batch, not to the
store), readers take the newest row per key over the committed parts, and once
``MAX_PARTS`` parts accumulate the next batch compacts them into one.  Every part is
partitioned by category, one folder per category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.utc import utc_text
from ..operators import cdc
from ..session import read_table, scratch_path
from ..sinks.versioned import VersionedTable
from ..sources.feed import FLAT_FIELDS, feed_entries, product_struct, stage_entries
from ..plans.catalog import (CLEANSED_COLUMNS, cleanse, declared_attribute_map, key_frame, publish_category_tables,
                             table_column_names, write_batch_ratings)
from ..plans.products import FEED, META, PRODUCT_KEY, newest
from .landing import ingest_available, landed_source

STORE_COLUMNS = (*FLAT_FIELDS, "landed_at", "doc_id", "pos")
# Parts a store may hold before a batch compacts them into one.
MAX_PARTS = 16


def merge_cleansed(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Newest row per (category, id) over the stored rows and a cleansed batch."""
    rows = batch if existing is None else cdc.union_batches(existing, batch)
    return cdc.latest_per_key(rows, PRODUCT_KEY, newest())


def seen_fields(table: VersionedTable, fresh: list[str]) -> dict:
    """The keys that entries have had so far, ``fresh`` included, for the commit record."""
    return {"fields": sorted({*table.info()["extra"].get("fields", []), *fresh})}


def publish_changes(spark: SparkSession, store: str, meta: DataFrame, output: str) -> None:
    """Upsert into the category tables under ``output`` what the store has got since they were last published.

    The parts of the store that the tables hold are noted beside them once all tables are written, so a
    run that stops anywhere before is made up for by the next one."""
    table, position = VersionedTable(spark, f"{store.rstrip('/')}/products"), VersionedTable(spark, f"{output.rstrip('/')}/_position")
    parts, done = table.parts(), position.info()["extra"].get("parts", [])
    fresh = [part for part in parts if part not in done]
    if not fresh:
        return
    changed = cdc.union_batches(*[spark.read.schema(store_schema()).parquet(p) for p in fresh]).select(*PRODUCT_KEY).distinct()
    current = read_store(spark, store)
    same = [current[k].eqNullSafe(changed[k]) for k in PRODUCT_KEY]
    fields = key_frame(spark, table.info()["extra"]["fields"])
    publish_category_tables(current.join(changed, same, "left_semi"), fields, meta, output)
    position.note(parts=parts)


def merge_batch(entries_df: DataFrame, attributes: dict, table: VersionedTable, batches: list,
                max_parts: int = MAX_PARTS, extra: dict | None = None) -> None:
    """Cleanse the entries of some batches and add them to the store as a new part, or compact
    all parts with them into one when the store already holds ``max_parts``."""
    cleansed = cleanse(entries_df.drop("reviews", "imgs"), attributes).select(*STORE_COLUMNS)
    parts = table.info()["parts"]
    if not parts:
        table.commit(cleansed, batches=batches, partition_by=("category",), extra=extra)
    elif len(parts) < max_parts:
        table.append(cleansed, batches=batches, partition_by=("category",), extra=extra)
    else:
        merged = merge_cleansed(table.read(schema=store_schema()), cleansed)
        table.commit(merged, batches=batches, partition_by=("category",), extra=extra)


def store_schema() -> T.StructType:
    base = list(product_struct(FLAT_FIELDS).fields)
    return T.StructType([*base, T.StructField("landed_at", T.TimestampType()),
                         T.StructField("doc_id", T.LongType()), T.StructField("pos", T.IntegerType())])


def load_feed_batch(docs: DataFrame, attributes: dict, store: str, batch_id) -> None:
    """Cleanse one batch of landed documents, each given once, and merge it into the store; write
    the batch's ratings under its own folder.  The documents are read and parsed in one action; a batch
    id already committed changes nothing further."""
    table = VersionedTable(docs.sparkSession, f"{store.rstrip('/')}/products")
    found, seen = stage_entries(docs, table_column_names(attributes), distinct_documents=False)
    if table.applied(batch_id):
        return
    write_batch_ratings(found.where("isCategoryValid").withColumn("batch", F.lit(batch_id)), store)
    merge_batch(found, attributes, table, [batch_id], extra=seen_fields(table, seen))


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The store's current rows: newest row per (category, id) over its committed parts."""
    table = VersionedTable(spark, f"{store.rstrip('/')}/products")
    parts = table.info()["parts"]
    if not parts:
        return spark.createDataFrame([], store_schema()).select(*CLEANSED_COLUMNS)
    return merge_cleansed(None, table.read(schema=store_schema())).select(*CLEANSED_COLUMNS)


def feed_stream_ingest(spark: SparkSession, landing: str, meta: DataFrame, store: str, checkpoint: str,
                       file_glob: str | None = None, archive_dir: str | None = None,
                       max_files_per_trigger: int | None = None, publish_to: str | None = None) -> DataFrame:
    """Ingest landed product-document tables under ``landing`` continuously (here: all
    that is available, then stop); each micro-batch is cleansed and merged once, and a document
    that lands again later is left out.  With
    ``publish_to`` the current rows are then written as per-category tables in the
    cleansing job's layout."""
    landing, options = landed_source(spark, landing, file_glob)
    schema = spark.read.options(**options).parquet(landing).schema
    attributes = declared_attribute_map(meta)
    ingest_available(spark, landing, schema, lambda df, bid: load_feed_batch(df, attributes, store, bid),
                     checkpoint, max_files_per_trigger=max_files_per_trigger, archive_dir=archive_dir,
                     options=options, once_by=("doc_id",))
    if publish_to:
        publish_changes(spark, store, meta, publish_to)
    return read_store(spark, store)


def product_feed_stream_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Per-category current tables after streaming in every landed product document."""
    store = scratch_path(spark, "feed-store")
    return feed_stream_ingest(spark, tables, read_table(spark, tables, META), store,
                              scratch_path(spark, "feed-stream-checkpoint"), file_glob=f"{FEED}.parquet",
                              publish_to=f"{store}/published")


def day_runs(days: list[tuple[str, int]], documents: int) -> list[list[str]]:
    """Consecutive days (with their documents) in runs of at least ``documents`` documents each."""
    runs, size = [[]], 0
    for day, count in days:
        if size >= documents:
            runs.append([])
            size = 0
        runs[-1].append(day)
        size += count
    return [run for run in runs if run]


def incremental_cleansing(feed: DataFrame, meta: DataFrame, store: str, max_parts: int = MAX_PARTS,
                          publish_to: str | None = None, documents_per_commit: int = 5_000_000) -> DataFrame:
    """Load the UTC landing days of the feed that the store does not hold as they are now.

    A day is known by its date and by which documents it has, so a day that gained documents
    is loaded again; rows merge by newest version, so that repeats nothing.  Pending days are loaded
    in order, in runs of about ``documents_per_commit`` documents, each committed as one part: a stop
    costs at most one run, and the next load goes on after the last commit.  Once ``max_parts``
    parts have accumulated, they are compacted into one.
    """
    spark = feed.sparkSession
    table = VersionedTable(spark, f"{store.rstrip('/')}/products")
    done = set(table.info()["batches"])
    dated = feed.withColumn("batch", utc_text(F.col("landed_at"), "yyyy-MM-dd"))
    content = F.sum(F.xxhash64("doc_id", "body").cast("decimal(38,0)"))
    days = [(r["batch"], r["documents"], f"{r['batch']} {r['documents']} {r['content']}") for r in  # a row per calendar day
            dated.groupBy("batch").agg(F.count("*").alias("documents"), content.alias("content")).orderBy("batch").collect()]
    names = {day: name for day, _, name in days if name not in done}
    attributes = declared_attribute_map(meta) if names else {}
    for run in day_runs([(day, count) for day, count, _ in days if day in names], documents_per_commit):
        pending = dated.where(F.col("batch").isin(run))
        found, seen = stage_entries(pending, table_column_names(attributes), document_columns=("doc_id", "landed_at", "batch"))
        write_batch_ratings(found.where("isCategoryValid").repartitionByRange("batch", "doc_id"), store)
        merge_batch(found, attributes, table, [names[day] for day in run], max_parts, seen_fields(table, seen))
    if publish_to:
        publish_changes(spark, store, meta, publish_to)
    return read_store(spark, store)


def product_cleansing_incremental(spark: SparkSession, tables: str) -> DataFrame:
    """Per-category current tables after loading the feed day by day."""
    store = scratch_path(spark, "daily-store")
    return incremental_cleansing(read_table(spark, tables, FEED), read_table(spark, tables, META), store,
                                 publish_to=f"{store}/published")


def first_seen_stream(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                      file_glob: str | None = None, archive_dir: str | None = None,
                      max_files_per_trigger: int | None = None, max_parts: int = MAX_PARTS) -> DataFrame:
    """Track the first landed entry of every product id as documents stream in.

    A streaming aggregation keeps, per id, the minimum (landed_at, doc_id, pos) entry
    in checkpointed state; each micro-batch's updated ids are merged into the table
    with the same minimum, so late documents, restarts and replays are harmless.
    """
    landing, options = landed_source(spark, landing, file_glob)
    schema = spark.read.options(**options).parquet(landing).schema
    reader = spark.readStream.format("parquet").schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    e = feed_entries(reader.load(landing), ("id", "category"), distinct_documents=False)
    firsts = (e.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.min(F.struct("landed_at", "doc_id", "pos", "category")).alias("first")))
    table = VersionedTable(spark, table_path)

    def earliest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("id").agg(F.min("first").alias("first"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The minimum is order-free: a replayed batch or another stream's is merged like any other, its
        # updated ids as a new part, and parts are folded together only every ``max_parts`` batches.
        parts = table.info()["parts"]
        if len(parts) < max_parts:
            table.append(batch)
        else:
            table.commit(earliest(cdc.union_batches(table.read(), batch)))

    query = (firsts.writeStream.outputMode("update").foreachBatch(merge)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return earliest(table.read()).select("id", F.col("first.doc_id").alias("first_doc_id"),
                               F.col("first.landed_at").alias("first_landed_at"),
                               F.col("first.category").alias("first_category"))


def first_seen_products(spark: SparkSession, tables: str) -> DataFrame:
    """First landed entry of every product id, tracked by a streaming aggregation."""
    return first_seen_stream(spark, tables, scratch_path(spark, "first-seen"),
                             scratch_path(spark, "first-seen-checkpoint"), file_glob=f"{FEED}.parquet")
