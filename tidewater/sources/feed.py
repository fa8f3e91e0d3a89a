"""Parse landed product documents into one row per product entry.

A landed document is one JSON object whose envelope key ``products`` (spelled in
any letter case) holds an array of product objects.  Bodies that are not JSON
objects are skipped, as are null array elements.  Parsing is done by Spark's
JSON reader on the executors; only the product fields a job asks for are
declared in the parse schema, so large untouched fields such as ``reviews`` are
skipped by the parser instead of being materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import scratch_path

REVIEW_TYPE = T.StructType([
    T.StructField("content", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("title", T.StringType()),
])

# Product entry fields and their types, in the feed's field order (code-point order, capitals first).
PRODUCT_FIELDS: dict[str, T.DataType] = {
    "Brand": T.StringType(),
    "DisplaySize": T.StringType(),
    "For": T.StringType(),
    "Genre": T.StringType(),
    "HasSSD": T.StringType(),
    "Language": T.StringType(),
    "ProcessedTimestamp": T.StringType(),
    "Processor": T.StringType(),
    "RAM": T.StringType(),
    "Type": T.StringType(),
    "category": T.StringType(),
    "eta": T.LongType(),
    "id": T.StringType(),
    "imgs": T.ArrayType(T.StringType()),
    "inStock": T.LongType(),
    "isCategoryValid": T.BooleanType(),
    "popular": T.BooleanType(),
    "price": T.LongType(),
    "rating": T.DoubleType(),
    "reviews": T.ArrayType(REVIEW_TYPE),
    "specs": T.StringType(),
    "title": T.StringType(),
}

ALL_FIELDS: tuple[str, ...] = tuple(PRODUCT_FIELDS)
# Every field but the two arrays: the flat product columns written to curated tables.
FLAT_FIELDS: tuple[str, ...] = tuple(f for f in ALL_FIELDS if f not in ("imgs", "reviews"))
ENVELOPE_KEY = "products"


def product_struct(fields: Sequence[str] | None = None) -> T.StructType:
    """Struct type of one product entry restricted to ``fields`` (all when None)."""
    names = ALL_FIELDS if fields is None else [f for f in ALL_FIELDS if f in set(fields)]
    unknown = set(fields or ()) - set(ALL_FIELDS)
    if unknown:
        raise ValueError(f"unknown product fields: {sorted(unknown)}")
    return T.StructType([T.StructField(n, PRODUCT_FIELDS[n]) for n in names])


def envelope_text(body: Column, key: str = ENVELOPE_KEY) -> Column:
    """Raw JSON text under the envelope key matched in any letter case; null when absent
    or when the body is not a JSON object."""
    envelope = F.from_json(body, T.MapType(T.StringType(), T.StringType()))
    matching = F.map_filter(envelope, lambda k, v: F.lower(k) == key.lower())
    return F.try_element_at(F.map_values(matching), F.lit(1))


def holds_array(body: Column, key: str = ENVELOPE_KEY) -> Column:
    """Whether the value under the envelope key is a JSON array, not text that looks like one."""
    members = F.map_entries(F.try_parse_json(body).try_cast("map<string,variant>"))
    found = F.exists(members, lambda m: (F.lower(m["key"]) == key.lower()) & F.schema_of_variant(m["value"]).startswith("ARRAY"))
    return F.coalesce(found, F.lit(False))


def parse_products(body: Column, element: T.DataType) -> Column:
    """Array of product entries of a document body, or null.

    The usual spellings ``products`` and ``Products`` are read in a single pass; any
    other letter case falls back to a key-insensitive lookup that is evaluated only
    for the rare rows where the first pass found nothing.
    """
    array_type = T.ArrayType(element)
    env = F.from_json(body, T.StructType([
        T.StructField(ENVELOPE_KEY, array_type),
        T.StructField(ENVELOPE_KEY.capitalize(), array_type),
    ]))
    # The two spellings differ only in case, so they are renamed by position before use.
    env = env.cast(T.StructType([T.StructField("lower", array_type), T.StructField("upper", array_type)]))
    text = envelope_text(body)
    fallback = F.when(F.ltrim(text).startswith("[") & holds_array(body), F.from_json(text, array_type))
    return F.coalesce(env["lower"], env["upper"], fallback)


# Repeated document ids up to this number (some tens of MB as a hash table) are broadcast.
BROADCAST_IDS = 1_000_000


def drop_copies(feed: DataFrame) -> DataFrame:
    """The feed with each landed document once; copies of a document are equal rows.

    Only document ids are shuffled to find the few that repeat, with the place of their first row
    in the stored files; one pass over the documents then leaves the later rows out.  Documents that
    do not come from files, or more repeated ids than may be broadcast, are compared as whole rows.
    """
    try:
        placed = feed.withColumn("_place", F.struct("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return feed.distinct()
    repeated = (placed.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_copies"), F.min("_place").alias("_first"))
                .where("_copies > 1").drop("_copies"))
    found = repeated.count()
    if found == 0:
        return feed
    if found > BROADCAST_IDS:
        return feed.distinct()
    return (placed.join(F.broadcast(repeated), "doc_id", "left")
            .where(F.col("_first").isNull() | (F.col("_place") == F.col("_first"))).select(*feed.columns))


def feed_entries(feed: DataFrame, fields: Sequence[str] | None = None,
                 distinct_documents: bool = True,
                 document_columns: Sequence[str] = ("doc_id", "landed_at")) -> DataFrame:
    """One row per non-null product entry: document columns, ``pos`` and the product fields.

    ``pos`` is the 0-based index in the document's array, null elements counted.
    Landed copies of a document share its ``doc_id``; with ``distinct_documents``
    each (doc_id, pos) appears once.  Jobs whose result cannot change when an
    identical entry appears twice (a maximum, a newest-per-key with a total order)
    pass ``distinct_documents=False`` and skip the search for copies.
    """
    element = product_struct(fields)
    source = feed.select(*document_columns, "body")
    if distinct_documents:
        source = drop_copies(source)
    docs = source.select(*document_columns, parse_products(F.col("body"), element).alias("_products"))
    exploded = (docs.select(*document_columns, F.posexplode("_products").alias("pos", "_entry"))
                .where(F.col("_entry").isNotNull()))
    return exploded.select(*document_columns, "pos", *[F.col("_entry")[f.name].alias(f.name) for f in element.fields])


def stage_entries(feed: DataFrame, watched: Sequence[str] = (), distinct_documents: bool = True,
                  document_columns: Sequence[str] = ("doc_id", "landed_at")) -> tuple[DataFrame, list[str]]:
    """Parse every body once: the rows of ``feed_entries`` with all fields, written to the shared folder,
    from which each output reads only the columns it needs.

    Also returns those of the names ``watched`` that some entry has as a key (exact case, whatever its
    value), observed while the entries are written."""
    source = feed.select(*document_columns, "body")
    if distinct_documents:
        source = drop_copies(source)
    found = source.select(*document_columns, F.posexplode(parse_products(F.col("body"), T.VariantType())).alias("pos", "_entry"))
    typed = found.select(*document_columns, "pos", F.col("_entry").try_cast(product_struct()).alias("_typed"),
                         F.map_keys(F.col("_entry").try_cast("map<string,variant>")).alias("_keys")).where("_typed is not null")
    observation = Observation()
    if watched:
        typed = typed.observe(observation, *[F.max(F.array_contains("_keys", name)).alias(f"key{i}")
                                             for i, name in enumerate(watched)])
    entries = typed.select(*document_columns, "pos", "_typed.*")
    path = scratch_path(feed.sparkSession, "entries")
    entries.write.parquet(path)
    seen = [name for i, name in enumerate(watched) if observation.get[f"key{i}"]]
    return feed.sparkSession.read.schema(entries.schema).parquet(path), seen


def entry_key_maps(feed: DataFrame, distinct_documents: bool = True,
                   document_columns: Sequence[str] = ("doc_id", "landed_at")) -> DataFrame:
    """One row per non-null product entry with ``fields``: a map from each key present in
    the entry (exact case) to its raw value (null for a JSON null).  Used to see which
    keys an entry carries, which a fixed-schema parse cannot tell from null values."""
    element = T.MapType(T.StringType(), T.StringType())
    source = feed.select(*document_columns, "body")
    if distinct_documents:
        source = drop_copies(source)
    docs = source.select(*document_columns, parse_products(F.col("body"), element).alias("_products"))
    return (docs.select(*document_columns, F.posexplode("_products").alias("pos", "fields"))
            .where(F.col("fields").isNotNull()))


def document_status(feed: DataFrame) -> DataFrame:
    """Classify every landed row: ``malformed`` (not a JSON object), ``empty`` (no usable
    products array) or ``ok``.  Adds ``reason`` next to the input columns."""
    envelope = F.from_json(F.col("body"), T.MapType(T.StringType(), T.StringType()))
    text = envelope_text(F.col("body"))
    elements = F.when(F.ltrim(text).startswith("[") & holds_array(F.col("body")), F.from_json(text, T.ArrayType(T.StringType())))
    has_entry = F.coalesce(F.exists(elements, lambda e: e.isNotNull()), F.lit(False))
    reason = (F.when(envelope.isNull(), F.lit("malformed"))
              .when(~has_entry, F.lit("empty"))
              .otherwise(F.lit("ok")))
    return feed.withColumn("reason", reason)
