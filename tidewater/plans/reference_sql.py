"""Reference statements (DuckDB SQL) stating what several product-feed jobs return.

They read the stored tables registered as views under their own names and are
used to test the Spark jobs against an independent formulation: documents are
parsed with DuckDB's JSON functions, not Spark's.
"""

# Product entries: each distinct document parsed once; the envelope key matched in
# any case; non-object bodies and null elements skipped; pos is the 0-based index.
ENTRIES_SQL = """
WITH docs AS (
  SELECT DISTINCT doc_id, landed_at, body FROM product_feed
), env AS (
  SELECT doc_id, landed_at, body,
         CASE WHEN ok THEN list_filter(json_keys(body), lambda k: lower(k) = 'products')[1] END AS k
  FROM (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok
        FROM docs)
), arr AS (
  SELECT doc_id, landed_at, CASE WHEN k IS NOT NULL THEN json_extract(body, '$."' || k || '"') END AS a
  FROM env WHERE k IS NOT NULL
), elems AS (
  SELECT doc_id, landed_at, CAST(i AS INTEGER) AS pos, json_extract(a, '$[' || i || ']') AS e
  FROM arr, LATERAL (SELECT unnest(range(CAST(json_array_length(a) AS BIGINT))) AS i)
  WHERE json_type(a) = 'ARRAY'
), entries AS (
  SELECT doc_id, landed_at, pos,
    json_extract_string(e, '$."Brand"') AS Brand,
    json_extract_string(e, '$."DisplaySize"') AS DisplaySize,
    json_extract_string(e, '$."For"') AS "For",
    json_extract_string(e, '$."Genre"') AS Genre,
    json_extract_string(e, '$."HasSSD"') AS HasSSD,
    json_extract_string(e, '$."Language"') AS "Language",
    json_extract_string(e, '$."ProcessedTimestamp"') AS ProcessedTimestamp,
    json_extract_string(e, '$."Processor"') AS Processor,
    json_extract_string(e, '$."RAM"') AS RAM,
    json_extract_string(e, '$."Type"') AS "Type",
    json_extract_string(e, '$."category"') AS category,
    TRY_CAST(json_extract(e, '$."eta"') AS BIGINT) AS eta,
    json_extract_string(e, '$."id"') AS id,
    TRY_CAST(json_extract(e, '$."inStock"') AS BIGINT) AS inStock,
    TRY_CAST(json_extract(e, '$."isCategoryValid"') AS BOOLEAN) AS isCategoryValid,
    TRY_CAST(json_extract(e, '$."popular"') AS BOOLEAN) AS popular,
    TRY_CAST(json_extract(e, '$."price"') AS BIGINT) AS price,
    TRY_CAST(json_extract(e, '$."rating"') AS DOUBLE) AS rating,
    json_extract_string(e, '$."specs"') AS specs,
    json_extract_string(e, '$."title"') AS title,
    CAST(json_extract(e, '$."imgs"') AS VARCHAR[]) AS imgs,
    from_json(json_extract(e, '$."reviews"'),
              '[{"content": "VARCHAR", "name": "VARCHAR", "rating": "VARCHAR", "title": "VARCHAR"}]') AS reviews,
    e AS entry_json
  FROM elems WHERE json_type(e) = 'OBJECT'
), sides AS (
  SELECT *, landed_at < TIMESTAMPTZ '2024-04-01 00:00:00+00' AS stored FROM entries
)
"""

FLAT = ('Brand, DisplaySize, "For", Genre, HasSSD, "Language", ProcessedTimestamp, Processor, RAM, "Type", '
        'category, eta, id, inStock, isCategoryValid, popular, price, rating, specs, title')
NEWEST = "ProcessedTimestamp DESC NULLS LAST, landed_at DESC, doc_id DESC, pos DESC"

LATEST_PRODUCT_VERSIONS_SQL = ENTRIES_SQL + f"""
SELECT {FLAT}, doc_id, pos FROM entries
QUALIFY row_number() OVER (PARTITION BY category, id ORDER BY {NEWEST}) = 1
"""

LATEST_PRODUCT_WITH_TIES_SQL = ENTRIES_SQL + """
SELECT doc_id, pos, id, category, ProcessedTimestamp, price, inStock, isCategoryValid FROM entries
WHERE id IS NOT NULL AND ProcessedTimestamp IS NOT NULL
QUALIFY ProcessedTimestamp = max(ProcessedTimestamp) OVER (PARTITION BY id)
"""

PRODUCT_MAX_VERSION_SQL = ENTRIES_SQL + """
SELECT id, max(ProcessedTimestamp) AS latest_timestamp FROM entries GROUP BY id
"""

FEED_HIGH_WATER_MARK_SQL = ENTRIES_SQL + """
SELECT (SELECT max(ProcessedTimestamp) FROM entries) AS high_water_mark,
       (SELECT max(landed_at) FROM product_feed) AS max_landed_at
"""

FLAG_LATEST_PRODUCT_VERSIONS_SQL = ENTRIES_SQL + """
SELECT doc_id, pos, category, id, ProcessedTimestamp,
       ProcessedTimestamp = max(ProcessedTimestamp) OVER (PARTITION BY category, id) AS latest
FROM entries
"""

PRODUCT_VERSIONS_ORDERED_SQL = ENTRIES_SQL + f"""
SELECT row_number() OVER (ORDER BY id ASC NULLS FIRST, {NEWEST}) AS seq,
       id, ProcessedTimestamp, doc_id, pos, category, price
FROM entries ORDER BY seq
"""

STORED_CURRENT = f"""
, stored_current AS (
  SELECT * FROM sides WHERE stored
  QUALIFY row_number() OVER (PARTITION BY category, id ORDER BY {NEWEST}) = 1
), incoming AS (SELECT * FROM sides WHERE NOT stored)
, incoming_current AS (
  SELECT * FROM incoming
  QUALIFY row_number() OVER (PARTITION BY category, id ORDER BY {NEWEST}) = 1
)
"""

PRODUCT_UPSERT_LATEST_SQL = ENTRIES_SQL + STORED_CURRENT + f"""
SELECT {FLAT} FROM (
  SELECT *, 0 AS side FROM stored_current UNION ALL BY NAME SELECT *, 1 AS side FROM incoming)
QUALIFY row_number() OVER (PARTITION BY category, id
  ORDER BY ProcessedTimestamp DESC NULLS LAST, side DESC, landed_at DESC, doc_id DESC, pos DESC) = 1
"""

PRODUCT_UPSERT_REPLACE_SQL = ENTRIES_SQL + STORED_CURRENT + f"""
SELECT {FLAT}, doc_id, pos FROM stored_current s
WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.category = s.category AND i.id = s.id)
UNION ALL
SELECT {FLAT}, doc_id, pos FROM incoming
"""

NEW_PRODUCT_KEYS_SQL = ENTRIES_SQL + STORED_CURRENT + """
SELECT doc_id, pos, category, id, ProcessedTimestamp FROM incoming i
WHERE NOT EXISTS (SELECT 1 FROM sides s WHERE s.stored AND s.category = i.category AND s.id = i.id)
"""

PRODUCT_OUTER_ALIGN_SQL = ENTRIES_SQL + STORED_CURRENT + """
SELECT coalesce(s.category, i.category) AS category, coalesce(s.id, i.id) AS id,
       CASE WHEN s.id IS NOT NULL AND i.id IS NOT NULL AND s.category IS NOT NULL THEN 'both'
            WHEN s.doc_id IS NOT NULL THEN 'stored' ELSE 'incoming' END AS side,
       s.ProcessedTimestamp AS stored_version, i.ProcessedTimestamp AS incoming_version,
       s.price AS stored_price, i.price AS incoming_price
FROM stored_current s FULL OUTER JOIN incoming_current i ON s.category = i.category AND s.id = i.id
"""

STALE_PRODUCT_UPDATES_SQL = ENTRIES_SQL + STORED_CURRENT + """
SELECT i.doc_id, i.pos, i.category, i.id, i.ProcessedTimestamp AS incoming_version,
       s.ProcessedTimestamp AS stored_version
FROM incoming i JOIN stored_current s ON i.category = s.category AND i.id = s.id
WHERE i.ProcessedTimestamp < s.ProcessedTimestamp
   OR (i.ProcessedTimestamp IS NULL AND s.ProcessedTimestamp IS NOT NULL)
"""

CATEGORY_SNAPSHOT_DIFF_SQL = ENTRIES_SQL + STORED_CURRENT + """
SELECT i.category,
  count(*) FILTER (WHERE s.id IS NULL) AS new_keys,
  count(*) FILTER (WHERE s.id IS NOT NULL AND (i.ProcessedTimestamp > s.ProcessedTimestamp
                   OR (i.ProcessedTimestamp IS NOT NULL AND s.ProcessedTimestamp IS NULL))) AS newer,
  count(*) FILTER (WHERE s.id IS NOT NULL AND i.ProcessedTimestamp IS NOT DISTINCT FROM s.ProcessedTimestamp)
    AS equal_version,
  count(*) FILTER (WHERE s.id IS NOT NULL AND (i.ProcessedTimestamp < s.ProcessedTimestamp
                   OR (i.ProcessedTimestamp IS NULL AND s.ProcessedTimestamp IS NOT NULL))) AS older
FROM incoming_current i LEFT JOIN stored_current s ON i.category = s.category AND i.id = s.id
GROUP BY i.category
"""

INVALID_NEWEST_PRODUCTS_SQL = ENTRIES_SQL + f"""
, newest AS (
  SELECT * FROM entries QUALIFY row_number() OVER (PARTITION BY category, id ORDER BY {NEWEST}) = 1
), valid AS (
  SELECT * FROM entries WHERE isCategoryValid
  QUALIFY row_number() OVER (PARTITION BY category, id ORDER BY {NEWEST}) = 1
)
SELECT n.category, n.id, n.ProcessedTimestamp AS newest_version, n.isCategoryValid AS newest_valid,
       v.ProcessedTimestamp AS current_valid_version
FROM newest n JOIN valid v ON n.category IS NOT DISTINCT FROM v.category AND n.id IS NOT DISTINCT FROM v.id
WHERE NOT coalesce(n.isCategoryValid, false)
"""

FEED_DISTINCT_CATEGORIES_SQL = ENTRIES_SQL + """
SELECT category, count(*) AS entries FROM entries GROUP BY category
"""

UNDECLARED_CATEGORY_ENTRIES_SQL = ENTRIES_SQL + """
, declared AS (
  SELECT unnest(json_keys(body)) AS category
  FROM (SELECT body FROM category_meta ORDER BY published_at DESC, meta_id DESC LIMIT 1)
)
SELECT doc_id, pos, id, category FROM entries e
WHERE e.category IS NULL OR e.category NOT IN (SELECT category FROM declared)
"""

LATE_PRODUCT_ENTRIES_SQL = ENTRIES_SQL + """
, parsed AS (
  SELECT *, epoch_us(landed_at) - epoch_us(TRY_CAST(ProcessedTimestamp || '+00' AS TIMESTAMPTZ)) AS lag_us
  FROM entries WHERE ProcessedTimestamp IS NOT NULL
)
SELECT doc_id, pos, id, ProcessedTimestamp, landed_at, lag_us / 3600000000.0 AS lag_hours
FROM parsed WHERE lag_us > 86400000000
"""

FEED_DUPLICATE_DOCUMENTS_SQL = """
WITH docs AS (SELECT DISTINCT doc_id, landed_at, body FROM product_feed)
SELECT doc_id, original_doc_id, landed_at FROM (
  SELECT doc_id, landed_at,
         first_value(doc_id) OVER (PARTITION BY body ORDER BY landed_at, doc_id) AS original_doc_id,
         row_number() OVER (PARTITION BY body ORDER BY landed_at, doc_id) AS n
  FROM docs)
WHERE n > 1
"""

FEED_BAD_DOCUMENTS_SQL = """
WITH docs AS (SELECT DISTINCT doc_id, source_file, landed_at, body FROM product_feed),
classified AS (
  SELECT *, CASE WHEN ok THEN NULL ELSE 'malformed' END AS bad,
         CASE WHEN ok THEN list_filter(json_keys(body), lambda k: lower(k) = 'products')[1] END AS k
  FROM (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok FROM docs)
), arrays AS (
  SELECT *, CASE WHEN bad IS NULL AND k IS NOT NULL THEN json_extract(body, '$."' || k || '"') END AS a
  FROM classified
)
SELECT doc_id, source_file, landed_at, body,
       coalesce(bad, 'empty') AS reason
FROM arrays
WHERE bad IS NOT NULL OR a IS NULL OR json_type(a) <> 'ARRAY'
   OR len(list_filter(CASE WHEN json_type(a) = 'ARRAY' THEN json_extract(a, '$[*]') END,
                      lambda x: json_type(x) <> 'NULL')) = 0
"""


ALL_FIELDS = ('Brand, DisplaySize, "For", Genre, HasSSD, "Language", ProcessedTimestamp, Processor, RAM, "Type", '
              'category, eta, id, imgs, inStock, isCategoryValid, popular, price, rating, reviews, specs, title')

FEED_PRODUCTS_SQL = ENTRIES_SQL + f"""
SELECT doc_id, landed_at, pos, {ALL_FIELDS} FROM entries
"""

# Declared categories and their attributes: the keys of each object-valued child.
METADATA_SQL = """
, meta AS (SELECT body FROM category_meta ORDER BY published_at DESC, meta_id DESC LIMIT 1)
, declared AS (SELECT unnest(json_keys(body)) AS category, body FROM meta)
, children AS (
  SELECT category, child, json_extract(spec, '$."' || child || '"') AS v FROM (
    SELECT category, spec, unnest(CASE WHEN json_type(spec) = 'OBJECT' THEN json_keys(spec) END) AS child
    FROM (SELECT category, json_extract(body, '$."' || category || '"') AS spec FROM declared)))
, attrs AS (
  SELECT DISTINCT category, unnest(json_keys(v)) AS attribute FROM children WHERE json_type(v) = 'OBJECT')
"""

ATTRIBUTES = ("Brand", "RAM", "Type", "Genre", "Language", "For", "DisplaySize", "HasSSD")
CLEANSED_SQL = ENTRIES_SQL + METADATA_SQL + f"""
, flags AS (
  SELECT d.category, {", ".join(f"coalesce(bool_or(a.attribute = '{n}'), false) AS has_{n}" for n in ATTRIBUTES)}
  FROM declared d LEFT JOIN attrs a ON a.category = d.category GROUP BY d.category)
, chosen AS (
  SELECT e.*, {", ".join(f"f.has_{n}" for n in ATTRIBUTES)} FROM entries e JOIN flags f ON e.category = f.category
  WHERE e.isCategoryValid
  QUALIFY row_number() OVER (PARTITION BY e.category, e.id ORDER BY {NEWEST}) = 1)
"""

PRODUCT_CLEANSING_SQL = CLEANSED_SQL + f"""
SELECT category, id, ProcessedTimestamp, title, price, eta, inStock, coalesce(popular, false) AS popular,
       rating, specs, {", ".join(f'CASE WHEN has_{n} THEN "{n}" END AS "{n}"' for n in ATTRIBUTES)}
FROM chosen
"""

CURRENT_PRODUCT_REVIEWS_SQL = CLEANSED_SQL + """
SELECT category, id, r.content, r.name, r.rating, r.title
FROM (SELECT category, id, unnest(reviews) AS r FROM chosen)
"""

REVIEWS_OUTER = """
SELECT id, r.content, r.name, r.rating, r.title FROM (
  SELECT id, unnest(CASE WHEN len(coalesce(reviews, [])) = 0
                         THEN [NULL::STRUCT(content VARCHAR, name VARCHAR, rating VARCHAR, title VARCHAR)]
                         ELSE reviews END) AS r
  FROM entries {where})
"""
PRODUCT_CLEANSING_RATINGS_SQL = ENTRIES_SQL + REVIEWS_OUTER.format(where="WHERE isCategoryValid")
CATEGORY_SPLIT_RATINGS_SQL = ENTRIES_SQL + REVIEWS_OUTER.format(where="")

CATEGORY_SPLIT_SQL = ENTRIES_SQL + f"""
SELECT {FLAT} FROM entries
"""

CATEGORY_PARTITION_OVERWRITE_SQL = ENTRIES_SQL + f"""
SELECT {FLAT} FROM sides s
WHERE stored AND NOT EXISTS (
  SELECT 1 FROM sides i WHERE NOT i.stored AND i.category IS NOT DISTINCT FROM s.category)
UNION ALL
SELECT {FLAT} FROM sides WHERE NOT stored
"""

CATEGORY_CDC_MERGE_SQL = ENTRIES_SQL + STORED_CURRENT + f"""
, both_sides AS (
  SELECT *, 0 AS side FROM stored_current UNION ALL BY NAME SELECT *, 1 AS side FROM incoming_current)
SELECT {FLAT} FROM both_sides
QUALIFY row_number() OVER (
  PARTITION BY category, id, CASE WHEN category IS NULL OR id IS NULL THEN side END
  ORDER BY ProcessedTimestamp DESC NULLS LAST, side DESC) = 1
"""

REPLACE_FIELDS = ('Brand, DisplaySize, "For", Genre, HasSSD, "Language", ProcessedTimestamp, Processor, RAM, '
                  '"Type", category, eta, id, imgs, inStock, isCategoryValid, popular, price, rating, specs, title')
LATEST_OF_CATEGORY = """
, s_latest AS (
  SELECT * FROM sides WHERE stored AND id IS NOT NULL AND ProcessedTimestamp IS NOT NULL
  QUALIFY ProcessedTimestamp = max(ProcessedTimestamp) OVER (PARTITION BY id))
, i_latest AS (
  SELECT * FROM sides WHERE NOT stored AND id IS NOT NULL AND ProcessedTimestamp IS NOT NULL
  QUALIFY ProcessedTimestamp = max(ProcessedTimestamp) OVER (PARTITION BY id))
, s_cat AS (SELECT * FROM s_latest WHERE category = 'Beauty')
, i_cat AS (SELECT * FROM i_latest WHERE category = 'Beauty')
"""

CATEGORY_CDC_REPLACE_SQL = ENTRIES_SQL + LATEST_OF_CATEGORY + f"""
SELECT {REPLACE_FIELDS} FROM s_cat s WHERE NOT EXISTS (SELECT 1 FROM i_cat i WHERE i.id = s.id)
UNION ALL
SELECT {REPLACE_FIELDS} FROM i_cat
"""

CATEGORY_NEW_PRODUCTS_SQL = ENTRIES_SQL + LATEST_OF_CATEGORY + f"""
SELECT {REPLACE_FIELDS} FROM i_cat i WHERE NOT EXISTS (SELECT 1 FROM s_cat s WHERE s.id = i.id)
"""

PRODUCTS_IN_MANY_CATEGORIES_SQL = ENTRIES_SQL + """
SELECT id, list_sort(list(DISTINCT category)) AS categories FROM entries
WHERE id IS NOT NULL AND category IS NOT NULL
GROUP BY id HAVING count(DISTINCT category) >= 2
"""

ENTRY_KEYS = """
, entry_keys AS (
  SELECT doc_id, pos, landed_at, category, entry_json, unnest(json_keys(entry_json)) AS key FROM entries)
"""

METADATA_ATTRIBUTE_CHECK_SQL = ENTRIES_SQL + METADATA_SQL + ENTRY_KEYS + """
, stats AS (
  SELECT category, key, bool_or(json_type(json_extract(entry_json, '$."' || key || '"')) <> 'NULL') AS has_value
  FROM entry_keys GROUP BY category, key)
SELECT a.category, a.attribute,
       coalesce(bool_or(s.key = a.attribute AND s.has_value), false) AS present,
       CASE WHEN NOT coalesce(bool_or(s.key = a.attribute AND s.has_value), false)
            THEN min(s.key) FILTER (WHERE lower(s.key) = lower(a.attribute) AND s.key <> a.attribute) END
         AS case_variant
FROM attrs a LEFT JOIN stats s ON s.category = a.category
GROUP BY a.category, a.attribute
"""

FIXED = ("category", "eta", "id", "inStock", "popular", "price", "rating", "specs", "title", "ProcessedTimestamp")
CATEGORY_TABLE_COLUMNS_SQL = ENTRIES_SQL + METADATA_SQL + ENTRY_KEYS + f"""
, allowed AS (
  SELECT category, unnest([{", ".join(f"'{c}'" for c in FIXED)}]) AS column_name FROM declared
  UNION SELECT category, attribute FROM attrs)
, present AS (
  SELECT DISTINCT a.category, a.column_name FROM allowed a
  WHERE a.column_name IN (SELECT key FROM entry_keys))
SELECT category, column_name,
       CAST(row_number() OVER (PARTITION BY category ORDER BY column_name COLLATE C) AS INTEGER) AS ordinal
FROM present
"""

FEED_SCHEMA_DRIFT_SQL = ENTRIES_SQL + ENTRY_KEYS + """
, months AS (SELECT strftime(landed_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS entries
             FROM entries GROUP BY 1)
, fields AS (SELECT DISTINCT key AS field FROM entry_keys)
, counts AS (SELECT strftime(landed_at AT TIME ZONE 'UTC', '%Y-%m') AS month, key AS field, count(*) AS n
             FROM entry_keys GROUP BY 1, 2)
SELECT m.month, f.field, m.entries, coalesce(c.n, 0) AS with_field
FROM months m CROSS JOIN fields f LEFT JOIN counts c ON c.month = m.month AND c.field = f.field
"""

FIRST_SEEN_PRODUCTS_SQL = ENTRIES_SQL + """
SELECT id, f.doc_id AS first_doc_id, f.landed_at AS first_landed_at, f.category AS first_category FROM (
  SELECT id, arg_min({'doc_id': doc_id, 'landed_at': landed_at, 'category': category}, (landed_at, doc_id, pos)) AS f
  FROM entries WHERE id IS NOT NULL GROUP BY id)
"""

PRODUCT_KEY_HEAVY_HITTERS_SQL = ENTRIES_SQL + """
SELECT id, n / sum(n) OVER () AS share FROM (
  SELECT id, count(*) AS n FROM entries WHERE id IS NOT NULL GROUP BY id)
QUALIFY n >= 0.01 * sum(n) OVER ()
"""

FLIGHTS_TO_PARQUET_SQL = """
SELECT leg_id, flight_date, carrier, flight_no, origin, dest, sched_dep, dep_delay_min, arr_delay_min,
       cancelled, distance_km
FROM flight_legs
"""

MUSIC_ITEMS_TO_JSON_SQL = """
SELECT artist, song_title, nullif(albumtitle, '') AS albumtitle, release_year, price, genres, awards, details
FROM music_items
"""

ORACLES = {
    "latest_product_versions": LATEST_PRODUCT_VERSIONS_SQL,
    "latest_product_with_ties": LATEST_PRODUCT_WITH_TIES_SQL,
    "product_max_version": PRODUCT_MAX_VERSION_SQL,
    "feed_high_water_mark": FEED_HIGH_WATER_MARK_SQL,
    "flag_latest_product_versions": FLAG_LATEST_PRODUCT_VERSIONS_SQL,
    "product_versions_ordered": PRODUCT_VERSIONS_ORDERED_SQL,
    "product_upsert_latest": PRODUCT_UPSERT_LATEST_SQL,
    "product_upsert_replace": PRODUCT_UPSERT_REPLACE_SQL,
    "new_product_keys": NEW_PRODUCT_KEYS_SQL,
    "product_outer_align": PRODUCT_OUTER_ALIGN_SQL,
    "stale_product_updates": STALE_PRODUCT_UPDATES_SQL,
    "category_snapshot_diff": CATEGORY_SNAPSHOT_DIFF_SQL,
    "invalid_newest_products": INVALID_NEWEST_PRODUCTS_SQL,
    "feed_distinct_categories": FEED_DISTINCT_CATEGORIES_SQL,
    "undeclared_category_entries": UNDECLARED_CATEGORY_ENTRIES_SQL,
    "late_product_entries": LATE_PRODUCT_ENTRIES_SQL,
    "feed_products": FEED_PRODUCTS_SQL,
    "product_cleansing": PRODUCT_CLEANSING_SQL,
    "product_feed_stream_ingest": PRODUCT_CLEANSING_SQL,
    "product_cleansing_incremental": PRODUCT_CLEANSING_SQL,
    "current_product_reviews": CURRENT_PRODUCT_REVIEWS_SQL,
    "product_cleansing_ratings": PRODUCT_CLEANSING_RATINGS_SQL,
    "category_split_ratings": CATEGORY_SPLIT_RATINGS_SQL,
    "category_split": CATEGORY_SPLIT_SQL,
    "category_partition_overwrite": CATEGORY_PARTITION_OVERWRITE_SQL,
    "category_cdc_merge": CATEGORY_CDC_MERGE_SQL,
    "category_cdc_replace": CATEGORY_CDC_REPLACE_SQL,
    "category_new_products": CATEGORY_NEW_PRODUCTS_SQL,
    "products_in_many_categories": PRODUCTS_IN_MANY_CATEGORIES_SQL,
    "metadata_attribute_check": METADATA_ATTRIBUTE_CHECK_SQL,
    "category_table_columns": CATEGORY_TABLE_COLUMNS_SQL,
    "first_seen_products": FIRST_SEEN_PRODUCTS_SQL,
}
