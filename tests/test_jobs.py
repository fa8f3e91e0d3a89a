"""Jobs end to end on the smallest stored tables: laws between jobs, reruns, plans."""

import os

from pyspark.sql import functions as F

from tidewater.plans import catalog, customers, products, stock
from tidewater.streaming import products as streaming


def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def as_set(df, cols=None):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=repr)


def test_customer_load_equals_latest_record_and_rerun_is_harmless(spark, data_dir, scratch):
    d = small(data_dir)
    table, ckpt = f"{scratch}/customers", f"{scratch}/ckpt"
    first = customers.customer_incremental(spark, d, table, ckpt, file_glob="customer_files.parquet")
    cols = list(customers.CUSTOMER_COLUMNS)
    assert as_set(first, cols) == as_set(customers.customer_latest_record(spark, d), cols)
    again = customers.customer_incremental(spark, d, table, ckpt, file_glob="customer_files.parquet")
    assert as_set(again) == as_set(first)
    dates = customers.customer_batch_effective_dates(spark, d)
    stamped = dates.where("records > 0").select("effective_date")
    assert as_set(first.select("effective_date").distinct()) <= as_set(stamped)


def test_customer_key_check_keeps_every_record(spark, data_dir):
    d = small(data_dir)
    flagged = customers.customer_key_check(spark, d)
    assert flagged.count() == customers.customer_rows(spark, d).count()
    assert flagged.where(F.col("isPkeyDataExist").isNull()).count() == 0


def test_stream_ingest_equals_cleansing(spark, data_dir):
    d = small(data_dir)
    assert as_set(streaming.product_feed_stream_ingest(spark, d)) == as_set(catalog.product_cleansing(spark, d))


def test_category_split_ratings_count_law(spark, data_dir):
    d = small(data_dir)
    e = products.entries(spark, d, ("reviews",))
    expected = e.select(F.greatest(F.size(F.coalesce("reviews", F.array())), F.lit(1)).alias("n")).agg(F.sum("n"))
    assert catalog.category_split_ratings(spark, d).count() == expected.first()[0]


def test_cdc_merge_equals_upsert_for_non_null_keys(spark, data_dir):
    d = small(data_dir)
    key = F.col("category").isNotNull() & F.col("id").isNotNull()
    merged = catalog.category_cdc_merge(spark, d).where(key)
    upserted = products.product_upsert_latest(spark, d).where(key)
    assert as_set(merged) == as_set(upserted)


def test_stock_stream_equals_batch_append(spark, data_dir):
    d = small(data_dir)
    assert as_set(stock.stock_files_stream_append(spark, d)) == as_set(stock.stock_csv_to_table(spark, d))


def test_plans_have_no_python_udf_and_one_exchange_for_latest(spark, data_dir):
    d = small(data_dir)
    for job in (products.latest_product_versions, customers.customer_rows, stock.stock_malformed_lines):
        plan = job(spark, d)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan
    plan = products.latest_product_versions(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_cleansing_job_layout(spark, data_dir, scratch):
    from tidewater.sinks.versioned import VersionedTable
    from tidewater.session import read_table
    d = small(data_dir)
    out = f"{scratch}/catalog"
    cats = catalog.product_cleansing_job(spark, read_table(spark, d, "product_feed"),
                                         read_table(spark, d, "category_meta"), out)
    assert "Toys" in cats and "Home_Decor" in cats
    layout = {}
    for r in catalog.table_columns(catalog.feed_keys(read_table(spark, d, "product_feed")), read_table(spark, d, "category_meta")).collect():
        layout.setdefault(r["category"], []).append((r["ordinal"], r["column_name"]))
    for cat in cats:
        table = catalog.read_current(VersionedTable(spark, catalog.category_folder(out, cat)), ("category", "id"),
                                     "ProcessedTimestamp")
        assert table.columns == [c for _, c in sorted(layout[cat])]
        assert "isCategoryValid" not in table.columns and "Processor" not in table.columns
    assert VersionedTable(spark, catalog.category_folder(out, "Toys")).read().count() == 0
    assert "Type" in VersionedTable(spark, catalog.category_folder(out, "Beauty")).read().columns
    assert len(VersionedTable(spark, catalog.category_folder(out, "Beauty")).info()["parts"]) == 1
    assert catalog.read_ratings(spark, f"{out}/ratings").count() == catalog.product_cleansing_ratings(spark, d).count()
    # A second load of the same feed upserts into the existing tables and changes nothing.
    before = as_set(catalog.read_category_tables(spark, out, cats))
    catalog.product_cleansing_job(spark, read_table(spark, d, "product_feed"), read_table(spark, d, "category_meta"), out)
    assert as_set(catalog.read_category_tables(spark, out, cats)) == before
    assert len(VersionedTable(spark, catalog.category_folder(out, "Beauty")).info()["parts"]) == 2


def test_scans_are_pruned_and_filtered(spark, data_dir):
    plan = products.product_upsert_latest(spark, small(data_dir))._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(landed_at" in plan and "GreaterThanOrEqual(landed_at" in plan
    assert "ReadSchema: struct<doc_id:bigint,landed_at:timestamp,body:string>" in plan
    assert "source_file" not in plan


def test_command_line_lists_and_runs_jobs(spark, data_dir, scratch, capsys):
    from tidewater.__main__ import jobs, main
    registry = jobs()
    assert {"latest_product_versions", "customer_rows", "product_cleansing"} <= set(registry)
    assert main(["--list"]) == 0 and "latest_product_versions" in capsys.readouterr().out
    assert main(["product_max_version", small(data_dir), f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() == products.product_max_version(spark, small(data_dir)).count()


def test_newest_per_key_limits_rows_before_the_shuffle(spark, data_dir):
    plan = products.latest_product_versions(spark, small(data_dir))._jdf.queryExecution().executedPlan().toString()
    lines = plan.split("\n")
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    # Plan text lists parents first: the partial limit is below the exchange, i.e. runs before it.
    assert partial > exchange
