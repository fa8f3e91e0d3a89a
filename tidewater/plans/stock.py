"""Stock-movement jobs: landed headerless CSV files appended to a stock table.

Each landed file holds comma-separated records ``sku, warehouse, qty, unit_cost,
note`` with ``"`` quoting; values stay text exactly as written.  Records with a
field count other than five are reported for quarantine; short records are
padded with null and extra fields ignored when appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..session import read_table, scratch_path
from ..sinks.files import append_table
from ..sources.landed_csv import STOCK_COLUMNS, file_records, headerless

FILES = "stock_files"


def stock_rows(files: DataFrame) -> DataFrame:
    """All records of landed stock files as text columns."""
    return headerless(files, STOCK_COLUMNS)


def malformed_records(files: DataFrame) -> DataFrame:
    """Records whose field count is not five: file_id, 1-based record_no, fields."""
    recs = file_records(files)
    return (recs.select("file_id", "record_no", F.size("fields").cast("int").alias("fields"))
            .where(F.col("fields") != len(STOCK_COLUMNS)))


def csv_to_table(spark: SparkSession, paths, table_path: str, names=STOCK_COLUMNS) -> DataFrame:
    """Append headerless, quoted CSV files found (recursively) under ``paths`` to the
    table at ``table_path`` as snappy Parquet, creating it when missing; every value
    stays text.  Returns the table."""
    from ..sources.files import scan_csv_headerless
    write_load(scan_csv_headerless(spark, paths, names=list(names)), uuid.uuid4().hex, table_path)
    return _stored(spark, table_path, names)


def stock_csv_to_table(spark: SparkSession, tables: str, table_path: str | None = None) -> DataFrame:
    """Append every landed stock file's records to the stock table (created when missing)
    and quarantine malformed records beside it; returns the table.

    A load is named by the files it holds, so repeating one that stopped midway replaces what
    it had written, in both outputs."""
    files = read_table(spark, tables, FILES)
    target = table_path or scratch_path(spark, "stock")
    load = "-".join(map(str, files.agg(
        F.count("*"), F.coalesce(F.sum(F.xxhash64("file_id", "landed_at").cast("decimal(38,0)")), F.lit(0))).first()))
    write_load(malformed_records(files), load, f"{target}_quarantine")
    write_load(stock_rows(files), load, target)
    return _stored(spark, target, STOCK_COLUMNS)


def _stored(spark: SparkSession, table_path: str, names) -> DataFrame:
    schema = StructType([StructField(name, StringType()) for name in names])
    return spark.read.schema(schema).parquet(table_path).select(*names)


def stock_malformed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Landed stock records that do not have exactly five fields, written to a quarantine
    beside the stock table; returns the quarantine."""
    target = scratch_path(spark, "stock-checked")
    append_table(malformed_records(read_table(spark, tables, FILES)), f"{target}_quarantine")
    return spark.read.parquet(f"{target}_quarantine")


def write_load(rows: DataFrame, load: str, table_path: str) -> None:
    """Append the rows of one load exactly once.

    Each load writes its own ``load_batch`` partition with dynamic overwrite, so a repeated
    load replaces its own rows instead of appending them twice.
    """
    (rows.withColumn("load_batch", F.lit(load)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy").partitionBy("load_batch").parquet(table_path))


def append_stock_batch(files: DataFrame, batch_id: str, table_path: str) -> None:
    """Append one micro-batch of landed stock files exactly once."""
    write_load(stock_rows(files), str(batch_id), table_path)


def stock_stream_append(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                        file_glob: str | None = None, archive_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Append newly landed stock-file tables under ``landing`` to the stock table as they
    arrive, each exactly once across restarts; returns the table."""
    from ..streaming.landing import ingest_available, landed_source
    landing, options = landed_source(spark, landing, file_glob)
    schema = spark.read.options(**options).parquet(landing).schema
    ingest_available(spark, landing, schema, lambda df, bid: append_stock_batch(df, bid, table_path),
                     checkpoint, max_files_per_trigger=max_files_per_trigger, archive_dir=archive_dir,
                     options=options)
    return spark.read.parquet(table_path)


def stock_files_stream_append(spark: SparkSession, tables: str) -> DataFrame:
    """The stock table after streaming in every landed stock file."""
    out = stock_stream_append(spark, tables, scratch_path(spark, "stock-stream"),
                              scratch_path(spark, "stock-stream-checkpoint"), file_glob=f"{FILES}.parquet")
    return out.select(*STOCK_COLUMNS)


def stock_on_hand(spark: SparkSession, tables: str) -> DataFrame:
    """Stock per article and warehouse: the sum of all movements with a readable quantity, and how
    many movements have one or lack it.  Warehouse codes are compared in upper case without blanks."""
    rows = stock_rows(read_table(spark, tables, FILES))
    quantity = F.when(F.col("qty").rlike(r"^-?[0-9]+\z"), F.col("qty").try_cast("bigint"))
    warehouse = F.nullif(F.upper(F.trim("warehouse")), F.lit(""))
    return (rows.select("sku", warehouse.alias("warehouse"), quantity.alias("_quantity"))
            .groupBy("sku", "warehouse")
            .agg(F.coalesce(F.sum("_quantity"), F.lit(0)).cast("bigint").alias("on_hand"),
                 F.count("_quantity").alias("movements"), F.count_if(F.col("_quantity").isNull()).alias("unreadable")))
