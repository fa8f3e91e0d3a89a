"""Readers for landed folders and registered tables.

Each reader takes an optional ``schema``; without one Spark infers it (an extra
pass over the input), so production jobs should pass one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sinks.files import CSV_READ_OPTIONS


def _reader(spark: SparkSession, schema: T.StructType | str | None):
    reader = spark.read
    return reader.schema(schema) if schema is not None else reader


def scan_json(spark: SparkSession, path, schema=None) -> DataFrame:
    """One JSON document per line from a file, folder or glob."""
    return _reader(spark, schema).json(path)


def scan_json_multiline(spark: SparkSession, paths, schema=None, recurse: bool = True) -> DataFrame:
    """JSON documents that may span lines, descending into subfolders."""
    return _reader(spark, schema).json(paths, multiLine=True, recursiveFileLookup=recurse)


def scan_csv_header(spark: SparkSession, paths, schema=None, sep: str = ",") -> DataFrame:
    """CSV with a header, every column text unless ``schema`` says otherwise; CRLF or LF
    line ends; quoted fields may span lines."""
    return _reader(spark, schema).options(**CSV_READ_OPTIONS).option("sep", sep).csv(paths)


def scan_csv_inferred(spark: SparkSession, path) -> DataFrame:
    """CSV with a header and column types inferred from the values."""
    return spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "true").csv(path)


def scan_csv_headerless(spark: SparkSession, paths, names: Sequence[str] | None = None,
                        sep: str = ",", quote: str = '"') -> DataFrame:
    """Quoted CSV without a header, read recursively; columns named ``names`` (default
    ``_c0, _c1, ...``); every value text, an empty one null whether quoted or not."""
    opts = {**CSV_READ_OPTIONS, "header": "false", "sep": sep, "quote": quote, "escape": quote,
            "recursiveFileLookup": "true"}
    if names:
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        rows = spark.read.schema(schema).options(**opts).csv(paths)
    else:
        rows = spark.read.options(**opts).csv(paths)
    return rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns])


def register_catalog_table(spark: SparkSession, database: str, table: str, path: str,
                           fmt: str = "parquet") -> str:
    """Register files at ``path`` as an external catalog table (names use underscores).
    An existing registration is pointed at ``path``; returns the qualified name."""
    name = f"`{database}`.`{table}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING {fmt} LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(f"{database}.{table}")
    return f"{database}.{table}"


def scan_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """A registered table, with the catalog's schema."""
    return spark.table(f"`{database}`.`{table}`")
