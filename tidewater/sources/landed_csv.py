"""Landed CSV files held as table rows (file id, name, landing time, whole content).

``with_header`` files name their columns in a header line (any order, matched by
name); ``headerless`` files have fixed positional columns.  Both keep every value
as text, exactly as written; an empty field is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.csv_text import csv_fields, csv_records, field_by_name

CUSTOMER_COLUMNS = ("customer_id", "customer_name", "mobile_number", "email", "address", "zip_code", "age")
STOCK_COLUMNS = ("sku", "warehouse", "qty", "unit_cost", "note")


def file_records(files: DataFrame, keep: Sequence[str] = ("file_id",)) -> DataFrame:
    """One row per record of every file: ``keep`` columns, 1-based ``record_no`` and ``fields``."""
    recs = files.select(*keep, F.posexplode(csv_records(F.col("content"))).alias("_i", "_record"))
    return recs.select(*keep, (F.col("_i") + 1).alias("record_no"), csv_fields(F.col("_record")).alias("fields"))


def with_header(files: DataFrame, columns: Sequence[str] = CUSTOMER_COLUMNS,
                keep: Sequence[str] = ("file_id",)) -> DataFrame:
    """Data records of header files: ``keep`` columns, 1-based ``line_no`` among the
    file's data records, then ``columns`` as text located by header name."""
    recs = files.select(*keep, csv_records(F.col("content")).alias("_records"))
    recs = recs.select(*keep,
                       F.transform(csv_fields(F.get(F.col("_records"), 0)), lambda h: F.trim(h)).alias("_header"),
                       F.posexplode(F.slice("_records", 2, F.greatest(F.size("_records"), F.lit(1)))).alias("_i", "_record"))
    recs = recs.select(*keep, "_header", (F.col("_i") + 1).alias("line_no"), csv_fields(F.col("_record")).alias("_fields"))
    return recs.select(*keep, "line_no", *[field_by_name(F.col("_header"), F.col("_fields"), c).alias(c) for c in columns])


def headerless(files: DataFrame, columns: Sequence[str] = STOCK_COLUMNS,
               keep: Sequence[str] = ()) -> DataFrame:
    """Records of headerless files as positional text columns; short records are padded
    with null and fields past the last column are ignored."""
    recs = file_records(files, keep or ("file_id",))
    out = recs.select(*keep, *[F.get(F.col("fields"), i).alias(c) for i, c in enumerate(columns)])
    return out
