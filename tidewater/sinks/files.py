"""Folder writers for CSV, JSON and Parquet outputs.

CSV writers and readers share one option set so free text (commas, quotes, line
breaks, surrounding blanks, empty strings) round-trips exactly: values are quoted
with ``"`` and inner quotes doubled, blanks are not trimmed, a null is written as
nothing and an empty string as ``""``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Suffix of the in-file copy of a partition column (see ``with_exact_copy``).
EXACT_SUFFIX = "__value"

# Writer options for CSV that round-trips text unchanged.
CSV_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# Matching reader options: quoted fields may span lines, and only an unquoted empty
# field is null (the null token is a character that never occurs in text).
CSV_READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Replace (or with ``mode='append'`` add to) a folder of CSV files with a header."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


# Timestamps in JSON text keep their microseconds.
JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_json(df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None) -> None:
    """JSON lines; null fields are omitted by the format, so read back with a schema."""
    writer = df.write.mode(mode).options(**JSON_TIMES)
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)


def write_json_compressed(df: DataFrame, path: str, mode: str, codec: str = "snappy") -> None:
    """Compressed, unpartitioned JSON lines (the save mode is required)."""
    write_json(df, path, mode=mode, compression=codec)


def with_exact_copy(df: DataFrame, by: str) -> DataFrame:
    """Add an in-file copy of partition column ``by`` and give an empty value a folder of its own.

    Spark writes a null and an empty string into the same default partition folder and reads
    both back as null, and replacing one would remove the other.  An empty string therefore
    becomes ``_`` in the folder's name, and names that begin with ``_`` get another one."""
    special = (F.col(by) == "") | F.col(by).startswith("_")
    folder = F.when(special, F.concat(F.lit("_"), F.col(by))).otherwise(F.col(by))
    return df.withColumn(f"{by}{EXACT_SUFFIX}", F.col(by)).withColumn(by, folder)


def restore_exact(df: DataFrame, by: str) -> DataFrame:
    """Replace partition column ``by`` read from folder names by its exact in-file copy."""
    copy = f"{by}{EXACT_SUFFIX}"
    if copy not in df.columns:
        return df
    return df.withColumn(by, F.col(copy)).drop(copy)


def write_by_category(df: DataFrame, root: str, by: str = "category", fmt: str = "json") -> None:
    """One folder per distinct value of ``by``; a run replaces only the values it holds
    and leaves the others (dynamic partition overwrite).  Null values get Spark's
    default partition folder, so they are kept rather than lost; the exact value is
    also kept in the files (read back with ``restore_exact``).

    Rows are rebalanced by ``by`` first: small values share tasks, each in one file, and a
    value holding a large share of the rows is split over several tasks.
    """
    parts = with_exact_copy(df.hint("rebalance", by), by)
    (parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(by).format(fmt).save(root))


def write_json_partitioned(df: DataFrame, path: str, mode: str, keys: Sequence[str]) -> None:
    """Uncompressed JSON lines partitioned by ``keys`` (the save mode is required).

    Rows are rebalanced by ``keys`` first, so a key holding a large share of the rows is
    split over several tasks and files, while small keys share tasks and have one file each.
    """
    df.hint("rebalance", *keys).write.mode(mode).option("compression", "none").partitionBy(*keys).json(path)


def write_parquet(df: DataFrame, path: str, mode: str, codec: str = "snappy") -> None:
    """Unpartitioned Parquet (the save mode is required)."""
    df.write.mode(mode).option("compression", codec).parquet(path)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append snappy-compressed rows to a table folder, creating it when missing."""
    df.write.format(fmt).mode("append").option("compression", "snappy").save(path)
