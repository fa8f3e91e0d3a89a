"""Flags for incomplete rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flag_required(df: DataFrame, columns: Sequence[str], flag: str = "isPkeyDataExist") -> DataFrame:
    """Add a never-null flag: true when every listed column is non-null (blank counts as present)."""
    present = F.lit(True)
    for c in columns:
        present = present & F.col(c).isNotNull()
    return df.withColumn(flag, present)
