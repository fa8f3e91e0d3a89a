"""Helpers that the text operators share: word splitting, staging and free column names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import scratch_path

#: Maps A-Z to a-z, keeps digits, small letters and every byte of a non-ASCII character,
#: and turns anything else into a blank.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                 for b in range(256))


def letter_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z only) runs of letters, digits and non-ASCII characters, as UTF-8."""
    return utf8(text).translate(_LETTERS).split() if text else []


def blank_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z only) runs of anything but ASCII white space, as UTF-8."""
    return utf8(text).lower().split() if text else []


def utf8(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder all executors share and read it back: later steps
    then survive the loss of executors and do not compute it again."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, stem: str) -> str:
    """A column name based on ``stem`` that ``df`` does not use in any letter case."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem
