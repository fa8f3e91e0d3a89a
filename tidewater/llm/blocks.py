"""Blocks of documents that exchange statistics with the whole corpus.

Some statistics (counts of phrases, contexts or words) are too many to send to every worker, yet a
document needs just a few of them.  Documents are therefore kept in blocks of bounded size.  A block
sends each of its distinct keys once to the part of the statistics that the key belongs to, and gets
back the answers for these keys alone, so traffic follows the texts and no worker holds it all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import scratch_path


def stage_blocks(docs: DataFrame, block_bytes: int = 32 << 20) -> tuple[DataFrame, int]:
    """Write ``docs`` to the shared folder in files of about ``block_bytes`` of ``text`` and read them
    back with the number of their file as ``block``; also the bytes of all texts."""
    spark = docs.sparkSession
    rows, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    files = size // block_bytes + 1
    path = scratch_path(spark, "blocks")
    (docs.coalesce(files).write.option("maxRecordsPerFile", rows // files + 1).option("compression", "zstd")
     .parquet(path))
    # A collision of two file names only makes a larger block.
    block = F.xxhash64("_metadata.file_name").alias("block")
    return spark.read.schema(docs.schema).parquet(path).select("*", block), size


def by_block(batches: Iterator[pa.RecordBatch], most: int = 8 << 20) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Each block (first column) with its rows, in pieces of about ``most`` bytes."""
    def pieces():
        for batch in batches:
            rows = max(1, len(batch) * most // max(most, batch.nbytes))
            blocks = batch.column(0).to_numpy(False)
            ends = np.union1d(np.flatnonzero(np.diff(blocks)) + 1, np.arange(rows, len(blocks) + rows, rows).clip(max=len(blocks)))
            for first, end in zip([0, *ends], ends):
                if first < end:
                    yield batch.slice(first, end - first)

    for block, found in groupby(pieces(), lambda piece: piece.column(0)[0].as_py()):
        yield block, found
