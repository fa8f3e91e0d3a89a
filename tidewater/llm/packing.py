"""Best-fit packing of documents into training sequences, planned on a length histogram.

Placing documents one by one would need a single task that sees them all.  The plan needs
only how many pieces there are of each length: best-fit over those counts, longest first,
gives for every length a short list of slot ranges.  Each piece then finds its slot by its
rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import stage
from tidewater.llm.tokens import TokenIds
from tidewater.session import read_table

PIECE = ("doc_id long, piece int, start long, length long, ids_crc32 long, input_ids array<int>, "
         "task int, nth long")


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 1024, end_id: int = 2,
                   keep_ids: bool = False) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences of at most ``size`` tokens.

    A document is its token ids and ``end_id``; a null text counts as empty.  Only documents
    longer than ``size`` are cut, into pieces of exactly ``size`` tokens but for the first.
    Returns one row per piece: doc_id, piece, start (ids of its document before it), length,
    ids_crc32, sequence_id and offset, and with ``keep_ids`` the ids themselves (input_ids).
    Repeated rows and null ids are packed like any others; an empty table gives no rows.
    """
    def pieces(batches):
        encode, seen = TokenIds(tokenizer_path).encode, defaultdict(int)
        task, end = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                n, doc = len(ids) // 4, doc_id.as_py()
                first = n % size or size
                cuts = [0, *range(first, n + 1, size)] if n > size else [0, n]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[4 * a:4 * b]
                    rows.append((doc, k, a, b - a, zlib.crc32(part),
                                 np.frombuffer(part, "<i4") if keep_ids else None, task, seen[b - a]))
                    seen[b - a] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)] if rows
                else [pa.array([], kind) for kind in kinds], names)

    names = [part.split()[0] for part in PIECE.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.int64()]
    cut = stage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECE), "pieces")

    # A piece's rank within its length: its number within its task, after those of earlier tasks.
    counts = cut.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = docs.sparkSession.createDataFrame(
        plan_slots(histogram, size),
        "slot_length long, first long, places long, wide long, sequence long, at long")

    ranked = cut.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth"))
    nth = F.col("rank") - F.col("first")
    # The plan has a few ranges for each of at most `size` lengths, whatever the corpus.
    placed = ranked.join(F.broadcast(slots), (F.col("length") == F.col("slot_length")) & nth.between(0, F.col("places") - 1))
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + nth % F.col("wide")).alias("sequence_id"),
        (F.col("at") + F.col("length") * F.floor(nth / F.col("wide"))).cast("long").alias("offset"),
        *(["input_ids"] if keep_ids else []))


def plan_slots(histogram: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts: rows of (length, first, places, wide, sequence, at).

    The pieces of ``length`` ranked from ``first`` fill ``places`` slots: piece by piece they go
    around ``wide`` neighbouring sequences from ``sequence`` on, at offset ``at`` and then behind
    one another.  Sequences with the same free room are handled together as ranges.
    """
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)
    plan, opened = [], 0
    for length in sorted(histogram, reverse=True):
        left, first = histogram[length], 0
        while left:
            room = next((r for r in range(length, size) if free[r]), size)
            fit = room // length
            if room < size:
                start, wide = free[room].pop()
            else:
                start, wide = opened, -(-left // fit)
                opened += wide
            # Whole sequences take `fit` pieces each; one more may take what is left.
            whole = min(wide, left // fit)
            for each, used in ((fit, whole), (left - whole * fit, 1 if whole < wide else 0)):
                if each and used:
                    plan.append((length, first, each * used, used, start, size - room))
                    free[room - each * length].append((start, used))
                    start, wide, first, left = start + used, wide - used, first + each * used, left - each * used
            if wide:
                free[room].append((start, wide))
    return plan


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens of a 50k byte-level vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, tables, "documents"), path)
