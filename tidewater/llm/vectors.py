"""Nearest vectors through multi-index hashing.

A rotation learned on a sample turns vectors into binary codes whose Hamming distance follows
the angle between them.  Codes are split into substrings of 16 bits, each with an index of its
own.  If two codes differ in at most r of their bits, some substring differs in at most r
divided by the number of substrings: probing all buckets that near finds every code within r.
What is found is ranked by the distance of the vectors themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import read_table

_ONES = np.bitwise_count(np.arange(1 << 16, dtype=np.uint32)).astype(np.uint8)


class Codes:
    """Learned codes: principal axes, rotated to lose the least when only signs are kept."""

    def __init__(self, sample: np.ndarray, bits: int = 128, rounds: int = 30):
        draw = np.random.default_rng(7)
        self.mean = sample.mean(0)
        centred = sample - self.mean
        axes = np.linalg.svd(centred, full_matrices=False)[2].T
        parts = []
        while sum(p.shape[1] for p in parts) < bits:
            flat = centred @ axes[:, :bits - sum(p.shape[1] for p in parts)]
            turn = np.linalg.qr(draw.normal(size=(flat.shape[1],) * 2))[0]
            for _ in range(rounds):
                u, _, v = np.linalg.svd(flat.T @ np.where(flat @ turn > 0, 1.0, -1.0), full_matrices=False)
                turn = u @ v
            parts.append(axes[:, :flat.shape[1]] @ turn)
        self.axes = np.concatenate(parts, 1)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """A row of 16-bit substrings for each vector."""
        return np.packbits((vectors - self.mean) @ self.axes > 0, axis=1).view(np.uint16)


def hamming(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _ONES[a ^ b].sum(-1, dtype=np.int64)


class MultiIndex:
    """Every substring's distinct values with the rows that have them."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.tables = [np.unique(column, return_inverse=True) for column in codes.T]

    def within(self, code: np.ndarray, radius: int, least: int) -> np.ndarray:
        """Rows within ``radius``; the nearest codes beyond it if those are fewer than ``least``."""
        found = np.zeros(len(self.codes), bool)
        for part, (values, rows) in zip(code, self.tables):
            found |= (_ONES[values ^ part] <= radius // len(code))[rows]
        near = np.flatnonzero(found)
        near = near[hamming(self.codes[near], code) <= radius]
        if len(near) < min(least, len(self.codes)):
            near = np.argsort(hamming(self.codes, code), kind="stable")[:least]
        return near


def fit(sample: np.ndarray, k: int, bits: int, share: float) -> tuple[Codes, int]:
    """Codes, and the radius that holds ``share`` of the sample's own k nearest neighbours."""
    codes = Codes(sample, bits)
    own, tries, radii = codes.encode(sample), sample[:500], []
    for i, vector in enumerate(tries):
        far = ((sample - vector) ** 2).sum(1)
        far[i] = np.inf
        radii.append(hamming(own[np.argsort(far)[:k]], own[i]))
    return codes, int(np.quantile(np.concatenate(radii), share)) if len(sample) > 1 else bits


def valid_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles) without null, zero or non-finite vectors."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    return (table.where(F.coalesce(F.col("vec_id").isNotNull() & finite & some, F.lit(False)))
            .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")))


def nearest(queries: DataFrame, table: DataFrame, k: int = 10, bits: int = 128, share: float = 0.97,
            sample_rows: int = 20_000, block: int = 4096) -> DataFrame:
    """The ``k`` nearest rows of ``table`` to every row of ``queries`` (both vec_id, embedding).

    Returns query_id, rank, vec_id, score (Euclidean distance), nearest first, ties to the smaller
    vec_id.  A query is never its own neighbour; repeated rows count once.  Invalid vectors, and
    those not as long as most, take no part.  Codes are learned on at most ``sample_rows`` rows;
    queries visit all rows in blocks of ``block``.
    """
    spark, rows = table.sparkSession, valid_vectors(table)
    result = "query_id long, vec_id long, score double"
    most = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if most is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == most["n"])
    asked = valid_vectors(queries).where(F.size("embedding") == most["n"]).dropDuplicates(["vec_id"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toArrow()
    codes, radius = fit(_matrix(sample.column(0).combine_chunks(), most["n"]), k, bits, share)

    def search(ids: np.ndarray, vectors: np.ndarray):
        def run(batches):
            wanted, best = codes.encode(vectors), [(np.zeros(0), np.zeros(0, np.int64))] * len(ids)
            for batch in batches:
                if not batch.num_rows:
                    continue
                own, data = batch.column(0).to_numpy(), _matrix(batch.column(1), vectors.shape[1])
                index = MultiIndex(codes.encode(data))
                for q, (query_id, vector) in enumerate(zip(ids, vectors)):
                    near = index.within(wanted[q], radius, 2 * k)
                    near = near[own[near] != query_id]
                    score = np.sqrt(((data[near] - vector) ** 2).sum(1))
                    score, found = np.append(best[q][0], score), np.append(best[q][1], own[near])
                    order = np.lexsort((found, score))
                    score, found = score[order], found[order]
                    new = np.append(True, (found[1:] != found[:-1]) | (score[1:] != score[:-1]))[:len(found)]
                    best[q] = score[new][:k], found[new][:k]
            sizes = [len(found) for _, found in best]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, sizes)), pa.array(np.concatenate([f for _, f in best])),
                 pa.array(np.concatenate([s for s, _ in best]))], ["query_id", "vec_id", "score"])
        return rows.mapInArrow(run, result)

    blocks, found = max(1, math.ceil(asked.count() / block)), None
    for b in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).orderBy("vec_id").toArrow()
        if part.num_rows:
            some = search(part.column(0).to_numpy(), _matrix(part.column(1).combine_chunks(), most["n"]))
            found = some if found is None else found.union(some)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    table = read_table(spark, tables, "embeddings")
    return nearest(table.where(F.col("vec_id") % 100 == 0), table)
