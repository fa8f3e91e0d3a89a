"""Near-duplicate documents by word shingles: MinHash bands, then sequential Bayesian checks.

1. Documents with the same shingle set collapse to one.
2. Banded MinHash signatures put sets that may be similar in common buckets; sets connected by
   buckets form clusters, outside which no link can lie (but for a chance below one in a million).
3. Within clusters, signatures are compared batch by batch.  A pair is dropped once the posterior
   probability that it reaches the threshold falls below the chosen miss probability; survivors
   are confirmed on their full shingle sets.

Clusters are compared in groups of similar set size and bounded number, so neither a crowd of
copies nor a chain of look-alikes has to fit in one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import blank_words, free_name, stage
from tidewater.operators.components import connected_components
from tidewater.session import read_table


@dataclass(frozen=True)
class Settings:
    """words: per shingle; percent: least similarity; bands x rows: signature; miss: probability
    at which a pair may be dropped unchecked; group: most sets compared at once, twice over."""
    words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 5
    miss: float = 1e-7
    group: int = 2000

    def seeds(self) -> tuple[np.ndarray, np.ndarray]:
        draw = np.random.default_rng(20).integers(0, 2 ** 64, (2, self.bands * self.rows), np.uint64)
        return draw[0], draw[1] | np.uint64(1)

    def least_matches(self, compared: int) -> int:
        """Fewest equal minima among ``compared`` that keep a pair: with a uniform prior, the
        posterior chance of similarity t or more is that of at most m successes in n + 1 at t."""
        t, total = self.percent / 100, 0.0
        for m in range(compared + 1):
            total += math.comb(compared + 1, m) * t ** m * (1 - t) ** (compared + 1 - m)
            if total >= self.miss:
                return m
        return compared


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles; a shorter text is one shingle."""
    from xxhash import xxh3_64_intdigest as digest
    found = blank_words(text)
    if len(found) < words:
        return np.array([digest(b" ".join(found))] if found else [], np.uint64)
    ids = np.fromiter(map(digest, found), np.uint64, len(found))
    n, mixed = len(ids) - words + 1, np.zeros(len(ids) - words + 1, np.uint64)
    for k in range(words):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + ids[k:k + n]
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed * np.uint64(0xD6E8FEB86659FD93))


def signature(shingles: np.ndarray, seeds: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Least value of the set under each seeded hash function."""
    flip, times = seeds
    least = np.full(len(flip), 2 ** 64 - 1, np.uint64)
    for i in range(0, len(shingles), 1024):
        np.minimum(least, ((shingles[i:i + 1024, None] ^ flip) * times).min(0), out=least)
    return least


def _describe(docs: DataFrame, s: Settings) -> DataFrame:
    """A row per document: node (a number of its own), doc_id, text_hash, n, the set's print, bands."""
    def describe(batches):
        from xxhash import xxh3_64_intdigest, xxh3_128_digest
        node, seeds = TaskContext.get().partitionId() << 40, s.seeds()
        for batch in batches:
            n, prints, bands = [], [], []
            for text in batch.column(2):
                shingles = shingle_set(text.as_py(), s.words)
                n.append(len(shingles))
                prints.append(xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                least = signature(shingles, seeds).reshape(s.bands, s.rows) if len(shingles) else ()
                bands.append(np.array([xxh3_64_intdigest(b.tobytes(), k) for k, b in enumerate(least)],
                                      np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(node, node + len(n)), pa.int64()), batch.column(0), batch.column(1),
                 pa.array(n, pa.int64()), pa.array(prints, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["node", "doc_id", "text_hash", "n", "print", "bands"])
            node += len(n)

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return stage(rows.mapInArrow(describe, "node long, doc_id long, text_hash long, n long, print binary, "
                                           "bands array<long>"), "shingle-sets")


def link(members: list[tuple[int, np.ndarray, int, bool]], s: Settings) -> list[tuple[int, int]]:
    """Links that connect the members as all their links would.

    A member is (node, shingle set, half, above).  Pairs already connected are not compared, nor
    are pairs that other groups cover: both above, or in one half where there are two.
    """
    seeds = s.seeds()
    nodes = [m[0] for m in members]
    marks = np.stack([signature(m[1], seeds) for m in members])
    half, above = np.array([m[2] for m in members]), np.array([m[3] for m in members])
    split, part, found = len(set(half.tolist())) > 1, np.arange(len(members)), []
    for i in range(len(members) - 1):
        apart = part[i + 1:] != part[i]
        if above[i]:
            apart &= ~above[i + 1:]
        if split:
            apart &= half[i + 1:] != half[i]
        rest = np.flatnonzero(apart) + i + 1
        alike = np.zeros(len(rest), np.int64)
        for first in range(0, marks.shape[1], 40):
            if not len(rest):
                break
            last = min(first + 40, marks.shape[1])
            alike = alike + (marks[rest, first:last] == marks[i, first:last]).sum(1)
            keep = alike >= s.least_matches(last)
            rest, alike = rest[keep], alike[keep]
        for j in rest[np.argsort(-alike, kind="stable")]:
            if part[i] == part[j]:
                continue
            a, b = members[i][1], members[j][1]
            common = len(np.intersect1d(a, b, assume_unique=True))
            if 100 * common >= s.percent * (len(a) + len(b) - common):
                found.append((nodes[i], nodes[j]))
                part[part == part[j]] = part[i]
    return found


def near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Group documents (doc_id, text) that links of the given similarity connect.

    Returns a row per document: doc_id, text_hash (xxhash64 of its text), n_shingles and
    component_id, the smallest doc_id reachable.  Null and wordless texts have no shingles and
    stand alone.  Repeated rows are copies of one another; ids may be null or repeat.
    """
    s, spark = settings, docs.sparkSession
    rows = _describe(docs, s)
    sets = stage(rows.where("n > 0").groupBy("print").agg(
        F.min("node").alias("node"), F.first("n").alias("n"), F.first("bands").alias("bands")), "distinct-sets")

    # Candidates: each bucket's sets hang on its least one.
    banded = sets.select("node", F.explode("bands").alias("bucket"))
    shared = (banded.groupBy("bucket").agg(F.min("node").alias("least"), F.max("node").alias("most"))
              .where("least < most").select("bucket", "least"))
    edges = banded.join(shared, "bucket").where("node <> least").select(F.col("node").alias("a"), F.col("least").alias("b"))
    stars = connected_components(edges)
    clusters = stars.select("node", F.col("root").alias("cluster")).union(stars.select("root", "root").distinct())

    # Sets of similarity t have sizes within a factor t: neighbouring size classes suffice.
    step = math.log(100 / s.percent) * 1.000001
    ranked = (sets.select("node", "n").join(clusters, "node")
              .withColumn("rank", F.floor(F.log("n") / step)))
    placed = ranked.select("node", "cluster", F.explode(F.array("rank", F.col("rank") - 1)).alias("class"), "rank")
    sizes = (placed.groupBy("cluster", "class")
             .agg(F.count("*").alias("size"), F.min("rank").alias("lowest")).where("size > 1 and lowest = class")
             .withColumn("parts", F.ceil(F.col("size") / s.group).cast("int")))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    groups = (placed.join(sizes, ["cluster", "class"])
              .select("node", "cluster", "class", (F.col("rank") > F.col("class")).alias("above"), own.alias("half"),
                      F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
              .select("node", F.struct("cluster", "class", F.least("half", "other").alias("i"),
                                       F.greatest("half", "other").alias("j"), "half", "above").alias("group"))
              .groupBy("node").agg(F.collect_list("group").alias("groups")))
    wanted = groups.join(rows.select("node", "doc_id", "text_hash"), "node")
    links = _compare(docs, wanted, s)

    linked = connected_components(links)
    named = (rows.where("n > 0").groupBy("print").agg(F.min("node").alias("node"), F.min("doc_id").alias("least_id"))
             .join(linked, "node", "left").withColumn("root", F.coalesce("root", "node")))
    roots = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = named.join(roots, "root").select("print", "component_id")
    return (rows.join(named, "print", "left")
            .select("doc_id", "text_hash", F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def _compare(docs: DataFrame, wanted: DataFrame, s: Settings) -> DataFrame:
    """Links (a, b) among the wanted sets, group by group."""
    def full_sets(batches):
        for batch in batches:
            sets = [shingle_set(t.as_py(), s.words).tobytes() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sets, pa.binary())],
                                             ["node", "groups", "shingles"])

    def compare(table: pa.Table) -> pa.Table:
        rows = {r["node"]: (r["node"], np.frombuffer(r["shingles"], np.uint64), r["half"], r["above"])
                for r in table.to_pylist()}
        found = link([rows[k] for k in sorted(rows)], s) if len(rows) > 1 else []
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    same = (texts["doc_id"].eqNullSafe(wanted["doc_id"])) & (texts["text_hash"] == wanted["text_hash"])
    sets = (texts.join(wanted, same).select("node", "groups", "text")
            .mapInArrow(full_sets, f"node long, groups {wanted.schema['groups'].dataType.simpleString()}, shingles binary"))
    return (sets.select("node", "shingles", F.explode("groups").alias("g")).select("node", "shingles", "g.*")
            .groupBy("cluster", "class", "i", "j").applyInArrow(compare, "a long, b long"))


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles at similarity 0.8."""
    docs = read_table(spark, tables, "documents")
    found = near_duplicates(docs, Settings(words=4))
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str | None = None) -> DataFrame:
    """One document of every near-duplicate group (five-word shingles, similarity 0.8), the one
    with the smallest doc_id, with all columns; of repeated rows one stays."""
    own, hashed, leaves = (free_name(docs, stem) for stem in ("id", "text_hash", "leaves"))
    found = near_duplicates(docs)
    gone = (found.where("n_shingles > 0").groupBy("doc_id", "text_hash")
            .agg(F.count("*").alias("times"), F.min("component_id").alias("component_id"))
            .withColumn("leaves", ~F.col("doc_id").eqNullSafe(F.col("component_id"))).where("leaves or times > 1")
            .select("doc_id", F.col("text_hash").alias("hash"), "leaves").toDF(own, free_name(docs, "hash"), leaves))
    marked = docs.withColumn(hashed, F.xxhash64("text"))
    same = marked["doc_id"].eqNullSafe(gone[own]) & (marked[hashed] == gone[gone.columns[1]])
    marked = marked.join(gone, same, "left").where(~F.coalesce(leaves, F.lit(False)))
    repeated = marked.where(F.col(leaves).isNotNull()).dropDuplicates(["doc_id", hashed])
    return marked.where(F.col(leaves).isNull()).union(repeated).select(*docs.columns)
