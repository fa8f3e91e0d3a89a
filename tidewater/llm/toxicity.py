"""Toxic passages: maximum-scoring segments over word log-odds.

Every word gets the log-odds of standing in a toxic rather than a clean text.  Its Dirichlet
prior is what its stems (first letters) say, so inflected and rare forms borrow from their
relatives.  A linear-time scan then finds all maximal passages whose summed log-odds stand
out, and the best passage of a text is judged against the extreme values that clean texts of
the same length reach by chance.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, replace
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import free_name, letter_words
from tidewater.session import read_table

#: Word counts are kept by hash in this many slots, so the model's size is fixed.
SLOTS = 1 << 20
FOUND = "words int, best double, score double, passages array<struct<first:int,last:int,score:double>>"


def _slots(word: bytes) -> tuple[int, int, int]:
    """Slots of a word's two stems and of the word itself, from general to special."""
    return (crc32(word[:4] + b"-") % SLOTS, crc32(word[:5] + b"--") % SLOTS, crc32(word) % SLOTS)


@dataclass
class ToxicityModel:
    toxic: np.ndarray           # by slot: toxic training texts with the word
    seen: np.ndarray            # by slot: all training texts with the word
    rate: float                 # share of toxic texts, summed over all words
    prior: float = 10.0         # weight of a stem's rate, in texts
    drift: float = 2.0          # what each word costs a passage
    mode: float = 0.0           # extreme-value fit of the best passage in clean texts
    scale: float = 1.0
    slope: float = 1.0          # logistic calibration of the standardised best passage
    bias: float = 0.0

    def weight(self, word: bytes) -> float:
        p = self.rate
        for slot in _slots(word):
            p = (float(self.toxic[slot]) + self.prior * p) / (float(self.seen[slot]) + self.prior)
        return math.log(p / (1 - p)) - math.log(self.rate / (1 - self.rate)) - self.drift

    def standard(self, best, words):
        """The best passage's score on the scale of what clean texts of that length reach."""
        return (best - self.mode) / self.scale - np.log(np.maximum(words, 1))

    def probability(self, best: float, words: int) -> float:
        x = self.slope * float(self.standard(best, words)) + self.bias
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, x))))


def segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first, end, score), in linear time.

    Each is as good as any segment inside it or overlapping it, so none hides another.
    """
    low, high, first, end, link = [], [], [], [], []
    for i, (s, total) in enumerate(zip(scores, accumulate(scores))):
        if s <= 0:
            continue
        a, b, start, j = total - s, total, i, len(low) - 1
        while True:
            while j >= 0 and low[j] >= a:
                j = link[j]
            if j < 0 or high[j] >= b:
                break
            a, start, k, j = low[j], first[j], j, link[j]
            del low[k:], high[k:], first[k:], end[k:], link[k:]
        for column, value in ((low, a), (high, b), (first, start), (end, i + 1), (link, j)):
            column.append(value)
    return [(f, e, h - lo) for f, e, h, lo in zip(first, end, high, low)]


class _Weights(dict):
    def __init__(self, model: ToxicityModel, limit: int = 300_000):
        super().__init__()
        self._weight, self._limit = model.weight, limit

    def __missing__(self, word: bytes) -> float:
        if len(self) >= self._limit:
            self.clear()
        self[word] = w = self._weight(word)
        return w


def toxicity(text: Column, shared) -> Column:
    """Column of words, best (best passage), score (0 to 1) and the significant passages
    (word positions, end exclusive) of a text; ``shared`` is a broadcast model (see ``share``).
    Null and empty texts have no words and no passages."""
    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        if "memo" not in shared.value:  # kept by the worker from batch to batch
            model = ToxicityModel(**shared.value)
            shared.value["memo"] = model, _Weights(model)
        (model, weights), out = shared.value["memo"], []
        for t in texts:
            words = letter_words(t.as_py())
            found = segments([weights[w] for w in words])
            best, n = max((s for _, _, s in found), default=0.0), len(words)
            stand_out = [{"first": a, "last": b, "score": s} for a, b, s in found if model.standard(s, n) > 3]
            out.append({"words": n, "best": best, "score": model.probability(best, n), "passages": stand_out})
        return pa.array(out, pa.struct([("words", pa.int32()), ("best", pa.float64()), ("score", pa.float64()), (
            "passages", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())])))]))
    return scan(text)


def share(spark: SparkSession, model: ToxicityModel):
    """Send the model, whose size is fixed, to the executors."""
    return spark.sparkContext.broadcast(dict(vars(model)))


def count_words(labelled: DataFrame) -> DataFrame:
    """Texts by slot, those labelled toxic and all; slot -1 has the totals over all words.  A word
    counts once per text, so one that a single text repeats weighs no more than that text."""
    def count(batches):
        for batch in batches:
            words = (Counter(), Counter())
            for text, toxic in zip(batch.column(0), batch.column(1)):
                words[toxic.as_py()].update(set(letter_words(text.as_py())))
            by_label = []
            for counter in words:
                slots = np.array([_slots(w) for w in counter], np.int64).reshape(-1, 3)
                times = np.fromiter(counter.values(), np.int64, len(counter))
                by_label.append(np.append(np.bincount(slots.ravel(), np.repeat(times, 3), SLOTS), times.sum()))
            clean, bad = by_label
            used = np.flatnonzero(clean + bad)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(used == SLOTS, -1, used), pa.int64()), pa.array(bad[used].astype(np.int64)),
                 pa.array((clean + bad)[used].astype(np.int64))], ["slot", "toxic", "seen"])

    return (labelled.select("text", F.col("toxic").cast("int")).mapInArrow(count, "slot long, toxic long, seen long")
            .groupBy("slot").agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen")))


def train(docs: DataFrame, labels: DataFrame, max_labels: int = 100_000) -> ToxicityModel:
    """Fit on at most ``max_labels`` labelled rows (doc_id, toxic 0/1), chosen by hash.

    Three quarters give the word counts; the rest, unseen by them, give the calibration.
    Rows with a null label or id take no part.  Without any words the model calls nothing toxic.
    """
    spark = docs.sparkSession
    sample = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
              .select("doc_id", "toxic", (F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(4)) == 0).alias("held")))
    # The sample has at most max_labels rows of three small columns.
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    counts = count_words(labelled.where("not held")).toArrow()  # at most a row per slot
    slot, bad, every = (counts.column(c).to_numpy() for c in ("slot", "toxic", "seen"))
    toxic, seen, total = np.zeros(SLOTS, np.float32), np.zeros(SLOTS, np.float32), slot < 0
    toxic[slot[~total]], seen[slot[~total]] = bad[~total], every[~total]
    rate = (float(bad[total].sum()) + 1) / (float(every[total].sum()) + 20)
    model = ToxicityModel(toxic, seen, rate)
    found = toxicity(F.col("text"), share(spark, model))
    rows = labelled.where("held").select("toxic", found.alias("f")).select("toxic", "f.words", "f.best").toArrow()
    return calibrate(model, *(rows.column(c).to_numpy().astype(float) for c in ("best", "words", "toxic")))


def calibrate(model: ToxicityModel, best: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Fit the extreme-value law of clean texts, then a logistic curve over standardised scores."""
    clean = toxic == 0
    if clean.sum() < 2 or clean.all():
        return replace(model, slope=0.0, bias=-3.0)
    # The best of n chance passages follows a Gumbel law whose mode grows with log n.
    log_n = np.log(np.maximum(words, 1))
    scale = max(0.1, float(np.std(best[clean])) * math.sqrt(6) / math.pi)
    mode = float(np.mean(best[clean] - scale * log_n[clean])) - 0.5772 * scale
    model = replace(model, mode=mode, scale=scale)
    x = model.standard(best, words)
    x1 = np.stack([x, np.ones_like(x)], 1)
    fit, ridge = np.zeros(2), np.diag([0.1, 0.01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x1 @ fit, -30, 30)))
        step = np.linalg.solve((x1 * (p * (1 - p))[:, None]).T @ x1 + ridge, x1.T @ (toxic - p) - ridge @ fit)
        fit = fit + np.clip(step, -2, 2)
    return replace(model, slope=max(0.0, float(fit[0])), bias=float(fit[1]))


def _held_out() -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def _scored(spark: SparkSession, docs: DataFrame, tables: str, name: str) -> DataFrame:
    labels = read_table(spark, tables, "labels").where(~_held_out())
    model = train(docs, labels)
    return docs.withColumn(name, toxicity(F.col("text"), share(spark, model)))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fifth."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    s = F.col("found.score")
    return _scored(spark, docs, tables, "found").select(
        "doc_id", _held_out().alias("held_out"), s.alias("score"), (s >= 0.5).cast("int").alias("predicted"),
        F.col("found.passages").alias("passages"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents whose toxicity score stays under one half, with all their columns.  Null and empty
    texts are judged by the share of toxic labels alone; repeated rows are judged alike."""
    name = free_name(docs, "toxicity")
    return _scored(spark, docs, tables, name).where(F.col(name)["score"] < 0.5).drop(name)
