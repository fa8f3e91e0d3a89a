"""Token totals by source, language and tokenizer version, kept current from changes.

Each batch of changes adds signed counts: what a document held before is taken off, what it
holds now is added.  A batch is committed by one atomic rename to a folder named after it, so
a batch that is retried or sent twice counts once, and a failed one leaves no trace in totals.
From time to time all batches so far are folded into one total, so reading does not slow down
with their number.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tokens import TokenIds
from tidewater.sinks.versioned import move_new

TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(text: Column, tokenizer_path: str) -> Column:
    """Number of token ids of a text; 0 for null."""
    encoder = {}

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        if not encoder:
            encoder["encode"] = TokenIds(tokenizer_path).encode
        return pa.array([len(encoder["encode"](t.as_py() or "")) // 4 for t in texts], pa.int64())
    return count(text)


def signed_totals(changes: DataFrame, tokenizer_path: str, tokenizer: str) -> DataFrame:
    """Changes of the totals.  ``changes`` has structs ``before`` and ``after`` with source, lang and
    text: an insert has no before, a delete no after, a revision both.  Nulls in source and lang
    are groups of their own; a null text has no tokens but counts as a document."""
    sides = F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("doc")),
                              F.struct(F.lit(1).alias("sign"), F.col("after").alias("doc"))))
    rows = changes.select(sides.alias("side")).where("side.doc is not null").select("side.sign", "side.doc.*")
    return (rows.withColumn("n", count_tokens(F.col("text"), tokenizer_path))
            .groupBy("source", "lang").agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("n")).alias("tokens"))
            .select("source", "lang", F.lit(tokenizer).alias("tokenizer"), "documents", "tokens"))


class TokenTotals:
    """Totals stored under ``path``, which all executors can reach.

    ``batch-<name>`` holds the changes of a batch.  ``total-<n>`` holds the sum of the first n batches
    and their names.  Neither changes once it is there, so a reader always finds a consistent state.
    """

    def __init__(self, spark: SparkSession, path: str, fold_every: int = 50):
        self.spark, self.path, self.fold_every = spark, path.rstrip("/"), fold_every
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._root = self._hadoop.Path(self.path)
        self._files = self._root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, name: str) -> bool:
        return self._files.exists(self._hadoop.Path(f"{self.path}/{name}"))

    def _publish(self, pending: str, name: str) -> bool:
        """Give a finished folder its name; False if another run did so first."""
        try:
            move_new(self.spark, pending, f"{self.path}/{name}")
        except Exception:
            if self._exists(name):
                return False
            raise
        return True

    def applied(self, batch: str) -> bool:
        return self._exists(f"batch-{quote(batch, safe='')}")

    def apply(self, batch: str, changes: DataFrame, tokenizer_path: str, tokenizer: str) -> bool:
        """Add a batch to the totals; False if it was added before, however it got there."""
        if self.applied(batch):
            return False
        pending = f"{self.path}/_pending-{uuid.uuid4().hex}"
        signed_totals(changes, tokenizer_path, tokenizer).coalesce(1).write.parquet(pending)
        added = self._publish(pending, f"batch-{quote(batch, safe='')}")
        if len(self._state()[2]) >= self.fold_every:
            self.fold()
        return added

    def _state(self) -> tuple[str | None, list[str], list[str]]:
        """The newest total, the batches it holds, and the batches after it."""
        names = [f.getPath().getName() for f in self._files.listStatus(self._root)] if self._files.exists(self._root) else []
        total = max((n for n in names if n.startswith("total-")), default=None)
        held = self.spark.read.parquet(f"{self.path}/{total}/batches").collect() if total else []
        held = [r["name"] for r in held]
        return total, held, sorted({n for n in names if n.startswith("batch-")} - set(held))

    def fold(self) -> None:
        """Sum up all batches so far.  A stop on the way changes nothing."""
        total, held, later = self._state()
        if not later:
            return
        pending = f"{self.path}/_pending-{uuid.uuid4().hex}"
        self._sum(total, later).coalesce(1).write.parquet(f"{pending}/sums")
        names = self.spark.createDataFrame([(n,) for n in held + later], "name string")
        names.coalesce(1).write.parquet(f"{pending}/batches")
        self._publish(pending, f"total-{len(held) + len(later):012d}")

    def _sum(self, total: str | None, later: list[str]) -> DataFrame:
        folders = [f"{self.path}/{n}" for n in ([f"{total}/sums"] if total else []) + later]
        rows = self.spark.read.schema(TOTALS).parquet(*folders) if folders else self.spark.createDataFrame([], TOTALS)
        return (rows.groupBy("source", "lang", "tokenizer")
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents <> 0 or tokens <> 0"))

    def totals(self) -> DataFrame:
        """Documents and tokens by source, lang and tokenizer; groups that are empty now are left out."""
        total, _, later = self._state()
        return self._sum(total, later)
