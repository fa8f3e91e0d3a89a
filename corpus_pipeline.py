"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, documents, folder of stored tables) and returns a DataFrame, which is
written as Parquet and read again before the next, so a lost executor never costs more than the
stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.common import stage
from tidewater.llm.contamination import drop_contaminated
from tidewater.llm.near_duplicates import drop_near_duplicates
from tidewater.llm.packing import pack_documents
from tidewater.llm.secret_scan import mask_secrets
from tidewater.llm.toxicity import drop_toxic
from tidewater.session import read_table


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token sequences of at most 1024 ids: where each piece of each document goes, with its ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, tables, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables), name)
    return docs
