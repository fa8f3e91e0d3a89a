"""Global ordering with a dense 1-based sequence number, without a single-task window.

A window over the whole table (``row_number()`` with no partition) would pull every
row into one task.  Instead rows are range-partitioned on the sort key and sorted
within partitions; each row's position is its partition's offset (the sizes of all
earlier partitions, one row per partition, so the broadcast is bounded by the
partition count) plus its index inside the partition.  The tagged rows are
checkpointed first so both passes see the same materialised partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def number_rows(df: DataFrame, order: Sequence[Column], seq: str = "seq",
                partitions: int | None = None) -> DataFrame:
    """Sort ``df`` by ``order`` and add ``seq``: the 1-based position in that order.

    ``order`` must be a total order for the numbering to be reproducible.  Rows come
    back range-partitioned and sorted, so reading partitions in order yields ``seq``
    order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = (ranged.withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    numbered = numbered.withColumn(seq, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint"))
    return numbered.drop("_part", "_row", "_first", "_offset").sortWithinPartitions(seq)
