"""Global row positions without a single-partition sort.

Spark sorts with a range-partitioned shuffle, so partition i holds keys that
all come before those of partition i + 1.  A 1-based position is then the
number of rows in earlier partitions plus the position inside the partition.
The per-partition counts form a table with one row per partition, whose size
is bounded by the partition count, so it is safe to broadcast.  The sorted
rows are checkpointed first, so both passes see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perfledger.session import reliable_checkpoint

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_position(df: DataFrame, order: Sequence[str | Column], name: str = "seq") -> DataFrame:
    """``df`` in the given order with a 1-based position column ``name``."""
    ordered = reliable_checkpoint(df.orderBy(*order))
    partition = F.spark_partition_id().cast("long")
    tagged = ordered.select(
        "*",
        partition.alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(partition, _ROW_BITS)).alias("_pos"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    positioned = tagged.join(F.broadcast(offsets), "_part")
    return positioned.select(
        *[c for c in df.columns], (F.col("_offset") + F.col("_pos") + 1).cast("long").alias(name)
    ).orderBy(name)
