"""Surrogate keys that are unique, stable and computed in parallel.

An unpartitioned ``row_number`` would run in one task, and
``monotonically_increasing_id`` alone depends on partitioning. Instead the
new rows are (optionally) range-partitioned and sorted by their natural key,
checkpointed so partition contents and order are fixed even if an executor
is lost, counted per partition (one small row per partition reaches the
driver), and numbered as ``start_after + partition offset + position``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def assign_surrogate_keys(df: DataFrame, sk_col: str, order_by: list[str] | None = None,
                          start_after: int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``sk_col`` numbering the rows ``start_after + 1, + 2, ...``.

    With ``order_by`` the numbering follows that order across the whole
    table; without it the order is arbitrary but still unique and dense.
    """
    if order_by:
        # Without an explicit count, adaptive execution sizes the range
        # partitions from the data (a small dimension becomes one partition).
        ranged = (df.repartitionByRange(partitions, *order_by) if partitions
                  else df.repartitionByRange(*order_by))
        shaped = ranged.sortWithinPartitions(*order_by)
    else:
        shaped = df
    fixed = shaped.checkpoint(eager=True)
    counts = dict(fixed.groupBy(F.spark_partition_id().alias("p")).count().collect())
    n_parts = fixed.rdd.getNumPartitions()
    offsets, running = [], 0
    for p in range(n_parts):
        offsets.append(running)
        running += counts.get(p, 0)
    pid = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), pid + 1)
    return fixed.withColumn(sk_col, F.lit(start_after).cast("bigint") + offset + position + 1)


def max_key(df: DataFrame | None, sk_col: str) -> int:
    """Largest key of an existing table, 0 when it is empty or absent."""
    if df is None:
        return 0
    value = df.agg(F.max(sk_col)).first()[0]
    return int(value or 0)
