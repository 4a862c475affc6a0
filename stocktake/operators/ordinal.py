"""Dense 1-based row numbers in a total order, computed without one big task.

A global ``row_number()`` window moves every row into a single partition.
Here rows are range-partitioned and sorted on the order keys; each row's
number is its position inside its partition plus the row count of all
earlier partitions (or of earlier partitions of the same group). Only the
per-partition counts, one row per partition and group, are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_ordinal(df: DataFrame, order: list[Column], name: str,
                 group: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Adds ``name``: 1..n over ``order`` (within ``group`` when given).

    ``order`` must be a total order (end with a unique key) so that the
    numbers are reproducible when a task is retried. A group that holds a
    large share of the rows is spread over many range partitions instead of
    one window task. The range-partitioned rows are checkpointed to the
    session's checkpoint folder, which also makes a retried task see the
    same numbers.
    """
    group = group or []
    keys = [F.col(g).asc() for g in group] + list(order)
    ranged = (df.repartitionByRange(partitions, *keys) if partitions
              else df.repartitionByRange(*keys)).sortWithinPartitions(*keys)
    # Materialise the numbered rows once: the counts below and the rows
    # themselves must come from the same range partitioning, and Spark would
    # otherwise sample the range bounds again for the (column-pruned) counts.
    tagged = (ranged.withColumn("_part", F.spark_partition_id())
              .withColumn("_rowid", F.monotonically_increasing_id())).checkpoint()
    spans = tagged.groupBy(*group, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rowid").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    offsets = offsets.select(*group, "_part", "_offset", "_first")
    if not group:
        # One row per range partition: bounded by the partition count.
        offsets = F.broadcast(offsets)
    offsets = offsets.toDF(*[f"_of_{c}" for c in offsets.columns])
    same = F.col("_part") == F.col("_of__part")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    numbered = tagged.join(offsets, same)
    ordinal = F.col("_of__offset") + (F.col("_rowid") - F.col("_of__first")) + 1
    return numbered.select(*df.columns, ordinal.cast("long").alias(name))
