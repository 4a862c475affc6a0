"""Approximate aggregates for dashboards: distinct counts per location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.functions import strip_ws


def distinct_items_estimate(inventory: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines and HyperLogLog++ estimate of distinct items per stripped location."""
    return (inventory.groupBy(strip_ws("mhe").alias("location"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("item_code", rsd).cast("double").alias("estimated_items")))
