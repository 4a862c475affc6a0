"""Bin types: one current definition per name, order types and SKU types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.functions import normalize_name, slot_count


def resolve_descriptors(descriptors: DataFrame) -> DataFrame:
    """One current row per exact type name, with its flags and slot count.

    The current row has the greatest ``updated_time``, ties broken by the
    greatest ``descriptor_id``. An absent order flag means usable for orders;
    an absent containable flag means not containable.
    """
    current = F.max(F.struct(
        "updated_time", "descriptor_id", "usable_for_orders",
        "item_containable", "length", "width")).alias("cur")
    resolved = descriptors.groupBy("name").agg(current, F.count(F.lit(1)).alias("versions"))
    is_order = F.coalesce(F.col("cur.usable_for_orders"), F.lit(True))
    return resolved.select(
        "name",
        F.col("cur.descriptor_id").alias("descriptor_id"),
        "versions",
        is_order.alias("is_order_type"),
        (F.coalesce(F.col("cur.item_containable"), F.lit(False)) & ~is_order).alias("is_sku_type"),
        slot_count(F.col("cur.length"), F.col("cur.width")).alias("slot_count"),
    )


def order_descriptor_names(descriptors: DataFrame) -> DataFrame:
    """Distinct normalised names of types usable for orders (flag true or absent)."""
    return (descriptors
            .where(F.coalesce(F.col("usable_for_orders"), F.lit(True))
                   & F.col("name").isNotNull() & (F.col("name") != ""))
            .select(normalize_name("name").alias("name_key"))
            .distinct())


def sku_descriptors(descriptors: DataFrame) -> DataFrame:
    """Current types that hold stock and are not order types, with slot counts."""
    return (resolve_descriptors(descriptors)
            .where("is_sku_type")
            .select("name", "slot_count"))
