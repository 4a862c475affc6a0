"""Items of a site: how often they move, and whether audits reach the bins that hold them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktake.operators import movements as mv
from stocktake.operators.ordinal import with_ordinal
from stocktake.operators.stock import site_inventory
from stocktake.session import bounded_broadcast

#: Percent of all movements before which an item still belongs to class A or B.
CLASS_LIMITS = {"A": 80, "B": 95}


def item_moves(inventory_txns: DataFrame, start: datetime | None) -> DataFrame:
    """``(item_code, moves)``: distinct counted movements of each item after ``start``."""
    moves = mv.stock_movements_with_items(inventory_txns)
    if start is not None:
        moves = moves.where(F.col("insert_time") > F.lit(start))
    return moves.groupBy("item_code").agg(F.count_distinct("txn_id").alias("moves"))


def with_abc_class(items: DataFrame) -> DataFrame:
    """Adds ``item_class`` to rows of ``item_code`` (distinct) and ``moves``.

    Items are ordered by moves, the busiest first, then by code. Class A ends
    where the items before hold 80% of all moves, class B where they hold 95%.
    An item that never moved is in class C.

    What stands before an item follows from its place in the order and the
    totals of the busier items, kept once for every number of moves that
    occurs. There are few of those: a billion movements have at most 45,000.
    """
    placed = with_ordinal(items, [F.desc("moves"), F.asc("item_code")], "_place")
    busier = Window.orderBy(F.desc("moves")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("moves").agg(F.count(F.lit(1)).alias("n"))
    levels = sizes.select("moves", F.coalesce(F.sum("n").over(busier), F.lit(0)).alias("_items_before"),
                          F.coalesce(F.sum(F.col("n") * F.col("moves")).over(busier), F.lit(0)).alias("_moves_before"))
    total = sizes.agg(F.sum(F.col("n") * F.col("moves")).alias("total")).scalar()
    before = F.col("_moves_before") + F.col("moves") * (F.col("_place") - 1 - F.col("_items_before"))
    item_class = F.when(F.col("moves") == 0, "C")
    for name, percent in CLASS_LIMITS.items():
        item_class = item_class.when(before * 100 < total * percent, name)
    return (placed.join(bounded_broadcast(levels), "moves")
            .select(*items.columns, item_class.otherwise("C").alias("item_class")))


def abc_count_coverage(inventory: DataFrame, inventory_txns: DataFrame, cycles: DataFrame, site: str,
                       start: datetime | None) -> DataFrame:
    """Per item stocked at ``site``: its class, its moves since ``start``, its bins and those counted already."""
    held = site_inventory(inventory, site).where(F.col("bin").isNotNull()).select("item_code", "bin").distinct()
    bins = held.join(cycles.select("bin", "cycle1_date"), "bin", "left").groupBy("item_code").agg(
        F.count(F.lit(1)).alias("bins"), F.count("cycle1_date").alias("bins_counted"))
    items = bins.join(item_moves(inventory_txns, start), "item_code", "left").withColumn("moves", F.coalesce("moves", F.lit(0)))
    return with_abc_class(items).select("item_code", "item_class", "moves", "bins", "bins_counted")
