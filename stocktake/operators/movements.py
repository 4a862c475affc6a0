"""Bin stows and stock movements: latest activity per bin, volumes, hot bins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktake.config import STOCK_MOVEMENT_TYPES
from stocktake.functions import exact_sum, local_date


def stow_moves(container_txns: DataFrame, site: str | None) -> DataFrame:
    """``MOVE`` transactions into ``site`` (every site when ``None``); repeats stay."""
    parent = F.col("parent")
    moves = container_txns.where(F.col("type") == "MOVE")
    moves = moves.where(parent.isNotNull() if site is None else parent == site)
    return moves.select("txn_id", F.col("parent").alias("site"), "bin", "insert_time")


def latest_stow(container_txns: DataFrame, site: str | None) -> DataFrame:
    """``(site, bin, stow_time)``: the latest stow of each bin into its site."""
    return (stow_moves(container_txns, site)
            .groupBy("site", "bin").agg(F.max("insert_time").alias("stow_time")))


def stock_movements(inventory_txns: DataFrame) -> DataFrame:
    """Movements of the 18 types that touch a bin; no time or site bound."""
    return (inventory_txns.where(F.col("type").isin(*STOCK_MOVEMENT_TYPES))
            .select("txn_id", "type", "source", "destination", "insert_time"))


def stock_movements_with_items(inventory_txns: DataFrame) -> DataFrame:
    """Counted movements with their item code and quantity."""
    return (inventory_txns.where(F.col("type").isin(*STOCK_MOVEMENT_TYPES))
            .select("txn_id", "type", "source", "destination", "item_code", "quantity", "insert_time"))


def bin_touches(movements: DataFrame) -> DataFrame:
    """One row per non-null source and destination of each movement.

    A single scan replaces a union of the two sides; an empty name is a
    value and stays.
    """
    sides = F.explode(F.array("source", "destination")).alias("bin")
    return movements.select(sides, "insert_time").where(F.col("bin").isNotNull())


def latest_movement(touches: DataFrame) -> DataFrame:
    """``(bin, movement_time)``: the latest touch of every container.

    Partial aggregation before the shuffle keeps a station that takes part in
    a large share of all movements from landing whole in one task.
    """
    return touches.groupBy("bin").agg(F.max("insert_time").alias("movement_time"))


def attach_last_movement(bins: DataFrame, stows: DataFrame, moves: DataFrame, zone: str) -> DataFrame:
    """Adds ``stow_time``, ``movement_time``, ``last_activity`` and its local date."""
    return with_last_activity(bins.join(stows, ["site", "bin"], "left"), moves, zone)


def with_last_activity(stowed: DataFrame, moves: DataFrame, zone: str) -> DataFrame:
    """As ``attach_last_movement``, for bins that have their ``stow_time`` already."""
    return (stowed.join(moves, "bin", "left")
            .withColumn("last_activity", F.greatest("stow_time", "movement_time"))
            .withColumn("last_movement_date", local_date("last_activity", zone)))


def dedup_transactions(txns: DataFrame) -> DataFrame:
    """One row per ``txn_id`` plus ``duplicates``, the extra copies dropped.

    Copies of a transaction are identical, so any one serves.
    """
    others = [c for c in txns.columns if c != "txn_id"]
    return (txns.groupBy("txn_id")
            .agg(*[F.any_value(c).alias(c) for c in others],
                 (F.count(F.lit(1)) - 1).alias("duplicates")))


def movement_hot_bins(inventory_txns: DataFrame, k: int) -> DataFrame:
    """The ``k`` containers touched most by distinct counted movements."""
    distinct_moves = stock_movements(inventory_txns).dropDuplicates(["txn_id"])
    counts = (bin_touches(distinct_moves).groupBy("bin")
              .agg(F.count(F.lit(1)).alias("touches")))
    top = counts.orderBy(F.desc("touches"), F.asc("bin")).limit(k)
    order = Window.orderBy(F.desc("touches"), F.asc("bin"))
    return top.withColumn("rank", F.row_number().over(order))


def daily_movement_volume(inventory_txns: DataFrame, zone: str) -> DataFrame:
    """Moves, pieces and distinct containers per local day and movement type."""
    moves = (inventory_txns.dropDuplicates(["txn_id"])
             .select("type", "source", "destination", "quantity",
                     local_date("insert_time", zone).alias("move_date")))
    volume = moves.groupBy("move_date", "type").agg(
        F.count(F.lit(1)).alias("moves"),
        exact_sum("quantity").cast("double").alias("pieces"))
    # Repeated deliveries do not change which containers took part.
    names = (inventory_txns.select(local_date("insert_time", zone).alias("move_date"), "type", F.explode(F.array("source", "destination")).alias("c"))
             .where(F.col("c").isNotNull() & (F.col("c") != "")))
    containers = names.groupBy("move_date", "type").agg(F.count_distinct("c").alias("containers"))
    return (volume.join(containers, ["move_date", "type"], "left")
            .select("move_date", "type", "moves", "pieces",
                    F.coalesce("containers", F.lit(0)).alias("containers")))


def late_transactions(txns: DataFrame, table_name: str, zone: str, lag_seconds: int) -> DataFrame:
    """Deduplicated rows, late rows and the largest delay per local arrival date."""
    rows = txns.dropDuplicates(["txn_id"]).select(
        local_date("record_time", zone).alias("record_date"),
        (F.unix_micros("record_time") - F.unix_micros("insert_time")).alias("delay_us"))
    return rows.groupBy("record_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay_us") > lag_seconds * 1_000_000).alias("late_rows"),
        F.floor(F.max("delay_us") / 1_000_000).cast("long").alias("max_delay_seconds"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def movement_heavy_hitters(inventory_txns: DataFrame, share: float) -> DataFrame:
    """Containers that take part in at least ``share`` of all touches.

    Counts are exact: one partially aggregated pass gives the touches per
    container, and their total (one number) sets the threshold.
    """
    counts = (bin_touches(stock_movements(inventory_txns))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("est_touches")))
    total = counts.agg(F.sum("est_touches")).scalar()
    return counts.where(F.col("est_touches") >= F.lit(share) * total)
