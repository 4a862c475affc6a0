"""Stock lines: site filter, per-bin totals and the stock-based reports."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.functions import exact_sum, strip_ws, zero_fill


def site_inventory(inventory: DataFrame, site: str) -> DataFrame:
    """Stock lines whose booked location, stripped of outer white space, is ``site``.

    Case matters and a null location never matches. All columns stay.
    """
    return inventory.where(strip_ws("mhe") == site)


def stock_per_site_bin(inventory: DataFrame, site: str | None) -> DataFrame:
    """``(site, bin, line_count, total_pieces)`` per booked location and bin.

    ``line_count`` counts rows, not items. ``total_pieces`` is the exact sum
    of the non-null quantities truncated toward zero, 0 when all are null.
    ``site=None`` keeps every location. Map-side partial aggregation absorbs
    bins that hold most of the lines.
    """
    location = strip_ws("mhe")
    lines = inventory.where(F.col("bin").isNotNull())
    lines = lines.where(location.isNotNull() if site is None else location == site)
    return (lines.groupBy(location.alias("site"), "bin")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 zero_fill(exact_sum("quantity")).alias("total_pieces")))


def stock_per_bin(inventory: DataFrame, site: str) -> DataFrame:
    """Stock line count and whole pieces per bin booked at ``site``."""
    return stock_per_site_bin(inventory, site).drop("site")


def attach_stock(bins: DataFrame, stock: DataFrame) -> DataFrame:
    """Adds ``line_count``/``total_pieces`` (0 when the bin has no line)."""
    joined = bins.join(stock, ["site", "bin"], "left")
    return (joined
            .withColumn("line_count", F.coalesce("line_count", F.lit(0)).cast("long"))
            .withColumn("total_pieces", F.coalesce("total_pieces", F.lit(0)).cast("long")))


def sku_count_per_bin(inventory: DataFrame, site: str) -> DataFrame:
    """Distinct item codes and line count per bin booked at ``site``."""
    return (site_inventory(inventory, site).where(F.col("bin").isNotNull())
            .groupBy("bin")
            .agg(F.count_distinct("item_code").alias("distinct_items"),
                 F.count(F.lit(1)).alias("line_count")))


def site_capacity_summary(stock_report: DataFrame) -> DataFrame:
    """Bins, slots, empty bins, lines and pieces per exact bin type."""
    return stock_report.groupBy("bin_type").agg(
        F.count(F.lit(1)).alias("bins"),
        F.sum("slot_count").cast("long").alias("slots"),
        F.count_if(F.col("line_count") == 0).alias("empty_bins"),
        F.sum("line_count").cast("long").alias("lines"),
        F.sum("total_pieces").cast("long").alias("pieces"))


def orphan_stock(stock: DataFrame, sku_bins: DataFrame, containers: DataFrame, site: str) -> DataFrame:
    """Stock booked at ``site`` in bins the report does not list, with the reason."""
    unlisted = stock.join(sku_bins.select("bin"), "bin", "left_anti")
    known = containers.select(F.col("name").alias("bin"), "parent_name")
    reason = (F.when(F.col("parent_name").isNull() & F.col("known").isNull(), "unknown_container")
              .when(F.col("parent_name").isNull() | (F.col("parent_name") != site), "other_parent")
              .otherwise("order_bin"))
    return (unlisted.join(known.withColumn("known", F.lit(True)), "bin", "left")
            .select("bin", reason.alias("reason"), "line_count", "total_pieces"))


def stale_stocked_bins(movement_report: DataFrame, as_of: date, min_idle_days: int) -> DataFrame:
    """Stocked bins idle for at least ``min_idle_days`` before ``as_of`` or never moved."""
    idle = F.datediff(F.lit(as_of), F.col("last_movement_date"))
    return (movement_report.where(F.col("line_count") > 0)
            .withColumn("idle_days", idle)
            .where(F.col("idle_days").isNull() | (F.col("idle_days") >= min_idle_days))
            .select("bin", "bin_type", "total_pieces", "last_movement_date", "idle_days"))


def stock_at(questions: DataFrame, history: DataFrame) -> DataFrame:
    """``questions`` (bin, at, ...) with the stock that the bin held at that time.

    Adds ``stock_lines``, ``items`` (distinct), ``pieces`` and
    ``newest_line_from``; 0, 0, 0 and null for a bin without stock. A line of
    ``history`` counts from ``valid_from`` up to, not including, ``valid_to``,
    however it changes later.

    The times asked about a bin travel as one array, so a line meets its bin
    once and is repeated only for the times at which it was in force. Both
    joins are merge joins: stored sizes say too little about the rows in memory
    to broadcast a history.
    """
    asked = questions.where(F.col("bin").isNotNull()).groupBy("bin").agg(F.collect_set("at").alias("times"))
    in_force = F.filter("times", lambda at: (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    lines = (history.select("bin", "item_code", "quantity", "valid_from", "valid_to").join(asked.hint("merge"), "bin")
             .select("bin", "item_code", "quantity", "valid_from", F.explode(in_force).alias("at")))
    stock = lines.groupBy("bin", "at").agg(
        F.count(F.lit(1)).alias("stock_lines"), F.count_distinct("item_code").alias("items"),
        F.sum(F.col("quantity").cast("decimal(38,10)")).cast("double").alias("pieces"),
        F.max("valid_from").alias("newest_line_from"))
    return questions.join(stock.hint("merge"), ["bin", "at"], "left").select(
        *questions.columns, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("stock_lines", "items")),
        F.coalesce("pieces", F.lit(0.0)).alias("pieces"), "newest_line_from")


def baseline_drift(history: DataFrame, inventory: DataFrame, touches: DataFrame, site: str,
                   start: datetime | None) -> DataFrame:
    """Per bin, stock at the campaign start against current stock.

    ``unexplained`` marks bins whose lines or pieces changed although no
    counted movement in ``touches`` followed the start. Without a campaign
    start there are no rows.
    """
    begun = F.lit(start).cast("timestamp")
    in_force = history.where((F.col("valid_from") <= begun) & (F.col("valid_to").isNull() | (F.col("valid_to") > begun)))

    def side(lines: DataFrame, name: str) -> DataFrame:
        return stock_per_bin(lines, site).select(
            "bin", F.col("line_count").alias(f"{name}_lines"), F.col("total_pieces").alias(f"{name}_pieces"))

    columns = ("baseline_lines", "baseline_pieces", "current_lines", "current_pieces")
    both = (side(in_force, "baseline").join(side(inventory.where(begun.isNotNull()), "current"), "bin", "full")
            .select("bin", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in columns]))
    moved = touches.where(F.col("insert_time") > begun).groupBy("bin").agg(F.lit(True).alias("moved"))
    changed = (F.col("baseline_lines") != F.col("current_lines")) | (F.col("baseline_pieces") != F.col("current_pieces"))
    return (both.join(moved, "bin", "left").withColumn("moved", F.coalesce("moved", F.lit(False)))
            .withColumn("unexplained", changed & ~F.col("moved")))
