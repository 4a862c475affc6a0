"""The per-bin report: capacity, contents, last movement and audit progress."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.config import AuditSettings
from stocktake.operators import audits as au
from stocktake.operators import movements as mv
from stocktake.operators import stock as st
from stocktake.operators.bins import sku_bin_list
from stocktake.sources.snapshots import resolve_campaign_start
from stocktake.sources.tables import WarehouseTables

STOCK_COLUMNS = ["bin", "bin_type", "slot_count", "line_count", "total_pieces"]
MOVEMENT_COLUMNS = STOCK_COLUMNS + ["last_movement_date"]
CYCLE_COLUMNS = ["cycle1_date", "cycle1_audit", "cycle2_date", "cycle2_audit"]
REPORT_COLUMNS = MOVEMENT_COLUMNS + CYCLE_COLUMNS


def start_of_campaign(tables: WarehouseTables, settings: AuditSettings) -> datetime | None:
    """The configured campaign start, else the one named by the newest baseline."""
    if settings.campaign_start is not None:
        return settings.campaign_start
    return resolve_campaign_start(tables.baseline_snapshots, settings.zone)


def stock_report(tables: WarehouseTables, site: str | None) -> DataFrame:
    """SKU bins with slots, line count and pieces, keyed by ``(site, bin)``."""
    bins = sku_bin_list(tables.containers, tables.descriptors, site)
    return st.attach_stock(bins, st.stock_per_site_bin(tables.inventory, site))


def movement_report(tables: WarehouseTables, site: str | None, zone: str,
                    stock: DataFrame | None = None) -> DataFrame:
    """The stock report plus the local date of each bin's last stow or movement.

    Movements are reduced to one row per container before the join, so the
    join never sees the raw movement history.
    """
    stock = stock if stock is not None else stock_report(tables, site)
    stows = mv.latest_stow(tables.container_transactions, site)
    return mv.attach_last_movement(stock, stows, latest_movements(tables), zone)


def latest_movements(tables: WarehouseTables) -> DataFrame:
    """The latest counted stock movement of every container."""
    return mv.latest_movement(mv.bin_touches(mv.stock_movements(tables.inventory_transactions)))


def campaign_visits(tables: WarehouseTables, settings: AuditSettings,
                    start: datetime | None) -> DataFrame:
    """``(audit_name, bin, audit_time)`` visits of the counted campaign audits."""
    counted = au.counted_audits(au.campaign_audits(tables.audits, start), settings.ignored_statuses)
    return au.audit_visits(au.counted_audit_lines(tables.audit_lines, counted))


def audit_cycle_columns(tables: WarehouseTables, settings: AuditSettings,
                        start: datetime | None) -> DataFrame:
    """Cycle 1 and 2 date and audit name of every audited bin."""
    return au.cycle_columns(campaign_visits(tables, settings, start), settings.zone)


def with_cycles(moved: DataFrame, tables: WarehouseTables, settings: AuditSettings) -> DataFrame:
    """A movement report with the campaign's cycle columns, all other columns kept."""
    return moved.join(audit_cycle_columns(tables, settings, start_of_campaign(tables, settings)), "bin", "left")


def report_with_site(tables: WarehouseTables, settings: AuditSettings,
                     site: str | None) -> DataFrame:
    """The full report keyed by ``(site, bin)``; ``site=None`` covers every site."""
    moved = movement_report(tables, site, settings.zone)
    return with_cycles(moved, tables, settings).select("site", *REPORT_COLUMNS)


def per_bin_report(tables: WarehouseTables, settings: AuditSettings) -> DataFrame:
    """One row per SKU bin of ``settings.site`` with the ten report columns."""
    return report_with_site(tables, settings, settings.site).select(*REPORT_COLUMNS)


def multi_site_report(tables: WarehouseTables, settings: AuditSettings) -> DataFrame:
    """The per-bin report of every site from one pass over each table.

    Stock counts only for the site its stripped location names and stows
    only for their own site, because both join on ``(site, bin)``.
    """
    return report_with_site(tables, settings, None)


def input_checks(tables: WarehouseTables, settings: AuditSettings,
                 report: DataFrame) -> DataFrame:
    """Preconditions of a planning run as ``(check, n, ok)`` rows."""
    site = settings.site

    def check(name: str, df: DataFrame, enforced: bool = True) -> DataFrame:
        n = F.count(F.lit(1))
        return df.agg(F.lit(name).alias("check"), n.alias("n"),
                      ((n > 0) if enforced else F.lit(True)).alias("ok"))

    containers = tables.containers.where(F.col("parent_name") == site)
    bins = sku_bin_list(tables.containers, tables.descriptors, site)
    moves = mv.stock_movements(tables.inventory_transactions)
    undated = report.where(F.col("last_movement_date").isNull())
    return (check("site_containers", containers)
            .unionByName(check("sku_bins", bins))
            .unionByName(check("stock_movements", moves))
            .unionByName(check("bins_without_movement_date", undated, enforced=False)))
