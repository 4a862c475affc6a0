"""The planning run in separate stages, each of which starts from the files of the one before.

Operators can check and correct a saved file in between: a line that they
delete, add or move takes effect in all later stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.config import AuditSettings, PlanSettings
from stocktake.operators import movements as mv
from stocktake.operators import stock as st
from stocktake.operators.bins import sku_bin_list
from stocktake.plans import report as rp
from stocktake.plans import tasks as tk
from stocktake.sinks import files
from stocktake.sources.report_csv import read_bin_list, read_report_csv, read_task_list
from stocktake.sources.tables import WarehouseTables


def save_bin_list(tables: WarehouseTables, settings: AuditSettings, path: str) -> None:
    """The auditable bins of the site with type, slots and latest stow."""
    bins = sku_bin_list(tables.containers, tables.descriptors, settings.site)
    stows = mv.latest_stow(tables.container_transactions, settings.site)
    files.write_bin_list(bins.join(stows, ["site", "bin"], "left"), path)


def save_report(tables: WarehouseTables, settings: AuditSettings, bin_list: str, path: str) -> None:
    """The per-bin report of the bins in a saved ``bin_list``."""
    bins = read_bin_list(tables.spark, bin_list).withColumn("site", F.lit(settings.site))
    stocked = st.attach_stock(bins, st.stock_per_site_bin(tables.inventory, settings.site))
    moved = mv.with_last_activity(stocked, rp.latest_movements(tables), settings.zone)
    files.write_report_csv(rp.with_cycles(moved, tables, settings), path)


def save_tasks(spark: SparkSession, groups: DataFrame, plan: PlanSettings, report: str, path: str) -> None:
    """The next tasks planned from a saved ``report``."""
    saved = read_report_csv(spark, report)
    tk.warn_on_shortfall(tk.group_eligible(saved, groups, plan.group), plan.n_bins)
    files.write_task_list(tk.next_audit_tasks(saved, groups, plan), path)


def save_payloads(spark: SparkSession, task_list: str, outbox: str) -> DataFrame:
    """One audit-creation document for each task of a saved ``task_list``, bins in the order of its lines."""
    payloads = files.task_payloads(read_task_list(spark, task_list))
    files.write_payloads(payloads, outbox)
    return payloads
