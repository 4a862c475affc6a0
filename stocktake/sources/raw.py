"""The warehouse system's own files as tables: CSV exports and pages of its JSON endpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktake.sources.exports import read_audit_export, read_inventory_export
from stocktake.sources.paged_json import ENDPOINTS, read_pages, typed_items
from stocktake.sources.tables import WarehouseTables


def raw_tables(spark: SparkSession, pages: str, inventory: str, audit_lines: str | None,
               **others: DataFrame) -> WarehouseTables:
    """Tables read from landed files, ready for every report and plan.

    ``pages`` holds one folder for each endpoint, ``inventory`` and
    ``audit_lines`` are CSV exports; ``audit_lines`` is None if there was no
    audit to export. ``others`` adds tables that come from elsewhere, such as
    ``baseline_snapshots``. A missing page or header fails at once, and a
    transaction or audit whose time cannot be read fails the job that needs it.
    """
    endpoints = {name: typed_items(read_pages(spark, pages, name), name) for name in ENDPOINTS}
    return WarehouseTables(spark, frames={
        **endpoints, "inventory": read_inventory_export(spark, inventory),
        "audit_lines": read_audit_export(spark, audit_lines), **others})
