"""Lazy access to the warehouse tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "containers", "descriptors", "descriptor_pages", "inventory",
    "container_transactions", "inventory_transactions", "audits",
    "audit_lines", "baseline_snapshots", "audit_groups", "planned_bins", "stock_history",
)


class WarehouseTables:
    """The warehouse export tables, read on first use from ``root/<name>.parquet``.

    ``frames`` supplies tables directly (for example filtered or streamed
    versions); they take precedence over the files.

    Each property is a lazy DataFrame, so Catalyst prunes columns and pushes
    filters into the Parquet scan of whatever a query touches.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.frames = dict(frames or {})

    def table(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if self.root is None:
            raise KeyError(f"table {name!r} was not given")
        # Resolving a Parquet schema lists files; do it once per table.
        self.frames[name] = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        return self.frames[name]

    def replace(self, **frames: DataFrame) -> "WarehouseTables":
        """A copy in which the named tables are the given DataFrames."""
        return WarehouseTables(self.spark, self.root, {**self.frames, **frames})

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.table(name)
        raise AttributeError(name)
