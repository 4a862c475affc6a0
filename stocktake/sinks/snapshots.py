"""Inventory snapshots: the campaign baseline (written once) and the current copy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.config import BASELINE_PREFIX, BASELINE_SUFFIX
from stocktake.functions import local_stamp
from stocktake.operators.stock import site_inventory
from stocktake.sinks.files import write_csv
from stocktake.sources.snapshots import campaign_start, recorded_snapshots

CURRENT_NAME = "asrs_current_inventory.csv"


def baseline_name(spark: SparkSession, run_at: datetime, zone: str) -> str:
    """``asrs_initial_inventory_<local yyyyMMdd_HHmmss>.csv`` for a run instant."""
    stamp = spark.range(1).select(local_stamp(F.lit(run_at), zone)).first()[0]
    return f"{BASELINE_PREFIX}{stamp}{BASELINE_SUFFIX}"


def inventory_snapshot(spark: SparkSession, inventory: DataFrame, listing: DataFrame, site: str,
                       run_at: datetime, zone: str, out_dir: str) -> DataFrame:
    """Saves the site's stock: as the baseline on the first run, as the current copy always.

    Baselines are known from ``listing`` and from ``out_dir/snapshot_listing``,
    which this job maintains. With none, the rows are tagged
    ``status='Initial'`` and written as a new baseline and as the current copy.
    Repeating that run leaves its baseline as it is and gives the same copy.
    Any other run replaces only the current copy, untagged. Returns the saved
    rows; their ``status`` is null where the copy has none.
    """
    rows = site_inventory(inventory, site)
    name = baseline_name(spark, run_at, zone)
    newest = campaign_start(listing.unionByName(recorded_snapshots(spark, out_dir)), zone).first()["baseline_name"]
    if newest not in (None, name):
        write_csv(rows, f"{out_dir}/{CURRENT_NAME}")
        return rows.withColumn("status", F.lit(None).cast("string"))
    if newest is None:
        write_baseline(spark, rows, run_at, zone, out_dir)
    saved = tagged(rows)
    write_csv(saved, f"{out_dir}/{CURRENT_NAME}")
    return saved


def tagged(rows: DataFrame) -> DataFrame:
    """Stock lines marked as those of a campaign's start."""
    return rows.withColumn("status", F.lit("Initial"))


def write_baseline(spark: SparkSession, rows: DataFrame, run_at: datetime, zone: str, out_dir: str) -> None:
    """Saves the site's stock as the baseline of a campaign that starts at ``run_at``, unless it is recorded already.

    The baseline counts once it is recorded in the listing, so what a stopped
    run left behind is written again.
    """
    name = baseline_name(spark, run_at, zone)
    if not recorded_snapshots(spark, out_dir).where(F.col("file_name") == name).isEmpty():
        return
    write_csv(tagged(rows), f"{out_dir}/{name}")
    entry = spark.range(1).select(F.lit(name).alias("file_name"), F.lit(None).cast("long").alias("size_bytes"),
                                  F.lit(run_at).alias("modified_time"))
    entry.write.mode("append").parquet(f"{out_dir}/snapshot_listing")
