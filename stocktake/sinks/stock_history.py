"""A lasting history of stock, kept from the snapshots that every planning run overwrites."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocktake.functions import exact_sum
from stocktake.operators.stock import site_inventory

ENTRY = ["bin", "item_code", "owner_code"]
#: Rows of one entry and snapshot that a task sorts or adds up, about 100 MB of memory.
ROWS_PER_TASK = 500_000
_ENTRIES = "bin string, item_code string, owner_code string, lines long, pieces double, taken_us long"


def recorded_times(spark: SparkSession, folder: str) -> DataFrame:
    """``taken_at`` of every snapshot that was added completely to the history in ``folder``."""
    try:
        return spark.read.parquet(f"{folder}/times").distinct()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "taken_at timestamp")


def add_snapshots(snapshots: DataFrame, times: Iterable[datetime], site: str, folder: str) -> None:
    """Adds the site's stock at each of ``times`` to the history in ``folder``.

    ``snapshots`` holds stock lines with the time ``taken_at`` of their
    snapshot; ``times``, each with a time zone, also names snapshots without
    any line. A snapshot that was added before is ignored, whatever it holds
    now. They may come in any order, singly or together.

    A snapshot counts once its time is recorded, so what a stopped run left
    behind is written again.
    """
    spark = snapshots.sparkSession
    wanted = spark.createDataFrame([(t,) for t in set(times)], "taken_at timestamp")
    # One row for each snapshot. Fetched first, since the record that they are compared with grows below.
    new = wanted.join(recorded_times(spark, folder), "taken_at", "left_anti")
    new = spark.createDataFrame(new.collect(), new.schema)
    if new.isEmpty():
        return
    lines = (site_inventory(snapshots, site).where(F.col("bin").isNotNull())
             .join(F.broadcast(new), "taken_at", "left_semi")
             .select(*ENTRY, "quantity", F.unix_micros("taken_at").alias("taken_us")))
    # Few lines share an entry, so adding them up before they are dealt out would only fill memory.
    # Ranges by time also leave each task few folders to write.
    entries = (lines.repartitionByRange(_tasks(lines), "taken_us", *ENTRY)
               .groupBy(*ENTRY, "taken_us")
               .agg(F.count(F.lit(1)).alias("lines"),
                    F.coalesce(F.round(exact_sum("quantity"), 3).cast("double"), F.lit(0.0)).alias("pieces")))
    (entries.write.partitionBy("taken_us").mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .parquet(f"{folder}/entries"))
    new.coalesce(1).write.mode("append").parquet(f"{folder}/times")


def _tasks(rows: DataFrame) -> int:
    """Tasks to deal ``rows`` out to, so that none takes more memory when there are more rows."""
    return rows.count() // ROWS_PER_TASK + 1


def stock_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per bin, item and owner, and longest run of snapshots that show the same lines and pieces.

    ``seen_from`` is the run's first snapshot and ``gone_at`` the next one after
    it, null if there is none. Stock that returns gets a new row.
    """
    order = Window.orderBy("taken_at")
    # One row for each snapshot.
    taken = recorded_times(spark, folder).select(
        "taken_at", F.unix_micros("taken_at").alias("taken_us"), F.row_number().over(order).alias("n"),
        F.lead("taken_at").over(order).alias("next_at"))
    stored = spark.read.schema(_ENTRIES).parquet(f"{folder}/entries")
    entries = stored.join(F.broadcast(taken), "taken_us").repartition(_tasks(stored), *ENTRY)
    same = Window.partitionBy(*ENTRY, "lines", "pieces").orderBy("n")
    # Within consecutive snapshots, the snapshot's number and the row's number grow alike.
    return (entries.withColumn("run", F.col("n") - F.row_number().over(same))
            .groupBy(*ENTRY, "lines", "pieces", "run")
            .agg(F.min("taken_at").alias("seen_from"), F.max_by("next_at", "n").alias("gone_at")).drop("run"))
