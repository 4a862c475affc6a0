"""The baseline snapshot listing: newest baseline and the campaign start."""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import datetime, timezone
from urllib.parse import urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.config import BASELINE_PREFIX, BASELINE_SUFFIX

_BASELINE = "^" + BASELINE_PREFIX + ".*" + BASELINE_SUFFIX.replace(".", r"\.") + "$"
_STAMPED = ("^" + BASELINE_PREFIX
            + r"([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})"
            + BASELINE_SUFFIX.replace(".", r"\.") + "$")


LISTING = "file_name string, size_bytes long, modified_time timestamp"


def _listing(spark: SparkSession, load: Callable[[], DataFrame]) -> DataFrame:
    """What ``load`` reads, or an empty listing if its folder does not exist yet."""
    try:
        return load()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LISTING)


def snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, size_bytes, modified_time)`` of the files in a folder, read from the folder itself.

    A table that Spark wrote as several files is listed as one, by the name of
    its folder. Contents are not read. A folder that does not exist is empty.
    """
    inside = re.escape(urlsplit(folder).path.rstrip("/")) + "/([^/]+)"
    return _listing(spark, lambda: (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
        .groupBy(F.regexp_extract("path", inside, 1).alias("file_name"))
        .agg(F.sum("length").alias("size_bytes"), F.max("modificationTime").alias("modified_time"))))


def recorded_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    """The baselines that planning runs have completely written to ``out_dir``."""
    return _listing(spark, lambda: spark.read.parquet(f"{out_dir}/snapshot_listing"))


def campaign_start(listing: DataFrame, zone: str) -> DataFrame:
    """One row ``(baseline_name, campaign_start)`` from a snapshot listing.

    Baselines are the files named ``asrs_initial_inventory_*.csv``; the
    newest is the greatest name. Its ``yyyyMMdd_HHmmss`` stamp is a wall-clock
    time in ``zone``. With no baseline both columns are null; a newest name
    without a valid stamp fails the query.
    """
    newest = (listing.where(F.col("file_name").rlike(_BASELINE))
              .agg(F.max("file_name").alias("baseline_name")))
    name = F.col("baseline_name")

    def part(i: int):
        return F.regexp_extract(name, _STAMPED, i).cast("int")

    stamp = F.make_timestamp(part(1), part(2), part(3), part(4), part(5), part(6), F.lit(zone))
    start = (F.when(name.isNull(), F.lit(None).cast("timestamp"))
             .when(name.rlike(_STAMPED), stamp)
             .otherwise(F.raise_error(F.concat(F.lit("baseline without a valid stamp: "), name))
                        .cast("timestamp")))
    return newest.select(name, start.alias("campaign_start"))


def campaign_starts(listing: DataFrame, zone: str) -> DataFrame:
    """``campaign_start`` of every baseline whose name holds a valid stamp."""
    def part(i: int):
        return F.regexp_extract("file_name", _STAMPED, i).cast("int")

    return (listing.where(F.col("file_name").rlike(_STAMPED))
            .select(F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5), part(6), F.lit(zone)).alias("campaign_start"))
            .where(F.col("campaign_start").isNotNull()).distinct())


def resolve_campaign_start(listing: DataFrame, zone: str) -> datetime | None:
    """The campaign start as an aware UTC datetime, ``None`` before the first baseline."""
    row = campaign_start(listing, zone).select(
        F.unix_micros("campaign_start").alias("us")).first()
    if row is None or row["us"] is None:
        return None
    return datetime.fromtimestamp(row["us"] / 1_000_000, tz=timezone.utc)
